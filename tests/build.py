"""Small, explicit input tables for the hand-derived cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from authlens import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Login events; unspecified columns get plain defaults, ids are numbered unless given."""
    full = []
    for i, r in enumerate(rows):
        base = {"id": i + 1, "ts": None, "channel": "WEB", "user_hash": "h", "ip": "10.0.0.1", "ua": "ua",
                "fingerprint": "fp-1", "result": "SUCCESS", "fail_reason": "NONE", "latency_ms": 100}
        base.update(r)
        full.append(tuple(base[c] for c in schemas.EVENT_COLUMNS))
    return spark.createDataFrame(full, schemas.LOGIN_EVENTS)


def alerts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        base = {"alert_id": f"FR-{i}", "monitor": "m", "as_of": None, "time": "t", "severity": "CRIT",
                "type": "FAIL_RATE_SPIKE", "message": "Fail rate 43.3% over threshold"}
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.ALERT_HISTORY.fields))
    return spark.createDataFrame(full, schemas.ALERT_HISTORY)


def table(spark: SparkSession, schema, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)
