"""Cleaning the text-typed export of the older event store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens import schemas
from authlens.functions.textcols import parse_decimal
from authlens.functions.timecols import parse_iso_datetime


def clean_legacy_events(legacy: DataFrame) -> DataFrame:
    """Typed events from the legacy export.

    ``ts`` must be a full ISO-8601 date-time ('T' or one space, optional
    fraction, optional 'Z' or +/-hh:mm; no zone means UTC), converted to UTC;
    rows whose time does not parse are dropped. ``latency_ms`` becomes a
    double when it is decimal text, else null, and the row stays.
    """
    typed = legacy.select(
        *[parse_iso_datetime(F.col("ts")).alias("ts") if c == "ts"
          else parse_decimal(F.col("latency_ms")).alias("latency_ms") if c == "latency_ms"
          else F.col(c) for c in legacy.columns])
    return typed.where(F.col("ts").isNotNull())


def legacy_as_log_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned legacy rows in the event-log schema; latency truncated toward zero."""
    return cleaned.select(
        *[F.col("latency_ms").try_cast("long").alias("latency_ms") if c == "latency_ms" else F.col(c)
          for c in schemas.EVENT_COLUMNS])
