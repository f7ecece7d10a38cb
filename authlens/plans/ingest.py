"""Ingest jobs: raw sign-in requests and the legacy export into the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import ingest as ig
from authlens.operators import legacy as lg
from authlens.operators import series as se
from authlens.plans.monitor import DEFAULT_AS_OF
from authlens.session import job_dir, prepare
from authlens.sources import event_log
from authlens.sources.tables import read_table


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "login_attempts")


def normalize_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with defaults and transport fallbacks applied."""
    return ig.normalize_attempts(_attempts(spark, data_dir))


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result, failure reason and latency of each request."""
    return ig.label_outcome(_attempts(spark, data_dir))


def pseudonymize_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request id and e-mail hash; no credential survives."""
    return ig.pseudonymize(_attempts(spark, data_dir)).select("id", "user_hash")


def ingest_attempts(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Append every request, as a pseudonymized event, to the event log and return the log.

    The log at ``log`` (a fresh one by default) is created when absent;
    repeated requests stay repeated.
    """
    path = log or job_dir(spark, "event-log")
    event_log.append_events(ig.to_login_events(_attempts(spark, data_dir)), path)
    return event_log.read_event_log(spark, path)


def append_events(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Append all login events to the event log (fresh by default) and return the log."""
    prepare(spark)
    path = log or job_dir(spark, "event-log")
    event_log.append_events(read_table(spark, data_dir, "login_events"), path)
    return event_log.read_event_log(spark, path)


def recent_events(spark: SparkSession, data_dir: str, log: str | None = None, as_of=DEFAULT_AS_OF,
                  lookback="60 minutes") -> DataFrame:
    """Events of the trailing window, each id once, scanned from the date-partitioned log at ``log``.

    Without a log, one is first built from the login events.
    """
    prepare(spark)
    events = event_log.read_event_log(spark, log) if log else append_events(spark, data_dir)
    return event_log.recent_events(events, as_of, lookback)


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return lg.clean_legacy_events(read_table(spark, data_dir, "legacy_login_events"))


def clean_legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legacy events; rows whose time does not parse are dropped."""
    return _legacy(spark, data_dir)


def load_legacy_log(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Migrate the cleaned legacy export into the event log (fresh by default) and return it."""
    path = log or job_dir(spark, "event-log")
    event_log.append_events(lg.legacy_as_log_rows(_legacy(spark, data_dir)), path)
    return event_log.read_event_log(spark, path)


def legacy_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute series of the cleaned legacy export, counting its rows (ids are unique)."""
    return se.finish_metrics(se.bucket_totals(_legacy(spark, data_dir), "1 minute"))


def legacy_channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel table of the whole cleaned legacy export, counting its rows (ids are unique)."""
    return se.channel_breakdown(_legacy(spark, data_dir))
