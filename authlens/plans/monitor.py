"""Monitor jobs over the event log: whole-log series and one trailing-window evaluation.

Each job takes a Spark session and the folder holding the tables and returns
a lazy DataFrame. Series may be keyed by ``channel``; a null channel is a
series of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import alerts as al
from authlens.operators import evaluation as ev
from authlens.operators import campaigns, identity, segments
from authlens.operators import series as se
from authlens.operators.online import continue_scores
from authlens.operators.risk import signin_features
from authlens.session import job_dir, prepare
from authlens.sources.sinks import append_table, read_back
from authlens.sources.tables import read_table

# Evaluation instant used when none is given: the close of the June 2025 period.
DEFAULT_AS_OF = "2025-07-01T00:00:00Z"
LOOKBACK = ev.LOOKBACK
BUCKET = ev.BUCKET
BY_CHANNEL = ("channel",)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "login_events")


# Whole-log series -----------------------------------------------------------

def bucket_metrics(spark: SparkSession, data_dir: str, bucket=BUCKET) -> DataFrame:
    """Per-minute attempts, failures, mean latency and failure rate over the whole log."""
    return se.bucket_metrics(_events(spark, data_dir), bucket)


def bucket_metrics_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour buckets (aligned to 00:00, 03:00, ... UTC) over the whole log."""
    return se.bucket_metrics(_events(spark, data_dir), "3 hours")


def bucket_metrics_by_channel(spark: SparkSession, data_dir: str, bucket="1 hour") -> DataFrame:
    """Hourly series per channel over the whole log."""
    return se.bucket_metrics(_events(spark, data_dir), bucket, BY_CHANNEL)


def fill_gaps(spark: SparkSession, data_dir: str, bucket=BUCKET) -> DataFrame:
    """Dense per-minute series of the whole log, zero rows for empty minutes."""
    return se.fill_gaps(bucket_metrics(spark, data_dir, bucket), bucket)


def fill_gaps_by_channel(spark: SparkSession, data_dir: str, bucket=BUCKET) -> DataFrame:
    """Dense per-minute series per channel, each from its own first to last event."""
    series = se.bucket_metrics(_events(spark, data_dir), bucket, BY_CHANNEL)
    return se.fill_gaps(series, bucket, BY_CHANNEL)


def online_anomaly_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every minute of every channel scored by a model that has learned from the minutes before it.

    With the ``folder`` of an earlier run, only newer minutes are scored.
    """
    return continue_scores(fill_gaps_by_channel(spark, data_dir), folder or job_dir(spark, "online-scores"))


def failure_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each channel's failure rate shifted over the whole log, as segments of constant rate."""
    return segments.failure_change_points(se.distinct_events(_events(spark, data_dir)))


def attack_campaigns(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Coordinated attacks over the whole log; ``out`` also gets the failures with the campaign that each belongs to."""
    events = _events(spark, data_dir)
    path = out or job_dir(spark, "campaign-members")
    append_table(campaigns.campaign_members(se.distinct_events(events, ["id", "ts", "result", *identity.COLUMNS.values()])), path)
    return campaigns.attack_campaigns(events, read_back(spark, path))


def signin_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sign-in with the history of its account, address and device just before it."""
    return signin_features(se.distinct_events(_events(spark, data_dir), ["id", "ts", "result", *identity.COLUMNS.values()]))


def channel_breakdown_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and failure rate per channel over the whole log."""
    return se.channel_breakdown(se.distinct_events(_events(spark, data_dir), ["id", "ts", "channel", "result"]))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and failure rate per failure reason over the whole log."""
    events = se.distinct_events(_events(spark, data_dir), ["id", "ts", "fail_reason", "result"])
    return se.channel_breakdown(events, by="fail_reason")


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of the hourly per-channel series: four finite double features."""
    series = bucket_metrics_by_channel(spark, data_dir)
    return se.sanitize_features(series).select(
        "channel", "bucket", *[F.col(c).cast("double").alias(c) for c in se.FEATURES])


# One evaluation of the trailing window --------------------------------------

def window_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback=LOOKBACK) -> DataFrame:
    """Distinct events of the trailing window before ``as_of``."""
    return ev.window_events(_events(spark, data_dir), as_of, lookback)


def trailing_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback=LOOKBACK,
                    keys=()) -> DataFrame:
    """Gap-filled per-minute series of the trailing window, first to last occupied minute."""
    return ev.trailing_series(_events(spark, data_dir), as_of, lookback, keys)


def channel_breakdown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback=LOOKBACK) -> DataFrame:
    """Attempts (non-null results), failures and failure rate per channel over the trailing window."""
    return se.channel_breakdown(ev.window_events(_events(spark, data_dir), as_of, lookback,
                                                 ["id", "ts", "channel", "result"]))


def latest_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback=LOOKBACK, keys=()) -> DataFrame:
    """KPIs of the newest occupied minute of the trailing window; one zero row when it is empty."""
    return ev.latest_kpis(_events(spark, data_dir), as_of, lookback, keys)


def latest_kpis_by_channel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """KPIs of each channel's newest occupied minute in the trailing window."""
    return latest_kpis(spark, data_dir, as_of, keys=BY_CHANNEL)


def last_buckets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The newest ``n`` buckets of each channel's gap-filled trailing series."""
    series = trailing_series(spark, data_dir, as_of, keys=BY_CHANNEL)
    return se.last_buckets(series, n, BY_CHANNEL).select("channel", "bucket", "rank", *se.METRICS)


def isolation_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each channel's trailing series scored by a forest fitted on that series alone."""
    return ev.scored_series(_events(spark, data_dir), as_of, LOOKBACK, BY_CHANNEL)


def top_recent_anomaly(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per channel, the highest-scoring of its ten newest minutes."""
    return al.top_recent_anomaly(isolation_scores(spark, data_dir, as_of), BY_CHANNEL)


def fail_rate_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """CRIT spike alerts of channels whose newest trailing minute fails too often."""
    return ev.spike_alerts(_events(spark, data_dir), as_of, LOOKBACK, BY_CHANNEL)


def anomaly_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """WARN model alerts of channels whose top recent score exceeds the threshold."""
    return ev.model_alerts(_events(spark, data_dir), as_of, LOOKBACK, BY_CHANNEL)


def all_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule and model alerts of every channel's evaluation, rule alert first."""
    both = al.all_alerts(fail_rate_alerts(spark, data_dir, as_of), anomaly_alerts(spark, data_dir, as_of))
    return both.select("channel", "as_of", "rule_order", *al.ALERT_COLUMNS)


def metrics_snapshot_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship evaluation nested in exactly one row (not stored)."""
    return ev.snapshot(_events(spark, data_dir), as_of)


def metrics_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The flagship evaluation, appended to a snapshots table and read back from it."""
    path = out or job_dir(spark, "snapshots")
    append_table(metrics_snapshot_rows(spark, data_dir, as_of), path)
    return read_back(spark, path)


def channel_snapshots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship evaluation for every channel as its own series at one instant."""
    return ev.snapshot(_events(spark, data_dir), as_of, LOOKBACK, BY_CHANNEL)
