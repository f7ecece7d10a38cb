"""One monitor evaluation over any events DataFrame: trailing series, KPIs, alerts, snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from authlens.operators import alerts as al
from authlens.operators import series as se
from authlens.operators.scoring import isolation_scores
from authlens.operators.snapshot import assemble_snapshots
from authlens.sources.event_log import PARTITION_COLUMN, window_filter

LOOKBACK = "60 minutes"
BUCKET = "1 minute"


def window_events(events: DataFrame, as_of, lookback=LOOKBACK, columns=None) -> DataFrame:
    """Distinct events with ``as_of - lookback <= ts <= as_of``; the bounds reach the Parquet scan.

    Of a log that is partitioned by date, only the window's days are read.
    """
    dated = PARTITION_COLUMN in events.columns
    return se.distinct_events(window_filter(events, as_of, lookback, dated), columns)


def _series_columns(keys) -> list[str]:
    return ["id", "ts", "result", "latency_ms", *[k for k in keys if k not in ("id", "ts")]]


def trailing_series(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = (),
                    bucket=BUCKET) -> DataFrame:
    """Gap-filled series of the trailing window, from the first to the last occupied bucket."""
    recent = window_events(events, as_of, lookback, _series_columns(keys))
    return se.fill_gaps(se.finish_metrics(se.bucket_totals(recent, bucket, keys), keys), bucket, keys)


def latest_kpis(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = (),
                bucket=BUCKET) -> DataFrame:
    """KPIs of each series' newest occupied bucket in the trailing window (one zero row with no keys)."""
    recent = window_events(events, as_of, lookback, _series_columns(keys))
    return se.latest_kpis(se.finish_metrics(se.bucket_totals(recent, bucket, keys), keys), keys).drop("bucket")


def scored_series(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = ()) -> DataFrame:
    """The trailing series of each key with isolation-forest scores."""
    return isolation_scores(trailing_series(events, as_of, lookback, keys), keys)


def spike_alerts(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = ()) -> DataFrame:
    """The failure-rate rule of one evaluation."""
    return al.fail_rate_alerts(latest_kpis(events, as_of, lookback, keys), as_of, keys)


def model_alerts(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = ()) -> DataFrame:
    """The model rule of one evaluation."""
    top = al.top_recent_anomaly(scored_series(events, as_of, lookback, keys), keys)
    return al.anomaly_alerts(top, as_of, keys)


def snapshot(events: DataFrame, as_of, lookback=LOOKBACK, keys: Sequence[str] = ()) -> DataFrame:
    """The nested snapshot of one evaluation, one row per key (exactly one row with no keys)."""
    keys = list(keys)
    recent = window_events(events, as_of, lookback)
    series = se.fill_gaps(se.finish_metrics(se.bucket_totals(recent, BUCKET, keys), keys), BUCKET, keys)
    channels = se.channel_breakdown(recent)
    if "channel" in keys:
        channels = channels.select(*keys, "channel", "attempts", "failures", "fail_rate")
    return assemble_snapshots(isolation_scores(series, keys), channels, keys, as_of)
