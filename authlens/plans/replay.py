"""Replay jobs: the monitor evaluated at many instants in one Spark job.

The instants come from a table (``eval_instants``) or from a regular grid.
Every job reads the event log once; see ``authlens.operators.windows`` for
how windows share per-bucket totals instead of copying events per instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import alerts as al
from authlens.operators import lookbacks
from authlens.operators import series as se
from authlens.operators.incidents import threshold_sweep
from authlens.operators.replay import spike_history
from authlens.operators.scoring import isolation_scores as score_series
from authlens.operators.snapshot import assemble_snapshots
from authlens.operators.windows import INSTANT_KEYS, drop_keys, window_totals
from authlens.operators.windows import evaluation_windows as pair_windows
from authlens.session import job_dir, prepare
from authlens.sources.sinks import append_table, read_back
from authlens.sources.tables import read_table

LOOKBACK = "60 minutes"
BUCKET = "1 minute"
# Default replay period of the every-minute history: June 2025.
PERIOD_START = "2025-06-01T00:01:00Z"
PERIOD_END = "2025-07-01T00:00:00Z"
# Thresholds to compare: failure rates in percent, and attempts in the newest minute.
RATES_PCT, MIN_ATTEMPTS = (20, 30, 40, 50, 60, 70, 80), (10, 20, 30, 50)


def _inputs(spark: SparkSession, data_dir: str):
    prepare(spark)
    events = se.distinct_events(read_table(spark, data_dir, "login_events"))
    instants = read_table(spark, data_dir, "eval_instants")
    return events, instants


def channel_totals(spark: SparkSession, data_dir: str, lookback=LOOKBACK, keys=("channel",)):
    """Per (instant, keys, bucket) totals of every instant's window, and the instants."""
    events, instants = _inputs(spark, data_dir)
    return window_totals(events, instants, lookback, BUCKET, list(keys)), instants


def instant_totals(spark: SparkSession, data_dir: str, lookback=LOOKBACK):
    """Per (instant, bucket) totals of every instant's window, all channels together."""
    return channel_totals(spark, data_dir, lookback, keys=())


def evaluation_windows(spark: SparkSession, data_dir: str, lookback=LOOKBACK) -> DataFrame:
    """Each instant paired with every distinct event of its trailing window."""
    events, instants = _inputs(spark, data_dir)
    pairs = pair_windows(events.select("id", "ts", "channel", "result", "latency_ms"), instants, lookback)
    return pairs.select("instant_id", "as_of", "id", "ts", "channel", "result", "latency_ms")


def _series(totals: DataFrame, keys) -> DataFrame:
    return se.fill_gaps(se.finish_metrics(totals, keys), BUCKET, keys)


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled trailing series as seen at every instant."""
    totals, _ = instant_totals(spark, data_dir)
    return _series(totals, INSTANT_KEYS).select(
        *INSTANT_KEYS, "bucket", *se.METRICS)


def _kpis(totals: DataFrame, keys) -> DataFrame:
    return se.latest_kpis(se.finish_metrics(totals, keys), keys).drop("bucket")


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs at every instant; an empty window gives a zero row."""
    totals, instants = instant_totals(spark, data_dir)
    kpis = _kpis(totals, INSTANT_KEYS)
    joined = instants.join(kpis, INSTANT_KEYS, "left")
    return joined.select(*INSTANT_KEYS, se.kpi_struct(
        F.col("attempts"), F.col("failures"), F.col("fail_rate")).alias("k")).select(*INSTANT_KEYS, "k.*")


def kpi_history_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every channel at every instant where it has an event."""
    totals, _ = channel_totals(spark, data_dir)
    return _kpis(totals, INSTANT_KEYS + ["channel"])


def channel_breakdown_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel table of every instant's trailing window."""
    totals, _ = channel_totals(spark, data_dir)
    return se.breakdown_from_totals(totals, "channel", INSTANT_KEYS)


def isolation_scores_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instant's trailing series scored by its own forest."""
    return score_series(series_history(spark, data_dir), INSTANT_KEYS)


def anomaly_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model warning replayed at every instant."""
    top = al.top_recent_anomaly(isolation_scores_history(spark, data_dir), INSTANT_KEYS)
    return al.anomaly_alerts(top, "as_of", ["instant_id"])


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules replayed at every instant, rule alert first (not stored)."""
    return instant_alerts(*_inputs(spark, data_dir))


def instant_alerts(events: DataFrame, instants: DataFrame) -> DataFrame:
    """Alerts of both rules at each of ``instants``, from distinct ``events``."""
    totals = window_totals(events, instants, LOOKBACK, BUCKET)
    kpis = _kpis(totals, INSTANT_KEYS)
    rule = al.fail_rate_alerts(kpis, "as_of", ["instant_id"])
    series = _series(totals, INSTANT_KEYS)
    top = al.top_recent_anomaly(score_series(series, INSTANT_KEYS), INSTANT_KEYS)
    model = al.anomaly_alerts(top, "as_of", ["instant_id"])
    return al.all_alerts(rule, model).select("instant_id", "as_of", "rule_order", *al.ALERT_COLUMNS)


def alert_replay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules replayed per channel at every instant, rule alert first."""
    totals, _ = channel_totals(spark, data_dir)
    keys = INSTANT_KEYS + ["channel"]
    rule = al.fail_rate_alerts(_kpis(totals, keys), "as_of", ["instant_id", "channel"])
    top = al.top_recent_anomaly(score_series(_series(totals, keys), keys), keys)
    model = al.anomaly_alerts(top, "as_of", ["instant_id", "channel"])
    return al.all_alerts(rule, model).select("instant_id", "as_of", "channel", "rule_order", *al.ALERT_COLUMNS)


def alert_replay(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The replayed alert history of both rules, written to an alerts table and read back."""
    path = out or job_dir(spark, "alerts")
    append_table(alert_rows(spark, data_dir), path)
    return read_back(spark, path)


def instant_snapshots(events: DataFrame, instants: DataFrame, by_channel: bool = False) -> DataFrame:
    """The snapshot at each of ``instants``, from distinct ``events``; empty windows included.

    With ``by_channel`` each channel is its own series, with a row where it has an event.
    """
    keys = INSTANT_KEYS + ["channel"] if by_channel else INSTANT_KEYS
    totals = window_totals(events, instants, LOOKBACK, BUCKET, ["channel"])
    series_totals = totals if by_channel else drop_keys(totals, keys)
    scored = score_series(_series(series_totals, keys), keys)
    channels = se.breakdown_from_totals(totals, "channel", INSTANT_KEYS)
    if by_channel:
        channels = channels.select(*keys, "channel", "attempts", "failures", "fail_rate")
    return assemble_snapshots(scored, channels, keys, "as_of", frame=None if by_channel else instants)


def replay_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship snapshot at every instant, empty windows included (not stored)."""
    return instant_snapshots(*_inputs(spark, data_dir))


def replay_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flagship snapshot at every instant, written to a snapshots table and read back."""
    path = out or job_dir(spark, "snapshots")
    append_table(replay_snapshot_rows(spark, data_dir), path)
    return read_back(spark, path)


def replay_channel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel snapshots at every instant where the channel has an event."""
    return instant_snapshots(*_inputs(spark, data_dir), by_channel=True)


def fail_rate_alert_history(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                            keys=()) -> DataFrame:
    """The spike rule replayed at every whole minute of the period."""
    prepare(spark)
    events = se.distinct_events(read_table(spark, data_dir, "login_events"))
    return spike_history(events, start, end, keys, LOOKBACK, BUCKET)


def lookback_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's last hour, day and week at every instant: rates, accounts and latency percentiles."""
    prepare(spark)
    # Accounts are only counted, so a short hash stands for each.
    account = F.when(F.col("user_hash").isNotNull(), F.xxhash64("user_hash"))
    events = se.distinct_events(read_table(spark, data_dir, "login_events").withColumn("user_hash", account),
                                ["id", "ts", "channel", "result", "user_hash", "latency_ms"])
    return lookbacks.lookback_statistics(events, read_table(spark, data_dir, "eval_instants"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                          rates_pct=RATES_PCT, min_attempts=MIN_ATTEMPTS) -> DataFrame:
    """Alerts and notifications of the period under each pair of spike thresholds."""
    prepare(spark)
    events = se.distinct_events(read_table(spark, data_dir, "login_events"))
    return threshold_sweep(events, start, end, rates_pct, min_attempts)


def fail_rate_alert_history_by_channel(spark: SparkSession, data_dir: str, start=PERIOD_START,
                                       end=PERIOD_END) -> DataFrame:
    """The spike rule replayed per channel at every whole minute of the period."""
    return fail_rate_alert_history(spark, data_dir, start, end, ("channel",))
