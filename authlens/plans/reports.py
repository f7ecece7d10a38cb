"""Report jobs over stored monitor snapshots and alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import alerts as al
from authlens.operators import incidents
from authlens.operators import notify as nt
from authlens.operators import stored as st
from authlens.operators import summaries as sm
from authlens.session import job_dir, prepare
from authlens.sources.sinks import append_table, read_back, write_outbox
from authlens.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "metric_snapshots")


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "alert_history")


def unnest_snapshot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series points of every stored snapshot, bad timestamps dropped."""
    return st.unnest_series(_snapshots(spark, data_dir))


def unnest_snapshot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel entries of every stored snapshot."""
    return st.unnest_channels(_snapshots(spark, data_dir))


def unnest_snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of every stored snapshot."""
    return st.unnest_alerts(_snapshots(spark, data_dir))


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI display texts of every stored snapshot."""
    return st.kpi_report(_snapshots(spark, data_dir))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel failure-rate percentages of every stored snapshot."""
    return st.channel_report(_snapshots(spark, data_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored snapshot of each monitor."""
    return st.latest_snapshots(_snapshots(spark, data_dir))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monitor dashboard's content from its newest stored snapshot."""
    return st.dashboard_view(_snapshots(spark, data_dir))


def summary_context(spark: SparkSession, data_dir: str, instruction: str = sm.INSTRUCTION) -> DataFrame:
    """Capped language-model context of every stored snapshot whose body parses."""
    return sm.summary_context(_snapshots(spark, data_dir), instruction=instruction)


def attach_summaries(spark: SparkSession, data_dir: str,
                     fn: Callable[[str], str | None] | None = None) -> DataFrame:
    """Summaries of every context by the caller's summarizer ``fn``; null without one."""
    return sm.attach_summaries(summary_context(spark, data_dir), fn)


def summarize_snapshots(spark: SparkSession, data_dir: str, fn: Callable[[str], str | None] | None = None,
                        out: str | None = None) -> DataFrame:
    """Every stored snapshot with a summary from ``fn`` beside it, written to a table and read back.

    Snapshots whose body does not parse get no context and a null summary.
    """
    snaps = _snapshots(spark, data_dir)
    contexts = sm.summary_context(snaps).select("snapshot_id", "context")
    rows = snaps.join(contexts, "snapshot_id", "left")
    summarized = sm.attach_summaries(rows, fn, keep=["snapshot_id", "monitor", "as_of", "body"])
    path = out or job_dir(spark, "summaries")
    append_table(summarized, path)
    return read_back(spark, path)


def summarize_snapshots_with_model(spark: SparkSession, data_dir: str,
                                   fn: Callable[[str], str | None] = sm.plain_summary,
                                   out: str | None = None) -> DataFrame:
    """Every stored snapshot with the summary that ``fn`` makes of its whole body, stored and read back."""
    bodies = _snapshots(spark, data_dir).withColumn("context", F.col("body"))
    path = out or job_dir(spark, "summaries")
    append_table(sm.attach_summaries(bodies, fn, keep=["snapshot_id", "monitor", "as_of", "body"]), path)
    return read_back(spark, path)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-monitor alert feed, newest first, with display colours."""
    return al.alert_feed(_alerts(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitor's alerts as incidents for the on-call review."""
    return incidents.alert_incidents(_alerts(spark, data_dir))


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raised alert with the KPIs and summary of its evaluation."""
    return nt.enrich_alerts(_alerts(spark, data_dir), _snapshots(spark, data_dir))


def suppress_repeats(spark: SparkSession, data_dir: str, ttl: int = nt.TTL_SECONDS) -> DataFrame:
    """Alerts that survive suppression of repeats within ``ttl`` seconds."""
    return nt.suppress_repeats(_alerts(spark, data_dir), ttl).drop("dedup_key")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat payload and fallback text of every enriched alert."""
    return nt.alert_messages(enrich_alerts(spark, data_dir)).select(
        "monitor", "as_of", "alert_id", "severity", "type", "message", "payload", "fallback_text")


OUTBOX_COLUMNS = ["monitor", "as_of", "alert_id", "time", "severity", "type", "message",
                  "dedup_key", "payload", "fallback_text"]


def outbox_rows(alerts: DataFrame, snapshots: DataFrame, ttl: int = nt.TTL_SECONDS) -> DataFrame:
    """Suppress first, then enrich and render only the accepted alerts."""
    accepted = nt.suppress_repeats(alerts, ttl)
    return nt.alert_messages(nt.enrich_alerts(accepted, snapshots)).select(*OUTBOX_COLUMNS)


def notify_outbox(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The notification job: accepted alerts rendered and written to an outbox table."""
    path = out or job_dir(spark, "outbox")
    write_outbox(outbox_rows(_alerts(spark, data_dir), _snapshots(spark, data_dir)), path)
    return read_back(spark, path)
