"""Streaming jobs over the tables, each run until the available input is drained.

Every job keeps its output and checkpoint in a fresh folder under the
session's checkpoint directory; running a job again with the same folders
resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators.series import distinct_events
from authlens.operators.snapshot import snapshot_body
from authlens.operators.summaries import plain_summary, summary_of
from authlens.plans import ingest
from authlens.plans.monitor import DEFAULT_AS_OF
from authlens.plans.replay import PERIOD_END, PERIOD_START, instant_alerts, instant_snapshots
from authlens.session import job_dir, prepare
from authlens.sources.compaction import compact_beside
from authlens.sources.event_log import read_event_log
from authlens.sources.sinks import BATCH_COLUMN
from authlens.sources.tables import read_stream, read_table
from authlens.streaming.buckets import current_buckets, run_bucket_metrics
from authlens.streaming.incremental import evaluations_between, incremental_monitor
from authlens.streaming.ingest import append_stream, ingest_stream
from authlens.streaming.monitor import SNAPSHOT_DIR, monitor_stream, outbox_stream, poll_stream
from authlens.streaming.notify import OUTBOX_DIR, notify_stream, suppress_to_table

# Name under which the monitor raises alerts.
MONITOR = "auth-gw-main"
POLL_ALERTS = ("poll_id long, as_of timestamp, rule_order int, id string, time timestamp, "
               "severity string, type string, message string")


def _folders(spark: SparkSession, name: str, folder: str | None):
    root = folder or job_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _events(batch: DataFrame, data_dir: str) -> DataFrame:
    return distinct_events(read_table(batch.sparkSession, data_dir, "login_events"))


def stream_ingest_attempts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest the request stream into an event log; returns the log after draining."""
    prepare(spark)
    log, checkpoint = _folders(spark, "stream-ingest", folder)
    ingest_stream(read_stream(spark, data_dir, "login_attempts"), log, checkpoint).awaitTermination()
    return read_event_log(spark, log)


def shared_event_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Migrate stored and legacy events into the log that the request stream fills; returns the whole log."""
    prepare(spark)
    log, checkpoint = _folders(spark, "shared-log", folder)
    attempts = read_stream(spark, data_dir, "login_attempts")
    ingest_stream(attempts, log, checkpoint).awaitTermination()
    ingest.append_events(spark, data_dir, log)
    ingest.load_legacy_log(spark, data_dir, log)
    ingest_stream(attempts, log, checkpoint).awaitTermination()
    return read_event_log(spark, log)


def compacted_event_log(spark: SparkSession, events: DataFrame, folder: str | None = None) -> DataFrame:
    """Append an event stream to a log that is compacted meanwhile; returns the log after the last compaction."""
    prepare(spark)
    log, checkpoint = _folders(spark, "compacted-log", folder)
    compact_beside(spark, append_stream(events, log, checkpoint), log)
    # A restart goes on where the stream stopped, on the compacted log.
    return compact_beside(spark, append_stream(events, log, checkpoint), log)


def minute_evaluations(spark: SparkSession, events: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep the evaluation of every minute of the period up to date with an event stream; returns them after draining."""
    prepare(spark)
    out, checkpoint = _folders(spark, "incremental-monitor", folder)
    incremental_monitor(events, out, checkpoint).awaitTermination()
    return evaluations_between(spark, out, PERIOD_START, PERIOD_END)


def stream_bucket_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-minute metrics kept current from the event stream; returns the buckets after draining."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-buckets", folder)
    run_bucket_metrics(read_stream(spark, data_dir, "login_events"), out, checkpoint).awaitTermination()
    return current_buckets(spark, out)


def stream_monitor(spark: SparkSession, data_dir: str, folder: str | None = None,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monitor snapshots appended per trigger of the event stream; returns the snapshots table.

    The stored events are history, so every trigger evaluates them as of ``as_of``.
    """
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-monitor", folder)

    def log() -> DataFrame:
        return read_table(spark, data_dir, "login_events")

    monitor_stream(read_stream(spark, data_dir, "login_events"), log, out, checkpoint,
                   clock=lambda batch_id: as_of).awaitTermination()
    return spark.read.parquet(os.path.join(out, SNAPSHOT_DIR))


def stream_monitor_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts of both rules at every poll of the poll stream; returns the alerts table after draining."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-alerts", folder)

    def evaluate(polls: DataFrame) -> DataFrame:
        return instant_alerts(_events(polls, data_dir), polls.withColumnRenamed("poll_id", "instant_id")).withColumnRenamed("instant_id", "poll_id")

    poll_stream(read_stream(spark, data_dir, "monitor_polls"), evaluate, out, checkpoint).awaitTermination()
    return spark.read.schema(POLL_ALERTS).parquet(out).drop(BATCH_COLUMN)


def stream_monitor_to_outbox(spark: SparkSession, data_dir: str, folder: str | None = None,
                             monitor: str = MONITOR, fn: Callable[[str], str | None] | None = plain_summary) -> DataFrame:
    """The whole monitor as one stream: evaluate at every poll, summarize, suppress repeats; returns the outbox."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-monitor-outbox", folder)

    def evaluate(polls: DataFrame) -> DataFrame:
        found = instant_snapshots(_events(polls, data_dir), polls.withColumnRenamed("poll_id", "instant_id"))
        return found.withColumn("summary", summary_of(snapshot_body(), fn)).select(
            F.col("instant_id").alias("snapshot_id"), F.lit(monitor).alias("monitor"), "as_of",
            snapshot_body(F.col("summary")).alias("body"))

    outbox_stream(read_stream(spark, data_dir, "monitor_polls"), evaluate, out, checkpoint).awaitTermination()
    return spark.read.parquet(os.path.join(out, OUTBOX_DIR)).drop(BATCH_COLUMN)


def stream_channel_monitor(spark: SparkSession, data_dir: str, folder: str | None = None,
                           fn: Callable[[str], str | None] | None = plain_summary) -> DataFrame:
    """A summarized snapshot of every channel at every poll of the poll stream; returns the snapshots table."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-channels", folder)

    def evaluate(polls: DataFrame) -> DataFrame:
        instants = polls.withColumnRenamed("poll_id", "instant_id")
        found = instant_snapshots(_events(polls, data_dir), instants, by_channel=True)
        return found.withColumnRenamed("instant_id", "poll_id").withColumn("summary", summary_of(snapshot_body(), fn))

    poll_stream(read_stream(spark, data_dir, "monitor_polls"), evaluate, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).drop(BATCH_COLUMN)


def stream_suppress_repeats(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted alerts of the alert stream; returns the accepted table after draining."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-suppress", folder)
    suppress_to_table(read_stream(spark, data_dir, "alert_history"), out, checkpoint).awaitTermination()
    return spark.read.parquet(out).drop("dedup_key")


def stream_notify_outbox(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The streaming notification outbox after the alert stream is drained."""
    prepare(spark)
    out, checkpoint = _folders(spark, "stream-outbox", folder)
    snapshots = read_table(spark, data_dir, "metric_snapshots")
    notify_stream(read_stream(spark, data_dir, "alert_history"), snapshots, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).drop("batch_id")
