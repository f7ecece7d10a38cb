"""The monitor as a stream: each trigger re-evaluates the trailing window over the log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.evaluation import snapshot
from authlens.operators.notify import TTL_SECONDS
from authlens.operators.snapshot import snapshot_body
from authlens.operators.stored import unnest_alerts
from authlens.schemas import METRIC_SNAPSHOTS
from authlens.sources.sinks import BATCH_COLUMN, append_table, write_batch
from authlens.streaming.notify import write_notifications

SNAPSHOT_DIR, ALERT_DIR, CLOCK_DIR = "snapshots", "alerts", "trigger-times"


def _trigger_time(spark: SparkSession, path: str, batch_id: int) -> dt.datetime:
    """The wall-clock time at which batch ``batch_id`` was first tried."""
    now = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc),)], "as_of timestamp")
    tries = f"{path}/{BATCH_COLUMN}={batch_id}"
    append_table(now, tries)
    return spark.read.schema(now.schema).parquet(tries).agg(F.min("as_of")).first()[0]


def monitor_batches(spark: SparkSession, read_log, out: str, lookback: str = "60 minutes",
                    clock: Callable[[int], dt.datetime | str] | None = None):
    """The ``foreachBatch`` body: evaluate the log at the trigger's time and store the result.

    The time comes from ``clock(batch id)`` or else from the wall clock, never
    from event times, so an event dated ahead cannot hold the monitor back. It
    is kept per batch: a retried batch evaluates the same instant and replaces
    its own rows.
    """
    snapshots, alerts = f"{out}/{SNAPSHOT_DIR}", f"{out}/{ALERT_DIR}"

    def run(batch: DataFrame, batch_id: int) -> None:
        as_of = clock(batch_id) if clock else _trigger_time(spark, f"{out}/{CLOCK_DIR}", batch_id)
        snap = snapshot(read_log(), as_of, lookback).withColumn("body", snapshot_body()).cache()
        write_batch(snap, snapshots, batch_id)
        raised = snap.select("as_of", F.posexplode("alerts").alias("rule_order", "a")).select(
            "as_of", F.col("rule_order").cast("int"), "a.*")
        write_batch(raised, alerts, batch_id)
        snap.unpersist()
    return run


def monitor_stream(events: DataFrame, read_log, out: str, checkpoint: str,
                   lookback: str = "60 minutes", available_now: bool = True,
                   clock: Callable[[int], dt.datetime | str] | None = None) -> StreamingQuery:
    """Start the monitor: ``events`` triggers batches, ``read_log()`` gives the log to evaluate."""
    spark = events.sparkSession
    q = (events.select("ts").writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(monitor_batches(spark, read_log, out, lookback, clock)))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    return q.start()


def poll_stream(polls: DataFrame, evaluate: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start a stream that stores what ``evaluate`` returns for each batch of ``polls``, once also when retried."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(evaluate(batch), out, batch_id)

    q = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")).start()


def outbox_stream(polls: DataFrame, evaluate: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                  ttl: int = TTL_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Start the whole monitor: store a snapshot for each poll, then notify of the alerts in it.

    ``evaluate`` returns the stored form of a batch's snapshots, summaries
    included. Alerts are read from what was stored, so a notification always
    tells what its snapshot tells.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(evaluate(batch), f"{out}/{SNAPSHOT_DIR}", batch_id)
        snapshots = batch.sparkSession.read.schema(METRIC_SNAPSHOTS).parquet(f"{out}/{SNAPSHOT_DIR}/{BATCH_COLUMN}={batch_id}")
        write_notifications(unnest_alerts(snapshots).withColumnRenamed("id", "alert_id"), snapshots, out, batch_id, ttl)

    q = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")).start()
