"""Streaming notifications: suppress on the alert stream, then enrich, render and append to the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.timecols import MICROS_PER_SECOND
from authlens.operators.notify import TTL_SECONDS, alert_key, alert_messages, enrich_alerts, suppress_repeats
from authlens.sources.sinks import BATCH_COLUMN, write_batch
from authlens.sources.versions import remove_batch, write_removable
from authlens.streaming.suppress import IDLE_SECONDS, suppress_stream

OUTBOX_COLUMNS = ["monitor", "as_of", "alert_id", "time", "severity", "type", "message",
                  "dedup_key", "payload", "fallback_text"]

OUTBOX_DIR, ACCEPTED_DIR = "outbox", "last-accepted"
ACCEPTED = "dedup_key string, last long"


def write_notifications(alerts: DataFrame, snapshots: DataFrame, out: str, batch_id: int,
                        ttl: int = TTL_SECONDS, idle: int = IDLE_SECONDS) -> None:
    """Suppress the repeats in one batch of alerts and write the rest, rendered, to the outbox under ``out``.

    The time at which each key was last accepted is stored beside the outbox,
    per batch. A batch starts from what the one before it left, so a retry
    decides as the first attempt did. Keys idle for ``idle`` seconds are forgotten,
    and times that no retry can need any more are removed.
    """
    spark, outbox, state = alerts.sparkSession, f"{out}/{OUTBOX_DIR}", f"{out}/{ACCEPTED_DIR}"
    before = (spark.read.schema(ACCEPTED).parquet(f"{state}/{BATCH_COLUMN}={batch_id - 1}") if batch_id
              else spark.createDataFrame([], ACCEPTED))
    waited = F.unix_micros("as_of") - F.col("last") >= F.lit(ttl * MICROS_PER_SECOND)
    due = (alerts.withColumn("dedup_key", alert_key()).join(before, "dedup_key", "left")
           .where(F.col("last").isNull() | waited).drop("dedup_key", "last"))
    messages = alert_messages(enrich_alerts(suppress_repeats(due, ttl), snapshots)).select(*OUTBOX_COLUMNS)
    write_batch(messages, outbox, batch_id)
    written = spark.read.schema(messages.schema).parquet(f"{outbox}/{BATCH_COLUMN}={batch_id}")
    accepted = (before.union(written.select("dedup_key", F.unix_micros("as_of")))
                .groupBy("dedup_key").agg(F.max("last").alias("last")))
    oldest = F.unix_micros(F.lit(snapshots.agg(F.max("as_of")).first()[0]).cast("timestamp")) - F.lit(idle * MICROS_PER_SECOND)
    write_removable(accepted.where(F.coalesce(F.col("last") >= oldest, F.lit(True))), state, batch_id)
    remove_batch(spark, state, batch_id - 2)


def notify_stream(alerts: DataFrame, snapshots: DataFrame, outbox: str, checkpoint: str,
                  ttl: int = TTL_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Start the notification stream.

    Suppression runs first, with its state in the checkpoint; only accepted
    alerts are joined to the (static) snapshots and rendered. Each batch
    writes its own partition of the outbox, so a retried batch replaces its
    output instead of appending it twice.
    """
    accepted = suppress_stream(alerts, ttl)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(alert_messages(enrich_alerts(batch, snapshots)).select(*OUTBOX_COLUMNS), outbox, batch_id)

    q = accepted.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def suppress_to_table(alerts: DataFrame, out: str, checkpoint: str, ttl: int = TTL_SECONDS,
                      available_now: bool = True) -> StreamingQuery:
    """Start a stream writing the accepted alerts to a Parquet table (exactly once via the file sink)."""
    q = (suppress_stream(alerts, ttl).writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()
