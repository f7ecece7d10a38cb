"""Per-bucket metrics kept current while events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.timecols import bucket_start, micros, shift
from authlens.operators.series import is_failure
from authlens.sources.versions import current, store_changes

WATERMARK = "60 minutes"
BUCKETS = "bucket timestamp, attempts long, failures long, latency_ms double, fail_rate double"


def stream_bucket_metrics(events: DataFrame, bucket: str = "1 minute", watermark: str = WATERMARK) -> DataFrame:
    """Streaming per-bucket attempts, failures, mean latency, failure rate.

    Copies of an event (same id, hence same bucket) count once. Lateness is
    judged per bucket: the watermark runs on each event's bucket end, with the
    delay widened by two buckets, so an event is dropped only when its bucket
    ended more than ``watermark`` before the newest event time seen in earlier
    micro-batches. The same watermark bounds the de-duplication state and the
    open buckets. Meant for update mode, so the still-open bucket is emitted
    as it changes.
    """
    width = micros(bucket)
    delay = f"{(micros(watermark) + 2 * width) // 1000} milliseconds"
    ends = events.withColumn("_end", shift(bucket_start(F.col("ts"), width), width))
    fresh = ends.withWatermark("_end", delay).dropDuplicates(["id", "_end"])
    agg = fresh.groupBy("_end").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_failure(F.col("result"))).alias("failures"),
        F.sum("latency_ms").cast("double").alias("latency_sum"),
        F.count("latency_ms").alias("latency_count"))
    return agg.select(
        shift(F.col("_end"), -width).alias("bucket"), "attempts", "failures",
        F.coalesce(F.try_divide("latency_sum", F.col("latency_count").cast("double")), F.lit(0.0)).alias("latency_ms"),
        F.coalesce(F.try_divide(F.col("failures").cast("double"), F.col("attempts").cast("double")),
                   F.lit(0.0)).alias("fail_rate"))


def run_bucket_metrics(events: DataFrame, out: str, checkpoint: str, bucket: str = "1 minute",
                       watermark: str = WATERMARK, available_now: bool = True) -> StreamingQuery:
    """Start the update-mode stream; every batch stores new versions of the buckets that it changes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch, out, ["bucket"], batch_id)

    q = (stream_bucket_metrics(events, bucket, watermark).writeStream
         .outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def current_buckets(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every bucket written by ``run_bucket_metrics``."""
    return current(spark, out, BUCKETS, ["bucket"])
