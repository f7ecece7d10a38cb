"""The monitor's evaluation of every minute, kept right while events stream in, however late they come.

Events are counted once by id, then added to totals per minute and channel. An
event changes only the evaluations whose window holds it. These are made anew
from the totals, never from the log, and stored where they differ, with a
record of what they were before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.numeric import high_risk, ratio
from authlens.functions.timecols import MICROS_PER_MINUTE, bucket_start
from authlens.operators.alerts import spike_columns, spike_condition
from authlens.operators.series import SPAN_BUCKETS, is_failure, with_next
from authlens.sources.sinks import BATCH_COLUMN, write_batch
from authlens.sources.versions import current, store_changes

LOOKBACK_MINUTES = 60
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MINUTES_DIR, EVALUATIONS_DIR, CORRECTIONS_DIR = "minutes", "evaluations", "corrections"

COUNTS = ["attempts", "results", "failures"]
# Totals of a minute, and of the events stamped exactly at its start.
MINUTES = "minute timestamp, channel string, " + ", ".join(f"{c} long, edge_{c} long" for c in COUNTS)
MINUTE_KEYS = ["minute", "channel"]
CHANNELS = "array<struct<channel:string,attempts:bigint,failures:bigint,fail_rate:double>>"
EVALUATION = f"attempts bigint, failures bigint, fail_rate double, high_risk bigint, by_channel {CHANNELS}, spike_message string"
EVALUATIONS = f"as_of timestamp, {EVALUATION}"
VALUES = ["attempts", "failures", "fail_rate", "high_risk", "by_channel", "spike_message"]
CORRECTIONS = f"as_of timestamp, old struct<{EVALUATION}>, new struct<{EVALUATION}>, spike_retracted boolean, {BATCH_COLUMN} long"


def _minute_totals(events: DataFrame) -> DataFrame:
    """Totals per minute and channel of distinct events."""
    minute, failed = bucket_start(F.col("ts"), MICROS_PER_MINUTE), is_failure(F.col("result"))
    on_edge = F.col("ts") == minute
    counted = {"attempts": F.lit(True), "results": F.col("result").isNotNull(), "failures": failed}
    return events.groupBy(minute.alias("minute"), "channel").agg(*[
        F.count_if(c).alias(name) for n, c in counted.items() for name, c in ((n, c), (f"edge_{n}", c & on_edge))])


def _minutes(first: Column, last: Column) -> Column:
    """Each whole minute from ``first`` to ``last`` (microseconds); none if there are none."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(MICROS_PER_MINUTE))).otherwise(F.array().cast("array<long>")))


def _newest_minutes(minutes: DataFrame) -> DataFrame:
    """Per ``as_of``, the counts of the newest minute with an event in its window.

    Events stamped exactly ``as_of`` come first. Otherwise a minute stays the
    newest until the next one with events, for an hour at most.
    """
    at, width = F.unix_micros("minute"), MICROS_PER_MINUTE
    totals = minutes.groupBy("minute").agg(*[F.sum(c).alias(c) for n in ("attempts", "failures") for c in (n, f"edge_{n}")])
    followed = with_next(totals, [], at, F.struct(at.alias("at"), F.col("edge_attempts").alias("edge")), SPAN_BUCKETS * MICROS_PER_MINUTE)
    until = F.least(at + LOOKBACK_MINUTES * width, F.when(F.col("_next.edge") > 0, F.col("_next.at") - width).otherwise(F.col("_next.at")))
    full = followed.select(_minutes(at + width, until).alias("at"), "attempts", "failures")
    edge = totals.where("edge_attempts > 0").select(at, "edge_attempts", "edge_failures")
    return full.union(edge).select(F.timestamp_micros("at").alias("as_of"), "attempts", "failures")


def _channel_windows(minutes: DataFrame) -> DataFrame:
    """Per ``as_of`` and channel with an event in its window, the window's results and failures.

    Every minute adds its counts when it enters the window and takes them back
    when it leaves, so the work does not grow with the window. A channel's
    minutes are ordered in one task; their number depends on time, not on events.
    """
    at, width = F.unix_micros("minute"), MICROS_PER_MINUTE
    steps = F.array(*[F.struct((at + shift * width).alias("at"), *[c.alias(n) for n, c in zip(COUNTS, counts)]) for shift, counts in (
        (0, [F.col(f"edge_{c}") for c in COUNTS]),
        (1, [F.col(c) - F.col(f"edge_{c}") for c in COUNTS]),
        (LOOKBACK_MINUTES + 1, [-F.col(c) for c in COUNTS]))])
    changes = (minutes.where("channel is not null").select("channel", F.explode(steps).alias("step")).select("channel", "step.*")
               .groupBy("channel", "at").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    order = Window.partitionBy("channel").orderBy("at")
    levels = changes.select("channel", "at", F.lead("at").over(order).alias("next"), *[F.sum(c).over(order).alias(c) for c in COUNTS])
    return levels.where("attempts > 0").select(
        _minutes(F.col("at"), F.col("next") - width).alias("at"), "channel", "results", "failures").select(
        F.timestamp_micros("at").alias("as_of"), "channel", "results", "failures")


def evaluate_minutes(minutes: DataFrame, instants: DataFrame) -> DataFrame:
    """Evaluations at the whole minutes ``as_of`` of ``instants``, from totals per minute and channel.

    A window holds the minutes before ``as_of`` whole, and of the minute that
    starts there only the events stamped exactly so.
    """
    rate = ratio(F.col("failures"), F.col("attempts"))
    entry = F.struct("channel", F.col("results").alias("attempts"), "failures", ratio(F.col("failures"), F.col("results")).alias("fail_rate"))
    channels = (_channel_windows(minutes).join(instants, "as_of", "left_semi")
                .groupBy("as_of").agg(F.sort_array(F.collect_list(entry)).alias("by_channel")))
    found = (instants.join(_newest_minutes(minutes), "as_of", "left").join(channels, "as_of", "left")
             .fillna(0, ["attempts", "failures"]))
    message = spike_columns(F.col("as_of"), rate)[-1]
    return found.select("as_of", "attempts", "failures", rate.alias("fail_rate"), high_risk(F.col("failures")).alias("high_risk"),
                        F.coalesce("by_channel", F.array().cast(CHANNELS)).alias("by_channel"),
                        F.when(spike_condition(F.col("attempts"), rate), message).alias("spike_message"))


def _added(changes: DataFrame, before: DataFrame) -> DataFrame:
    """New totals of the minutes and channels in ``changes``."""
    counts = [c for n in COUNTS for c in (n, f"edge_{n}")]
    old = before.select(F.col("minute").alias("_minute"), F.col("channel").alias("_channel"), *[F.col(c).alias(f"_{c}") for c in counts])
    same = (F.col("minute") == F.col("_minute")) & F.col("channel").eqNullSafe(F.col("_channel"))
    return changes.join(old, same, "left").select(
        "minute", "channel", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in counts])


def update_evaluations(events: DataFrame, out: str, batch_id: int) -> None:
    """Add a batch of new, distinct events to the totals under ``out`` and store the evaluations that they change."""
    spark = events.sparkSession
    minutes, evaluations = f"{out}/{MINUTES_DIR}", f"{out}/{EVALUATIONS_DIR}"
    store_changes(_added(_minute_totals(events), current(spark, minutes, MINUTES, MINUTE_KEYS, batch_id)), minutes, MINUTE_KEYS, batch_id)
    at = F.unix_micros("minute")
    touched = (spark.read.schema(MINUTES).parquet(f"{minutes}/changes/{BATCH_COLUMN}={batch_id}").select("minute").distinct()
               .select(_minutes(at, at + LOOKBACK_MINUTES * MICROS_PER_MINUTE).alias("at")).distinct()
               .select(F.timestamp_micros("at").alias("as_of")))
    published = current(spark, evaluations, EVALUATIONS, ["as_of"], batch_id).select("as_of", F.struct(*VALUES).alias("old"))
    found = evaluate_minutes(current(spark, minutes, MINUTES, MINUTE_KEYS, batch_id + 1), touched)
    differing = (found.join(published, "as_of", "left").where(~F.struct(*VALUES).eqNullSafe(F.col("old"))))
    store_changes(differing.select("as_of", *VALUES), evaluations, ["as_of"], batch_id)
    stored = spark.read.schema(EVALUATIONS).parquet(f"{evaluations}/changes/{BATCH_COLUMN}={batch_id}")
    corrected = stored.select("as_of", F.struct(*VALUES).alias("new")).join(published, "as_of").select(
        "as_of", "old", "new", (F.col("old.spike_message").isNotNull() & F.col("new.spike_message").isNull()).alias("spike_retracted"))
    write_batch(corrected, f"{out}/{CORRECTIONS_DIR}", batch_id)


def incremental_monitor(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the monitor on a stream of login events.

    An evaluation is published with the first event in its window, and every
    later change of it is recorded as a correction. No event is too late: the
    ids of all events are kept, in RocksDB and the checkpoint, so repeated ones
    count once. A restart goes on where the stream stopped, and a batch that is
    tried again replaces what it wrote.
    """
    spark = events.sparkSession
    fresh = events.select("id", "ts", "channel", "result").where("ts is not null").dropDuplicates(["id"])

    def run(batch: DataFrame, batch_id: int) -> None:
        update_evaluations(batch, out, batch_id)

    writer = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:  # a query keeps the settings it was started with
        spark.conf.set(STATE_STORE, before)


def evaluations_between(spark: SparkSession, out: str, start: str, end: str) -> DataFrame:
    """The newest version of the evaluation at every whole minute from ``start`` to ``end``, also of empty windows."""
    grid = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.expr("interval 1 minute"))).alias("as_of"))
    found = grid.join(current(spark, f"{out}/{EVALUATIONS_DIR}", EVALUATIONS, ["as_of"]), "as_of", "left")
    return found.fillna(0, VALUES[:4]).withColumn("by_channel", F.coalesce("by_channel", F.array().cast(CHANNELS)))


def corrections(spark: SparkSession, out: str) -> DataFrame:
    """Every change of a published evaluation: old and new values, and whether it takes back a spike alert."""
    return spark.read.schema(CORRECTIONS).parquet(f"{out}/{CORRECTIONS_DIR}")
