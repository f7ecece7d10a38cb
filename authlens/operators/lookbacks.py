"""Statistics of several trailing windows at many instants, from sketches that add up.

Each channel's hours are summed up once: counts, a set sketch of accounts and a
quantile sketch of latencies. A window merges its whole hours with what its two
cut hours contribute. The hours of a channel lie side by side while they are
merged, so no sketch is copied once per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.numeric import ratio
from authlens.functions.timecols import micros
from authlens.operators.series import is_failure
from authlens.operators.windows import instant_buckets
from authlens.sources.sinks import stored

# Sketch sizes: accounts are exact up to 2^14 per window; a latency's rank is off by about 0.2%.
ACCOUNT_BITS, LATENCY_SIZE = 14, 800
QUANTILES = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}
BUCKET = "1 hour"


def _summaries() -> list[Column]:
    """Additive statistics of events."""
    return [F.count("result").alias("attempts"), F.count_if(is_failure(F.col("result"))).alias("failures"),
            F.theta_sketch_agg("user_hash", ACCOUNT_BITS).alias("accounts"),
            F.kll_sketch_agg_bigint("latency_ms", LATENCY_SIZE).alias("latencies"), F.count("latency_ms").alias("timed")]


def _merged() -> dict[str, Column]:
    """The statistics of several summaries together."""
    return {"attempts": F.sum("attempts"), "failures": F.sum("failures"), "accounts": F.theta_union_agg("accounts", ACCOUNT_BITS),
            "latencies": F.kll_merge_agg_bigint("latencies"), "timed": F.sum("timed")}


def _whole_hours(hours: DataFrame, instants: DataFrame, minutes: int) -> DataFrame:
    """Per instant and channel, the merged ``hours`` that lie wholly within ``minutes`` before it."""
    marks = hours.select("channel").distinct().crossJoin(instants.select("instant_id", "as_of"))
    line = hours.withColumn("at", F.unix_micros("bucket")).unionByName(marks.withColumn("at", F.unix_micros("as_of")), allowMissingColumns=True)
    inside = Window.partitionBy("channel").orderBy("at").rangeBetween(-micros(f"{minutes} minutes"), 1 - micros(BUCKET))
    found = line.select("instant_id", "as_of", F.lit(minutes).alias("lookback_minutes"), "channel",
                        *[c.over(inside).alias(n) for n, c in _merged().items()])
    return found.where("as_of is not null and attempts is not null")


def lookback_statistics(events: DataFrame, instants: DataFrame, lookbacks: Sequence[int] = (60, 1440, 10080)) -> DataFrame:
    """Per instant, lookback (minutes) and channel: rates, accounts, accounts shared with other channels, latency percentiles.

    ``events`` must be one row per event; those without a channel are dropped.
    """
    held = events.withColumn("bucket", F.date_trunc("hour", "ts")).where("channel is not null and bucket is not null")
    hours = stored(held.groupBy("bucket", "channel").agg(*_summaries()), "channel-hours")
    key = ["instant_id", "as_of", "lookback_minutes", "channel"]
    at = F.unix_micros("ts")
    edges = reduce(DataFrame.union, [instant_buckets(instants, f"{m} minutes", BUCKET).where("not full").withColumn("lookback_minutes", F.lit(m))
                                     for m in lookbacks])
    cut = (edges.join(held, "bucket").where((at >= F.col("_lo")) & (at <= F.col("_hi")))
           .groupBy(*key).agg(*_summaries()))
    # Dealt by window, so that its channels are together for what they share.
    channels = reduce(DataFrame.union, [*[_whole_hours(hours, instants, m) for m in lookbacks], cut]).repartition(*key[:3]).groupBy(*key).agg(*[c.alias(n) for n, c in _merged().items()])
    return _shared(channels, key[:3]).select(
        *key, "attempts", "failures", ratio(F.col("failures"), F.col("attempts")).alias("fail_rate"),
        F.theta_sketch_estimate("accounts").alias("accounts"), "shared_accounts",
        *[F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(q))).cast("double").alias(n)
          for n, q in QUANTILES.items()])


def _shared(channels: DataFrame, window: Sequence[str]) -> DataFrame:
    """``channels`` with ``shared_accounts``: how many of a channel's accounts the window's other channels have too.

    The others are the union of the channels before and after it, so the work grows with the channels, not with their pairs.
    """
    order = "partition by " + ", ".join(window) + " order by channel rows between "
    before = F.expr(f"theta_union_agg(accounts, {ACCOUNT_BITS}) over ({order} unbounded preceding and 1 preceding)")
    after = F.expr(f"theta_union_agg(accounts, {ACCOUNT_BITS}) over ({order} 1 following and unbounded following)")
    both = channels.withColumns({"_before": before, "_after": after})
    others = F.coalesce(F.theta_union("_before", "_after", ACCOUNT_BITS), "_before", "_after")
    return both.withColumn("shared_accounts", F.coalesce(F.theta_sketch_estimate(F.theta_intersection("accounts", others)), F.lit(0)))
