"""Evaluation windows: many instants, each with its trailing lookback, in one job.

The monitor evaluates ``as_of - lookback <= ts <= as_of``. Replaying many
instants must not copy every event once per instant. Instead:

* Buckets lying wholly inside an instant's window take their totals from the
  per-bucket aggregate, which is computed once for the whole log.
* Only the at most two edge buckets of each window, cut by its bounds, are
  recomputed from events, with the exact time predicate.

Both sides are unioned into per (instant, keys, bucket) totals, identical to
filtering and aggregating separately at each instant. The instant side has
at most (lookback / bucket + 2) rows per instant; that bound, from one count
of the instants, decides whether it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.timecols import micros
from authlens.operators.joins import broadcast_within
from authlens.operators.series import TOTALS, bucket_totals, rollup_aggregates, total_aggregates

INSTANT_KEYS = ["instant_id", "as_of"]


def instant_buckets(instants: DataFrame, lookback="60 minutes", bucket="1 minute") -> DataFrame:
    """Every bucket each instant's window touches, flagged ``full`` when wholly inside it."""
    look, width = micros(lookback), micros(bucket)
    hi = F.unix_micros("as_of")
    lo = hi - F.lit(look)
    first = lo - F.pmod(lo, F.lit(width))
    last = hi - F.pmod(hi, F.lit(width))
    rows = instants.select(
        "instant_id", "as_of", lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.sequence(first, last, F.lit(width))).alias("_b"))
    full = (F.col("_b") >= F.col("_lo")) & (F.col("_b") + F.lit(width - 1) <= F.col("_hi"))
    return rows.select("instant_id", "as_of", "_lo", "_hi",
                       F.timestamp_micros("_b").alias("bucket"), full.alias("full"))


def _within_reach(events: DataFrame, instants: DataFrame, look: int) -> tuple[DataFrame, int]:
    """``events`` that any window can hold, a range that the scan can use, and the number of instants."""
    n, first, last = instants.agg(F.count("as_of"), F.min(F.unix_micros("as_of")), F.max(F.unix_micros("as_of"))).first()
    if not n:
        return events.where(F.lit(False)), 0
    return events.where(F.col("ts").between(F.timestamp_micros(F.lit(first - look)), F.timestamp_micros(F.lit(last)))), n


def window_totals(events: DataFrame, instants: DataFrame, lookback="60 minutes",
                  bucket="1 minute", keys: Sequence[str] = ()) -> DataFrame:
    """Totals per (instant_id, as_of, keys, bucket) over each instant's trailing window.

    ``events`` must be one row per event (see ``distinct_events``). Only
    occupied buckets appear.
    """
    keys = list(keys)
    width = micros(bucket)
    ib = instant_buckets(instants, lookback, bucket)
    events, n_instants = _within_reach(events, instants, micros(lookback))
    per_bucket = bucket_totals(events, bucket, keys)
    # Each window touches at most lookback / width + 2 buckets, two of them edges.
    per_window = micros(lookback) // width + 2

    inner = broadcast_within(ib.where("full").select("instant_id", "as_of", "bucket"), n_instants * per_window)
    full = inner.join(per_bucket, "bucket").select(*INSTANT_KEYS, *keys, "bucket", *TOTALS)

    edges = broadcast_within(ib.where(~F.col("full")).select("instant_id", "as_of", "_lo", "_hi", "bucket"),
                             2 * n_instants)
    cut = (events.withColumn("bucket", F.timestamp_micros(
                F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(width))))
                 .join(edges, "bucket")
                 .where((F.unix_micros("ts") >= F.col("_lo")) & (F.unix_micros("ts") <= F.col("_hi")))
                 .groupBy(*INSTANT_KEYS, *keys, "bucket")
                 .agg(*total_aggregates()))
    return full.unionByName(cut.select(*INSTANT_KEYS, *keys, "bucket", *TOTALS))


def drop_keys(totals: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Roll totals up to the ``keep`` columns (plus bucket)."""
    return totals.groupBy(*keep, "bucket").agg(*rollup_aggregates())


def evaluation_windows(events: DataFrame, instants: DataFrame, lookback="60 minutes") -> DataFrame:
    """Pairs of (instant, event) for every event inside the instant's trailing window.

    An interval join written as an equi-join: instants are expanded to the
    lookback-sized time bins their window overlaps (at most two), events are
    labelled with their bin, and the exact range predicate filters the pairs.
    The expanded instant side (at most two rows per instant) is broadcast
    when that bound is small, so events are never shuffled by time and a busy
    hour never lands on one task.
    """
    look = micros(lookback)
    hi = F.unix_micros("as_of")
    lo = hi - F.lit(look)
    bins = instants.select(
        "instant_id", "as_of", lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.sequence(F.floor(lo / F.lit(look)), F.floor(hi / F.lit(look)))).alias("_bin"))
    # A window of one lookback overlaps at most two lookback-sized bins.
    events, n_instants = _within_reach(events, instants, look)
    bins = broadcast_within(bins, 2 * n_instants)
    ev = events.withColumn("_bin", F.floor(F.unix_micros("ts") / F.lit(look)))
    pairs = ev.join(bins, "_bin").where(
        (F.unix_micros("ts") >= F.col("_lo")) & (F.unix_micros("ts") <= F.col("_hi")))
    return pairs.drop("_bin", "_lo", "_hi")
