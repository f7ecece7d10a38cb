"""Replaying the spike rule at every bucket boundary of a period.

At an instant ``t`` on the bucket grid, the window ``[t - L, t]`` holds the
full buckets ``t - L .. t - w`` and, from bucket ``t`` itself, only events
stamped exactly ``t``. The newest occupied bucket is therefore the edge
events at ``t`` if there are any, else the newest occupied full bucket at
most ``L`` old. So each occupied bucket ``b`` is the newest for the instants
``b + w .. min(b + L, next)``, where ``next`` is the series' next occupied
bucket (excluded itself when events sit exactly on it).

Only buckets that meet the rule are expanded into the instants they fire at
(at most ``L / w`` each), so the work is linear in the number of occupied
buckets, not instants x window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.numeric import ratio
from authlens.functions.timecols import micros
from authlens.operators.alerts import SPIKE_MIN_ATTEMPTS, SPIKE_RATE, spike_columns, spike_condition
from authlens.operators.series import SPAN_BUCKETS, is_failure, with_next


def spike_history(events: DataFrame, start, end, keys: Sequence[str] = (), lookback="60 minutes",
                  bucket="1 minute", rate: float = SPIKE_RATE,
                  min_attempts: int = SPIKE_MIN_ATTEMPTS) -> DataFrame:
    """Spike alerts at every bucket boundary from ``start`` to ``end``: keys, as_of and the alert columns."""
    fired = spike_instants(events, start, end, keys, lookback, bucket, rate, min_attempts)
    return fired.select(*keys, "as_of", *spike_columns(F.col("as_of"), F.col("fail_rate")))


def spike_instants(events: DataFrame, start, end, keys: Sequence[str] = (), lookback="60 minutes",
                   bucket="1 minute", rate: float = SPIKE_RATE,
                   min_attempts: int = SPIKE_MIN_ATTEMPTS) -> DataFrame:
    """Bucket boundaries ``t`` with ``start <= t <= end`` at which the spike rule fires.

    ``events`` must be one row per event; ``lookback`` must be a multiple of
    ``bucket`` and ``start`` aligned to it. Returns keys, as_of, and attempts and
    fail_rate of the newest occupied bucket, one row per series and instant.
    """
    keys = list(keys)
    width, look = micros(bucket), micros(lookback)
    if look % width:
        raise ValueError("lookback must be a whole number of buckets")
    lo_t = F.unix_micros(F.lit(start).cast("timestamp"))
    hi_t = F.unix_micros(F.lit(end).cast("timestamp"))
    u = F.unix_micros("ts")
    on_edge = F.pmod(u, F.lit(width)) == 0
    fail = is_failure(F.col("result"))
    seen = events.where((F.col("ts") >= F.timestamp_micros(lo_t - F.lit(look))) & (F.col("ts") <= F.timestamp_micros(hi_t)))
    totals = (seen.withColumn("_b", u - F.pmod(u, F.lit(width)))
                  .groupBy(*keys, "_b")
                  .agg(F.count(F.lit(1)).alias("attempts"),
                       F.count_if(fail).alias("failures"),
                       F.count_if(on_edge).alias("edge_attempts"),
                       F.count_if(on_edge & fail).alias("edge_failures")))

    # The series' next occupied bucket, with how many events sit exactly on its start.
    ranged = with_next(totals, keys, F.col("_b"), F.struct("_b", "edge_attempts"), width * SPAN_BUCKETS)
    until_next = (F.when(F.col("_next.edge_attempts") > 0, F.col("_next._b") - F.lit(width))
                  .otherwise(F.col("_next._b")))
    first_t = F.greatest(F.col("_b") + F.lit(width), lo_t)
    last_t = F.least(F.col("_b") + F.lit(look), until_next, hi_t)  # skips a null: no next bucket

    def fired(attempts: str, failures: str, instants: Column) -> Column:
        """The rule on one pair of counts, with the instants at which they are the newest."""
        rate_of = ratio(F.col(failures), F.col(attempts))
        return F.when(spike_condition(F.col(attempts), rate_of, rate, min_attempts), F.transform(
            instants, lambda t: F.struct(
                t.alias("t"), F.col(attempts).alias("attempts"), rate_of.alias("fail_rate")))).otherwise(F.array())

    edge = F.when(F.col("_b").between(lo_t, hi_t), F.array("_b")).otherwise(F.array())
    full = F.when(first_t <= last_t, F.sequence(first_t, last_t, F.lit(width))).otherwise(F.array())
    hits = ranged.select(*keys, F.explode(F.concat(
        fired("attempts", "failures", full), fired("edge_attempts", "edge_failures", edge))).alias("_hit"))
    return hits.select(*keys, F.timestamp_micros("_hit.t").alias("as_of"), "_hit.attempts", "_hit.fail_rate")
