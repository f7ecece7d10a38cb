"""Reviews of past alerts: incidents for the on-call team, and what other thresholds would have raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.alerts import spike_columns
from authlens.operators.notify import suppress_repeats
from authlens.operators.replay import spike_instants

# Alerts at most this far apart, the monitor's trailing window, belong together. A session window includes its end.
QUIET = "3600 seconds"
PEAK = r"^Fail rate (\d+(?:\.\d+)?)% over threshold\z"


def alert_incidents(alerts: DataFrame, quiet: str = QUIET) -> DataFrame:
    """Each monitor's alerts grouped into incidents, which more than ``quiet`` without an alert separates.

    Per incident: first and last evaluation, distinct alerts, alerts left after
    suppression of repeats, their types in order, and the highest failure rate
    in a spike message (null if none). Alerts are counted per evaluation before
    they meet in one place.
    """
    by = ["monitor", "as_of"]
    accepted = suppress_repeats(alerts).groupBy(*by).agg(F.count("*").alias("notifications"))
    evaluations = (alerts.distinct().groupBy(*by).agg(
        F.count("*").alias("alerts"), F.collect_set("type").alias("types"),
        F.max(F.regexp_extract("message", PEAK, 1).try_cast("double")).alias("peak")).join(accepted, by, "left"))
    incidents = evaluations.groupBy("monitor", F.session_window("as_of", quiet)).agg(
        F.min("as_of").alias("started_at"), F.max("as_of").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.coalesce(F.sum("notifications"), F.lit(0)).alias("notifications"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.max("peak").alias("peak_fail_rate"))
    return incidents.drop("session_window")


def threshold_sweep(events: DataFrame, start, end, rates_pct: Sequence[int], min_attempts: Sequence[int]) -> DataFrame:
    """Spike alerts and notifications that each pair of thresholds would have raised from ``start`` to ``end``.

    The log is replayed once, with the lowest thresholds. Every pair then keeps
    the instants that meet it, also a pair that none meets.
    """
    settings = events.sparkSession.createDataFrame(
        [(r, m) for r in rates_pct for m in min_attempts], "rate_pct int, min_attempts int")
    pair = F.concat_ws("/", "rate_pct", "min_attempts").alias("monitor")
    fired = spike_instants(events, start, end, rate=min(rates_pct) / 100, min_attempts=min(min_attempts)).join(
        F.broadcast(settings), (F.col("fail_rate") > F.col("rate_pct") / 100) & (F.col("attempts") >= F.col("min_attempts")))
    alerts = fired.select(pair, "as_of", *spike_columns(F.col("as_of"), F.col("fail_rate"))).withColumnRenamed("id", "alert_id")
    raised = alerts.groupBy("monitor").agg(F.count("*").alias("alerts"))
    sent = suppress_repeats(alerts).groupBy("monitor").agg(F.count("*").alias("notifications"))
    return (settings.withColumn("monitor", pair).join(raised, "monitor", "left").join(sent, "monitor", "left")
            .select("rate_pct", "min_attempts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("alerts", "notifications")]))
