"""The monitor snapshot: KPIs, gap-filled series, channel table and alerts in one row per series.

All parts are unioned and grouped once by the series keys, so no join is
needed and a series without events still gets its row when ``frame`` lists
it. The per-series arrays are bounded by the window (at most 61 one-minute
buckets for a trailing hour) and by the number of channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.timecols import iso_text
from authlens.operators.alerts import MODEL_THRESHOLD, RECENT_BUCKETS, model_columns, spike_columns, spike_condition
from authlens.operators.series import kpi_struct

SNAPSHOT_COLUMNS = ["kpis", "timeseries", "by_channel", "alerts"]


def assemble_snapshots(scored: DataFrame, channels: DataFrame, keys: Sequence[str], as_of,
                       frame: DataFrame | None = None, threshold: float = MODEL_THRESHOLD,
                       recent: int = RECENT_BUCKETS) -> DataFrame:
    """One snapshot row per series key.

    ``scored``: gap-filled series with ``anom_score``; ``channels``: the channel
    table of each series; ``as_of``: literal instant or the name of a key
    column; ``frame``: the keys that must appear even without events. With no
    keys the result is exactly one row.
    """
    keys = list(keys)
    series_part = scored.select(*keys, F.struct(
        "bucket", "attempts", "failures", "fail_rate", "anom_score").alias("_s"))
    channel_part = channels.select(*keys, F.struct(
        "channel", "attempts", "failures", "fail_rate").alias("_c"))
    parts = series_part.unionByName(channel_part, allowMissingColumns=True)
    if frame is not None:
        parts = parts.unionByName(frame.select(*keys), allowMissingColumns=True)
    rows = parts.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_s")).alias("_series"),
        F.sort_array(F.collect_list("_c")).alias("_chans"))

    clock = F.col(as_of) if isinstance(as_of, str) and as_of in keys else F.lit(as_of).cast("timestamp")
    n = F.size("_series")
    last = F.when(n > 0, F.element_at("_series", -1))
    kpis = kpi_struct(last["attempts"], last["failures"], last["fail_rate"])
    timeseries = F.transform("_series", lambda x: F.struct(
        iso_text(x["bucket"]).alias("ts"), x["attempts"].alias("attempts"), x["failures"].alias("failures")))
    by_channel = F.transform("_chans", lambda x: F.struct(
        x["channel"].alias("channel"), x["attempts"].alias("attempts"),
        x["failures"].alias("failures"), x["fail_rate"].alias("fail_rate")))
    tail = F.slice("_series", F.greatest(n - F.lit(recent - 1), F.lit(1)), recent)
    top = F.array_max(F.transform(tail, lambda x: F.struct(x["anom_score"].alias("s"), x["bucket"].alias("b"))))

    spike = spike_columns(clock, last["fail_rate"])
    spike[1] = iso_text(clock).alias("time")
    rule = F.when(spike_condition(last["attempts"], last["fail_rate"]), F.struct(*spike))
    model = model_columns(clock, top["b"], top["s"])
    model[1] = iso_text(top["b"]).alias("time")
    warn = F.when(top["s"] > F.lit(threshold), F.struct(*model))
    alerts = F.filter(F.array(rule, warn), lambda a: a.isNotNull())

    out_keys = [k for k in keys]
    lead = [] if (isinstance(as_of, str) and as_of in keys) else [clock.alias("as_of")]
    return rows.select(*out_keys, *lead, kpis.alias("kpis"), timeseries.alias("timeseries"),
                       by_channel.alias("by_channel"), alerts.alias("alerts"))


def snapshot_body(summary: Column | str | None = None) -> Column:
    """The stored JSON form of a snapshot row, as the report jobs read it back.

    KPI and channel fields use the stored names (``failRate``, ``highRisk``,
    ``byChannel``); ``summary`` is a column, a text or null.
    """
    kpis = F.struct(F.col("kpis.attempts").alias("attempts"), F.col("kpis.failures").alias("failures"),
                    F.col("kpis.fail_rate").alias("failRate"), F.col("kpis.high_risk").alias("highRisk"))
    channels = F.transform("by_channel", lambda c: F.struct(
        c["channel"].alias("channel"), c["attempts"].alias("attempts"), c["failures"].alias("failures"),
        c["fail_rate"].alias("failRate")))
    text = summary if isinstance(summary, Column) else F.lit(summary).cast("string")
    body = F.struct(kpis.alias("kpis"), F.col("timeseries").alias("timeseries"), channels.alias("byChannel"),
                    F.col("alerts").alias("alerts"), text.alias("summary"))
    return F.to_json(body, {"ignoreNullFields": "false"})
