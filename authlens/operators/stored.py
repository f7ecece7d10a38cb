"""Reading stored monitor snapshots back: unnesting, report texts, dashboards.

A snapshot body is the monitor's JSON response. Bodies may be null, cut off
mid-JSON, or miss parts; such bodies act as empty ones. All work is per row
(no shuffle) except picking each monitor's newest snapshot, a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens import schemas
from authlens.functions.textcols import grouped_int, is_json_object, percent_text
from authlens.functions.timecols import parse_iso_datetime
from authlens.operators.alerts import severity_color

SNAPSHOT_KEYS = ["snapshot_id", "monitor", "as_of"]


def parsed(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the parsed body in ``_p`` and ``_ok`` true when the body is a JSON object.

    ``_p`` is null otherwise. The parser alone would keep the parts before the
    point where a body was cut off.
    """
    ok = is_json_object(F.col("body"))
    return snapshots.select(*snapshots.columns,
                            F.when(ok, F.from_json("body", schemas.SNAPSHOT_BODY)).alias("_p"), ok.alias("_ok"))


def _unnest(snapshots: DataFrame, field: str) -> DataFrame:
    p = parsed(snapshots)
    return p.select(*SNAPSHOT_KEYS, F.posexplode(F.col(f"_p.{field}")).alias("_pos", "_e")) \
            .withColumn("position", (F.col("_pos") + 1).cast("int"))


def unnest_series(snapshots: DataFrame) -> DataFrame:
    """One row per series point whose ``ts`` is a valid ISO-8601 date-time with zone."""
    rows = _unnest(snapshots, "timeseries")
    return (rows.select(*SNAPSHOT_KEYS, "position",
                        parse_iso_datetime(F.col("_e.ts"), zone_required=True).alias("ts"),
                        F.col("_e.attempts").alias("attempts"), F.col("_e.failures").alias("failures"))
                .where(F.col("ts").isNotNull()))


def unnest_channels(snapshots: DataFrame) -> DataFrame:
    """One row per channel entry; missing fields are null."""
    rows = _unnest(snapshots, "byChannel")
    return rows.select(*SNAPSHOT_KEYS, "position", F.col("_e.channel").alias("channel"),
                       F.col("_e.attempts").alias("attempts"), F.col("_e.failures").alias("failures"),
                       F.col("_e.failRate").alias("fail_rate"))


def unnest_alerts(snapshots: DataFrame) -> DataFrame:
    """One row per stored alert, in stored order (the rule alert first)."""
    rows = _unnest(snapshots, "alerts")
    return rows.select(*SNAPSHOT_KEYS, "position",
                       *[F.col(f"_e.{c}").alias(c) for c in ["id", "time", "severity", "type", "message"]])


def unnest_snapshots(snapshots: DataFrame, section: str) -> DataFrame:
    """Rows of one section of every stored snapshot: 'timeseries', 'byChannel' or 'alerts'."""
    readers = {"timeseries": unnest_series, "byChannel": unnest_channels, "alerts": unnest_alerts}
    return readers[section](snapshots)


def kpi_texts(kpis: Column) -> list[Column]:
    """Display texts of a parsed KPI struct; missing values count as 0."""
    def num(name):
        return F.coalesce(kpis[name], F.lit(0))
    return [
        grouped_int(num("attempts")).alias("attempts_text"),
        grouped_int(num("failures")).alias("failures_text"),
        percent_text(F.coalesce(kpis["failRate"], F.lit(0.0))).alias("fail_rate_text"),
        grouped_int(num("highRisk")).alias("high_risk_text"),
    ]


def kpi_report(snapshots: DataFrame) -> DataFrame:
    """KPI display texts of every stored snapshot."""
    return parsed(snapshots).select(*SNAPSHOT_KEYS, *kpi_texts(F.col("_p.kpis")))


def rate_percent(rate: Column) -> Column:
    """rate x 100 with one decimal, rounded half to even, as a number."""
    return F.bround(rate.cast("double") * F.lit(100.0) * F.lit(10.0), 0) / F.lit(10.0)


def channel_report(snapshots: DataFrame) -> DataFrame:
    """Failure rate per stored channel entry as a one-decimal percentage."""
    rows = _unnest(snapshots, "byChannel")
    return rows.select(*SNAPSHOT_KEYS, "position", F.col("_e.channel").alias("channel"),
                       rate_percent(F.col("_e.failRate")).alias("fail_rate_pct"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each monitor's newest snapshot: greatest as_of, ties to the largest snapshot_id.

    A max over (as_of, snapshot_id, body) structs: partial aggregation keeps a
    busy monitor from gathering its rows in one task.
    """
    best = F.max(F.struct("as_of", "snapshot_id", "body"))
    return (snapshots.groupBy("monitor").agg(best.alias("_n"))
                     .select("monitor", "_n.snapshot_id", "_n.as_of", "_n.body"))


def dashboard_view(snapshots: DataFrame) -> DataFrame:
    """Everything a monitor's dashboard shows, from its newest stored snapshot."""
    p = parsed(latest_snapshots(snapshots))
    empty = F.array()
    points = F.filter(
        F.transform(F.coalesce(F.col("_p.timeseries"), empty), lambda e: F.struct(
            parse_iso_datetime(e["ts"]).alias("ts"), e["attempts"].alias("attempts"),
            e["failures"].alias("failures"))),
        lambda e: e["ts"].isNotNull())
    channels = F.transform(F.coalesce(F.col("_p.byChannel"), empty), lambda e: F.struct(
        e["channel"].alias("channel"), e["attempts"].alias("attempts"), e["failures"].alias("failures"),
        rate_percent(e["failRate"]).alias("fail_rate_pct")))
    alerts = F.transform(F.reverse(F.coalesce(F.col("_p.alerts"), empty)), lambda e: F.struct(
        e["severity"].alias("severity"), e["type"].alias("type"), e["message"].alias("message"),
        e["time"].alias("time"), severity_color(e["severity"]).alias("color")))
    return p.select("monitor", "snapshot_id", "as_of", *kpi_texts(F.col("_p.kpis")),
                    F.array_sort(points).alias("series"), channels.alias("channels"),
                    alerts.alias("alerts"), F.col("_p.summary").alias("summary"))
