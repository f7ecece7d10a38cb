"""Alert notifications: enrichment, suppression of repeats, chat payloads.

Suppression is a recurrence: a row is accepted when no earlier *accepted*
row of its key lies less than ``ttl`` before it, so it cannot be written with
``lag`` or fixed windows. But one hour of a key depends on the hours before it
only through the last accepted time. So each hour is folded for every row that
could be its first accepted one, and only that small table is walked in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.textcols import fixed, grouped_int, none_text
from authlens.functions.timecols import MICROS_PER_SECOND
from authlens.operators.ranking import BIN, join_on_bins
from authlens.operators.stored import parsed

ALERT_FIELDS = ["monitor", "as_of", "alert_id", "time", "severity", "type", "message"]
TTL_SECONDS = 180

# Header icons by severity; anything else gets the bell.
SEVERITY_ICONS = {"CRIT": "🚨", "WARN": "⚠️", "INFO": "ℹ️"}
OTHER_ICON = "🔔"
DEFAULT_SEVERITY, DEFAULT_TYPE = "INFO", "ALERT"
SUMMARY_HEADING = "*AI 요약*\n"
FOOTER = "_Generated automatically by the sign-in monitor_"


def dedup_key(*cols: Column) -> Column:
    """Suppression key text: the parts joined by '|', nulls printed as 'None'."""
    return F.concat_ws("|", *[none_text(c) for c in cols])


def alert_key() -> Column:
    return dedup_key(F.col("monitor"), F.col("severity"), F.col("type"), F.col("message"))


def _first_accepted(ttl_us: int):
    """Walk each key's hours in order and name the first row that each accepts."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last = None, None
        for batch in batches:
            first = []
            for of, entries in zip(batch["dedup_key"], batch["_entries"]):
                if of != key:
                    key, last = of, None
                entry = next((e for e in entries if last is None or e["first"] - last >= ttl_us), None)
                first.append(None if entry is None else entry["first"])
                last = last if entry is None else entry["last"]
            yield pd.DataFrame({"dedup_key": batch["dedup_key"], BIN: batch[BIN], "_first": pd.array(first, "Int64")})
    return walk


def suppress_repeats(alerts: DataFrame, ttl: int = TTL_SECONDS) -> DataFrame:
    """Alerts accepted by the suppression rule, columns unchanged, plus ``dedup_key``.

    Clock: ``as_of``. Within a key, rows are judged in (as_of, alert_id, time)
    order; a gap of exactly ``ttl`` seconds passes, suppressed rows do not
    extend the clock, and of rows with equal ``as_of`` at most the first is
    accepted.

    A key's history is cut into hours, so even a key holding most of the
    rows is spread over many tasks. All steps are deterministic, so recomputed
    stages agree.
    """
    ttl_us, hour = ttl * MICROS_PER_SECOND, 3600 * MICROS_PER_SECOND
    row = F.struct("alert_id", "time", *[c for c in ALERT_FIELDS if c not in ("as_of", "alert_id", "time")])
    firsts = (alerts.withColumn("dedup_key", alert_key()).withColumn("_t", F.unix_micros("as_of"))
              .groupBy("dedup_key", "_t").agg(F.min(row).alias("_row"))
              .withColumn(BIN, F.floor(F.col("_t") / F.lit(hour))))

    def later(last: Column, t: Column) -> Column:
        return F.when(t - last >= F.lit(ttl_us), t).otherwise(last)

    # The last accepted time before an hour ends less than ``ttl`` into it. So the hour's first
    # accepted row is one of those within its first ``ttl``, or the next one.
    hours = firsts.groupBy("dedup_key", BIN).agg(F.sort_array(F.collect_list("_t")).alias("_times"))
    early = F.size(F.filter("_times", lambda t: t < F.col(BIN) * F.lit(hour) + F.lit(ttl_us)))
    entries = F.transform(F.slice("_times", F.lit(1), early + 1), lambda e: F.struct(
        e.alias("first"), F.aggregate("_times", e, later).alias("last")))
    entered = (hours.select("dedup_key", BIN, entries.alias("_entries"))
               .repartition("dedup_key").sortWithinPartitions("dedup_key", BIN)
               .mapInPandas(_first_accepted(ttl_us), f"dedup_key string, {BIN} long, _first long")
               .where("_first is not null"))

    def accept(taken: Column, t: Column) -> Column:
        return F.when(t - F.element_at(taken, -1) >= F.lit(ttl_us), F.concat(taken, F.array(t))).otherwise(taken)

    accepted = (join_on_bins(hours, entered, ["dedup_key"])
                .select("dedup_key", F.explode(F.aggregate("_times", F.array("_first"), accept)).alias("_t")))
    return firsts.join(accepted, ["dedup_key", "_t"]).select(*[
        F.timestamp_micros("_t").alias(c) if c == "as_of" else F.col(f"_row.{c}").alias(c) for c in ALERT_FIELDS],
        "dedup_key")


def snapshot_kpis(snapshots: DataFrame) -> DataFrame:
    """Per (monitor, as_of), the KPIs and summary of the largest snapshot_id."""
    best = snapshots.groupBy("monitor", "as_of").agg(F.max(F.struct("snapshot_id", "body")).alias("_n"))
    p = parsed(best.select("monitor", "as_of", F.col("_n.body").alias("body")))
    return p.select("monitor", "as_of",
                    F.col("_p.kpis.attempts").alias("_attempts"), F.col("_p.kpis.failures").alias("_failures"),
                    F.col("_p.kpis.failRate").alias("_fail_rate"), F.col("_p.kpis.highRisk").alias("_high_risk"),
                    F.col("_p.summary").alias("_summary"))


def enrich_alerts(alerts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each alert with the KPIs and summary of the evaluation that raised it; missing KPIs are 0."""
    joined = alerts.join(snapshot_kpis(snapshots), ["monitor", "as_of"], "left")
    first = [c for c in ALERT_FIELDS if c in alerts.columns]
    return joined.select(
        *first, *[c for c in alerts.columns if c not in first],
        F.coalesce(F.col("_attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("_failures"), F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.col("_fail_rate"), F.lit(0.0)).cast("double").alias("fail_rate"),
        F.coalesce(F.col("_high_risk"), F.lit(0)).cast("long").alias("high_risk"),
        F.col("_summary").alias("summary"))


def _text(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("type"), text.alias("text"), F.lit(None).cast("boolean").alias("emoji"))


def _block(kind: str, text: Column | None = None, fields: Column | None = None,
           elements: Column | None = None) -> Column:
    empty = F.lit(None).cast("array<struct<type:string,text:string,emoji:boolean>>")
    return F.struct(
        F.lit(kind).alias("type"),
        (text if text is not None else F.lit(None).cast("struct<type:string,text:string,emoji:boolean>")).alias("text"),
        (fields if fields is not None else empty).alias("fields"),
        (elements if elements is not None else empty).alias("elements"))


def alert_messages(enriched: DataFrame) -> DataFrame:
    """Block-structured chat payload (JSON) and plain-text fallback of every enriched alert.

    Blocks: header with icon, severity and type; message and time; four KPI
    fields; a divider and the summary when the summary is non-empty; a footer.
    All blocks share one struct shape; ``to_json`` leaves out null fields.
    """
    sev = F.coalesce(F.col("severity"), F.lit(DEFAULT_SEVERITY))
    kind = F.coalesce(F.col("type"), F.lit(DEFAULT_TYPE))
    icon = F.lit(OTHER_ICON)
    for name, glyph in reversed(list(SEVERITY_ICONS.items())):
        icon = F.when(sev == F.lit(name), F.lit(glyph)).otherwise(icon)
    header = F.struct(F.lit("plain_text").alias("type"),
                      F.concat(icon, F.lit(" ["), sev, F.lit("] "), kind).alias("text"),
                      F.lit(True).alias("emoji"))
    subtitle = F.concat(F.lit("*"), F.coalesce(F.col("message"), F.lit("")), F.lit("*\n`"),
                        F.coalesce(F.col("time"), F.lit("")), F.lit("`"))
    fields = F.array(
        _text("mrkdwn", F.concat(F.lit("*Attempts:*\n"), grouped_int(F.col("attempts")))),
        _text("mrkdwn", F.concat(F.lit("*Failures:*\n"), grouped_int(F.col("failures")))),
        _text("mrkdwn", F.concat(F.lit("*Fail Rate:*\n"), fixed(F.col("fail_rate") * F.lit(100.0), 1), F.lit("%"))),
        _text("mrkdwn", F.concat(F.lit("*High-Risk:*\n"), grouped_int(F.col("high_risk")))))
    has_summary = F.coalesce(F.col("summary") != F.lit(""), F.lit(False))
    blocks = F.filter(F.array(
        _block("header", header),
        _block("section", _text("mrkdwn", subtitle)),
        _block("section", fields=fields),
        F.when(has_summary, _block("divider")),
        F.when(has_summary, _block("section", _text("mrkdwn", F.concat(F.lit(SUMMARY_HEADING), F.col("summary"))))),
        _block("context", elements=F.array(_text("mrkdwn", F.lit(FOOTER)))),
    ), lambda b: b.isNotNull())
    payload = F.to_json(F.struct(blocks.alias("blocks")))
    fallback = F.concat(F.lit("["), none_text(F.col("severity")), F.lit("] "), none_text(F.col("type")),
                        F.lit(" - "), none_text(F.col("message")), F.lit(" @ "), none_text(F.col("time")),
                        F.lit("\n\n"), F.coalesce(F.col("summary"), F.lit("")))
    return enriched.withColumn("payload", payload).withColumn("fallback_text", fallback)
