"""Language-model contexts of stored snapshots and batch summarization."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.textcols import is_json_object
from authlens.operators.stored import SNAPSHOT_KEYS

# Default instruction put before each serialized snapshot.
INSTRUCTION = (
    "The following JSON is one reading of a sign-in service's monitor: totals, attempts and failures per "
    "minute, channels, and raised alerts. Tell whoever is on call whether sign-ins need attention now. "
    "Name the channel and the minutes that the numbers point to, and what to look at first. Use only what "
    "the reading shows, in a short paragraph of plain text.\n"
)
POINTS = 30
MAX_CHARS = 6000


def summary_context(snapshots: DataFrame, points: int = POINTS, max_chars: int = MAX_CHARS,
                    instruction: str = INSTRUCTION) -> DataFrame:
    """Capped context per snapshot whose body parses: instruction + JSON of the trimmed body.

    The series keeps its last ``points`` elements (all if fewer, [] if
    missing or no list); all other parts keep their values. The JSON text is cut
    to ``max_chars`` characters, possibly mid-token.
    """
    whole = snapshots.where(is_json_object(F.col("body"))).withColumn("_body", F.try_parse_json("body")).where("_body is not null")
    series = F.coalesce(F.try_variant_get("_body", "$.timeseries", "array<variant>"), F.array().cast("array<variant>"))
    kept = F.slice(series, F.greatest(F.size(series) - F.lit(points - 1), F.lit(1)), points)
    others = F.map_filter(F.try_variant_get("_body", "$", "map<string,variant>"), lambda name, _: name != "timeseries")
    trimmed = F.map_concat(others, F.create_map(F.lit("timeseries"), F.to_variant_object(kept)))
    text = F.to_json(trimmed, {"ignoreNullFields": "false"})
    return whole.select(*SNAPSHOT_KEYS, F.size(kept).cast("int").alias("points"),
                        F.concat(F.lit(instruction), F.substring(text, 1, max_chars)).alias("context"))


def summary_of(text: Column, fn: Callable[[str], str | None] | None = None) -> Column:
    """What ``fn`` makes of each text, stripped; null without a function, on an error or for a null text."""
    if fn is None:
        return F.lit(None).cast("string")

    def summarized(value: str | None) -> str | None:
        try:
            found = fn(value) if value is not None else None
        except Exception:
            return None
        return found.strip() if isinstance(found, str) else None

    @F.pandas_udf("string")
    def summarize(texts: pd.Series) -> pd.Series:
        return pd.Series([summarized(t) for t in texts], dtype=object)

    return summarize(text)


def attach_summaries(contexts: DataFrame, fn: Callable[[str], str | None] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Apply a caller-supplied summarizer to every context on the executors.

    The summary is stripped of surrounding white space. No function, an error
    or a null answer gives a null summary; rows are never dropped. ``keep``
    lists the columns carried through (the snapshot keys by default).
    """
    return contexts.select(*(keep or SNAPSHOT_KEYS), summary_of(F.col("context"), fn).alias("summary"))


def plain_summary(body: str) -> str | None:
    """A fixed summary of a snapshot body: counts first, then one line per alert; null for anything but an object."""
    snapshot = json.loads(body)
    if not isinstance(snapshot, dict):
        return None
    kpis = snapshot.get("kpis") or {}
    alerts = snapshot.get("alerts") or []
    counts = [int(kpis.get(name) or 0) for name in ("attempts", "failures")]
    lines = [f"{counts[0]} attempts, {counts[1]} failures, {len(alerts)} alerts"]
    lines += [f"- {(a or {}).get('message') or ''} ({(a or {}).get('severity') or ''})" for a in alerts]
    return "\n".join(lines)
