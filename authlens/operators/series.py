"""Per-bucket series, gap filling, channel tables and headline KPIs.

A series is identified by ``keys`` (possibly none) and holds one row per
bucket. Events are de-duplicated by id first: rows sharing an id are copies
of one event. All aggregates are built-in Spark aggregates, so each one runs
as a partial aggregate on every task followed by a small final aggregate;
a hot key or a busy minute never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.numeric import finite, high_risk, ratio
from authlens.functions.timecols import bucket_start, micros

FAIL = "FAIL"
# Event columns the analytics read; everything else is pruned before shuffles.
ANALYTIC_COLUMNS = ["id", "ts", "channel", "result", "latency_ms"]
TOTALS = ["attempts", "results", "failures", "latency_sum", "latency_count"]
METRICS = ["attempts", "failures", "latency_ms", "fail_rate"]
FEATURES = ["attempts", "failures", "fail_rate", "latency_ms"]


def _cols(keys: Sequence[str]) -> list[str]:
    return list(keys)


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event id, keeping only ``columns`` (the analytic ones by default).

    Rows sharing an id are exact copies of one event, so a hash ``distinct``
    over the pruned columns removes them: a partial aggregate on every task
    (copies of a replayed batch collapse before the shuffle), then a final one.
    """
    columns = list(columns or [c for c in ANALYTIC_COLUMNS if c in events.columns])
    if "id" not in columns:
        columns = ["id"] + columns
    # Events without a time cannot be placed in a bucket. Stating it here also
    # keeps every use of the same events identical, so Spark reuses one scan.
    timed = events.where(F.col("ts").isNotNull()) if "ts" in columns else events
    return timed.select(*columns).distinct()


def is_failure(result: Column) -> Column:
    """Only the exact text 'FAIL' is a failure; 'fail', 'Fail ' and null are not."""
    return F.coalesce(result == F.lit(FAIL), F.lit(False))


def total_aggregates() -> list[Column]:
    """Additive per-bucket totals; means and rates are derived from them afterwards."""
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count("result").alias("results"),
        F.count_if(is_failure(F.col("result"))).alias("failures"),
        F.sum("latency_ms").cast("double").alias("latency_sum"),
        F.count("latency_ms").alias("latency_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Totals of totals, for combining slices or dropping a key."""
    return [F.sum(c).cast("double" if c == "latency_sum" else "long").alias(c) for c in TOTALS]


def bucket_totals(events: DataFrame, bucket="1 minute", keys: Sequence[str] = ()) -> DataFrame:
    """Totals per series and bucket of already de-duplicated events."""
    width = micros(bucket)
    return (events.withColumn("bucket", bucket_start(F.col("ts"), width))
                  .groupBy(*_cols(keys), "bucket")
                  .agg(*total_aggregates()))


def finish_metrics(totals: DataFrame, keys: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Series rows from totals: attempts, failures, mean latency (0.0 if none), failure rate."""
    return totals.select(
        *_cols(keys), *extra, "bucket",
        F.col("attempts").cast("long").alias("attempts"),
        F.col("failures").cast("long").alias("failures"),
        F.coalesce(F.try_divide(F.col("latency_sum"), F.col("latency_count").cast("double")),
                   F.lit(0.0)).alias("latency_ms"),
        ratio(F.col("failures"), F.col("attempts")).alias("fail_rate"),
    )


def bucket_metrics(events: DataFrame, bucket="1 minute", keys: Sequence[str] = ()) -> DataFrame:
    """Per series and bucket: attempts, failures, mean latency and failure rate.

    Only buckets holding an event appear. ``events`` may contain copies; they
    are removed by id first.
    """
    return finish_metrics(bucket_totals(distinct_events(events), bucket, keys), keys)


def fill_gaps(series: DataFrame, bucket="1 minute", keys: Sequence[str] = ()) -> DataFrame:
    """Add an all-zero row for each empty bucket between a series' first and last bucket.

    Each occupied bucket looks at the series' next occupied bucket and expands
    into itself plus the empty buckets before it, first into spans and then
    each span into buckets, so no row grows with the length of a gap. The
    output grows with the series' time span over the width, never with the
    number of events; a null key is a series of its own.
    """
    width = micros(bucket)
    span = width * SPAN_BUCKETS
    keys = _cols(keys)
    spans = (_next_bucket(series, width, keys).withColumn("_own", F.unix_micros("bucket"))
             .withColumn("_end", F.coalesce(F.col("_next") - F.lit(width), F.col("_own")))
             .withColumn("_from", F.explode(F.sequence("_own", "_end", F.lit(span)))))
    to = F.least(F.col("_from") + F.lit(span - width), F.col("_end"))
    buckets = spans.withColumn("_at", F.explode(F.sequence("_from", to, F.lit(width))))
    return buckets.select(*keys, F.timestamp_micros("_at").alias("bucket"), *[
        F.when(F.col("_at") == F.col("_own"), F.col(m)).otherwise(F.lit(0).cast(series.schema[m].dataType)).alias(m)
        for m in METRICS])


# Buckets per span when a gap or a series without keys is cut up (a day of minutes).
SPAN_BUCKETS = 1440


def _next_bucket(series: DataFrame, width: int, keys: list[str]) -> DataFrame:
    """``series`` plus ``_next``: the start (micros) of the series' next occupied bucket, or null."""
    u = F.unix_micros("bucket")
    return with_next(series, keys, u, u, width * SPAN_BUCKETS, "_next")


def with_next(df: DataFrame, keys: Sequence[str], order_us: Column, value: Column, span_us: int,
              name: str = "_next") -> DataFrame:
    """``df`` plus ``name``: ``value`` of the next row of the same key in ``order_us`` order, or null.

    With keys, a window per key. Without keys the rows form one long run, so
    they are cut into spans of ``span_us`` of the order: the successor is
    found inside each span, and the last row of a span takes the first row
    of the next non-empty span from a table of one row per span.
    """
    keys = list(keys)
    if keys:
        return df.withColumn(name, F.lead(value).over(Window.partitionBy(*keys).orderBy(order_us)))
    binned = (df.withColumn("_span", F.floor(order_us / F.lit(span_us))).withColumn("_order", order_us)
                .withColumn("_value", value))
    local = binned.withColumn(name, F.lead("_value").over(Window.partitionBy("_span").orderBy("_order")))
    # Whole rows, so that both uses of ``df`` read the same columns and Spark computes it once.
    firsts = binned.groupBy("_span").agg(F.min_by(F.struct(*binned.columns), F.col("_order")).alias("_first"))
    following = firsts.select("_span", F.lead("_first._value").over(Window.orderBy("_span")).alias("_following"))
    # An inner join would filter one of the two uses, and Spark would compute both.
    joined = local.join(following, "_span", "left")
    return joined.withColumn(name, F.coalesce(name, "_following")).drop("_span", "_order", "_value", "_following")


def channel_breakdown(events: DataFrame, by: str = "channel", keys: Sequence[str] = ()) -> DataFrame:
    """Per value of ``by``: attempts (rows with a result), failures, failure rate.

    Rows whose ``by`` is null are dropped; other values are compared exactly.
    ``events`` must already be one row per event.
    """
    return (events.where(F.col(by).isNotNull())
                  .groupBy(*_cols(keys), by)
                  .agg(F.count("result").alias("attempts"),
                       F.count_if(is_failure(F.col("result"))).alias("failures"))
                  .withColumn("fail_rate", ratio(F.col("failures"), F.col("attempts"))))


def breakdown_from_totals(totals: DataFrame, by: str = "channel", keys: Sequence[str] = ()) -> DataFrame:
    """The channel table from per-bucket totals that carry ``by`` as a key."""
    return (totals.where(F.col(by).isNotNull())
                  .groupBy(*_cols(keys), by)
                  .agg(F.sum("results").cast("long").alias("attempts"),
                       F.sum("failures").cast("long").alias("failures"))
                  .withColumn("fail_rate", ratio(F.col("failures"), F.col("attempts"))))


def kpi_struct(attempts: Column, failures: Column, fail_rate: Column) -> Column:
    """The headline KPI struct, all zeros when the inputs are null (no events)."""
    a = F.coalesce(attempts.cast("long"), F.lit(0).cast("long"))
    f = F.coalesce(failures.cast("long"), F.lit(0).cast("long"))
    return F.struct(a.alias("attempts"), f.alias("failures"),
                    F.coalesce(fail_rate.cast("double"), F.lit(0.0)).alias("fail_rate"),
                    high_risk(f).alias("high_risk"))


def latest_kpis(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Headline KPIs of each series' newest occupied bucket.

    ``series`` holds occupied buckets (gap rows, if present, are ignored). A
    plain aggregate: with no keys it returns exactly one row, zeros when empty.
    """
    keys = _cols(keys)
    occupied = series.where(F.col("attempts") > 0)
    newest = F.max_by(F.struct("attempts", "failures", "fail_rate"), F.col("bucket"))
    out = occupied.groupBy(*keys).agg(newest.alias("_n"), F.max("bucket").alias("bucket"))
    k = kpi_struct(F.col("_n.attempts"), F.col("_n.failures"), F.col("_n.fail_rate"))
    return out.select(*keys, "bucket", k.alias("k")).select(*keys, "bucket", "k.*")


def last_buckets(series: DataFrame, n: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` buckets of each series, gap rows included; rank 1 is the newest.

    A ranking window with a limit: Spark keeps only the top ``n`` rows of each
    series on every task before the shuffle.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col("bucket").desc())
    return series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sanitize_features(series: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Features as doubles: NaN or null 0.0, +inf 1e9, -inf -1e9; large finite values kept."""
    return series.select(*[finite(F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in series.columns])
