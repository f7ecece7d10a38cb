"""Laws the jobs must keep on the real tables."""

import datetime as dt

from pyspark.sql import functions as F

from authlens.plans import ingest, monitor, replay
from authlens.sources.tables import read_table


def test_attempts_sum_to_distinct_events(spark, sf001):
    series = monitor.bucket_metrics(spark, sf001)
    total = series.agg(F.sum("attempts"), F.sum(F.when(F.col("failures") > F.col("attempts"), 1).otherwise(0))).first()
    assert total[0] == read_table(spark, sf001, "login_events").select("id").distinct().count()
    assert total[1] == 0


def test_gap_filled_buckets_are_contiguous(spark, sf001):
    rows = monitor.fill_gaps(spark, sf001).orderBy("bucket").collect()
    first, last = rows[0].bucket, rows[-1].bucket
    assert len(rows) == int((last - first).total_seconds() // 60) + 1
    assert all((b.bucket - a.bucket) == dt.timedelta(minutes=1) for a, b in zip(rows, rows[1:]))


def test_channel_series_sum_to_totals(spark, sf001):
    by_channel = monitor.bucket_metrics_by_channel(spark, sf001).groupBy("bucket").agg(F.sum("attempts").alias("a"))
    hourly = monitor.bucket_metrics(spark, sf001, bucket="1 hour").select("bucket", F.col("attempts").alias("a"))
    assert sorted(map(tuple, by_channel.collect())) == sorted(map(tuple, hourly.collect()))


def test_kpi_history_equals_separate_evaluations(spark, sf001):
    history = {r.instant_id: r for r in replay.kpi_history(spark, sf001).collect()}
    instants = read_table(spark, sf001, "eval_instants").orderBy("instant_id").collect()
    for inst in instants[::97]:
        alone = monitor.latest_kpis(spark, sf001, as_of=inst.as_of.replace(tzinfo=dt.timezone.utc)).first()
        got = history[inst.instant_id]
        assert (got.attempts, got.failures, got.fail_rate, got.high_risk) == tuple(alone)


def test_legacy_load_keeps_unique_ids(spark, sf001):
    log = ingest.load_legacy_log(spark, sf001)
    cleaned = ingest.clean_legacy_events(spark, sf001)
    assert log.count() == cleaned.count() == log.select("id").distinct().count()
    assert log.count() < read_table(spark, sf001, "legacy_login_events").count()


def test_keyed_series_equal_separate_runs(spark, sf001):
    from authlens.operators import evaluation as ev
    events = read_table(spark, sf001, "login_events")
    keyed = {}
    for r in ev.trailing_series(events, monitor.DEFAULT_AS_OF, keys=["channel"]).collect():
        keyed.setdefault(r.channel, []).append(tuple(r)[1:])
    assert len(keyed) >= 3
    for channel, rows in keyed.items():
        part = events.where(F.col("channel").isNull() if channel is None else F.col("channel") == channel)
        alone = sorted(tuple(r) for r in ev.trailing_series(part, monitor.DEFAULT_AS_OF).collect())
        assert sorted(rows) == alone
