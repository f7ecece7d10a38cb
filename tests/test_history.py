"""Jobs over the whole history against brute force: change points, online scores, lookbacks and campaigns."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from authlens.operators import campaigns, lookbacks, segments
from authlens.plans import monitor, replay
from authlens.session import prepare
from tests.build import events, ts
from tests.support import duck


def _segment_cost(pairs):
    attempts, failures = sum(a for a, _ in pairs), sum(f for _, f in pairs)
    return sum(-n * math.log(n / attempts) for n in (failures, attempts - failures) if n)


def test_segments_have_the_least_cost_of_all_splits():
    rnd = random.Random(1)
    for _ in range(60):
        n = rnd.randint(1, 10)
        series = [(a := rnd.randint(1, 20), rnd.choice([0, a, a // 2, rnd.randint(0, a)])) for _ in range(n)]
        penalty = rnd.choice([0.5, 2.0, 3 * math.log(n)])

        def cost(starts):
            return sum(_segment_cost(series[a:b]) for a, b in zip(starts, [*starts[1:], n])) + penalty * (len(starts) - 1)

        best = min(cost([0, *inner]) for k in range(n) for inner in itertools.combinations(range(1, n), k))
        assert cost(segments.best_segments(*map(np.array, zip(*series)), penalty)) == pytest.approx(best, abs=1e-6)


def test_change_points_of_a_planted_shift(spark):
    start, rows = ts("2025-06-01 00:00:00"), []
    for minute in range(120):  # half of the attempts fail between minutes 50 and 79
        rows += [{"ts": start + dt.timedelta(minutes=minute), "channel": channel,
                  "result": "FAIL" if channel is None and 50 <= minute < 80 and i % 2 else "SUCCESS"} for channel in (None, "APP") for i in range(6)]
    found = sorted(segments.failure_change_points(events(spark, rows)).collect(), key=lambda r: (r.channel or "", r.started_at))
    assert [(r.channel, (r.started_at.replace(tzinfo=dt.timezone.utc) - start).seconds // 60, r.attempts, r.fail_rate) for r in found] == [
        (None, 0, 300, 0.0), (None, 50, 180, 0.5), (None, 80, 240, 0.0), ("APP", 0, 720, 0.0)]


def test_lookbacks_stay_within_their_errors(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    found = {(r.instant_id, r.lookback_minutes, r.channel): r for r in replay.lookback_statistics(spark, data).collect()}
    hour = {(r.instant_id, 60, r.channel): (r.attempts, r.failures, r.fail_rate) for r in replay.channel_breakdown_history(spark, data).collect()}
    assert {k: (r.attempts, r.failures, r.fail_rate) for k, r in found.items() if k[1] == 60} == hour
    exact = duck(data).execute("""
        WITH e AS (SELECT DISTINCT id, ts, channel, user_hash, latency_ms FROM login_events WHERE channel IS NOT NULL),
             w AS (SELECT instant_id, m, e.* FROM eval_instants, (VALUES (60), (1440), (10080)) l(m), e
                   WHERE instant_id % 7 = 0 AND ts BETWEEN as_of - to_minutes(m) AND as_of),
             s AS (SELECT instant_id, m, user_hash, count(DISTINCT channel) AS n FROM w GROUP BY ALL)
        SELECT instant_id, m, channel, count(DISTINCT user_hash), count(DISTINCT user_hash) FILTER (n > 1),
               list_sort(list(latency_ms) FILTER (latency_ms IS NOT NULL)), (SELECT count(*) FROM s t WHERE t.instant_id = w.instant_id AND t.m = w.m)
        FROM w JOIN s USING (instant_id, m, user_hash) GROUP BY instant_id, m, channel""").fetchall()
    assert len(exact) == sum(k[0] % 7 == 0 for k in found)
    for instant, minutes, channel, accounts, shared, latencies, everyone in exact:
        row = found[instant, minutes, channel]
        assert abs(row.accounts - accounts) <= max(2, 0.05 * accounts)
        assert abs(row.shared_accounts - shared) <= max(2, 0.05 * everyone)
        for name, q in lookbacks.QUANTILES.items():
            if not latencies:
                assert row[name] is None
            else:
                below, upto = np.searchsorted(latencies, row[name], "left"), np.searchsorted(latencies, row[name], "right")
                assert below <= (q + 0.005) * len(latencies) and upto >= (q - 0.005) * len(latencies)


def test_whole_hours_of_a_window_become_one_row(spark):
    """48 made-up events, one an hour; the window of a day holds 23 of their hours whole."""
    prepare(spark)
    table = events(spark, [{"id": i, "ts": ts("2025-06-01 00:30:00") + dt.timedelta(hours=i), "channel": "A"} for i in range(48)])
    hours = table.groupBy(F.date_trunc("hour", "ts").alias("bucket"), "channel").agg(*lookbacks._summaries())
    instants = spark.createDataFrame([(1, ts("2025-06-02 06:30:00"))], "instant_id long, as_of timestamp")
    assert [r.attempts for r in lookbacks._whole_hours(hours, instants, 1440).collect()] == [23]


def test_entered_accounts_are_counted_without_removing_copies_first(spark, sf0001):
    plan = monitor.attack_campaigns(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id#" not in plan
