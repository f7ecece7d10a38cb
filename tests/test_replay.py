"""Replays equal separate evaluations; the every-minute spike replay equals brute force."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from authlens import schemas
from authlens.operators import evaluation as ev
from authlens.operators.alerts import fail_rate_alerts
from authlens.operators import series as se
from authlens.operators.replay import spike_history
from authlens.operators.windows import INSTANT_KEYS, drop_keys, evaluation_windows, window_totals
from authlens.plans import replay
from authlens.sources.tables import read_table
from tests.build import events, table, ts


def _random_events(spark, n=1500, seed=1):
    rnd = random.Random(seed)
    start = ts("2024-01-01 00:00:00")
    rows = []
    for i in range(n):
        burst = rnd.random() < 0.3
        second = rnd.randrange(0, 6 * 3600) if not burst else 7200 + rnd.randrange(0, 180)
        when = start + dt.timedelta(seconds=second, microseconds=rnd.choice([0, 0, 250000, 999999]))
        rows.append({"id": i + 1, "ts": when, "channel": rnd.choice(["WEB", "APP", None, ""]),
                     "result": rnd.choice(["FAIL", "FAIL", "SUCCESS", "fail", None]) if burst
                     else rnd.choice(["SUCCESS"] * 5 + ["FAIL"]),
                     "latency_ms": rnd.choice([None, 50, 120, 300])})
    rows += [dict(r) for r in rows[:40]]  # replayed copies
    return events(spark, rows)


def _instants(spark, values):
    return table(spark, schemas.EVAL_INSTANTS, [(i + 1, v) for i, v in enumerate(values)])


def test_window_totals_equal_separate_evaluations(spark):
    df = _random_events(spark)
    inst = [ts("2024-01-01 02:00:00"), ts("2024-01-01 02:30:30.5"), ts("2024-01-01 02:00:00"),
            ts("2024-01-01 05:59:59.999999"), ts("2024-01-02 00:00:00")]
    totals = window_totals(se.distinct_events(df), _instants(spark, inst), keys=["channel"])
    replayed = se.fill_gaps(se.finish_metrics(drop_keys(totals, INSTANT_KEYS), INSTANT_KEYS), "1 minute",
                            INSTANT_KEYS)
    got = {}
    for r in replayed.collect():
        got.setdefault(r.instant_id, []).append((r.bucket, r.attempts, r.failures, r.latency_ms, r.fail_rate))
    for i, as_of in enumerate(inst, start=1):
        alone = sorted(tuple(r) for r in ev.trailing_series(df, as_of).collect())
        assert sorted(got.get(i, [])) == alone


def test_evaluation_windows_pairs_are_exact(spark):
    df = _random_events(spark)
    inst = [ts("2024-01-01 02:00:00"), ts("2024-01-01 02:59:59.75")]
    pairs = evaluation_windows(se.distinct_events(df), _instants(spark, inst))
    for i, as_of in enumerate(inst, start=1):
        got = sorted(r.id for r in pairs.where(F.col("instant_id") == i).collect())
        want = sorted(r.id for r in ev.window_events(df, as_of).collect())
        assert got == want


@pytest.mark.parametrize("start", ["2024-01-01 01:00:00", "2024-01-01 23:56:00"])
def test_spike_replay_equals_brute_force(spark, start):
    rows = []
    base = ts(start)
    for m, (fails, total) in enumerate([(20, 40), (5, 40), (0, 0), (31, 31), (0, 0), (0, 0), (25, 50)]):
        for i in range(total):
            rows.append({"ts": base + dt.timedelta(minutes=m, seconds=i % 60),
                         "result": "FAIL" if i < fails else "SUCCESS"})
    # Events exactly on a minute boundary form the partial newest bucket at that instant.
    rows += [{"ts": base + dt.timedelta(minutes=10), "result": "FAIL"} for _ in range(30)]
    rows += [{"ts": base + dt.timedelta(minutes=30)}]
    df = se.distinct_events(events(spark, rows))
    start, end = base - dt.timedelta(minutes=1), base + dt.timedelta(hours=2)
    fast = {r.as_of: r.message for r in spike_history(df, start, end).collect()}
    minutes = int((end - start).total_seconds() // 60) + 1
    inst = _instants(spark, [start + dt.timedelta(minutes=k) for k in range(minutes)])
    totals = drop_keys(window_totals(df, inst, keys=["channel"]), INSTANT_KEYS)
    kpis = se.latest_kpis(se.finish_metrics(totals, INSTANT_KEYS), INSTANT_KEYS)
    slow = {r.as_of: r.message for r in fail_rate_alerts(kpis, "as_of", ["instant_id"]).collect()}
    assert fast == slow and len(fast) >= 20


def test_threshold_sweep_counts_what_each_setting_raises(spark, sf0001):
    swept = {(r.rate_pct, r.min_attempts): (r.alerts, r.notifications)
             for r in replay.alert_threshold_sweep(spark, sf0001).collect()}
    assert len(swept) == 28
    events = se.distinct_events(read_table(spark, sf0001, "login_events"))
    for rate, least in [(20, 10), (40, 30), (80, 50)]:
        raised = spike_history(events, replay.PERIOD_START, replay.PERIOD_END, rate=rate / 100, min_attempts=least).collect()
        last, sent = {}, 0
        for alert in sorted(raised, key=lambda r: r.as_of):
            if alert.message not in last or (alert.as_of - last[alert.message]).total_seconds() >= 180:
                last[alert.message], sent = alert.as_of, sent + 1
        assert swept[rate, least] == (len(raised), sent)
