"""Snapshot jobs agree with the separately computed KPIs, series, channel tables and rule alerts."""

import datetime as dt

from pyspark.sql import functions as F

from authlens.plans import monitor, replay


def _iso(ts):
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "+00:00"


def _check(snap_rows, key, kpis, series, channels, spikes):
    seen = set()
    for r in snap_rows:
        k = key(r)
        seen.add(k)
        assert tuple(r.kpis) == kpis.get(k, (0, 0, 0.0, 0))
        assert [tuple(p) for p in r.timeseries] == series.get(k, [])
        assert [tuple(c) for c in r.by_channel] == sorted(channels.get(k, []))
        rule = [a for a in r.alerts if a.type == "FAIL_RATE_SPIKE"]
        assert [tuple(a) for a in rule] == spikes.get(k, [])
        if rule:
            assert r.alerts[0].type == "FAIL_RATE_SPIKE"
        assert len([a for a in r.alerts if a.type == "ML_ANOMALY"]) <= 1
    return seen


def test_replay_snapshots_agree(spark, sf001):
    snaps = replay.replay_snapshots(spark, sf001).collect()
    kpis = {(r.instant_id,): (r.attempts, r.failures, r.fail_rate, r.high_risk)
            for r in replay.kpi_history(spark, sf001).collect()}
    series = {}
    for r in replay.series_history(spark, sf001).orderBy("instant_id", "bucket").collect():
        series.setdefault((r.instant_id,), []).append((_iso(r.bucket), r.attempts, r.failures))
    channels = {}
    for r in replay.channel_breakdown_history(spark, sf001).collect():
        channels.setdefault((r.instant_id,), []).append((r.channel, r.attempts, r.failures, r.fail_rate))
    spikes = {}
    for r in replay.alert_rows(spark, sf001).where(F.col("rule_order") == 0).collect():
        spikes[(r.instant_id,)] = [(r.id, _iso(r.time), r.severity, r.type, r.message)]
    seen = _check(snaps, lambda r: (r.instant_id,), kpis, series, channels, spikes)
    assert len(snaps) == len(seen) == spark.read.parquet(f"{sf001}/eval_instants.parquet").count()


def test_channel_snapshots_agree(spark, sf001):
    snaps = monitor.channel_snapshots(spark, sf001).collect()
    kpis = {(r.channel,): (r.attempts, r.failures, r.fail_rate, r.high_risk)
            for r in monitor.latest_kpis_by_channel(spark, sf001).collect()}
    series = {}
    for r in monitor.trailing_series(spark, sf001, keys=["channel"]).orderBy("bucket").collect():
        series.setdefault((r.channel,), []).append((_iso(r.bucket), r.attempts, r.failures))
    channels = {(r.channel,): [(r.channel, r.attempts, r.failures, r.fail_rate)]
                for r in monitor.channel_breakdown(spark, sf001).collect()}
    spikes = {(r.channel,): [(r.id, _iso(r.time), r.severity, r.type, r.message)]
              for r in monitor.fail_rate_alerts(spark, sf001).collect()}
    seen = _check(snaps, lambda r: (r.channel,), kpis, series, channels, spikes)
    assert seen == set(kpis)


def test_metrics_snapshot_agrees(spark, sf001):
    rows = monitor.metrics_snapshot(spark, sf001).collect()
    assert len(rows) == 1
    k = monitor.latest_kpis(spark, sf001).collect()[0]
    series = [(_iso(r.bucket), r.attempts, r.failures)
              for r in monitor.trailing_series(spark, sf001).orderBy("bucket").collect()]
    channels = [tuple(r) for r in monitor.channel_breakdown(spark, sf001).collect()]
    _check(rows, lambda r: (), {(): tuple(k)}, {(): series}, {(): channels}, {})
    assert rows[0].as_of == dt.datetime(2025, 7, 1)


def test_isolation_score_laws(spark, sf001):
    scored = replay.isolation_scores_history(spark, sf001)
    sizes = {r.instant_id: r.n for r in scored.groupBy("instant_id").agg(F.count("*").alias("n")).collect()}
    for r in scored.collect():
        if sizes[r.instant_id] < 10:
            assert r.anom_score == 0.0
        else:
            assert 0.0 < r.anom_score < 1.0
    top = {r.channel: r for r in monitor.top_recent_anomaly(spark, sf001).collect()}
    per_channel = {}
    for r in monitor.isolation_scores(spark, sf001).collect():
        per_channel.setdefault(r.channel, []).append((r.bucket, r.anom_score))
    assert set(top) == set(per_channel)
    for channel, rows in per_channel.items():
        recent = sorted(rows)[-10:]
        best = max(recent, key=lambda x: (x[1], x[0]))
        assert (top[channel].bucket, top[channel].anom_score) == best


def test_snapshot_body_round_trips_through_the_report_readers(spark, sf001):
    from authlens.operators import stored
    from authlens.operators.snapshot import snapshot_body
    snaps = replay.replay_snapshot_rows(spark, sf001)
    stored_rows = snaps.select(F.col("instant_id").alias("snapshot_id"), F.lit("m").alias("monitor"), "as_of",
                               snapshot_body("ok").alias("body"))
    original = {r.instant_id: r for r in snaps.collect()}
    series = {}
    for r in stored.unnest_series(stored_rows).collect():
        series.setdefault(r.snapshot_id, []).append((_iso(r.ts), r.attempts, r.failures))
    for r in stored.kpi_report(stored_rows).collect():
        k = original[r.snapshot_id].kpis
        assert r.attempts_text == f"{k.attempts:,}" and r.high_risk_text == f"{k.high_risk:,}"
        assert r.fail_rate_text == f"{k.fail_rate * 100:.1f}%"
    for sid, row in original.items():
        assert series.get(sid, []) == [tuple(p) for p in row.timeseries]
    alerts = {}
    for r in stored.unnest_alerts(stored_rows).collect():
        alerts.setdefault(r.snapshot_id, []).append((r.id, r.time, r.severity, r.type, r.message))
    for sid, row in original.items():
        assert alerts.get(sid, []) == [tuple(a) for a in row.alerts]
    view = {r.snapshot_id: r for r in stored.dashboard_view(stored_rows).collect()}
    assert all(v.summary == "ok" for v in view.values())
