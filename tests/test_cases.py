"""Hand-derived cases for the monitor's exact semantics, on small tables built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from authlens import schemas
from authlens.operators import alerts as al
from authlens.operators import evaluation as ev
from authlens.operators import ingest as ig
from authlens.operators import legacy as lg
from authlens.operators import notify as nt
from authlens.operators import series as se
from authlens.operators import stored as st
from authlens.operators import summaries as sm
from authlens.operators.incidents import alert_incidents
from authlens.session import prepare
from tests.build import alerts, events, table, ts

EMPTY_HASH = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_window_bounds_are_inclusive_and_unaligned(spark):
    ev_df = events(spark, [{"ts": ts("2024-01-01 11:00:29")}, {"ts": ts("2024-01-01 11:00:30")},
                           {"ts": ts("2024-01-01 12:00:30")}, {"ts": ts("2024-01-01 12:00:31")}])
    rows = ev.trailing_series(ev_df, "2024-01-01T12:00:30Z").orderBy("bucket").collect()
    assert len(rows) == 61
    assert sum(r.attempts for r in rows) == 2
    assert sum(1 for r in rows if r.attempts == 0) == 59


def test_request_defaults_and_fallbacks(spark):
    # Addresses, passwords and hosts below are made up for the test.
    raw = table(spark, schemas.LOGIN_ATTEMPTS, [
        (1, ts("2024-01-01 00:00:00"), None, None, "", None, None, "", "10.0.0.9", None, True, None, None),
        (2, ts("2024-01-01 00:00:00"), "a@b", "pw", None, "fp", "", None, "10.0.0.8", "hdr", False, None, None),
    ])
    got = {r.id: r for r in ig.normalize_attempts(raw).collect()}
    assert (got[1].channel, got[1].ip, got[1].ua, got[1].fingerprint) == ("", "10.0.0.9", "", "anon")
    assert (got[2].channel, got[2].ip, got[2].ua, got[2].fingerprint) == ("WEB", "10.0.0.8", "hdr", "fp")
    hashed = {r.id: r.user_hash for r in ig.pseudonymize(raw).collect()}
    assert hashed[1] == EMPTY_HASH
    assert "email" not in ig.pseudonymize(raw).columns and "password" not in ig.pseudonymize(raw).columns
    out = {r.id: r for r in ig.label_outcome(raw).collect()}
    assert (out[1].result, out[1].fail_reason, out[1].latency_ms) == ("SUCCESS", "NONE", 80)
    assert (out[2].result, out[2].fail_reason, out[2].latency_ms) == ("FAIL", "INVALID_PW", 120)


def test_hash_is_exact_on_case_and_spaces(spark):
    # Made-up addresses for the test.
    raw = table(spark, schemas.LOGIN_ATTEMPTS, [
        (i, ts("2024-01-01 00:00:00"), e, None, None, None, None, None, "h", None, True, None, None)
        for i, e in enumerate(["a@b.c", "A@b.c", " a@b.c", "a@b.c"])])
    h = [r.user_hash for r in ig.pseudonymize(raw).orderBy("id").collect()]
    assert h[0] == h[3] and len({h[0], h[1], h[2]}) == 3


def test_legacy_times_and_latencies(spark):
    # Deliberately malformed times and latencies, made up for the test.
    rows = [(1, "bad", "WEB", "h", "ip", "ua", "fp", "SUCCESS", "NONE", "100"),
            (2, "2024-01-01T09:00:00+09:00", "WEB", "h", "ip", "ua", "fp", "SUCCESS", "NONE", "x"),
            (3, "2024-01-01 00:00:10", "WEB", "h", "ip", "ua", "fp", "FAIL", "NONE", "NaN"),
            (4, "2025-13-45T99:00:00", "WEB", "h", "ip", "ua", "fp", "SUCCESS", "NONE", "1.5e2"),
            (5, "1717400000", "WEB", "h", "ip", "ua", "fp", "SUCCESS", "NONE", "-5"),
            (6, "2024-01-01T00:00:20Z", "WEB", "h", "ip", "ua", "fp", "SUCCESS", "NONE", "100")]
    clean = lg.clean_legacy_events(table(spark, schemas.LEGACY_LOGIN_EVENTS, rows))
    got = {r.id: r for r in clean.collect()}
    assert set(got) == {2, 3, 6}
    assert got[2].ts == ts("2024-01-01 00:00:00").replace(tzinfo=None)
    assert got[2].latency_ms is None and got[3].latency_ms is None and got[6].latency_ms == 100.0
    series = se.bucket_metrics(clean).collect()
    assert len(series) == 1 and series[0].attempts == 3 and series[0].latency_ms == 100.0


def test_finite_features(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (2e9,), (None,)], "x double")
    got = [r.x for r in se.sanitize_features(df, ["x"]).collect()]
    assert got == [0.0, 1e9, -1e9, 2e9, 0.0]


def test_only_exact_fail_is_a_failure(spark):
    df = events(spark, [{"ts": ts("2024-01-01 10:00:01"), "result": r} for r in ["FAIL", "fail", "SUCCESS", None]])
    row = se.bucket_metrics(df).collect()[0]
    assert (row.attempts, row.failures) == (4, 1)


def test_gaps_and_kpis_from_newest_bucket(spark):
    df = events(spark, [{"ts": ts("2024-01-01 10:00:05")}, {"ts": ts("2024-01-01 10:03:59"), "result": "FAIL"}])
    rows = ev.trailing_series(df, "2024-01-01T10:30:00Z").orderBy("bucket").collect()
    assert [r.attempts for r in rows] == [1, 0, 0, 1]
    assert rows[1].latency_ms == 0.0 and rows[1].fail_rate == 0.0
    k = ev.latest_kpis(df, "2024-01-01T10:30:00Z").collect()
    assert len(k) == 1 and (k[0].attempts, k[0].failures, k[0].fail_rate) == (1, 1, 1.0)


def test_channel_table_drops_null_channels_and_counts_results(spark):
    df = events(spark, [{"ts": ts("2024-01-01 10:00:05")}, {"ts": ts("2024-01-01 10:00:06"), "channel": None},
                        {"ts": ts("2024-01-01 10:00:07"), "channel": "APP", "result": None}])
    assert sum(r.attempts for r in se.bucket_metrics(df).collect()) == 3
    table_rows = {r.channel: r for r in se.channel_breakdown(se.distinct_events(df)).collect()}
    assert set(table_rows) == {"WEB", "APP"}
    assert (table_rows["APP"].attempts, table_rows["APP"].fail_rate) == (0, 0.0)


def test_high_risk_rounds_half_to_even(spark):
    df = spark.createDataFrame([(f,) for f in [0, 1, 2, 5, 15, 25, 35]], "failures long")
    got = [r.h for r in df.select(se.kpi_struct(F.lit(1), F.col("failures"), F.lit(0.0))["high_risk"].alias("h")).collect()]
    assert got == [0, 0, 1, 2, 4, 8, 10]


def _burst(spark, fails, total, minute="2024-01-01 12:00"):
    return [{"ts": ts(f"{minute}:{i % 60:02d}"), "result": "FAIL" if i < fails else "SUCCESS"} for i in range(total)]


def test_spike_rule_thresholds_and_message(spark):
    cases = {(12, 30): None, (29, 29): None, (13, 30): "Fail rate 43.3% over threshold",
             (18, 32): "Fail rate 56.2% over threshold"}
    for (fails, total), message in cases.items():
        df = events(spark, _burst(spark, fails, total))
        got = ev.spike_alerts(df, "2024-01-01T12:30:00Z").collect()
        if message is None:
            assert got == []
        else:
            assert len(got) == 1 and got[0].message == message and got[0].severity == "CRIT"
            assert got[0].id == "FR-1704112200"


def test_spike_followed_by_healthy_bucket_raises_nothing(spark):
    rows = _burst(spark, 20, 30) + [{"ts": ts("2024-01-01 12:05:00")}]
    assert ev.spike_alerts(events(spark, rows), "2024-01-01T12:30:00Z").collect() == []


def test_model_rule_threshold_and_ties(spark):
    base = [(ts(f"2024-01-01 10:{m:02d}:00"), 0.1) for m in range(20)]

    def alerts_for(scores):
        df = spark.createDataFrame([(b, s) for b, s in scores], "bucket timestamp, anom_score double")
        return al.anomaly_alerts(al.top_recent_anomaly(df), "2024-01-01T11:00:00Z").collect()

    exact = [(b, 0.6 if i == 15 else s) for i, (b, s) in enumerate(base)]
    assert alerts_for(exact) == []
    eleventh = [(b, 0.9 if i == 9 else s) for i, (b, s) in enumerate(base)]
    assert alerts_for(eleventh) == []
    tied = [(b, 0.7 if i in (12, 14) else s) for i, (b, s) in enumerate(base)]
    got = alerts_for(tied)
    assert len(got) == 1 and got[0].time == base[14][0].replace(tzinfo=None)
    assert got[0].message == "Model anomaly score 0.70" and got[0].id == "ML-1704106800"


def test_empty_window_gives_one_zero_snapshot(spark):
    df = events(spark, [{"ts": ts("2024-01-01 00:00:00")}])
    rows = ev.snapshot(df, "2024-02-01T00:00:00Z").collect()
    assert len(rows) == 1
    r = rows[0]
    assert tuple(r.kpis) == (0, 0, 0.0, 0) and r.timeseries == [] and r.by_channel == [] and r.alerts == []


def test_snapshot_times_and_rule_alert(spark):
    df = events(spark, _burst(spark, 13, 30, "2024-01-01 12:29"))
    r = ev.snapshot(df, "2024-01-01T12:30:00Z").collect()[0]
    assert r.timeseries[0].ts == "2024-01-01T12:29:00+00:00"
    assert r.alerts[0].type == "FAIL_RATE_SPIKE" and r.alerts[0].time == "2024-01-01T12:30:00+00:00"
    assert r.by_channel[0].channel == "WEB" and r.by_channel[0].attempts == 30


def _snapshot_table(spark, bodies):
    return table(spark, schemas.METRIC_SNAPSHOTS,
                 [(i + 1, "m", ts("2024-01-01 00:00:00"), b) for i, b in enumerate(bodies)])


def test_summary_context_trims_series(spark):
    def body(n):
        return json.dumps({"kpis": {"attempts": 1}, "timeseries": [
            {"ts": f"2024-01-01T00:{i:02d}:00+00:00", "attempts": i, "failures": 0} for i in range(n)],
            "byChannel": [], "alerts": [], "summary": None})
    # The third body is deliberately cut off mid-JSON, made up for the test.
    snaps = _snapshot_table(spark, [body(5), body(45), "{\"kpis\": {", None])
    got = {r.snapshot_id: r for r in sm.summary_context(snaps, instruction="I:").collect()}
    assert set(got) == {1, 2}
    assert got[1].points == 5 and got[2].points == 30
    parsed = json.loads(got[2].context[len("I:"):])
    assert [p["attempts"] for p in parsed["timeseries"]] == list(range(15, 45))
    assert parsed["summary"] is None and parsed["kpis"] == {"attempts": 1}


def test_summaries_keep_rows_when_the_model_fails(spark):
    snaps = _snapshot_table(spark, [json.dumps({"kpis": None, "summary": "x"})] * 3)
    ctx = sm.summary_context(snaps)
    assert [r.summary for r in sm.attach_summaries(ctx).collect()] == [None] * 3

    # A stand-in summarizer made up for the test: it fails or returns nothing.
    def flaky(text):
        if "never" in text:
            return None
        raise RuntimeError("model unavailable")
    assert [r.summary for r in sm.attach_summaries(ctx, flaky).collect()] == [None] * 3
    got = sm.attach_summaries(ctx, lambda text: "  fine \n").collect()
    assert [r.summary for r in got] == ["fine"] * 3


def test_messages_blocks(spark):
    rows = alerts(spark, [{"as_of": ts("2024-01-01 00:00:00")}, {"as_of": ts("2024-01-01 00:10:00")},
                          {"as_of": ts("2024-01-01 00:20:00"), "severity": None, "type": None}])
    summaries = spark.createDataFrame([(1, None), (2, ""), (3, "all good")], "k int, summary string")
    enriched = (rows.withColumn("k", F.row_number().over(Window.orderBy("as_of")))
                    .join(summaries, "k")
                    .withColumn("attempts", F.lit(1234567).cast("long")).withColumn("failures", F.lit(3).cast("long"))
                    .withColumn("fail_rate", F.lit(0.5625)).withColumn("high_risk", F.lit(1).cast("long")))
    got = {r.k: r for r in nt.alert_messages(enriched).collect()}
    blocks = {k: json.loads(r.payload)["blocks"] for k, r in got.items()}
    assert len(blocks[1]) == 4 and len(blocks[2]) == 4 and len(blocks[3]) == 6
    assert blocks[1][0]["text"] == {"type": "plain_text", "text": "🚨 [CRIT] FAIL_RATE_SPIKE", "emoji": True}
    assert blocks[3][0]["text"]["text"] == "ℹ️ [INFO] ALERT"
    assert [f["text"] for f in blocks[1][2]["fields"]] == [
        "*Attempts:*\n1,234,567", "*Failures:*\n3", "*Fail Rate:*\n56.2%", "*High-Risk:*\n1"]
    assert blocks[3][3] == {"type": "divider"} and blocks[3][4]["text"]["text"] == "*AI 요약*\nall good"
    assert got[3].fallback_text == "[None] None - Fail rate 43.3% over threshold @ t\n\nall good"


def test_suppression_chain(spark):
    t0 = ts("2024-01-01 00:00:00")
    offsets = [0, 100, 180, 359, 360]
    rows = alerts(spark, [{"as_of": t0 + dt.timedelta(seconds=s)} for s in offsets])
    kept = sorted(r.as_of for r in nt.suppress_repeats(rows).collect())
    assert [(k - t0.replace(tzinfo=None)).total_seconds() for k in kept] == [0, 180, 360]
    moved = alerts(spark, [{"as_of": t0}, {"as_of": ts("2024-01-01 00:00:01"),
                                           "message": "Fail rate 43.4% over threshold"}])
    assert nt.suppress_repeats(moved).count() == 2


def test_suppression_ties_keep_smallest_id(spark):
    t0 = ts("2024-01-01 00:00:00")
    rows = alerts(spark, [{"as_of": t0, "alert_id": "FR-2"}, {"as_of": t0, "alert_id": "FR-1"},
                          {"as_of": t0, "alert_id": "FR-1"}, {"as_of": t0, "alert_id": "FR-3", "severity": None}])
    got = sorted((r.alert_id, r.severity) for r in nt.suppress_repeats(rows).collect())
    assert got == [("FR-1", "CRIT"), ("FR-3", None)]


def test_dashboard_of_an_unparseable_body_is_empty(spark):
    # A deliberately cut-off body, made up for the test.
    snaps = _snapshot_table(spark, ["{\"kpis\": {\"attempts\": 3"])
    r = st.dashboard_view(snaps).collect()[0]
    assert (r.attempts_text, r.fail_rate_text) == ("0", "0.0%")
    assert r.series == [] and r.channels == [] and r.alerts == [] and r.summary is None


def test_bodies_cut_off_anywhere_count_as_empty(spark):
    # Snapshot bodies cut off on purpose, at every position.
    body = ('{"kpis": {"attempts": 64, "failures": 8, "failRate": 0.125, "highRisk": 2}, "timeseries": [], '
            '"byChannel": [{"channel": "WEB", "attempts": 64, "failures": 8, "failRate": 0.125}], "alerts": []}')
    snaps = _snapshot_table(spark, [body[:n] for n in range(len(body))])
    texts = {tuple(r)[3:] for r in st.kpi_report(snaps).collect()}
    assert len(texts) == 1 and "0" in next(iter(texts))
    assert st.unnest_channels(snaps).count() == 0


def test_summary_keeps_line_separators(spark):
    snaps = _snapshot_table(spark, [json.dumps({"summary": "a\u2028b"}, ensure_ascii=False)])
    text = sm.summary_context(snaps, instruction="").collect()[0].context
    assert json.loads(text)["summary"] == "a\u2028b"


def test_alert_colours_are_case_sensitive(spark):
    df = spark.createDataFrame([("CRIT",), ("WARN",), ("INFO",), (None,), ("crit",), ("NOTICE",)], "severity string")
    got = [r.c for r in df.select(al.severity_color(F.col("severity")).alias("c")).collect()]
    assert got == ["red", "orange", "blue", "blue", "gray", "gray"]


def test_suppression_across_hours_equals_greedy(spark):
    import random
    rnd = random.Random(8)
    t = ts("2024-01-01 00:00:00")
    rows = []
    for i in range(1500):
        t = t + dt.timedelta(seconds=rnd.choice([0, 10, 60, 179, 180, 181, 400]), microseconds=rnd.choice([0, 1]))
        rows.append({"as_of": t, "alert_id": f"FR-{i % 7}", "monitor": "hot" if rnd.random() < 0.8 else "cold"})
    rows += rows[:30]
    df = alerts(spark, rows)
    got = sorted((r.monitor, r.as_of, r.alert_id) for r in nt.suppress_repeats(df).collect())
    want = []
    for monitor in ["hot", "cold"]:
        last = None
        for r in sorted((r for r in rows if r["monitor"] == monitor), key=lambda r: (r["as_of"], r["alert_id"])):
            if last is None or (r["as_of"] - last).total_seconds() >= 180:
                last = r["as_of"]
                want.append((monitor, r["as_of"].replace(tzinfo=None), r["alert_id"]))
    assert got == sorted(want) and len(got) > 100


def test_gap_filling_without_keys_crosses_spans(spark):
    minutes = [0, 1, 1439, 1440, 1441, 2000, 4500, 4501, 9000]
    base = ts("2024-01-01 00:00:00")
    rows = [(base + dt.timedelta(minutes=m), 1, 0, 1.0, 0.0) for m in minutes]
    series = spark.createDataFrame(rows, "bucket timestamp, attempts long, failures long, latency_ms double, "
                                         "fail_rate double")
    plain = sorted(tuple(r) for r in se.fill_gaps(series).collect())
    keyed = sorted(tuple(r)[1:] for r in se.fill_gaps(series.withColumn("k", F.lit("x")), keys=["k"])
                   .select("k", "bucket", *se.METRICS).collect())
    assert plain == keyed and len(plain) == 9001
    assert sum(r[1] for r in plain) == len(minutes)


def test_context_keeps_every_field_and_character(spark):
    body = {"kpis": {"failRate": 62.5}, "region": {"name": "south", "ids": [1, None]}, "summary": "line\u2028 [end]\"",
            "timeseries": [{"ts": str(i), "attempts": i} for i in range(45)]}
    texts = [json.dumps(body), '{"a": 1, "a": 2}', "[]", '{"a": 1', None]
    rows = spark.createDataFrame([(i, "m", None, t) for i, t in enumerate(texts)],
                                 "snapshot_id long, monitor string, as_of timestamp, body string")
    prepare(spark)
    got = {r.snapshot_id: r for r in sm.summary_context(rows, instruction="").collect()}
    assert set(got) == {0, 1} and got[0].points == 30
    assert json.loads(got[0].context) == {**body, "timeseries": body["timeseries"][-30:]}
    assert json.loads(got[1].context) == {"a": 2, "timeseries": []}


def test_steady_alerts_and_long_gaps_make_no_long_rows(spark):
    minutes = spark.range(300_000).select(F.timestamp_seconds(F.col("id") * 60).alias("as_of"), F.col("id").cast("string").alias("alert_id"))
    steady = minutes.select("*", F.lit("m").alias("monitor"), *[F.lit("x").alias(c) for c in ("time", "severity", "type", "message")])
    assert nt.suppress_repeats(steady).count() == 100_000  # every third minute
    ends = spark.sql("""select timestamp_seconds(minute * 60) bucket, 1L attempts, 0L failures, 0D latency_ms, 0D fail_rate
                        from values (0), (26000000) as t(minute)""")
    filled = se.fill_gaps(ends)
    assert filled.agg(F.count("*"), F.sum("attempts")).first() == (26_000_001, 2)


def test_incidents_end_after_more_than_an_hour(spark):
    start = ts("2025-06-01 10:00:00")
    for gap, incidents in [(dt.timedelta(minutes=60), 1), (dt.timedelta(minutes=60, microseconds=1), 2)]:
        raised = alerts(spark, [{"as_of": start}, {"as_of": start + gap}])
        assert alert_incidents(raised).count() == incidents


@pytest.mark.parametrize("after", [" xyz", "}", "]", ", 1", ',"a":1', " {}", "]}", "}]", "\n\t "])
def test_text_after_a_body_makes_it_unparseable(spark, after):
    body = '{"kpis": {"attempts": 7, "failures": 1, "failRate": 0.1, "highRisk": 0}, "alerts": []}'
    snapshots = table(spark, schemas.METRIC_SNAPSHOTS, [(1, "m", ts("2025-06-01 10:00:00"), body + after)])
    valid = not after.strip()
    assert st.kpi_report(snapshots).first().attempts_text == ("7" if valid else "0")
    assert sm.summary_context(snapshots).count() == valid


def test_line_breaks_and_long_fractions_in_legacy_text(spark):
    row = {"ts": "2025-06-01T10:00:00Z", "latency_ms": "5"}
    cases = [{"ts": "2025-06-01T10:00:00Z\n"}, {"latency_ms": "5\n"}, {"ts": "2025-06-01T10:00:00.12345678901234Z"}]
    legacy = spark.createDataFrame([(i, (row | c)["ts"], (row | c)["latency_ms"]) for i, c in enumerate(cases)], "id long, ts string, latency_ms string")
    found = {r.id: (r.ts, r.latency_ms) for r in lg.clean_legacy_events(legacy).select("id", F.date_format("ts", "ss.SSSSSS").alias("ts"), "latency_ms").collect()}
    assert found == {1: ("00.000000", None), 2: ("00.123456", 5.0)}
