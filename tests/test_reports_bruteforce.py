"""Report and notification jobs checked against plain-Python versions over the same tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

from authlens import schemas
from authlens.operators import notify
from authlens.plans import reports
from tests.build import alerts, table, ts

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _body(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _utc(value):
    return value.replace(tzinfo=None) if value is not None and value.tzinfo is None else \
        value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return _utc(parsed)


def _color(sev):
    return {"CRIT": "red", "WARN": "orange", "INFO": "blue", None: "blue"}.get(sev, "gray")


def test_dashboard_view_matches_python(spark, sf001):
    newest = {}
    for r in _rows(sf001, "metric_snapshots"):
        k = (r["as_of"], r["snapshot_id"])
        if r["monitor"] not in newest or k > (newest[r["monitor"]]["as_of"], newest[r["monitor"]]["snapshot_id"]):
            newest[r["monitor"]] = r
    want = {}
    for monitor, r in newest.items():
        b = _body(r["body"]) or {}
        k = b.get("kpis") or {}
        series = sorted((p for p in (b.get("timeseries") or []) if _iso(p.get("ts")) is not None),
                        key=lambda p: _iso(p["ts"]))
        want[monitor] = (
            r["snapshot_id"],
            f"{k.get('attempts', 0) or 0:,}", f"{k.get('failures', 0) or 0:,}",
            f"{(k.get('failRate', 0.0) or 0.0) * 100:.1f}%", f"{k.get('highRisk', 0) or 0:,}",
            [(_iso(p["ts"]), p.get("attempts"), p.get("failures")) for p in series],
            [(c.get("channel"), c.get("attempts"), c.get("failures"),
              None if c.get("failRate") is None else round(c["failRate"] * 100 * 10) / 10)
             for c in (b.get("byChannel") or [])],
            [(a.get("severity"), a.get("type"), a.get("message"), a.get("time"), _color(a.get("severity")))
             for a in reversed(b.get("alerts") or [])],
            b.get("summary"))
    got = {}
    for r in reports.dashboard_view(spark, sf001).collect():
        got[r.monitor] = (r.snapshot_id, r.attempts_text, r.failures_text, r.fail_rate_text, r.high_risk_text,
                          [tuple(p) for p in r.series], [tuple(c) for c in r.channels],
                          [tuple(a) for a in r.alerts], r.summary)
    assert got == want


FULL_PAYLOAD = """{"blocks": [
  {"type": "header", "text": {"type": "plain_text", "text": "🚨 [CRIT] FAIL_RATE_SPIKE", "emoji": true}},
  {"type": "section", "text": {"type": "mrkdwn", "text": "*Fail rate 62.5% over threshold*\\n`2024-01-01T10:00:00+00:00`"}},
  {"type": "section", "fields": [{"type": "mrkdwn", "text": "*Attempts:*\\n1,600"}, {"type": "mrkdwn", "text": "*Failures:*\\n1,000"},
                                 {"type": "mrkdwn", "text": "*Fail Rate:*\\n62.5%"}, {"type": "mrkdwn", "text": "*High-Risk:*\\n300"}]},
  {"type": "divider"},
  {"type": "section", "text": {"type": "mrkdwn", "text": "*AI 요약*\\nMany failures."}}]}"""
BARE_PAYLOAD = """{"blocks": [
  {"type": "header", "text": {"type": "plain_text", "text": "ℹ️ [INFO] ALERT", "emoji": true}},
  {"type": "section", "text": {"type": "mrkdwn", "text": "**\\n``"}},
  {"type": "section", "fields": [{"type": "mrkdwn", "text": "*Attempts:*\\n0"}, {"type": "mrkdwn", "text": "*Failures:*\\n0"},
                                 {"type": "mrkdwn", "text": "*Fail Rate:*\\n0.0%"}, {"type": "mrkdwn", "text": "*High-Risk:*\\n0"}]}]}"""


def test_payloads_of_a_full_and_a_bare_alert(spark):
    at = ts("2024-01-01 10:00:00")
    body = ('{"kpis": {"attempts": 1600, "failures": 1000, "failRate": 0.625, "highRisk": 300}, '
            '"summary": "Many failures."}')
    snapshots = table(spark, schemas.METRIC_SNAPSHOTS, [(1, "m", at, body)])
    raised = alerts(spark, [
        {"alert_id": "full", "as_of": at, "time": "2024-01-01T10:00:00+00:00", "message": "Fail rate 62.5% over threshold"},
        {"alert_id": "bare", "as_of": at, "monitor": "n", "time": None, "severity": None, "type": None, "message": None}])
    got = {r.alert_id: r for r in notify.alert_messages(notify.enrich_alerts(raised, snapshots)).collect()}
    for name, want in (("full", FULL_PAYLOAD), ("bare", BARE_PAYLOAD)):
        blocks = json.loads(got[name].payload)["blocks"]
        assert blocks.pop()["type"] == "context"
        assert {"blocks": blocks} == json.loads(want)
    assert got["full"].fallback_text == ("[CRIT] FAIL_RATE_SPIKE - Fail rate 62.5% over threshold @ "
                                         "2024-01-01T10:00:00+00:00\n\nMany failures.")
    assert got["bare"].fallback_text == "[None] None - None @ None\n\n"


def _accepted(alerts, ttl=180):
    def none(v):
        return "None" if v is None else str(v)
    by_key = {}
    for a in alerts:
        key = "|".join(none(a[c]) for c in ["monitor", "severity", "type", "message"])
        by_key.setdefault(key, []).append(a)
    out = []
    for key, rows in by_key.items():
        last = None
        for a in sorted(rows, key=lambda r: (r["as_of"], r["alert_id"], r["time"])):
            if last is None or (a["as_of"] - last).total_seconds() >= ttl:
                last = a["as_of"]
                out.append((key, a))
    return out


def test_outbox_holds_the_messages_of_accepted_alerts(spark, sf001):
    texts = {(r.monitor, r.as_of, r.alert_id, r.message, r.payload, r.fallback_text)
             for r in reports.alert_messages(spark, sf001).collect()}
    rows = reports.notify_outbox(spark, sf001).collect()
    want = [(key, _utc(a["as_of"]), a["alert_id"]) for key, a in _accepted(_rows(sf001, "alert_history"))]
    assert want and sorted((r.dedup_key, r.as_of, r.alert_id) for r in rows) == sorted(want)
    assert {(r.monitor, r.as_of, r.alert_id, r.message, r.payload, r.fallback_text) for r in rows} <= texts


def test_summary_context_laws(spark, sf001):
    from authlens.operators.summaries import INSTRUCTION
    snaps = {r["snapshot_id"]: r for r in _rows(sf001, "metric_snapshots")}
    rows = reports.summary_context(spark, sf001).collect()
    assert {r.snapshot_id for r in rows} == {i for i, r in snaps.items() if _body(r["body"]) is not None}
    for r in rows:
        text = r.context[len(INSTRUCTION):]
        assert r.context.startswith(INSTRUCTION) and len(text) <= 6000
        body = _body(snaps[r.snapshot_id]["body"])
        series = body.get("timeseries") if isinstance(body.get("timeseries"), list) else []
        assert r.points == len(series[-30:])
        if len(text) < 6000:
            expected = dict(body)
            expected["timeseries"] = series[-30:]
            assert json.loads(text) == expected
