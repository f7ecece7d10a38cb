"""Property checks on random small inputs built here."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authlens.operators import notify as nt
from tests.build import alerts, ts

BASE = ts("2024-01-01 23:50:00")

alert_rows = st.lists(
    st.tuples(st.integers(0, 3000), st.sampled_from(["FR-1", "FR-2", "ML-1"]),
              st.sampled_from(["CRIT", None]), st.sampled_from(["m1", "m2"])),
    min_size=1, max_size=40)


def _greedy(rows, ttl=180):
    def none(v):
        return "None" if v is None else v
    keys = {}
    for r in rows:
        keys.setdefault((r["monitor"], none(r["severity"])), []).append(r)
    out = []
    for group in keys.values():
        last = None
        for r in sorted(group, key=lambda r: (r["as_of"], r["alert_id"])):
            if last is None or (r["as_of"] - last).total_seconds() >= ttl:
                last = r["as_of"]
                out.append((r["monitor"], r["severity"], r["as_of"].replace(tzinfo=None), r["alert_id"]))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(alert_rows)
def test_suppression_matches_the_greedy_rule(spark, picks):
    rows = [{"as_of": BASE + dt.timedelta(seconds=s), "alert_id": a, "severity": sev, "monitor": m}
            for s, a, sev, m in picks]
    got = sorted(((r.monitor, r.severity, r.as_of, r.alert_id) for r in nt.suppress_repeats(alerts(spark, rows))
                  .collect()), key=repr)
    assert got == _greedy(rows)
