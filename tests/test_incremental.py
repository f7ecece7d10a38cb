"""The monitor that follows a stream: equal to evaluating the whole log, in any order of arrival."""

import datetime as dt
import random

import pytest

from authlens import schemas
from authlens.session import job_dir, prepare
from authlens.streaming import incremental
from tests.build import events, ts

START, END = "2025-06-01T09:00:00Z", "2025-06-01T14:00:00Z"
BURST = ts("2025-06-01 10:00:30")


def _log():
    """Made-up events: a burst of failures, successes of the same minute that arrive last, and noise with repeats."""
    rnd = random.Random(2)
    noise = [{"id": 1000 + i, "ts": ts("2025-06-01 09:30:00") + dt.timedelta(seconds=rnd.choice([0, 60, 7, 3600, 61]) * rnd.randint(0, 120)),
              "channel": rnd.choice(["WEB", "APP", None, ""]), "result": rnd.choice(["FAIL", "SUCCESS", None, "fail"])} for i in range(80)]
    burst = [{"id": i, "ts": BURST, "result": "FAIL" if i < 15 else "SUCCESS"} for i in range(30)]
    late = [{"id": 100 + i, "ts": BURST, "channel": "APP"} for i in range(20)]
    return [burst + noise[:40], noise[30:], late + burst[:5]]


def _evaluated(rows, as_of):
    """One evaluation by its definition."""
    held = [r for r in rows.values() if as_of - dt.timedelta(minutes=60) <= r["ts"] <= as_of]
    minute = max((r["ts"].replace(second=0) for r in held), default=None)
    newest = [r for r in held if r["ts"].replace(second=0) == minute]
    failures = sum(r.get("result", "SUCCESS") == "FAIL" for r in newest)
    channels = {}
    for r in held:
        if (name := r.get("channel", "WEB")) is not None:
            counts = channels.setdefault(name, [0, 0])
            counts[0] += r.get("result", "SUCCESS") is not None
            counts[1] += r.get("result", "SUCCESS") == "FAIL"
    rate = failures / len(newest) if newest else 0.0
    return (len(newest), failures, rate, round(failures * 0.3), [(c, a, f, f / a if a else 0.0) for c, (a, f) in sorted(channels.items())],
            f"Fail rate {rate * 100:.1f}% over threshold" if len(newest) >= 30 and rate > 0.4 else None)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_evaluations_equal_their_definition_in_any_order(spark, order):
    prepare(spark)
    source, out, checkpoint = (job_dir(spark, n) for n in ("monitor-source", "monitor-out", "monitor-checkpoint"))
    parts = _log()
    for at in order:  # a stop and a restart after each part
        events(spark, parts[at]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.LOGIN_EVENTS).parquet(source)
        incremental.incremental_monitor(stream, out, checkpoint).awaitTermination()
    rows = {r["id"]: r for part in parts for r in part}
    found = {r.as_of.replace(tzinfo=dt.timezone.utc): tuple(r)[1:] for r in incremental.evaluations_between(spark, out, START, END).collect()}
    assert len(found) == 301
    for as_of, values in found.items():
        assert (*values[:4], [tuple(c) for c in values[4]], values[5]) == _evaluated(rows, as_of), as_of
    changed = incremental.corrections(spark, out).collect()
    assert all(r.old != r.new for r in changed)
    retracted = {r.as_of.replace(tzinfo=dt.timezone.utc) for r in changed if r.spike_retracted}
    assert (ts("2025-06-01 10:01:00") in retracted) == (order == (0, 1, 2))
    assert all(found[t][5] is None for t in retracted)
