"""Streams equal their batch jobs, across several micro-batches and a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from authlens.operators import series as se
from authlens.session import job_dir
from authlens.sources.event_log import read_event_log
from authlens.sources.sinks import write_batch
from authlens.sources.tables import read_stream, read_table
from authlens.streaming.buckets import current_buckets, run_bucket_metrics
from authlens.streaming.ingest import ingest_stream
from authlens.streaming.notify import notify_stream, suppress_to_table
from authlens.plans import reports, streams
from tests.support import compare


def _split_table(src_dir, name, parts, dest, sort_by=None):
    """Copy table ``name`` into ``dest`` as several files, to be read as several micro-batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # file streams go by this time; equal times have no order
    return dest


def test_ingest_stream_survives_restart(spark, sf0001, tmp_path):
    data = _split_table(sf0001, "login_attempts", 3, str(tmp_path / "in"))
    root = job_dir(spark, "test-stream-ingest")
    log, ckpt = os.path.join(root, "log"), os.path.join(root, "ckpt")
    ingest_stream(read_stream(spark, data, "login_attempts", max_files=1), log, ckpt).awaitTermination()
    first = read_event_log(spark, log).count()
    ingest_stream(read_stream(spark, data, "login_attempts", max_files=1), log, ckpt).awaitTermination()
    rows = read_event_log(spark, log)
    assert rows.count() == first == read_table(spark, sf0001, "login_attempts").count()
    assert "email" not in rows.columns and "password" not in rows.columns


def test_bucket_stream_equals_batch(spark, sf0001, tmp_path):
    data = _split_table(sf0001, "login_events", 4, str(tmp_path / "in"), sort_by="ts")
    root = job_dir(spark, "test-stream-buckets")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    run_bucket_metrics(read_stream(spark, data, "login_events", max_files=1), out, ckpt).awaitTermination()
    stream = current_buckets(spark, out)
    batch = se.bucket_metrics(read_table(spark, sf0001, "login_events"))
    assert compare([tuple(r) for r in stream.collect()], [tuple(r) for r in batch.collect()]) == ""


def test_suppression_stream_equals_batch_across_batches(spark, sf0001, tmp_path):
    data = _split_table(sf0001, "alert_history", 3, str(tmp_path / "in"), sort_by="as_of")
    root = job_dir(spark, "test-stream-suppress")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    suppress_to_table(read_stream(spark, data, "alert_history", max_files=1), out, ckpt).awaitTermination()
    suppress_to_table(read_stream(spark, data, "alert_history", max_files=1), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).drop("dedup_key")
    want = reports.suppress_repeats(spark, sf0001)
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == ""


def test_notify_stream_equals_batch_outbox(spark, sf0001, tmp_path):
    data = _split_table(sf0001, "alert_history", 2, str(tmp_path / "in"), sort_by="as_of")
    root = job_dir(spark, "test-stream-outbox")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    snaps = read_table(spark, sf0001, "metric_snapshots")
    notify_stream(read_stream(spark, data, "alert_history", max_files=1), snaps, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).drop("batch_id").select("dedup_key", "as_of", "alert_id", "fallback_text")
    want = reports.outbox_rows(read_table(spark, sf0001, "alert_history"), snaps).select(
        "dedup_key", "as_of", "alert_id", "fallback_text")
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == ""
    assert got.where(F.col("dedup_key").isNull()).count() == 0


def test_bucket_stream_counts_late_events_of_open_buckets(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    from authlens import schemas
    from authlens.operators.series import bucket_metrics

    base = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)

    def rows(spec):
        return [{"id": i, "ts": base + dt.timedelta(minutes=m), "channel": "WEB", "user_hash": "h", "ip": "ip",
                 "ua": "ua", "fingerprint": "fp", "result": r, "fail_reason": "NONE", "latency_ms": 100}
                for i, m, r in spec]
    first = rows([(1, 0, "FAIL"), (2, 5, "SUCCESS"), (3, 90 + 40 / 60, "SUCCESS")])
    # Second batch: an event at 10:30:20, older than 11:30:40 minus 60 minutes, whose minute ended
    # only 59:40 before it and so must count; a copy of event 2; an event far behind, which may not.
    second = rows([(4, 30 + 20 / 60, "FAIL"), (2, 5, "SUCCESS"), (5, 10, "FAIL")])
    folder = tmp_path / "in" / "login_events.parquet"
    folder.mkdir(parents=True)
    arrow_schema = pa.schema([("id", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("channel", pa.string()),
                              ("user_hash", pa.string()), ("ip", pa.string()), ("ua", pa.string()),
                              ("fingerprint", pa.string()), ("result", pa.string()), ("fail_reason", pa.string()),
                              ("latency_ms", pa.int64())])
    pq.write_table(pa.Table.from_pylist(first, arrow_schema), folder / "part-000.parquet")
    pq.write_table(pa.Table.from_pylist(second, arrow_schema), folder / "part-001.parquet")
    os.utime(folder / "part-001.parquet", (2_000_000_000, 2_000_000_000))
    root = job_dir(spark, "test-stream-late")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    data = str(tmp_path / "in")
    run_bucket_metrics(read_stream(spark, data, "login_events", max_files=1), out, ckpt).awaitTermination()
    got = {r.bucket: (r.attempts, r.failures) for r in current_buckets(spark, out).collect()}
    batch = spark.createDataFrame([tuple(r[c] for c in schemas.EVENT_COLUMNS) for r in first + second],
                                  schemas.LOGIN_EVENTS)
    want = {r.bucket: (r.attempts, r.failures) for r in bucket_metrics(batch).collect()}
    late_bucket = dt.datetime(2024, 1, 1, 10, 30)
    assert got[late_bucket] == (1, 1)
    assert got[dt.datetime(2024, 1, 1, 10, 5)] == (1, 0)
    assert all(got[b][0] <= want[b][0] for b in got)
    assert set(want) - set(got) <= {dt.datetime(2024, 1, 1, 10, 10)}


def _alert_file(folder, number, rows):
    """One input file; file times follow the numbers, so each is a later micro-batch."""
    import pyarrow as pa
    folder.mkdir(parents=True, exist_ok=True)
    names = ["alert_id", "monitor", "as_of", "time", "severity", "type", "message"]
    kinds = [pa.timestamp("us", tz="UTC") if n == "as_of" else pa.string() for n in names]
    full = [{"alert_id": f"FR-{number}-{i}", "monitor": m, "as_of": t, "time": "t", "severity": "CRIT",
             "type": "FAIL_RATE_SPIKE", "message": "m"} for i, (m, t) in enumerate(rows)]
    path = folder / f"part-{number:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(full, pa.schema(list(zip(names, kinds)))), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_suppression_judges_late_monitors_and_resumes(spark, tmp_path):
    from authlens.operators.notify import suppress_repeats
    from tests.build import ts
    folder = tmp_path / "in" / "alert_history.parquet"
    root = job_dir(spark, "test-stream-late-alerts")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def drain():
        suppress_to_table(read_stream(spark, str(tmp_path / "in"), "alert_history", max_files=1),
                          out, ckpt).awaitTermination()
    for i, at in enumerate(["12:00:00", "12:10:00", "12:20:00"]):
        _alert_file(folder, i, [("A", ts(f"2024-01-01 {at}"))])
    drain()
    # After a restart, monitor B reports an hour late, and A once a microsecond too early.
    _alert_file(folder, 3, [("B", ts("2024-01-01 11:00:00.000001"))])
    _alert_file(folder, 4, [("B", ts("2024-01-01 11:03:00")), ("A", ts("2024-01-01 12:22:59.999999"))])
    _alert_file(folder, 5, [("B", ts("2024-01-01 11:10:00"))])
    drain()
    got = sorted((r.monitor, r.as_of) for r in spark.read.parquet(out).collect())
    want = suppress_repeats(spark.read.parquet(str(folder)))
    assert got == sorted((r.monitor, r.as_of) for r in want.collect())
    assert [m for m, _ in got] == ["A", "A", "A", "B", "B"]


def test_stream_and_batch_share_one_event_log(spark, sf0001, tmp_path):
    from authlens.sources.event_log import append_events
    data = _split_table(sf0001, "login_attempts", 2, str(tmp_path / "in"))
    second = os.path.join(data, "login_attempts.parquet", "part-001.parquet")
    held = pq.read_table(second)
    os.rename(second, str(tmp_path / "later.parquet"))
    root = job_dir(spark, "test-shared-log")
    log, ckpt = os.path.join(root, "log"), os.path.join(root, "ckpt")
    ingest_stream(read_stream(spark, data, "login_attempts"), log, ckpt).awaitTermination()
    stored = read_table(spark, sf0001, "login_events")
    append_events(stored, log)
    pq.write_table(held, second)
    ingest_stream(read_stream(spark, data, "login_attempts"), log, ckpt).awaitTermination()
    assert read_event_log(spark, log).count() == stored.count() + read_table(spark, sf0001, "login_attempts").count()


def test_monitor_survives_a_future_event(spark, tmp_path):
    import datetime as dt

    from authlens.streaming.monitor import monitor_batches
    from tests.build import events, ts
    now = ts("2024-01-01 12:00:30")
    burst = [{"ts": ts("2024-01-01 12:00:00"), "result": "FAIL"} for _ in range(40)]
    log = events(spark, [{"ts": now + dt.timedelta(days=1)}, *burst])
    out = job_dir(spark, "test-monitor")
    for _ in range(2):  # the second call is a retry of the same batch
        monitor_batches(spark, lambda: log, out, clock=lambda batch_id: now)(log, 0)
    raised = spark.read.parquet(os.path.join(out, "alerts")).collect()
    assert [r.type for r in raised] == ["FAIL_RATE_SPIKE"]
    monitor_batches(spark, lambda: log, out)(log, 1)
    monitor_batches(spark, lambda: log, out)(log, 1)
    assert spark.read.parquet(os.path.join(out, "snapshots")).count() == 2


def test_a_retried_trigger_keeps_its_time(spark, tmp_path):
    from authlens.streaming.monitor import _trigger_time
    first, other, again = (_trigger_time(spark, str(tmp_path / "times"), batch) for batch in (0, 1, 0))
    assert first == again < other


def test_plain_summaries_are_stored(spark, sf0001):
    from authlens.operators.summaries import plain_summary
    rows = reports.summarize_snapshots_with_model(spark, sf0001).collect()
    assert len(rows) == read_table(spark, sf0001, "metric_snapshots").count()
    assert any(r.summary for r in rows) and all(r.summary is None for r in rows if r.body is None)
    assert plain_summary('{"kpis": null, "alerts": [{"message": "m", "severity": null}]}') == \
        "0 attempts, 0 failures, 1 alerts\n- m ()"


def test_retried_batch_without_rows_clears_its_earlier_rows(spark, tmp_path):
    write_batch(spark.range(3), str(tmp_path / "t"), 7)
    write_batch(spark.range(2), str(tmp_path / "t"), 8)
    write_batch(spark.range(0), str(tmp_path / "t"), 7)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).orderBy("id").collect()] == [(0, 8), (1, 8)]


def test_poll_alerts_resume_after_a_stop(spark, sf0001, tmp_path):
    """Polls that arrive after a stop are evaluated on restart, as one job would have."""
    data = tmp_path / "data"
    polls = read_table(spark, sf0001, "monitor_polls")
    read_table(spark, sf0001, "login_events").write.parquet(str(data / "login_events.parquet"))
    for part in (0, 1):
        polls.where(F.col("poll_id") % 2 == part).coalesce(1).write.mode("append").parquet(str(data / "monitor_polls.parquet"))
        got = streams.stream_monitor_alerts(spark, str(data), folder=str(tmp_path / "job"))
    want = streams.stream_monitor_alerts(spark, sf0001)
    assert want.count() > 0 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _poll_folder(spark, source, target):
    """The login events of ``source``, and a way to add some of its polls as a later file of the stream."""
    read_table(spark, source, "login_events").write.parquet(str(target / "login_events.parquet"))
    polls = read_table(spark, source, "monitor_polls")
    middle = polls.selectExpr("median(unix_micros(as_of))").first()[0]

    def add(later):
        part = polls.where((F.unix_micros("as_of") > middle) == F.lit(later))
        part.coalesce(1).write.mode("append").parquet(str(target / "monitor_polls.parquet"))
    return add


def test_monitor_to_outbox_resumes_and_agrees_with_its_parts(spark, sf001, tmp_path):
    from authlens.operators.notify import suppress_repeats
    add = _poll_folder(spark, sf001, tmp_path / "data")
    for later in (False, True):  # the second run resumes, with its suppression state
        add(later)
        got = streams.stream_monitor_to_outbox(spark, str(tmp_path / "data"), folder=str(tmp_path / "job"))
    whole = streams.stream_monitor_to_outbox(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
    raised = streams.stream_monitor_alerts(spark, sf001).select(
        F.lit("auth-gw-main").alias("monitor"), "as_of", F.col("id").alias("alert_id"),
        F.col("time").cast("string").alias("time"), "severity", "type", "message")
    want = suppress_repeats(raised).select("dedup_key", "as_of", "alert_id").collect()
    assert want and sorted(map(tuple, want)) == sorted(map(tuple, got.select("dedup_key", "as_of", "alert_id").collect()))
    # Each message carries the summary of its own snapshot, which lists the alert.
    assert all(f"- {r.message} ({r.severity})" in r.fallback_text and " attempts, " in r.payload for r in got.collect())


def test_notifications_of_a_retried_batch_stay_the_same(spark, tmp_path):
    from authlens import schemas
    from authlens.streaming.notify import write_notifications
    from tests.build import ts
    out = str(tmp_path / "out")

    def batch(number, *times):
        rows = [(f"FR-{t}", "A", ts(f"2024-01-01 {t}"), t, "CRIT", "FAIL_RATE_SPIKE", "m") for t in times]
        alerts = spark.createDataFrame(rows, schemas.ALERT_HISTORY)
        snapshots = alerts.selectExpr("1L snapshot_id", "monitor", "as_of", "cast(null as string) body")
        write_notifications(alerts, snapshots, out, number)
    batch(0, "12:00:00", "12:02:59")
    for _ in range(2):
        batch(1, "12:02:59.999999", "12:03:00", "12:05:00")
    batch(2)
    batch(3, "12:05:59", "12:06:00")
    # Only what a retry of the last batch needs is left of the suppression state.
    assert sorted(os.listdir(os.path.join(out, "last-accepted"))) == ["batch_id=2", "batch_id=3"]
    got = spark.read.parquet(f"{out}/outbox").orderBy("as_of").collect()
    assert [r.time for r in got] == ["12:00:00", "12:03:00", "12:06:00"]


def test_channel_monitor_resumes_and_keeps_channels_apart(spark, sf0001, tmp_path):
    add = _poll_folder(spark, sf0001, tmp_path / "data")
    for later in (False, True):
        add(later)
        got = streams.stream_channel_monitor(spark, str(tmp_path / "data"), folder=str(tmp_path / "job"))
    rows = sorted(map(repr, got.collect()))
    assert rows and rows == sorted(map(repr, streams.stream_channel_monitor(spark, sf0001).collect()))
    for r in got.collect():
        assert [c.channel for c in r.by_channel] in ([r.channel], [])
        assert r.summary.startswith(f"{r.kpis.attempts} attempts, {r.kpis.failures} failures, {len(r.alerts)} alerts")
