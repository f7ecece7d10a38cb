"""The event log while it is compacted: rows stay whole, whoever writes, reads or stops halfway."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from authlens import schemas
from authlens.session import job_dir
from authlens.sources import compaction, event_log
from authlens.streaming.ingest import append_stream
from tests.build import events, ts


def _rows(spark, start, count=40):
    """Made-up events over three days, one of them always the same."""
    return events(spark, [{"id": start + i, "ts": ts(f"2025-06-0{1 + i % 3} 10:00:00") + dt.timedelta(minutes=start + i)} for i in range(count)]
                  + [{"id": 1, "ts": ts("2025-06-02 00:00:00"), "channel": None}])


def _read(spark, log):
    return Counter(tuple(r) for r in event_log.read_event_log(spark, log).collect())


def _files_a_date(spark, log):
    read = Counter(r[0].split("event_date=")[1][:10] for r in event_log.read_event_log(spark, log).selectExpr(
        "input_file_name()").distinct().collect())
    return read


@pytest.fixture
def log(spark):
    path = job_dir(spark, "compaction-test")
    for i in range(5):
        event_log.append_events(_rows(spark, 100 * i), path)
    return path


def test_compaction_keeps_every_row_in_few_files(spark, log):
    before, reader = _read(spark, log), event_log.read_event_log(spark, log)
    assert len(compaction.compact_event_log(spark, log)) == 15
    assert _read(spark, log) == before and Counter(tuple(r) for r in reader.collect()) == before
    assert _files_a_date(spark, log) == {"2025-06-01": 1, "2025-06-02": 1, "2025-06-03": 1}
    assert compaction.compact_event_log(spark, log) == []
    event_log.append_events(_rows(spark, 900, 1), log)  # both rows lie on June 2
    after = _read(spark, log)
    assert after.total() == before.total() + 2
    assert len(compaction.compact_event_log(spark, log)) == 2 and _read(spark, log) == after


def test_a_stream_goes_on_beside_compaction_and_a_retry_adds_nothing(spark):
    source, log, checkpoint = (job_dir(spark, n) for n in ("compaction-source", "compaction-log", "compaction-checkpoint"))
    for i in range(4):
        _rows(spark, 100 * i).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schemas.LOGIN_EVENTS).option("maxFilesPerTrigger", 1).parquet(source)
    written = compaction.compact_beside(spark, append_stream(stream, log, checkpoint), log, seconds=0.2)
    assert written.count() == 4 * 41 and set(_files_a_date(spark, log).values()) == {1}
    # The last batch is written again, as after a crash before it was committed.
    last = max(event_log.read_manifest(spark, log).replaced, key=lambda f: int(f.rpartition("-")[2]) if "stream-" in f else -1)
    compaction.remove_replaced(spark, log, keep_seconds=0)
    event_log.append_events(_rows(spark, 300), log, event_log.folder_name(last))
    assert _read(spark, log).total() == 4 * 41
    _rows(spark, 400).coalesce(1).write.mode("append").parquet(source)
    assert compaction.compact_beside(spark, append_stream(stream, log, checkpoint), log).count() == 5 * 41


def test_a_task_writes_more_dates_than_it_keeps_files_open(spark, tmp_path):
    """Made-up events of 100 dates in one task, out of order; the files are small and the session's setting stays."""
    log, before = str(tmp_path / "log"), spark.conf.get(event_log.WRITERS)
    days = [ts("2025-01-01 10:00:00") + dt.timedelta(days=i * 37 % 100) for i in range(300)]
    table = events(spark, [{"id": i, "ts": day} for i, day in enumerate(days)]).coalesce(1)
    event_log.append_events(table, log)
    assert Counter(r.ts for r in event_log.read_event_log(spark, log).collect()) == Counter(r.ts for r in table.collect())
    written = list((tmp_path / "log").glob("*/*/*.parquet"))
    assert len(written) == 100 and pq.ParquetFile(written[0]).metadata.row_group(0).column(0).compression == "ZSTD"
    assert spark.conf.get(event_log.WRITERS) == before
