"""Merging the event log's small files while streams append and readers read.

Merged rows are written as one more batch of the log. It stays invisible until
a new version of the log's manifest names it, together with the folders whose
rows it holds. Readers take the newest manifest first and then the files, so
they see each row once, whichever side of the switch they are on. Replaced
folders stay for a while, for readers that still use them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.sources import files
from authlens.sources.event_log import (BATCH_COLUMN, MERGED, PARTITION_COLUMN, Manifest, folder_name, read_event_log, read_folders,
                                        read_manifest, write_manifest, write_rows)

# How long replaced folders stay for the readers that started before the switch.
KEEP_SECONDS = 24 * 3600.0


def live_folders(spark: SparkSession, path: str, manifest: Manifest) -> dict[str, list[str]]:
    """Per date, the folders that hold the log's rows."""
    found = {}
    for date in [n for n in files.names(spark, path) if n.startswith(f"{PARTITION_COLUMN}=")]:
        folders = [f"{date}/{batch}" for batch in files.names(spark, f"{path}/{date}") if batch.startswith(f"{BATCH_COLUMN}=")]
        found[date] = [f for f in folders if manifest.shows(f)]
    return found


def compact_event_log(spark: SparkSession, path: str, folders: int = 1) -> list[str]:
    """Merge the rows of every date that more than ``folders`` folders hold; returns the folders replaced.

    A date's rows end up in files of the size that ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    asks for, sorted by time. Streams and batch jobs may append meanwhile. If two
    compactions overlap, the second one to finish fails and changes nothing. A
    larger ``folders`` rewrites dates with few late events less often.
    """
    manifest = read_manifest(spark, path)
    crowded = [f for live in live_folders(spark, path, manifest).values() if len(live) > folders for f in live]
    if not crowded:
        return []
    name = f"{MERGED}{uuid.uuid4().hex}"
    rows = read_folders(spark, path, crowded).hint("rebalance", PARTITION_COLUMN).withColumn(BATCH_COLUMN, F.lit(name))
    write_rows(rows.sortWithinPartitions(PARTITION_COLUMN, "ts"), path)
    files.made(f"{path}/{name}")
    now = time.time()
    write_manifest(spark, path, Manifest(
        manifest.version + 1, [*manifest.merged, name], manifest.replaced | {f: now for f in crowded}))
    return crowded


def _stream_position(folder: str) -> tuple[str, int] | None:
    """The stream and number of a batch that a stream wrote, as only its last one can be written again."""
    stream, _, number = folder_name(folder).rpartition("-")
    return (stream, int(number)) if stream.startswith("stream-") and number.isdigit() else None


def remove_replaced(spark: SparkSession, path: str, keep_seconds: float = KEEP_SECONDS) -> list[str]:
    """Remove folders replaced more than ``keep_seconds`` ago; returns those that are left to be removed by others.

    Only folders that this process has written are removed. The manifest forgets
    removed folders, except those that a stream or a named batch may write again.
    """
    manifest = read_manifest(spark, path)
    due = [f for f, at in manifest.replaced.items() if at <= time.time() - keep_seconds]
    last: dict[str, int] = {}
    for stream, number in filter(None, map(_stream_position, manifest.replaced)):
        last[stream] = max(number, last.get(stream, 0))
    left, forgotten = [], set()
    for folder in due:
        if not files.remove(spark, f"{path}/{folder}", f"{path}/{folder_name(folder)}") and files.exists(spark, f"{path}/{folder}"):
            left.append(folder)
            continue
        position = _stream_position(folder)
        if position and position[1] < last[position[0]] or folder_name(folder).startswith(("append-", MERGED)):
            forgotten.add(folder)
    if forgotten:
        kept = {f: at for f, at in manifest.replaced.items() if f not in forgotten}
        present = {folder_name(f) for live in live_folders(spark, path, manifest).values() for f in live}
        write_manifest(spark, path, Manifest(manifest.version + 1, [m for m in manifest.merged if m in present], kept))
    return left


def compact_beside(spark: SparkSession, query, path: str, seconds: float = 1.0) -> DataFrame:
    """Compact the log again and again while a stream appends to it, and once it has ended; returns the log."""
    while not query.awaitTermination(seconds):
        compact_event_log(spark, path)
    compact_event_log(spark, path)
    return read_event_log(spark, path)
