"""The append-only, date-partitioned sign-in event log."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from authlens import schemas
from authlens.functions.timecols import micros, shift
from authlens.sources import files

PARTITION_COLUMN = "event_date"
BATCH_COLUMN = "batch"
# Names of merged batches start like this; manifests lie in a folder that Spark does not take for data.
MERGED, MANIFESTS = "merged-", "_manifests"
WRITERS, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 64
# How Spark names the folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC calendar date of ``ts`` as ``event_date``."""
    return events.withColumn(PARTITION_COLUMN, F.to_date(F.col("ts")))


@dataclass(frozen=True)
class Manifest:
    """Which folders of the log count: all but the ``replaced`` ones and merged batches that are not listed.

    ``replaced`` maps folders (``event_date=.../batch=...``) to when they were
    replaced, in epoch seconds.
    """

    version: int = 0
    merged: list[str] = field(default_factory=list)
    replaced: dict[str, float] = field(default_factory=dict)

    def shows(self, folder: str) -> bool:
        name = folder_name(folder)
        return folder not in self.replaced and (not name.startswith(MERGED) or name in self.merged)


def folder_name(folder: str) -> str:
    """The batch that a folder of the log belongs to."""
    return folder.rpartition("=")[2]


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The newest complete manifest of the log; an empty one if it has never been compacted."""
    for name in reversed(files.names(spark, f"{path}/{MANIFESTS}")):
        try:
            return Manifest(**json.loads(files.read_text(spark, f"{path}/{MANIFESTS}/{name}")))
        except ValueError:  # still being written
            continue
    return Manifest()


def write_manifest(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Switch readers to a new manifest; fails if its version exists."""
    files.write_new(spark, f"{path}/{MANIFESTS}/{manifest.version:012d}.json", json.dumps(asdict(manifest)))


def write_rows(rows: DataFrame, path: str) -> None:
    """Write rows that carry their date and batch; folders that exist are replaced.

    A task keeps a file open for each of its dates, up to ``OPEN_FILES``, so its rows need no sort by date.
    """
    conf = rows.sparkSession.conf
    before = conf.get(WRITERS)
    conf.set(WRITERS, OPEN_FILES)
    try:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
             .partitionBy(PARTITION_COLUMN, BATCH_COLUMN).parquet(path))
    finally:
        conf.set(WRITERS, before)


def append_events(events: DataFrame, path: str, batch: str | None = None, fresh: bool = False) -> None:
    """Append rows to the event log at ``path``, creating it when absent.

    No de-duplication: replayed rows are stored again. The log is Parquet
    partitioned by ``event_date``, so time-bounded scans prune whole days, and
    below that by ``batch``. Writing a named batch again replaces it, so a
    retried write leaves its rows once, also when they have been compacted
    meanwhile; without a name every call is a batch of its own. ``fresh`` says
    that a named batch was never tried before. Streams and batch jobs may write
    to the same log.

    Each task writes its own rows as it reads them. There is no shuffle, which
    would send a whole busy day to one task, and no sort.
    """
    name = batch or f"append-{uuid.uuid4().hex}"
    rows = with_event_date(events.select(*schemas.EVENT_COLUMNS)).withColumn(BATCH_COLUMN, F.lit(name))
    write_rows(rows, path)
    if fresh or not batch:
        files.made(f"{path}/{name}")


def _folder() -> Column:
    """The folder that a row of the log lies in."""
    date = F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(NO_DATE))
    return F.concat(F.lit(f"{PARTITION_COLUMN}="), date, F.lit(f"/{BATCH_COLUMN}="), F.col(BATCH_COLUMN))


def _all_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*schemas.EVENT_LOG.fields, StructField(BATCH_COLUMN, StringType())])).parquet(path)


def read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The rows of some folders of the log."""
    return _all_rows(spark, path).where(_folder().isin(folders)).select(*schemas.EVENT_LOG.names)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The event log with its declared schema, ``event_date`` included.

    The manifest is read before the files are listed. The conditions concern
    folders only, so replaced and unfinished ones are never opened.
    """
    manifest = read_manifest(spark, path)
    rows = _all_rows(spark, path)
    if manifest.version:
        rows = rows.where(~F.col(BATCH_COLUMN).startswith(MERGED) | F.col(BATCH_COLUMN).isin(manifest.merged))
    if manifest.replaced:
        rows = rows.where(~_folder().isin(list(manifest.replaced)))
    return rows.select(*schemas.EVENT_LOG.names)


def window_filter(events: DataFrame, as_of, lookback="60 minutes", with_dates: bool = False) -> DataFrame:
    """Rows with ``as_of - lookback <= ts <= as_of``.

    With ``with_dates`` the matching ``event_date`` range is stated as well,
    so a partitioned log skips every other day.
    """
    hi = F.lit(as_of).cast("timestamp")
    lo = shift(hi, -micros(lookback))
    cond = (F.col("ts") >= lo) & (F.col("ts") <= hi)
    if with_dates:
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        as_of = as_of.astimezone(dt.timezone.utc)
        first_day = (as_of - dt.timedelta(microseconds=micros(lookback))).date()
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(first_day)) & (
            F.col(PARTITION_COLUMN) <= F.lit(as_of.date()))
    return events.where(cond)


def recent_events(log: DataFrame, as_of, lookback="60 minutes") -> DataFrame:
    """Events of the trailing window before ``as_of``, each event id once.

    ``log`` is the partitioned event log; the date predicate prunes partitions
    and the time predicate is pushed into the Parquet scan. An empty window
    gives no rows with the same columns.
    """
    return (window_filter(log, as_of, lookback, with_dates=True)
            .select(*schemas.EVENT_COLUMNS)
            .dropDuplicates(["id"]))
