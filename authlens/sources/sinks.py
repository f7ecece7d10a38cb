"""Output tables: snapshots, alerts, the notification outbox and per-batch stream output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.session import job_dir

BATCH_COLUMN = "batch_id"


def append_table(rows: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``, creating it when absent."""
    rows.write.mode("append").option("compression", "zstd").parquet(path)


def write_outbox(messages: DataFrame, path: str) -> None:
    """Store rendered notifications (payload and fallback text) in the outbox table."""
    append_table(messages, path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing an earlier attempt.

    Used from ``foreachBatch``: a batch retried after a failure overwrites
    its partition instead of appending its rows a second time, also when it
    has no rows any more.
    """
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as written."""
    return spark.read.parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that later steps start from files."""
    path = job_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
