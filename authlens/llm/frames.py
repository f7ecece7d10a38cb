"""Helpers shared by the corpus operators: tables, intermediate results, column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.session import checkpoint_dir, prepare
from authlens.sources.tables import table_path

# Rows handed to a Python worker at once. Documents can be long, so batches stay small.
BATCH_ROWS = "1000"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, with the session set up for jobs on long texts."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(table_path(data_dir, name))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new location under the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Later steps then start from files. They neither repeat the work nor depend
    on executors that may be gone, and adaptive execution knows the sizes.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(id_column: str, folds: int = 5) -> Column:
    """Fold number of a row, from the CRC-32 of its id as text (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))
