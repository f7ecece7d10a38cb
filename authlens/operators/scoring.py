"""Isolation-forest scoring of many series in one Spark job.

Series are hash-partitioned by their keys and sorted by bucket inside each
partition; ``mapInPandas`` then hands Arrow batches of whole series to the
vectorized forest in ``authlens.operators.forest``. A series must fit in one
task: the windows scored here are bounded (a trailing hour holds at most 61
one-minute buckets), whatever the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.operators import forest
from authlens.operators.series import FEATURES, sanitize_features

# Ship the forest code with the function, so Python workers need no install.
cloudpickle.register_pickle_by_value(forest)


def isolation_scores(series: DataFrame, keys: Sequence[str] = (), trees: int = 100, seed: int = 42,
                     min_rows: int = 10, max_samples: int = 256,
                     features: Sequence[str] = FEATURES) -> DataFrame:
    """``series`` plus ``anom_score``: one forest per series, fitted on and scoring its own buckets.

    Higher is more unusual; a series with fewer than ``min_rows`` buckets
    scores 0.0 throughout. Features are sanitized first (NaN 0, +/-inf +/-1e9).
    """
    keys = list(keys)
    feats = list(features)
    timestamps = [f.name for f in series.schema.fields if isinstance(f.dataType, T.TimestampType)]
    clean = sanitize_features(series.select(*keys, "bucket", *[c for c in series.columns
                                                                if c not in keys and c != "bucket"]))
    wire = clean.select(*[F.unix_micros(c).alias(c) if c in timestamps else F.col(c) for c in clean.columns],
                        *[F.col(c).alias(f"_f_{c}") for c in feats])
    # An explicit count: the input is small after aggregation and would
    # otherwise be coalesced into one task, while scoring is CPU-bound.
    # The session's shuffle setting follows the data; the parallelism of the
    # moment may be low when executors are allocated on demand.
    spark = series.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wire = wire.repartition(parts, *[F.col(k) for k in keys]) if keys else wire.repartition(1)
    wire = wire.sortWithinPartitions(*keys, "bucket")
    out_schema = T.StructType(wire.schema.fields + [T.StructField("anom_score", T.DoubleType())])
    f_cols = [f"_f_{c}" for c in feats]

    def score(batches):
        for frame in forest.score_frames(batches, keys, f_cols, trees, seed, min_rows, max_samples):
            yield frame

    scored = wire.mapInPandas(score, out_schema)
    original = {f.name: f.dataType for f in series.schema.fields}
    return scored.select(
        *[(F.timestamp_micros(c) if c in timestamps else F.col(c).cast(original[c])).alias(c)
          for c in series.columns],
        "anom_score")
