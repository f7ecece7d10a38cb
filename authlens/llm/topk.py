"""Exact search for the vectors with the highest inner products, with a KD-tree per shard.

Median splits cut space into regions, and regions into shards of bounded size.
Each shard's tree is built and stored once. A query first asks the region that
can hold the best results. Its kth result there rules out all regions, and all
parts of other trees, whose boxes cannot beat it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Numbers that a shard's vectors may hold, and the queries that are sent to it together; vectors of a leaf.
CELLS, LEAF_ROWS = 1_280_000, 64
# Bounds of what is fitted on the driver: levels of splits, and numbers in the sample that they are fitted on.
MAX_LEVELS, SAMPLE_CELLS = 12, 4_000_000
# Queries whose bounds for all boxes are held at once.
TOGETHER = 500
LEAVES = "size int, shard long, region int, leaf int, ids array<long>, vectors array<long>, low array<long>, high array<long>"
RESULT = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.int64)


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats where all sums of products stay exact in them, which is faster, else as they are."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64), b.astype(np.float64)) if largest < 2 ** 52 else (a, b)


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that a vector in each box can have with each query."""
    queries, corners = _exact(queries, np.concatenate([low, high]))
    return np.maximum(queries, 0) @ corners[len(low):].T + np.minimum(queries, 0) @ corners[:len(low)].T


def _widest(vectors: np.ndarray) -> int:
    return int((vectors.max(axis=0).astype(np.float64) - vectors.min(axis=0)).argmax())


def _leaves(rows: pd.DataFrame) -> pd.DataFrame:
    """The leaves of one shard's tree from left to right: halves of halves along the widest side, each with its tight box."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
    parts = [np.argsort(ids, kind="stable")]
    while len(parts) * LEAF_ROWS < len(ids):
        ordered = [part[np.argsort(vectors[part, _widest(vectors[part])], kind="stable")] for part in parts]
        parts = [half for part in ordered for half in (part[:len(part) // 2], part[len(part) // 2:])]
    first = rows.iloc[0]
    return pd.DataFrame([(first["size"], first["shard"], first["region"], i, ids[part], vectors[part].ravel(),
                          vectors[part].min(axis=0), vectors[part].max(axis=0)) for i, part in enumerate(parts)],
                        columns=["size", "shard", "region", "leaf", "ids", "vectors", "low", "high"])


class KDTree:
    """A complete binary tree over stored leaves: node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, leaves: pd.DataFrame):
        leaves = leaves.sort_values("leaf")
        self.ids = leaves["ids"].to_list()
        self.starts = np.cumsum([0, *map(len, self.ids)]).tolist()
        self.vectors = np.concatenate(leaves["vectors"].to_list()).reshape(self.starts[-1], -1)
        self.low, self.high = _matrix(leaves["low"]), _matrix(leaves["high"])
        smallest = level = np.array([i.min() for i in self.ids])
        low, high = self.low, self.high
        while len(level) > 1:
            level, low, high = np.minimum(level[::2], level[1::2]), np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            smallest = np.concatenate([level, smallest])
            self.low, self.high = np.concatenate([low, self.low]), np.concatenate([high, self.high])
        self.smallest = smallest.tolist()

    def search(self, queries: np.ndarray, own: list[int], floors: list[tuple[int, int]], k: int) -> Iterator[list]:
        """For each query the best (score, -id), at most ``k``, other than ``own``.

        Nodes are opened from the best bound on, until it cannot beat the kth
        result. ``floors`` has the kth result known from other shards, if any.
        """
        inner, bounds = len(self.ids) - 1, _bounds(queries, self.low, self.high).tolist()
        vectors, queries = _exact(self.vectors, queries)
        for query, name, floor, bound in zip(queries, own, floors, bounds):
            best: list[tuple[int, int]] = []
            open_nodes = [(-bound[0], self.smallest[0], 0)]
            while open_nodes:
                value, smallest, node = heapq.heappop(open_nodes)
                if (-value, -smallest) <= (max(floor, best[0]) if len(best) == k else floor):
                    break
                if node < inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(open_nodes, (-bound[child], self.smallest[child], child))
                    continue
                leaf = node - inner
                ids, scores = self.ids[leaf], vectors[self.starts[leaf]:self.starts[leaf + 1]] @ query
                for at in np.lexsort((ids, -scores))[:k + 1].tolist():
                    found = int(scores[at]), -int(ids[at])
                    if found[1] == -name or found < floor:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            yield best


@dataclass
class Space:
    """Regions of the vectors of the most common length, by median splits; all other lengths share one further region.

    Region r has the shards from ``first[r]`` up to ``first[r + 1]``.
    """

    length: int
    sides: np.ndarray
    cuts: np.ndarray
    first: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, length: int, sample: np.ndarray, levels: int) -> Space:
        sides, cuts, parts = [], [], [sample]
        for node in range(2 ** levels - 1):
            part = parts[node]
            sides.append(_widest(part) if len(part) else 0)
            cuts.append(np.median(part[:, sides[-1]]) if len(part) else 0)
            right = part[:, sides[-1]] > cuts[-1]
            parts += [part[~right], part[right]]
        return cls(length, np.array(sides, np.int64), np.array(cuts))

    def regions(self, vectors: pd.Series) -> np.ndarray:
        node, usual = np.zeros(len(vectors), np.int64), (vectors.map(len) == self.length).to_numpy()
        if usual.any():
            rows, at = _matrix(vectors[usual]), np.zeros(usual.sum(), np.int64)
            while len(self.sides) and at[0] < len(self.sides):  # all rows are on the same level
                at = 2 * at + 1 + (rows[np.arange(len(at)), self.sides[at]] > self.cuts[at])
            node[usual] = at - len(self.sides)
        return np.where(usual, node, len(self.sides) + 1)

    def visits(self, vectors: pd.Series, floors: pd.Series) -> list[np.ndarray]:
        """Shards that can hold a result of at least the floor; without a floor, those of the most promising region."""
        other = np.arange(self.first[-2], self.first[-1])
        found, usual = [other] * len(vectors), np.flatnonzero(vectors.map(len) == self.length)
        for begin in range(0, len(usual), TOGETHER):
            some = usual[begin:begin + TOGETHER]
            for i, bound in zip(some, _bounds(_matrix(vectors.iloc[some]), self.low, self.high)):
                open_regions = [bound.argmax()] if pd.isna(floors.iloc[i]) else np.flatnonzero(bound >= floors.iloc[i])
                found[i] = np.concatenate([np.arange(self.first[r], self.first[r + 1]) for r in open_regions] or [other[:0]])
        return found


def _split(vectors: DataFrame) -> tuple[Space, DataFrame]:
    """Fit regions on a sample, and give every vector its region and shard."""
    lengths = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    length, rows = lengths["size"], lengths["count"]
    levels = min(MAX_LEVELS, int(np.ceil(np.log2(max(rows * length / CELLS, 1)))))
    wanted = max(SAMPLE_CELLS // length, 1)
    usual = vectors.where(F.col("size") == length)
    sample = (usual.where(F.pmod(F.xxhash64("hash"), F.lit(rows)) < 2 * wanted).limit(wanted).select("vector").toPandas()
              if levels else pd.DataFrame({"vector": []}))
    space = Space.fit(length, _matrix(sample["vector"]) if len(sample) else np.zeros((0, length), np.int64), levels)

    @F.pandas_udf("int")
    def region(vector: pd.Series) -> pd.Series:
        return pd.Series(space.regions(vector))

    placed = stored(vectors.withColumn("region", region("vector")), "regions")
    held = np.zeros(2 ** levels + 1, np.int64)
    for row in placed.groupBy("region").agg(F.sum("size").alias("cells")).collect():  # one row per region
        held[row["region"]] = row["cells"]
    parts = held // CELLS + 1
    space.first = np.concatenate([[0], np.cumsum(parts)])
    start, count = (F.element_at(F.lit(a.tolist()), F.col("region") + 1) for a in (space.first, parts))
    return space, placed.withColumn("shard", (start + F.pmod("hash", count)).cast("long"))


def _boxes(space: Space, leaves: DataFrame) -> None:
    """Fill in the tight box of each region; one without vectors can hold nothing."""
    sides = leaves.where(F.col("size") == space.length).select(
        "region", F.posexplode(F.arrays_zip("low", "high")).alias("side", "span"))
    boxes = (sides.groupBy("region", "side").agg(F.min("span.low").alias("low"), F.max("span.high").alias("high"))
             .groupBy("region").agg(F.array_sort(F.collect_list(F.struct("side", "low", "high"))).alias("sides"))
             .select("region", "sides.low", "sides.high").orderBy("region").toPandas())
    regions = boxes["region"].to_numpy()
    # Regions without vectors have no box, and are left out of the numbering.
    space.first = np.concatenate([space.first[regions], space.first[-2:]])
    space.low, space.high = _matrix(boxes["low"]), _matrix(boxes["high"])


def _searched(leaves: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each shard for each query that visits it.

    Many visitors of one shard are dealt into blocks. Its tree is sent once per
    block, which never outweighs the queries in it, and not at all without any.
    """
    def search(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        found = KDTree(tree) if len(tree) and len(asked) else None
        for begin in range(0, len(asked) if found else 0, TOGETHER):
            some = asked.iloc[begin:begin + TOGETHER]
            names, floors = some["id"].tolist(), list(zip(some["floor_score"].tolist(), (-some["floor_id"]).tolist()))
            for name, best in zip(names, found.search(_matrix(some["vector"]), names, floors, k)):
                rows.extend((name, -negative, score) for score, negative in best)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    visits = stored(visits, "visits")
    blocks = visits.groupBy("size", "shard").agg(F.floor(F.sum("size") / CELLS + 1).alias("blocks"))
    key = ["size", "shard", "block"]
    trees = leaves.join(blocks, ["size", "shard"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    asked = visits.join(blocks, ["size", "shard"]).withColumn("block", F.pmod(F.xxhash64("hash"), "blocks")).drop("blocks")
    return trees.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, RESULT)


def _best(results: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return results.withColumn("rank", rank).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs have a long ``id`` and an array<long> ``vector``. Ties go to
    the smaller id, and a query never finds the vector of its own id. Rows
    with a null id or component, or a null or empty vector, take no part,
    repeated rows count once, and vectors meet only those of their own length.
    The absolute values of the products of two vectors must add up to a long.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("id").cast("long").alias("id"), "vector").dropna()
                .where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).distinct()
                .withColumns({"size": F.size("vector"), "hash": F.xxhash64("id")}))

    vectors, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space, placed = _split(vectors)
    leaves = stored(placed.groupBy("size", "shard").applyInPandas(_leaves, LEAVES), "leaves")
    _boxes(space, leaves)

    @F.pandas_udf("array<long>")
    def shards(vector: pd.Series, floor: pd.Series) -> pd.Series:
        return pd.Series(space.visits(vector, floor))

    none = {"floor_score": -2 ** 63, "floor_id": 2 ** 63 - 1}
    # The first search takes one shard of the best region, as a large region can have many.
    home = queries.withColumn("open", shards("vector", F.lit(None).cast("long")))
    home = stored(home.withColumn("shard", F.element_at("open", (F.pmod("hash", F.size("open")) + 1).cast("int"))).drop("open"), "first-shards")
    first = stored(_searched(leaves, home.withColumns({c: F.lit(v).cast("long") for c, v in none.items()}), k), "first-results")
    kth = _best(first, k).where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("floor_score"), F.col("vec_id").alias("floor_id"))
    bounded = home.withColumnRenamed("shard", "home").join(kth, "id", "left").fillna(none)
    others = bounded.withColumn("shard", F.explode(shards("vector", "floor_score"))).where("shard <> home").drop("home")
    return _best(first.union(_searched(leaves, others, k)), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
