"""Approximate search for nearest vectors that reads only as many dimensions as it needs.

Vectors are dealt to lists by their nearest centre, and lists to shards. Each
query probes the lists whose centres are nearest to it, and visits a shard once
for all of its lists there. Vectors are turned by a random rotation and kept in
blocks of columns. After each block, a test on the partial distance abandons
the candidates that are all but certain to miss the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Vectors per list and per shard, and queries that one task compares with a shard.
LIST_ROWS, SHARD_ROWS, QUERY_ROWS = 500, 100_000, 20_000
# Bounds of what is fitted on the driver: centres, and sampled vectors for each of them.
MAX_LISTS, SAMPLE_PER_LIST, TURNS = 4096, 32, 8
# Queries whose true neighbours tell how many lists to probe.
TRIED = 128
# Shares of the dimensions after which candidates are tested, and how many standard deviations a partial distance must be too large by.
TESTS, CERTAINTY = (0.5, 0.75, 1.0), 2.5
# Queries whose first column block is compared with all vectors at once.
TOGETHER = 64
FOUND = "query_id long, vec_id long, score double"


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same for equal rows wherever they stand."""
    return (rows * query).sum(axis=1)


@dataclass
class Lists:
    """Centres of the lists, the rotation of all vectors, and (once known) each list's rows, first shard and number of shards."""

    centres: np.ndarray
    rotation: np.ndarray
    sizes: np.ndarray | None = None
    first: np.ndarray | None = None
    shards: np.ndarray | None = None

    def deal(self, sizes: np.ndarray) -> None:
        """Fill shards with whole lists; a list that is larger than a shard gets several of its own."""
        self.sizes, self.shards = sizes, np.maximum(-(-sizes // SHARD_ROWS), 1)
        self.first, shard, held = np.zeros(len(sizes), np.int64), 0, 0
        for i, (size, parts) in enumerate(zip(sizes.tolist(), self.shards.tolist())):
            if held and held + size > SHARD_ROWS:
                shard, held = shard + 1, 0
            self.first[i], held = shard, held + size
            if parts > 1:
                shard, held = shard + parts, 0

    def visits(self, order: np.ndarray) -> list[dict]:
        """The shards that hold some lists, in the lists' order, each with its lists."""
        found: dict[int, list[int]] = {}
        for i in order.tolist():
            for part in range(int(self.shards[i])):
                found.setdefault(int(self.first[i]) + part, []).append(i)
        return [{"shard": shard, "lists": lists} for shard, lists in found.items()]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres ** 2).sum(axis=1) - 2 * rows @ self.centres.T, axis=1)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """For each query, all lists by falling inner product with their centre."""
        return np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")


def _fitted(sample: np.ndarray, lists: int) -> Lists:
    """Centres by k-means on a sample, from a fixed start."""
    centres = sample[:lists].copy()
    random = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))
    for _ in range(TURNS):
        owner = Lists(centres, rotation).nearest(sample)
        for i in range(len(centres)):
            if len(own := sample[owner == i]):
                centres[i] = own.mean(axis=0)
    return Lists(centres, rotation)


def column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    """Rotated vectors cut into blocks of columns, one for each test."""
    return [np.ascontiguousarray(b) for b in np.split(rotated, [math.ceil(t * rotated.shape[1]) for t in TESTS[:-1]], axis=1)]


def first_distances(block: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of all queries to all vectors in the first block's dimensions."""
    part = queries[:, :block.shape[1]]
    return (part ** 2).sum(axis=1)[:, None] + (block ** 2).sum(axis=1) - 2 * part @ block.T


def scan(alive: np.ndarray, partial: np.ndarray, blocks: list[np.ndarray], norms: np.ndarray, query: np.ndarray,
         rotated: np.ndarray, floor: float) -> np.ndarray:
    """Those of the vectors ``alive`` that may have an inner product of ``floor`` or more with the query.

    Such a vector lies within a certain distance of the query. After a random
    rotation, the share of a squared distance that falls on some of the
    dimensions follows a beta distribution. A candidate is abandoned if its
    ``partial`` distance would be an outlier for one within the limit.
    """
    if floor == -math.inf:
        return alive
    limit, size, seen = norms[alive] + query @ query - 2 * floor, len(query), 0
    for i, block in enumerate(blocks):
        if i:
            partial = partial + ((block[alive] - rotated[seen:seen + block.shape[1]]) ** 2).sum(axis=1)
        seen += block.shape[1]
        share = seen / size + CERTAINTY * math.sqrt(2 * seen * (size - seen) / (size + 2)) / size
        passed = partial <= limit * share + 1e-9 * (1 + norms[alive])
        alive, partial, limit = alive[passed], partial[passed], limit[passed]
    return alive


def _searched(vectors: DataFrame, queries: DataFrame, lists, k: int) -> DataFrame:
    """The ``k`` best vectors of each shard for each query sent there, if they reach the query's floor."""

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(held) and len(asked):
            held = held.sort_values("list")
            ids, rows = held["id"].to_numpy(), _rows(held["vector"])
            starts = np.searchsorted(held["list"].to_numpy(), np.arange(len(lists.value.centres) + 1))
            blocks = column_blocks(rows @ lists.value.rotation)
            norms, queries = (rows ** 2).sum(axis=1), _rows(asked["vector"])
            turned = queries @ lists.value.rotation
            for i, (name, floor, probed) in enumerate(zip(asked["id"], asked["floor"], asked["lists"])):
                if i % TOGETHER == 0:
                    partial = first_distances(blocks[0], turned[i:i + TOGETHER])
                query, rotated, near = queries[i], turned[i], partial[i % TOGETHER]
                floor = -math.inf if math.isnan(floor) else floor
                best, scores = np.zeros(0, np.int64), np.zeros(0)
                # The nearest list first; its results bound the search of the others.
                for part in (probed[:1], probed[1:]):
                    places = np.concatenate([np.zeros(0, np.int64), *[np.arange(starts[j], starts[j + 1]) for j in part]])
                    at = scan(places, near[places], blocks, norms, query, rotated, floor)
                    at = at[ids[at] != name]
                    best, scores = np.append(best, at), np.append(scores, _products(rows[at], query))
                    first = np.lexsort((ids[best], -scores))[:k]
                    best, scores = best[first], scores[first]
                    floor = max(floor, scores[-1]) if len(scores) == k else floor
                results.append(pd.DataFrame({"query_id": name, "vec_id": ids[best], "score": scores})[scores >= floor])
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["shard", "turn"]
    return vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _probes(vectors: DataFrame, queries: DataFrame, lists: Lists, k: int, recall: float) -> int:
    """How many lists hold the share ``recall`` of the true neighbours, judged by some queries against all vectors."""
    tried = queries.orderBy(F.xxhash64("id"), "id").limit(TRIED).toPandas()
    if tried.empty:
        return 1
    names, asked = tried["id"].to_numpy(), _rows(tried["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast((names, asked))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, asked = shared.value
        for batch in batches:
            ids, home = batch["id"].to_numpy(), batch["list"].to_numpy()
            for name, scores in zip(names, asked @ _rows(batch["vector"]).T):
                scores[ids == name] = -math.inf
                first = np.argsort(-scores)[:k]
                yield pd.DataFrame({"query_id": name, "vec_id": home[first], "score": scores[first]})

    true = _best(vectors.select("id", "vector", "list").mapInPandas(compare, FOUND).where("score > double('-inf')"), k).toPandas()
    place = np.argsort(lists.order(asked), axis=1)
    at = {name: place[i] for i, name in enumerate(names.tolist())}
    needed = np.sort([at[q][home] for q, home in zip(true["query_id"], true["vec_id"])])
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1 if len(needed) else 1


def _nearest(vectors: DataFrame, queries: DataFrame, k: int, recall: float) -> DataFrame:
    """Results for vectors and queries of one length."""
    spark, count = vectors.sparkSession, vectors.count()
    size = min(count // LIST_ROWS + 1, MAX_LISTS)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(size * SAMPLE_PER_LIST).toPandas()
    lists = _fitted(_rows(sample["vector"]), size)
    centres = spark.sparkContext.broadcast(lists)
    home = F.pandas_udf(lambda rows: pd.Series(centres.value.nearest(_rows(rows))), "int")
    listed = stored(vectors.withColumn("list", home("vector")), "listed-vectors")
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}
    lists.deal(np.array([sizes.get(i, 0) for i in range(size)]))
    probes = _probes(listed, queries, lists, k, recall)
    shared = spark.sparkContext.broadcast(lists)

    @F.pandas_udf("array<struct<shard:int,lists:array<int>>>")
    def visits(rows: pd.Series) -> pd.Series:
        order = shared.value.order(_rows(rows))
        # Lists that are too small to fill the results do not count.
        enough = (np.cumsum(shared.value.sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([shared.value.visits(o[:max(probes, n)]) for o, n in zip(order, enough)])

    asked = stored(queries.withColumn("visits", visits("vector")), "queries")
    # A shard meets its queries in turns of bounded size.
    turns = F.broadcast(stored(asked.select(F.explode("visits.shard").alias("shard")).groupBy("shard").agg(
        (F.count("*") / QUERY_ROWS + 1).cast("int").alias("turns")), "turns"))
    homes = spark.createDataFrame(pd.DataFrame({"list": np.arange(size), "first": lists.first, "shards": lists.shards}))
    held = (listed.join(F.broadcast(homes), "list").withColumn("shard", (F.col("first") + F.pmod(F.xxhash64("id"), "shards")).cast("int"))
            .join(turns, "shard").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
            .select("id", "vector", "list", "shard", "turn"))

    def sent(rows: DataFrame) -> DataFrame:
        return (rows.select("id", "vector", "floor", "visit.*").join(turns, "shard")
                .withColumn("turn", F.pmod(F.xxhash64("id"), "turns").cast("int")).drop("turns"))

    first = asked.select("id", "vector", F.lit(None).cast("double").alias("floor"), F.col("visits")[0].alias("visit"))
    found = stored(_searched(held, sent(first), shared, k), "nearest-shard")
    if lists.first.max() + lists.shards[-1] == 1:
        return found
    floors = _best(found, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    others = asked.join(floors, "id", "left").withColumn("visit", F.explode(F.slice("visits", F.lit(2), F.size("visits"))))
    return found.union(_searched(held, sent(others), shared, k))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs have a long ``id`` and a ``vector`` of numbers. ``recall`` is the
    share of true neighbours to find; the number of lists to probe is chosen for
    it by comparing some queries with all vectors. Scores are exact, ties go to
    the smaller id, and a query never finds the vector of its own id.

    Rows with a null id take no part, nor do vectors that are null, empty, all zero
    or hold a null or non-finite component. Repeated rows count once, and vectors
    meet only those of their own length. Lists grow once there are more than
    ``MAX_LISTS`` times ``LIST_ROWS`` vectors, and the work for a query with them.
    """
    def usable(df: DataFrame) -> DataFrame:
        number = df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return number.dropna().where(finite & F.exists("vector", lambda x: x != 0)).distinct()

    vectors, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for row in queries.select(F.size("vector").alias("size")).distinct().join(
            vectors.select(F.size("vector").alias("size")).distinct(), "size").collect():
        same = F.size("vector") == row["size"]
        found = found.union(_nearest(vectors.where(same), queries.where(same), k, recall))
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
