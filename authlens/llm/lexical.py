"""Ranked search of long item texts among documents, with term partitions in a pipeline.

Documents are indexed in blocks. The terms of all items are dealt to owners, the
rarest terms to the first. For each block, a bundle per item carries the scores
of the documents found so far from owner to owner. Each adds what its terms
contribute and drops documents that can no longer reach the block's best ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import free_name, stored

# ASCII letters and digits, and everything beyond ASCII, as UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
OWNERS = 4
# Postings after which a block of documents is closed.
BLOCK_POSTINGS = 2_000_000
# Bytes of item texts searched in one pass over the documents.
PASS_BYTES = 8_000_000
# No term contributes this much or more per unit of its weight.
UNIT = 1_000_000

INDEX = "block long, term int, positions array<int>, counts array<int>, ids array<long>, lengths array<long>"
BUNDLE = "block long, item int, positions array<int>, scores array<long>"
FOUND = "item int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8. Only A-Z are lower-cased."""
    return TERM.findall(text.lower())


@dataclass
class Block:
    """An inverted index of some documents: which documents hold a term, and how often."""

    ids: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    def add(self, name: int, text: bytes, known: dict[bytes, int]) -> None:
        words = terms_of(text)
        held = Counter(map(known.get, words))
        held.pop(None, None)
        self.terms.extend(held)
        self.counts.extend(held.values())
        self.positions.extend([len(self.ids)] * len(held))
        self.ids.append(name)
        self.lengths.append(len(words))

    def rows(self, name: int) -> pa.RecordBatch:
        """One row per term, and one without a term that lists the documents."""
        terms = np.array(self.terms, np.int32)
        order = np.argsort(terms, kind="stable")
        held, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts, len(terms)).astype(np.int32)

        def lists(values: list[int], kind: str) -> pa.Array:
            flat = np.array(values, kind)[order]
            return pa.ListArray.from_arrays(np.append(ends, ends[-1]), flat)

        size, nothing = len(held), pa.nulls(len(held), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([
            pa.array([name] * (size + 1), pa.int64()), pa.array([*held.tolist(), None], pa.int32()),
            lists(self.positions, "int32"), lists(self.counts, "int32"),
            *[pa.concat_arrays([nothing, pa.array([v], pa.list_(pa.int64()))]) for v in (self.ids, self.lengths)],
        ], names=["block", "term", "positions", "counts", "ids", "lengths"])


def _indexed(docs: DataFrame, id_column: str, text_column: str, known: dict[bytes, int]) -> DataFrame:
    """Postings of the known terms in all documents, in blocks of bounded size."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, closed, task = Block(), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                block.add(name, text or b"", shared.value)
                if len(block.terms) >= BLOCK_POSTINGS:
                    yield block.rows(task + closed)
                    block, closed = Block(), closed + 1
        if block.ids:
            yield block.rows(task + closed)

    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return stored(texts.mapInArrow(index, INDEX), "postings")


@dataclass
class Plan:
    """What the owners need to know: corpus totals, each term's weight and owner, and the terms of the items."""

    documents: int
    total: int
    weights: np.ndarray
    owners: np.ndarray
    items: list[np.ndarray]

    def bound(self, item: int, owner: int) -> int:
        """More than any document can still gain for ``item`` after ``owner``."""
        terms = self.items[item]
        return int(self.weights[terms[self.owners[terms] > owner]].sum()) * UNIT


def _planned(postings: DataFrame, items: list[np.ndarray], terms: int) -> Plan:
    """Weigh the terms by how many documents hold them and deal them to owners, the rarest first."""
    documents, total = postings.where("term is null").select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(terms, np.int64)
    for term, count in postings.where("term is not null").groupBy("term").agg(F.sum(F.size("positions"))).collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    before = np.zeros(terms, np.int64)
    order = np.argsort(held, kind="stable")
    before[order] = np.cumsum(held[order]) - held[order]
    return Plan(documents, total, weights, before * OWNERS // max(int(held.sum()), 1), items)


def _best(scores: np.ndarray, bound: int, k: int) -> np.ndarray:
    """Where a document can still be one of the ``k`` best if each may gain up to ``bound``."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores + bound >= np.partition(scores, -k)[-k])


def _add_owner(bundles: DataFrame, postings: DataFrame, plan, owner: int, k: int) -> DataFrame:
    """Send every block's bundles through ``owner``, which adds the contributions of its terms."""

    def add(carried: pa.Table, held: pa.Table) -> pa.Table:
        own = plan.value
        listing = held.filter(pc.is_null(held["term"]))
        lengths = listing["lengths"][0].values.to_numpy()
        norm = 50 + (50 * lengths * own.documents) // max(own.total, 1)
        found, contributions = {}, {}
        for row in held.filter(pc.is_valid(held["term"])).select(["term", "positions", "counts"]).to_batches():
            for term, at, count in zip(row[0].to_pylist(), row[1], row[2]):
                at, count = at.values.to_numpy(), count.values.to_numpy().astype(np.int64)
                contributions[term] = at, own.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[at]))
        for item, at, scores in zip(carried["item"].to_pylist(), carried["positions"], carried["scores"]):
            found[item] = at.values.to_numpy(), scores.values.to_numpy()
        rows = []
        for item, terms in enumerate(own.items):
            scores = np.zeros(len(lengths), np.int64)
            if item in found:
                scores[found[item][0]] = found[item][1]
            for term in terms[own.owners[terms] == owner].tolist():
                if term in contributions:
                    at, gained = contributions[term]
                    scores[at] += gained
            at = np.flatnonzero(scores)
            at = at[_best(scores[at], own.bound(item, owner), k)]
            if len(at):
                rows.append((item, at.astype(np.int32), scores[at]))
        name = held["block"][0].as_py()
        return pa.table([pa.array([name] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
                         pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                         pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["block", "item", "positions", "scores"])

    return bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(add, BUNDLE)


def _named(bundles: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each bundle, by name; equal scores go to smaller names."""

    def select(carried: pa.Table, listing: pa.Table) -> pa.Table:
        ids = listing["ids"][0].values.to_numpy()
        columns = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item, at, scores in zip(carried["item"].to_pylist(), carried["positions"], carried["scores"]):
            names, scores = ids[at.values.to_numpy()], scores.values.to_numpy()
            first = np.lexsort((names, -scores))[:k]
            for column, values in zip(columns, (np.full(len(first), item, np.int32), names[first], scores[first])):
                column.append(values)
        return pa.table([np.concatenate(c) for c in columns], names=["item", "doc_id", "score"])

    listing = postings.where("term is null").select("block", "ids")
    return bundles.groupBy("block").cogroup(listing.groupBy("block")).applyInArrow(select, FOUND)


def _search(docs: DataFrame, asked: list[tuple[int, bytes]], id_column: str, text_column: str, k: int) -> DataFrame:
    """The ``k`` best documents for each numbered item text, from one pass over the documents."""
    spark = docs.sparkSession
    known: dict[bytes, int] = {}
    items = [np.array(sorted({known.setdefault(t, len(known)) for t in terms_of(text)}), np.int64) for _, text in asked]
    postings = _indexed(docs, id_column, text_column, known)
    plan = _planned(postings, items, len(known))
    shared = spark.sparkContext.broadcast(plan)
    owners = spark.createDataFrame(pd.DataFrame({"of": np.arange(len(known)), "owner": plan.owners}))
    dealt = postings.join(F.broadcast(owners), F.col("term") == F.col("of"), "left").drop("of")
    bundles = spark.createDataFrame([], BUNDLE)
    for owner in range(OWNERS):
        own = dealt.where(F.col("term").isNull() | (F.col("owner") == owner)).drop("owner")
        bundles = _add_owner(bundles, own, shared, owner, k)
    numbers = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(asked)], "item int, number long")
    return _named(bundles, postings, k).join(F.broadcast(numbers), "item").select("number", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id",
                     text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The ``k`` documents that match each item best, as (item, rank, document, score); fewer if fewer share a term.

    A document's score sums, over the item's distinct terms, the term's weight
    times a share that grows with its occurrences and shrinks with the
    document's length. All of it is whole numbers, so results never depend on the
    order of work. Equal scores go to smaller ids.

    Null and empty texts have no terms. Documents without an id take no part.
    Repeated documents count each time, repeated items once. The items are
    searched in passes of bounded size, each with one pass over the documents.
    """
    spark = docs.sparkSession
    distinct = stored(items.select(F.col(item_column).alias("name"), F.col(text_column).alias("text")).distinct()
                      .withColumn("number", F.xxhash64("name", "text")), "items")
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    results = []
    for turn in range(passes):
        asked = distinct.where(F.pmod("number", F.lit(passes)) == turn).select("number", F.col("text").cast("binary")).collect()
        wanted = [(number, bytes(text)) for number, text in asked if text]
        if wanted:
            results.append(stored(_search(docs, wanted, id_column, text_column, k), "ranked"))
    found = spark.createDataFrame([], "number long, doc_id long, score long")
    for part in results:
        found = found.union(part)
    rank = F.expr("row_number() over (partition by number order by score desc, doc_id)")
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    name = free_name(distinct, item_column)
    return best.join(distinct.select("number", F.col("name").alias(name)), "number").select(
        F.col(name).alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")
