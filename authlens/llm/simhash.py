"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.operators.components import connected_components
from authlens.llm.frames import stored

BITS = 64
HASH_SEED = 42
ALL = np.uint64(2**64 - 1)
# Children of an index node.
FAN_OUT = 8
# Fingerprints that share a key, beyond which the key gets more bits.
MAX_SHARED = 8192
# Queries searched at once; one has at most 2,081 neighbours within two bits.
QUERY_ROWS = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint column of a text column; null counts as the empty text."""

    @F.arrow_udf("long")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in batch], pa.int64())

    return compute(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray code sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order.

    Neighbours in that order agree in most bits. Each node keeps the mask of
    the bits that all of its fingerprints share, and their pattern. A search
    adds up the differences in the bits that each level newly fixes and drops
    a whole node when the sum passes the limit.
    """

    def __init__(self, prints: np.ndarray):
        """``prints`` must be ordered already; the index keeps their positions."""
        masks, patterns = np.full(len(prints), ALL), prints
        self.levels = [(masks, patterns)]
        while len(patterns) > FAN_OUT:
            cuts = np.arange(0, len(patterns), FAN_OUT)
            first = np.repeat(patterns[cuts], np.diff(np.append(cuts, len(patterns))))
            masks = np.bitwise_and.reduceat(masks & ~(patterns ^ first), cuts)
            patterns = patterns[cuts] & masks
            self.levels.append((masks, patterns))

    def search(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query position, fingerprint position) within ``limit`` bits."""
        masks, patterns = self.levels[-1]
        query = np.repeat(np.arange(len(queries)), len(patterns))
        node = np.tile(np.arange(len(patterns)), len(queries))
        known = np.zeros(len(node), np.uint64)
        differ = np.zeros(len(node), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            masks, patterns = self.levels[level]
            fresh = masks[node] & ~known
            differ = differ + np.bitwise_count((queries[query] ^ patterns[node]) & fresh)
            near = differ <= limit
            query, node, differ = query[near], node[near], differ[near]
            if level:
                known = np.repeat(masks[node], FAN_OUT)
                query, differ = np.repeat(query, FAN_OUT), np.repeat(differ, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                there = node < len(self.levels[level - 1][1])
                query, node, differ, known = query[there], node[there], differ[there], known[there]
        return query, node


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of every pair (a, b); ``root`` has each position's smallest member."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def _groups(chunk: pd.DataFrame, limit: int) -> pd.DataFrame | None:
    """Links from members to the smallest member of each group found in ``chunk``."""
    shared = chunk[chunk.duplicated(["mask", "key"], keep=False)]
    if shared.empty:
        return None
    prints = shared["print"].to_numpy().view(np.uint64)
    order = np.lexsort((gray_rank(prints), shared["key"].to_numpy(), shared["mask"].to_numpy()))
    prints, ids = prints[order], shared["first_id"].to_numpy()[order]
    names, place = np.unique(ids, return_inverse=True)
    index, root = GrayIndex(prints), np.arange(len(names))
    for at in range(0, len(prints), QUERY_ROWS):
        query, found = index.search(prints[at:at + QUERY_ROWS], limit)
        root = _merge(root, place[query + at], place[found])
    moved = root != np.arange(len(names))
    return pd.DataFrame({"a": names[moved], "b": names[root[moved]]})


def _split_bits(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` equal shares of the bits it lacks."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[len(free) * p // parts:len(free) * (p + 1) // parts])
            for p in range(parts)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def _keyed(prints: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """A row for each mask that follows a row's own ``mask``, with the bits under it as ``key``."""
    nexts = F.create_map(*[x for mask, after in masks.items() for x in (
        F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)).cast("long") for m in after]))])
    return (prints.select("print", "first_id", F.explode(nexts[F.col("mask")]).alias("mask"))
            .withColumn("key", F.col("print").bitwiseAND(F.col("mask"))))


def near_links(prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``limit`` bits of each other.

    ``prints`` has distinct longs ``print`` and their ``first_id``. Of ``limit``
    + 1 shares of the bits, two such fingerprints agree in at least one, so each
    is dealt to one task per share. Where too many agree in a share, the rest of
    the bits is shared out again, until groups are small; no pair is lost.
    Within a task, groups are searched through a ``GrayIndex``. Only links to a
    group's smallest member leave it, not all pairs.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) >= 4 * MAX_SHARED:
                last = held.iloc[-1]
                open_key = ((held["mask"] == last["mask"]) & (held["key"] == last["key"])).to_numpy()
                if not open_key.all() and (links := _groups(held[~open_key], limit)) is not None:
                    yield links
                held = held[open_key]
        if held is not None and (links := _groups(held, limit)) is not None:
            yield links

    parts, masks = limit + 1, [0]
    rows, ready = prints.withColumn("mask", F.lit(0).cast("long")), []
    while True:
        after = {m: _split_bits(m, parts) for m in masks}
        rows = _keyed(rows, after)
        masks = sorted({m for found in after.values() for m in found})
        if min(BITS - m.bit_count() for m in masks) <= MAX_SHARED.bit_length() - 1:
            ready.append(rows)  # so few free bits allow no more fingerprints
            break
        crowded = stored(rows.groupBy("mask", "key").count().where(F.col("count") > MAX_SHARED)
                         .select("mask", "key"), "crowded")
        if crowded.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(crowded, ["mask", "key"], "left_anti"))
        rows = stored(rows.join(crowded, ["mask", "key"], "left_semi"), "crowded-rows")
    found = None
    for part in ready:
        links = (part.select("mask", "key", "print", "first_id").repartition("mask", "key")
                 .sortWithinPartitions("mask", "key").mapInPandas(search, "a long, b long"))
        found = links if found is None else found.union(links)
    return found


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: (id, fingerprint, component_id).

    Words are lower-cased in A-Z and split at ASCII white space. Documents link
    when their fingerprints differ in at most ``max_bits`` bits; a group is
    everything reachable over links and is named by its smallest id. Null and
    blank texts have fingerprint zero and group like others. Rows that repeat an
    id each get a row. Rows without an id join no group and get a null one,
    unless a row with an id has the same fingerprint. Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_column).cast("long").alias("id"),
                                fingerprints(F.col(text_column), shingle).alias("print")), "fingerprints")
    # Copies collapse to one row per fingerprint before any search.
    firsts = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(firsts.where("first_id is not null"), max_bits))
    named = stored(firsts.join(groups, firsts["first_id"] == groups["node"], "left")
                   .select("print", F.coalesce("component", "first_id").alias("component_id")), "groups")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
