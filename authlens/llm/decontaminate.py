"""Benchmark passages inside training documents: rare word pairs as seeds, then local alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import free_name, stored

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
# Each letter of those counts as a word.
WORD = re.compile(rf"[^\W{UNSPACED}]+|(?=[{UNSPACED}])\w")
# A copy scores at least as much as so many words in a row, or as the whole item if that is shorter.
LEAST_WORDS = 3
# Smith-Waterman scores of a word.
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of the best possible score from which a passage counts as a copy.
SIMILARITY = 0.5
# Benchmark characters that one pass over the documents looks for.
BLOCK_CHARS = 50_000_000
HITS = "array<struct<item:{item},similarity:double,first_word:int,last_word:int>>"


class Benchmark:
    """Test items as word numbers, with the word pairs that lead to them.

    Two matching words in a row of an alignment are close if at most one word
    lies between them, in the item and in the text. Every other step costs two
    penalties or more, so an alignment with score s has at least s / 2 - 1 close
    steps. Texts with fewer hits than that hold no copy, however it was edited.
    """

    def __init__(self, items: list[tuple[object, str]], similarity: float = SIMILARITY):
        words = [(item, WORD.findall((text or "").lower())) for item, text in items]
        words = [(item, w) for item, w in words if w]
        self.vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, ws in words for w in ws))}
        self.ids = [item for item, _ in words]
        self.items = [self.numbered(ws) for _, ws in words]
        size = np.array([len(x) for x in self.items], np.int64)
        self.least = np.maximum(np.ceil(MATCH * size * similarity - 1e-9).astype(np.int64),
                                MATCH * np.minimum(size, LEAST_WORDS))
        # Text words that a copy can span: all of the item's, and others while the score lasts.
        self.span = np.maximum((MATCH + 1) * size - self.least, 1)
        # A single word has no pair but the one with itself.
        self.steps = (0, 1, 2) if (size == 1).any() else (1, 2)
        self._choose_seeds()

    def numbered(self, words: list[str]) -> np.ndarray:
        """Word numbers; 0 stands for every word that no item has."""
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def pairs(self, words: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Places and numbers of the pairs of known words with at most one word between them."""
        places, pairs = [], []
        for step in steps:
            place = np.nonzero((words[:max(len(words) - step, 0)] > 0) & (words[step:] > 0))[0]
            places.append(place)
            pairs.append(words[place] * (len(self.vocabulary) + 1) + words[place + step])
        return np.concatenate(places), np.concatenate(pairs)

    def _choose_seeds(self) -> None:
        """Leave out each item's most common pairs, up to half the hits that a copy has for certain."""
        found = [self.pairs(x, (1, 2) if len(x) > 1 else (0,))[1] for x in self.items]
        owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
        pair, kind, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
        key, times = np.unique(owner * len(pair) + kind, return_counts=True)
        owner, kind = np.divmod(key, max(len(pair), 1))
        order = np.lexsort((kind, -n[kind], owner))
        owner, kind, times = owner[order], kind[order], times[order]
        hits = np.maximum(-(-self.least // MATCH) - 1, 1)
        first = np.searchsorted(owner, np.arange(len(found)))
        before = np.concatenate(([0], np.cumsum(times)))
        left_out = before[1:] - before[first[owner]] <= hits[owner] // 2
        self.hits = hits - np.bincount(owner[left_out], times[left_out], len(found)).astype(np.int64)
        order = np.argsort(kind[~left_out], kind="stable")
        self.owners = owner[~left_out][order]
        self.seeds, self.first, self.count = np.unique(kind[~left_out][order], return_index=True, return_counts=True)
        self.seeds = pair[self.seeds]

    def candidates(self, words: np.ndarray) -> dict[int, list[int]]:
        """For each item that a text may hold, starts of stretches of two spans; every copy lies within one."""
        places, pairs = self.pairs(words, self.steps)
        if not len(places) or not len(self.seeds):
            return {}
        at = np.minimum(np.searchsorted(self.seeds, pairs), len(self.seeds) - 1)
        hit = self.seeds[at] == pairs
        places, at = places[hit], at[hit]
        count = self.count[at]
        skipped = np.cumsum(count) - count
        owner = self.owners[np.repeat(self.first[at] - skipped, count) + np.arange(count.sum())]
        blocks = len(words) + 2
        # A hit counts for the stretch that starts with its block and for the one before.
        block, n = np.unique(owner * blocks + np.repeat(places, count) // self.span[owner] + 1, return_counts=True)
        stretch, place = np.unique(np.concatenate([block, block - 1]), return_inverse=True)
        owner, block = np.divmod(stretch, blocks)
        enough = np.bincount(place, np.concatenate([n, n])) >= self.hits[owner]
        found: dict[int, list[int]] = {}
        for item, k in zip(owner[enough].tolist(), block[enough].tolist()):
            found.setdefault(item, []).append((k - 1) * int(self.span[item]))
        return found


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of ``item`` in each row of ``windows``, with its first and last column.

    Scores occupy the upper bits of each cell and the start column the lower
    ones, so that the start travels with the score. A gap of any length along
    the window is one running maximum.
    """
    unit = 1 << 32
    columns = np.arange(windows.shape[1] + 1)
    fresh = np.broadcast_to(unit // 2 - columns, (len(windows), len(columns)))  # prefers early starts
    above, slope = fresh.copy(), -GAP * unit * columns
    best, last = np.zeros(len(windows), np.int64), np.zeros(len(windows), np.int64)
    for word in item:
        step = np.where((windows == word) & (word > 0), MATCH, MISMATCH) * unit
        row = np.maximum(fresh, above + GAP * unit)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + step)
        row = np.maximum(np.maximum.accumulate(row + slope, axis=1) - slope, fresh)
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        better = value > best
        best, last, above = np.where(better, value, best), np.where(better, top, last), row
    score = best >> 32
    return score, unit // 2 - (best & (unit - 1)), last - 1


def _copies(item: np.ndarray, words: np.ndarray, parts: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Alignments (score, first and last word) within parts of a text, best first, none overlapping a better one."""
    waiting: list[tuple[int, int, int, int, int]] = []

    def search(parts: list[tuple[int, int]]) -> None:
        """Queue the best alignment of each part, if good enough."""
        width = max((end - begin for begin, end in parts), default=0)
        rows = max(1, 2_000_000 // max(width, 1))
        for at in range(0, len(parts), rows):
            begin, end = np.array(parts[at:at + rows]).T
            place = begin[:, None] + np.arange(width)
            inside = place < end[:, None]
            score, first, last = align(item, np.where(inside, words[np.where(inside, place, 0)], 0))
            for k in np.nonzero(score >= least)[0].tolist():
                heappush(waiting, (-int(score[k]), int(begin[k] + first[k]), int(begin[k] + last[k]), int(begin[k]), int(end[k])))

    search(parts)
    taken: list[tuple[int, int]] = []
    found = []
    while waiting:
        score, first, last, begin, end = heappop(waiting)
        at = bisect_left(taken, (first,))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or taken[at][0] > last):
            taken.insert(at, (first, last))
            found.append((-score, first, last))
        # What the copies found so far leave of this part can hold others.
        free = []
        for first, last in taken[max(bisect_left(taken, (begin,)) - 1, 0):bisect_left(taken, (end,))]:
            free.append((begin, first))
            begin = max(begin, last + 1)
        search([(b, e) for b, e in [*free, (begin, end)] if MATCH * (e - b) >= least])
    return found


def _passages(benchmark: Benchmark, text: str | None) -> list[dict]:
    """All copies of each item in one text that are similar enough."""
    words = benchmark.numbered(WORD.findall((text or "").lower()))
    found = []
    for item, starts in benchmark.candidates(words).items():
        width = 2 * int(benchmark.span[item])
        parts = [(max(k, 0), min(k + width, len(words))) for k in starts]
        for score, first, last in _copies(benchmark.items[item], words, parts, int(benchmark.least[item])):
            found.append({"item": benchmark.ids[item], "similarity": score / (MATCH * len(benchmark.items[item])),
                          "first_word": first, "last_word": last})
    return sorted(found, key=lambda x: (-x["similarity"], str(x["item"]), x["first_word"]))


def find_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text: str = "text", output: str = "passages", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with an array of all copies of benchmark items in each text.

    An entry has the item, the alignment's share of the best possible score and
    the first and last matching word of the text (from 0; words are runs of
    letters, digits and underscores, in lower case, and single letters of scripts
    without spaces). Edited copies count while they reach ``similarity`` and the
    score of three words in a row. Items of up to three words are found as they
    are. Copies of one item do not overlap; the better one counts. Null and empty
    texts hold no passage, and repeated items are all reported. An input column named like ``output`` is replaced.

    Each document is searched where it lies, without a shuffle. The benchmark
    goes to the executors in blocks of bounded size, one pass over the documents
    for each.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    kind = HITS.format(item=items.schema["item"].dataType.simpleString())
    name, searched_docs = free_name(docs, "_passages"), docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        searched = Benchmark([tuple(r) for r in rows.orderBy("item", "text").collect()], similarity)
        passages = _search(docs, searched, kind)(F.col(text_column))
        searched_docs = searched_docs.withColumn(name, F.concat(name, passages) if block else passages)
        if block + 1 < blocks:  # so that executors hold one block at a time
            searched_docs = stored(searched_docs, "searched")
    return searched_docs.drop(output).withColumnRenamed(name, output)


def _search(docs: DataFrame, benchmark: Benchmark, kind: str):
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string
    arrow = to_arrow_type(_parse_datatype_string(kind))

    @F.arrow_udf(kind)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_passages(shared.value, t.as_py()) for t in batch], arrow)

    return search
