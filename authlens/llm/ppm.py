"""Language-model scores of documents by prediction by partial matching (PPM) over bytes.

A table counts which byte follows which context in the training texts. A context
gives each byte it has seen a share of its probability and escapes with the rest
to the next shorter context, where the bytes already seen are excluded. The table
grows with the texts: every context counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Bytes of the longest context.
ORDER = 5
# Most frequent longest contexts with a next byte that every worker holds. Others are looked up in a join.
COMMON_CONTEXTS = 2_000_000
# Bytes of text that are scored at once.
PIECE = 4_000_000
# Most frequent words whose counts every worker holds. Others are looked up in a join.
COMMON_WORDS = 100_000
# Stands before a text. It never occurs in UTF-8.
PAD = 0xFF
END = b"\n"
# Distinct words or contexts that a task counts before it passes them on.
HELD = 1_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, split at ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of bytes, each after ``ORDER`` pads and with an end mark, and where they start."""
    pad = bytes([PAD]) * ORDER
    parts = [pad + b" ".join(words) + END for words in texts]
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))[:-1]
    return np.frombuffer(b"".join(parts), np.uint8), starts


def _contexts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all bytes but pads, and each with the ``ORDER`` bytes before it, packed into one number."""
    size = max(len(data) - ORDER, 0)
    packed = np.zeros(size, np.int64)
    for k in range(ORDER + 1):
        packed = (packed << 8) | data[k:k + size]
    places = np.nonzero(data[ORDER:] != PAD)[0]
    return places + ORDER, packed[places]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            seen.update(tokens(text.as_py()))
        seen[END] += batch.num_rows
        if len(seen) > HELD:
            yield flush()
            seen.clear()
    yield flush()


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each of ``_contexts`` occurs, added up over many batches before it leaves the task."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

    for batch in batches:
        texts = [tokens(t.as_py()) for t in batch.column(0)]
        held.append(np.unique(_contexts(stream(texts)[0])[1], return_counts=True))
        if sum(len(k) for k, _ in held) > HELD:
            held = [merged()]
            if len(held[0][0]) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["packed", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["packed", "n"])


@dataclass
class CommonContexts:
    """Longest contexts with their next byte, in order, and the log10 probabilities of that byte."""

    packed: np.ndarray
    chance: np.ndarray

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, pa.ListArray]:
        """For each text, the sum over its common contexts, and the others that it has."""
        sums, sizes, others = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        ends = np.cumsum([sum(map(len, t)) for t in texts], dtype=np.int64) // PIECE
        for piece in np.split(np.arange(len(texts)), np.nonzero(np.diff(ends))[0] + 1):
            if not len(piece):
                continue
            data, starts = stream(texts[piece[0]:piece[-1] + 1])
            places, packed = _contexts(data)
            kinds, kind = np.unique(packed, return_inverse=True)
            at = np.searchsorted(self.packed, kinds)
            at[at == len(self.packed)] = 0
            common = self.packed[at] == kinds if len(self.packed) else np.zeros(len(kinds), bool)
            costs = np.zeros(len(data))
            costs[places] = np.where(common, self.chance[at], 0)[kind] if len(self.packed) else 0
            other = ~common[kind]
            sums.append(np.add.reduceat(costs, starts))
            sizes.append(np.bincount(np.searchsorted(starts, places[other], "right") - 1, minlength=len(starts)))
            others.append(packed[other])
        return np.concatenate(sums), pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(others), pa.int64()))


def _last_bytes(packed: Column, n: Column) -> Column:
    """The last ``n`` bytes of a packed number."""
    return packed.bitwiseAND(F.element_at(F.array(*[F.lit(2 ** (8 * k) - 1).cast("long") for k in range(ORDER + 2)]), n + 1))


@dataclass
class ContextModel:
    """Contexts of up to ``ORDER`` bytes as tables.

    ``chances`` has (length, packed, n, share) for each context with a byte seen
    after it: how often, and the byte's probability. ``escapes`` has (length,
    context, escape): the factor for bytes not seen there, by which the next
    shorter context's probability is multiplied.
    """

    chances: DataFrame
    escapes: DataFrame

    def common(self, most: int) -> CommonContexts:
        """The most frequent of the longest contexts, ``most`` at the most."""
        longest = self.chances.where(F.col("length") == ORDER)
        scale = F.floor(F.log2("n") * 4)
        rows, least = 0, None
        for step, n in sorted(longest.groupBy(scale.alias("scale")).count().collect(), reverse=True):
            rows += n
            if rows > most:
                break
            least = step
        held = longest.where(scale >= F.lit(least)).select("packed", F.log10("share")).toArrow()
        packed, chance = (held.column(i).to_numpy() for i in range(2))
        order = np.argsort(packed)
        return CommonContexts(packed[order], chance[order])

    def look_up(self, packed: DataFrame) -> DataFrame:
        """(packed, chance): the log10 probability of the last byte after the others, for each distinct ``packed``."""
        length = F.explode(F.array(*[F.lit(k) for k in range(ORDER + 1)]))
        asked = packed.select("packed").distinct().select(F.col("packed").alias("asked"), length.alias("length"))
        asked = asked.select("asked", "length", _last_bytes(F.col("asked"), F.col("length") + 1).alias("packed"),
                             _last_bytes(F.shiftright("asked", 8), F.col("length")).alias("context"))
        found = (asked.join(self.chances.select("length", "packed", "share"), ["length", "packed"], "left")
                 .join(self.escapes, ["length", "context"], "left"))
        # The longest context that saw the byte gives its share, all longer ones escape.
        seen = F.max(F.when(F.col("share").isNotNull(), F.struct("length", F.log10("share").alias("chance"))))
        steps = F.collect_list(F.struct("length", F.coalesce(F.log10("escape"), F.lit(0.0)).alias("escape")))
        last = F.coalesce(F.col("seen.length"), F.lit(-1))
        return found.groupBy("asked").agg(seen.alias("seen"), steps.alias("steps")).select(
            F.col("asked").alias("packed"),
            (F.coalesce(F.col("seen.chance"), F.lit(-math.log10(255)))
             + F.aggregate("steps", F.lit(0.0), lambda a, x: a + F.when(x["length"] > last, x["escape"]).otherwise(0.0))
             ).alias("chance"))


def fit_contexts(texts: DataFrame) -> ContextModel:
    """Count the byte contexts of all texts (a single column) and derive their probabilities."""
    longest = stored(texts.mapInArrow(_count_contexts, "packed long, n long").groupBy("packed").agg(F.sum("n").alias("n")),
                     "contexts")
    lengths = F.explode(F.array(*[F.struct(
        F.lit(k).alias("length"), F.col("packed").bitwiseAND(F.lit(2 ** (8 * (k + 1)) - 1)).alias("packed"))
        for k in range(ORDER + 1)]))
    entries = stored(longest.select(lengths.alias("entry"), "n").groupBy("entry.length", "entry.packed")
                     .agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("packed", 8)), "context-counts")
    totals = entries.groupBy("length", "context").agg(F.sum("n").alias("total"))
    chances = stored(entries.join(totals, ["length", "context"]).select(
        "length", "packed", "context", "n", "total", ((2 * F.col("n") - 1) / (2 * F.col("total"))).alias("share")), "chances")
    shorter = chances.select((F.col("length") + 1).alias("length"), F.col("packed").alias("end"), F.col("share").alias("above"))
    # What exclusion leaves of the shorter context. Before the first one, all bytes but the pad are equally likely.
    left = 1 - F.sum(F.coalesce("above", F.lit(1 / 255)))
    escapes = (chances.withColumn("end", _last_bytes(F.col("packed"), F.col("length"))).join(shorter, ["length", "end"], "left")
               .groupBy("length", "context").agg((F.count("*") / (2 * F.first("total")) / left).alias("escape")))
    return ContextModel(chances.select("length", "packed", "n", "share"), stored(escapes, "escapes"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs in all texts (a single column): (word, n)."""
    return stored(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
                  .where("n > 0"), "word-counts")


def score_documents(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                    text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and language-model figures for each whole text.

    ``score`` is the log10 probability under a context model trained on all of
    ``training``. ``base_score`` is that of a unigram model of words with half a
    count added, a plain measure to hold the score against. ``n_tokens`` counts
    words and the end, ``n_known`` those that occur in training, ``train_tokens``
    all of training. Null texts count as empty; repeated rows are scored each.
    Without training texts all bytes are equally likely.
    """
    words = count_words(training.select(text_column))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r["word"]): r["n"] for r in words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()}
    fewest = min(common.values(), default=0)
    last = max((w for w, n in common.items() if n == fewest), default=b"")
    others = words.where((F.col("n") < fewest) | ((F.col("n") == fewest) & (F.col("word") > F.lit(bytearray(last)))))
    half = math.log10(0.5)
    gains = {word: math.log10(n + 0.5) - half for word, n in common.items()}
    model = fit_contexts(training.select(text_column))
    shared = docs.sparkSession.sparkContext.broadcast((model.common(COMMON_CONTEXTS), gains))

    @F.arrow_udf("struct<score:double,contexts:array<long>,tokens:long,known:long,gain:double,rare:array<binary>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contexts, gain_of = shared.value
        for batch in batches:
            texts = [tokens(t.as_py()) for t in batch]
            gained = [[gain_of[w] for w in [*text, END] if w in gain_of] for text in texts]
            score, other = contexts.score(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(score), other, pa.array([len(t) + 1 for t in texts], pa.int64()),
                 pa.array([len(g) for g in gained], pa.int64()), pa.array([math.fsum(g) for g in gained], pa.float64()),
                 pa.array([[w for w in text if w not in gain_of] for text in texts], pa.list_(pa.binary()))],
                names=["score", "contexts", "tokens", "known", "gain", "rare"])

    # Once written, the row numbers stay the same, whatever is computed again.
    measured = stored(docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"),
                                  measure(F.col(text_column)).alias("lm")), "scored")
    looked_up = (measured.select("row", F.explode("lm.rare").alias("word")).join(others, "word").groupBy("row")
                 .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 0.5) - half).alias("gain")))
    contexts = measured.select("row", F.explode("lm.contexts").alias("packed"))
    scored = contexts.join(model.look_up(contexts), "packed").groupBy("row").agg(F.sum("chance").alias("chance"))
    norm = math.log10(total + 0.5 * (distinct + 1))
    base = F.col("lm.tokens") * (half - norm) + F.col("lm.gain") + F.coalesce(looked_up["gain"], F.lit(0.0))
    return measured.join(looked_up, "row", "left").join(scored, "row", "left").select(
        "kept.*", F.col("lm.tokens").alias("n_tokens"),
        (F.col("lm.known") + F.coalesce(looked_up["known"], F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("lm.score") + F.coalesce("chance", F.lit(0.0))).alias("score"))
