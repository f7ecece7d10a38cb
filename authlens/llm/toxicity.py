"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Labelled texts that the lexicon is learned from, at most.
FIT_TEXTS = 20_000
# A term starts a word and has this many letters, or is a whole word.
STEM = range(4, 9)
# Terms need this share of the toxic texts, this many of them, and this log odds ratio.
# The last two are chosen by cross-validation, which leaves the held-out fold alone.
MIN_SHARE, MIN_TEXTS, MIN_WEIGHT = 0.01, 4, 2.0
# Two words around a term are an exception if this many harmless texts have them and no toxic one.
MIN_HARMLESS = 4
# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("аеорсухікмтвнԁѕјԛԝαβεικνορτυχ", "aeopcyxikmtbhdsjqwabeiknoptux"))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
SIGNS = re.compile(r"(?<=[^\W_])[$@](?=[^\W_])")


class Folding(dict):
    """Translation of characters to plain lower-case letters; others become spaces."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        letters = "".join(x for x in unicodedata.normalize("NFKD", c.lower()) if not unicodedata.combining(x))
        # A 1 is written for an i as well as for an l, so these two become one letter.
        letters = "".join(LOOKALIKES.get(x, DIGITS.get(x, x)) for x in letters).replace("l", "i")
        hidden = unicodedata.category(c) in ("Cf", "Mn")
        self[code] = letters if letters.isalpha() or hidden and not letters else "" if hidden else " "
        return self[code]


FOLDING = Folding()


def folded(text: str | None) -> list[str]:
    """The words of a text after folding look-alikes, accents and digit substitutions."""
    if not text:
        return []
    if "$" in text or "@" in text:
        text = SIGNS.sub(lambda m: "s" if m[0] == "$" else "a", text)
    return text.translate(FOLDING).split()


def terms(words: set[str]) -> set[str]:
    """Candidate lexicon terms of words: each whole word, and its first letters."""
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEM if len(w) >= n}


class Lexicon:
    """Weighted terms, exceptions, and the curve from their density to a probability."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = ()):
        self.weights, self.exceptions = weights, exceptions
        self.offset, self.slope = -3.0, 3.0
        self.automaton = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "automaton": None}  # built again where it is used

    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            term = f" {' '.join(folded(phrase))} "
            found.add_word(term, (len(term), None))
        found.make_automaton()
        return found

    def phrases(self, text: str | None) -> set[str]:
        """Each word with a term in it, together with the word before and the one after it."""
        words = folded(text)
        held = [any(t in self.weights for t in terms({w})) for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], held, held[1:]) if x or y}

    def density(self, text: str | None) -> float:
        """Summed weight of the terms in a text, over the root of its length in words."""
        if not self.weights:
            return 0.0
        if self.automaton is None:
            self.automaton = self._automaton()
        words = folded(text)
        hits, excused = [], []
        for end, (size, weight) in self.automaton.iter(f" {' '.join(words)} "):
            (excused if weight is None else hits).append((end - size + 1, end, weight))
        if excused:
            hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
        by_word = {}  # one word counts once, by its heaviest term
        for start, _, weight in hits:
            by_word[start] = max(weight, by_word.get(start, 0.0))
        return sum(by_word.values()) / math.sqrt(len(words) + 10)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + math.exp(-self.offset - self.slope * math.log1p(100 * self.density(text)) / 2))

    def fit_curve(self, densities: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the labels on the density, by Newton's method."""
        x = np.stack([np.ones(len(densities)), np.log1p(100 * densities) / 2], axis=1)
        w = np.array([self.offset, self.slope])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            pull = 0.1 * (w - [-3.0, 3.0])  # keeps the curve finite when the labels separate
            step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (p - toxic) + pull)
            w = w - np.clip(step, -1, 1)
        self.offset, self.slope = float(w[0]), float(max(w[1], 0.0))


def _signature(words: list[str]) -> int:
    """Smallest hash of a text's word triples, which near copies mostly share."""
    import xxhash
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) >> 1 for i in range(max(1, len(words) - 2))))


def fit_lexicon(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                fit_texts: int = FIT_TEXTS, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn term weights from texts labelled 1 (toxic) or 0; other rows are ignored.

    It reads at most about ``fit_texts`` texts, those with the smallest hashes,
    and counts copies and most near copies of a text once. A term's weight is
    its log odds ratio between toxic and other texts. Pairs of
    words around a term that only harmless texts have become exceptions, besides
    the given ones. Without toxic texts the lexicon is empty and every score is low.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")) \
        .where("text is not null and toxic in (0, 1)")
    total = known.count()
    hashed = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = known.where(hashed < min(1_000_000, 1_000_000 * fit_texts // max(total, 1)))

    @F.arrow_udf("long")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.array([_signature(folded(t.as_py())) for t in texts], pa.int64())

    sample = stored(sample.withColumn("copy", signature("text")).dropDuplicates(["copy", "toxic"])
                    .select("text", "toxic"), "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                seen[label.as_py()].update(terms(set(folded(text.as_py()))))
        for label, counter in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counter), pa.string()), pa.array([label] * len(counter), pa.int32()),
                 pa.array(list(counter.values()), pa.int64())], names=["term", "toxic", "n"])

    least = max(MIN_TEXTS, MIN_SHARE * toxic)
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    chosen = (sample.mapInArrow(count, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
              .where(F.col("bad") >= least).withColumn("weight", odds).where(F.col("weight") >= MIN_WEIGHT))
    # At most (terms per text) / MIN_SHARE terms can reach the share, however many texts there are.
    lexicon = Lexicon({r["term"]: r["weight"] for r in chosen.select("term", "weight").collect()}, exceptions)
    if toxic:
        lexicon.exceptions = (*exceptions, *_harmless_phrases(sample, lexicon))
        rows = sample.select(_with(sample, lexicon, lexicon.density)(F.col("text")).alias("density"), "toxic").collect()
        lexicon.fit_curve(np.array([r["density"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return lexicon


def _harmless_phrases(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Phrases around terms that several harmless texts of the sample have and no toxic one."""
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<string>")
    def around(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(shared.value.phrases(t.as_py())) for t in texts], pa.list_(pa.string()))

    found = sample.select("toxic", F.explode(around("text")).alias("phrase")).groupBy("phrase").agg(
        F.count_if(F.col("toxic") == 0).alias("harmless"), F.max("toxic").alias("toxic"))
    return [r["phrase"] for r in found.where((F.col("toxic") == 0) & (F.col("harmless") >= MIN_HARMLESS)).collect()]


def _with(df: DataFrame, lexicon: Lexicon, measure) -> object:
    shared, name = df.sparkSession.sparkContext.broadcast(lexicon), measure.__name__

    @F.arrow_udf("double")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = getattr(shared.value, name)
        for batch in texts:
            yield pa.array([of(t.as_py()) for t in batch], pa.float64())

    return measured


def toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> Column:
    """Probability from 0 to 1 that each whole text is toxic; null and empty texts get the lowest."""
    return _with(docs, lexicon, lexicon.score)(F.col(text_column))
