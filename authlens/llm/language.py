"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams they have in common
(a blended spectrum of presence kernels). A text's similarities to a few
landmark texts stand in for the full kernel (Nystroem's method), and one ridge
regression per language separates it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# n-grams of one to this many letters, hashed to so many bits.
LONGEST, GRAM_BITS = 3, 15
# Labelled texts per language that a model is fitted on, about, and landmarks in all.
FIT_TEXTS, LANDMARKS = 400, 96
RIDGE = 1e-2
UNKNOWN = "und"
BLOCK = 256


def _letter_codes() -> np.ndarray:
    """For every code point a hash of its lower-case letter, 0 for anything but letters."""
    codes = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            codes[i] = ord(c.lower()[0]) * 2654435761 & 0xFFFFFFFF | 1
    return codes


class Spectrum:
    """Presence of n-grams in texts, as rows of a matrix."""

    codes: np.ndarray | None = None

    @classmethod
    def rows(cls, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The matrix, and for each text whether it has a letter."""
        if cls.codes is None:
            cls.codes = _letter_codes()
        present = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
        lettered = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            letters = cls.codes[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
            lettered[i] = letters.any()
            gram, inside = letters, letters > 0
            for n in range(1, LONGEST + 1):
                if n > 1:  # words end at anything but a letter, which counts as one more letter
                    gram = gram[:-1] * np.uint32(0x85EBCA6B) + letters[n - 1:]
                    inside = inside[:-1] | (letters[n - 1:] > 0)
                mixed = (gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D) + np.uint32(n)
                present[i, (mixed >> np.uint32(32 - GRAM_BITS))[inside]] = 1
        return present, lettered


class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark similarities."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = LANDMARKS):
        self.languages = sorted(set(languages))
        if not self.languages:
            return
        # Landmarks in turn from each language.
        order = np.argsort([languages[:i].count(x) for i, x in enumerate(languages)], kind="stable")
        marks, _ = Spectrum.rows([texts[i] for i in order[:landmarks]])
        self.grams = np.nonzero(marks.any(axis=0))[0]
        self.marks = (marks[:, self.grams] / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T.copy()
        values, vectors = np.linalg.eigh(self.marks.T @ self.marks)
        kept = values > 1e-6 * values.max()
        self.project = vectors[:, kept] / np.sqrt(values[kept])
        mapped = np.concatenate([self.mapped(Spectrum.rows(texts[i:i + BLOCK])[0]) for i in range(0, len(texts), BLOCK)])
        targets = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        weights = 1 / np.sqrt((targets > 0).mean(axis=0)[np.argmax(targets, axis=1)])[:, None]
        left = (mapped * weights).T @ (mapped * weights) + RIDGE * len(texts) / 100 * np.eye(mapped.shape[1])
        self.weights = np.linalg.solve(left, (mapped * weights).T @ (targets * weights))

    def mapped(self, present: np.ndarray) -> np.ndarray:
        """Nystroem features of presence rows, with a constant."""
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        features = (present[:, self.grams] @ self.marks / size) @ self.project
        return np.hstack([features, np.ones((len(features), 1))])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its score from 0 to 1."""
        present, lettered = Spectrum.rows(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        values = self.mapped(present) @ self.weights
        best = values.argmax(axis=1)
        score = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, score, 0.0).tolist())


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without text or language are ignored.

    It is fitted on about ``fit_texts`` different texts of each language, those
    with the smallest hashes, so a language with most of the rows weighs no more.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")) \
        .where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()
    if not sizes:
        return LanguageModel([], [])
    limits = {lang: min(2 ** 63 - 1, int(2 ** 64 * fit_texts / max(n, 1)) - 2 ** 63) for lang, n in sizes}
    last = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    rows = (known.where(F.xxhash64("text") <= last[F.col("lang")]).distinct()
            .orderBy(F.xxhash64("text"), "lang").collect())
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """The language of each whole text, as struct<language, score>.

    The language is ``und``, with score 0, for null texts and those without a
    letter. Documents stay where they are; their other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found: tuple[list[str], list[float]] = ([], [])
            for at in range(0, len(batch), BLOCK):
                for column, part in zip(found, shared.value.predict(batch[at:at + BLOCK].to_pylist())):
                    column.extend(part)
            yield pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())],
                                             names=["language", "score"])

    return predict(F.col(text_column))
