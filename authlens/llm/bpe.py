"""Byte-pair encoding by walking a trie of distinct words, and decoding.

The encoding of a prefix ends in one certain token, and what stands before that
token is the encoding of a shorter prefix. So each trie node needs only its
last token, and words that start alike share the work for their start.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Encoded words, and pairs of neighbouring tokens, that a worker remembers at least; twice as many at most.
REMEMBERED = 150_000
# A word of Latin letters (all below U+0250), with punctuation behind it or not.
PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class Recent[K, V]:
    """A memory that forgets what was not asked for lately."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: K) -> V | None:
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key: K, value: V) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class WordBPE:
    """A BPE vocabulary with word ends, read from a tokenizer file's JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
               if model.get(k)]
        if model["type"] != "BPE" or odd or spec["post_processor"] or spec["decoder"]:
            raise ValueError(f"not a plain BPE tokenizer: {model['type']} {odd}")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"])
               for t in spec["added_tokens"]):
            raise ValueError("added tokens must match as they are")
        self.source = source
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        self.suffixes = {t[i:] for t in self.vocabulary for i in range(len(t))}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        # Only the rules that split texts; the vocabulary above does the rest.
        self.text_rules = Tokenizer.from_str(json.dumps(
            spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}))
        # Most words need no general rules if these lower-case and split like the probe.
        probe = self._by_rules("\u00c9Tre's,-Ab")
        self.latin_words = probe == ["\u00c3\u00a9tre", "'s", ",-", "ab"]
        self.pairs: Recent[tuple[str, str], bool] = Recent(REMEMBERED)
        self.words: Recent[str, bytes] = Recent(REMEMBERED)

    def __reduce__(self):
        return WordBPE, (self.source,)

    def _edges(self, token: str, right: bool) -> list[tuple[str, int]]:
        """Pieces that stand at one edge of a token while it forms, each with the rank of the merge that ends it."""
        found, until = [], len(self.ranks)
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.ranks[self.parts[token]]
            token = self.parts[token][right]

    def follows(self, token: str, after: str) -> bool:
        """Whether an encoding can have ``token`` right after the token ``after`` ('' at a word's start).

        It can unless some merge joins the pieces at their border while both
        exist. Of equal merges, the leftmost comes first.
        """
        if not after:
            return True
        left, right = self._edges(after, True), self._edges(token, False)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joined = self.ranks.get((a, b))
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if i + 1 == len(left) and j + 1 == len(right):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _last_token(self, path: str, tokens: list[str], end: str) -> str:
        """Last token of the node at ``path``; ``tokens`` has those of its ancestors, from the root."""
        at, pairs = len(path) - 1, self.pairs
        while at >= 0 and (token := path[at:] + end) in self.suffixes:
            if token in self.vocabulary:
                pair = tokens[at], token
                if (fits := pairs.get(pair)) is None:
                    fits = self.follows(token, tokens[at])
                    pairs.put(pair, fits)
                if fits:
                    return token
            at -= 1
        raise ValueError(f"no token for {path[-1]!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of distinct words.

        Sorted words visit their trie depth first. ``tokens`` is the path from
        the root to the current node; what two neighbours share is kept.
        """
        encoded, tokens, previous = {}, [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word[:-1], previous[:-1]):
                if a != b:
                    break
                shared += 1
            del tokens[shared + 1:]
            for depth in range(shared + 1, len(word)):
                tokens.append(self._last_token(word[:depth], tokens, ""))
            token, at, ids = self._last_token(word, tokens, self.end), len(word), []
            while token:
                ids.append(self.vocabulary[token])
                at -= len(token) - (len(self.end) if at == len(word) else 0)
                token = tokens[at]
            encoded[word], previous = ids[::-1], word
        return encoded

    def _words(self, piece: str) -> list[str | int]:
        """Words of a piece of text by the tokenizer's own text rules, and ids of added tokens."""
        plain = PLAIN.fullmatch(piece)
        if plain and self.latin_words and not (self.special and self.special.search(piece)):
            word = plain[1].lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            return [word, plain[2]] if plain[2] else [word]
        return self._by_rules(piece)

    def _by_rules(self, piece: str) -> list[str | int]:
        found: list[str | int] = []
        for part in self.special.split(piece) if self.special else [piece]:
            if part in self.added:
                found.append(self.added[part])
            elif part:
                normal = self.text_rules.normalizer.normalize_str(part) if self.text_rules.normalizer else part
                found.extend(w for w, _ in self.text_rules.pre_tokenizer.pre_tokenize_str(normal))
        return found

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text; none for null.

        Texts are cut at spaces. Each distinct piece is encoded once, from words that
        are remembered, and its ids are copied to wherever it stands.
        """
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        words = [self._words(p) for p in pieces.dictionary.to_pylist()]
        distinct = {w for found in words for w in found if isinstance(w, str)}
        coded = {w: ids for w in distinct if (ids := self.words.get(w)) is not None}
        for word, ids in self.encode_words(distinct - coded.keys()).items():
            coded[word] = np.array(ids, np.int32).tobytes()
            self.words.put(word, coded[word])
        held = [b"".join([coded[w] if isinstance(w, str) else np.int32(w).tobytes() for w in found]) for found in words]
        sizes = np.array([len(ids) // 4 for ids in held], np.int64)
        place = pieces.indices.to_numpy()
        ends = np.cumsum(sizes[place])
        ids = np.frombuffer(b"".join(held), np.int32)
        # Each copy's ids lie as far from their source as its own start from the source's start.
        shift = (np.cumsum(sizes) - sizes)[place] - (ends - sizes[place])
        copied = ids[np.repeat(shift, sizes[place]) + np.arange(ends[-1] if len(ends) else 0)]
        starts = np.concatenate(([0], ends))[split.offsets.to_numpy()]
        return pa.ListArray.from_arrays(starts.astype(np.int32), copied)


def token_names(source: str) -> pa.StringArray:
    """The text of each token id of a tokenizer file's JSON text; null for ids without a token."""
    spec = json.loads(source)
    named = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([named.get(i) for i in range(max(named, default=-1) + 1)], pa.string())


def decode(ids: pa.ListArray, names: pa.StringArray) -> pa.StringArray:
    """The tokens' texts, joined by spaces; unknown ids are left out, and null gives an empty text."""
    flat = ids.flatten()  # null rows add nothing
    known = pc.and_kleene(pc.greater_equal(flat, 0), pc.less(flat, len(names)))
    texts = names.take(pc.if_else(known, flat, None))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    kept = np.concatenate(([0], np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False))))
    starts = kept[np.concatenate(([0], ends))].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(starts, texts.drop_null()), " ")


def load_tokenizer(path: str) -> WordBPE:
    with open(path, encoding="utf-8") as file:
        return WordBPE(file.read())


def token_ids(docs: DataFrame, tokenizer: WordBPE, text_column: str = "text") -> Column:
    """Token ids of each whole text as array<int>; empty for null and blank texts."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield shared.value.encode(batch)

    return encode(F.col(text_column))


def decoded_text(docs: DataFrame, tokenizer: WordBPE, ids_column: str) -> Column:
    """The text that token ids stand for; empty for null and no ids."""
    names = docs.sparkSession.sparkContext.broadcast(token_names(tokenizer.source))

    @F.arrow_udf("string")
    def decoded(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ids:
            yield decode(batch, names.value)

    return decoded(F.col(ids_column))
