"""Corpus operators on small tables made up here, against brute force, round trips and held-out labels."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from authlens.llm import (bpe, chat, decontaminate, frames, language, ppm, queries, shards, simhash, topk,
                          toxicity, warc)
from authlens.operators import components

DOCS = "doc_id long, text string, lang string, score double, label string"
WORDS = "the river runs past old stone mills where people once ground corn for bread every single morning".split()


def _text(seed, n=40):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ly", "er", str(seed)]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty and blank texts, copies, a repeated row, a long text and extra columns."""
    texts = [_text(i) for i in range(12)]
    rows = [(i, t, "en", 0.5, "x") for i, t in enumerate(texts)]
    rows += [(20, texts[0], None, None, None), (21, texts[0].upper(), "en", 1.0, "x"), (22, None, None, None, None),
             (23, "", "en", 0.0, ""), (24, " \n\t", "en", 0.0, ""), (None, "no id here", "en", 0.0, ""),
             (25, "word " * 30_000, "en", 0.0, ""), (26, "12 34 !?", "en", 0.0, ""), (11, texts[11], "en", 0.5, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 31)}, 50: 40}


def _reachable(prints, limit):
    names = list(prints)
    group = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if (prints[a] ^ prints[b]).bit_count() <= limit and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_equal_the_plain_definition():
    def plain(text):
        words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = ["", " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "ÀB\u00a0C É\u2003x\x0by\x1fz İ", _text(1, 5000), _text(2)]
    for text in texts:
        assert simhash.fingerprint(text, 3) % 2 ** 64 == plain(text), text[:20]
    assert simhash.fingerprint(None, 3) == 0


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == _reachable(prints, 2)
    assert prints[22] == prints[23] == prints[24] == 0 and prints[0] == prints[20] == prints[21]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_SHARED", 16)
    rnd = random.Random(3)
    centres = [rnd.getrandbits(64) for _ in range(4)]
    near = {c ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for c in centres for _ in range(60)}
    prints = {i: p for i, p in enumerate(sorted(near))}
    table = spark.createDataFrame([(simhash._signed(p), i) for i, p in prints.items()], "print long, first_id long")
    roots = {r.node: r.component for r in components.connected_components(simhash.near_links(table, 2)).collect()}
    assert {i: roots.get(i, i) for i in prints} == _reachable(prints, 2)


@pytest.mark.parametrize("hot", [False, True])
def test_shards_are_balanced_and_gapless(spark, docs, hot):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.lit(hot) & (F.col("id") % 3 == 0), "same")
                                    .otherwise(F.col("id").cast("string")).alias("text"), F.lit("kept").alias("_row"))
    placed = shards.balanced_shards(many, 7, F.lit(10).cast("long"), F.col("text"), F.col("doc_id")).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == 3000 and max(sizes.values()) - min(sizes.values()) <= 10
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r["_row"] for r in placed} == {"kept"}
    assert shards.balanced_shards(docs, 4, F.lit(1).cast("long"), F.col("text"), F.col("doc_id")).count() == docs.count()
    assert shards.balanced_shards(docs.limit(0), 4, F.lit(1).cast("long"), F.col("text"), F.col("doc_id")).count() == 0


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    """Groups from one row to more than a shard; only the last kind may be cut."""
    sizes = {f"g{i}": n for i, n in enumerate([700, 250, 240, 90, 60, 31, 30, 30, *[7] * 40, *[1] * 300])}
    rows = [(g, i) for g, n in sizes.items() for i in range(n)]
    placed = shards.balanced_shards(spark.createDataFrame(rows, "text string, doc_id long"), 6, F.lit(1).cast("long"),
                                    F.col("text"), F.struct("text", "doc_id")).collect()
    held = Counter(r.shard for r in placed)
    cut = {g for g in sizes if len({r.shard for r in placed if r.text == g}) > 1}
    assert len(placed) == len(rows) and cut == {"g0"}
    assert max(held.values()) - min(held.values()) <= 0.05 * len(rows) / 6


def _best_products(vectors, query, k):
    scores = sorted((-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:k]
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]


@pytest.mark.parametrize("cells", [900, 4000, topk.CELLS])
def test_top_products_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(topk, "CELLS", cells)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-50, 50, 6).tolist() for i in range(500)}
    vectors.update({i: [9, 9, 9, 9, 9, 9] for i in range(500, 800)})  # ties
    short = {i: [i % 7, -i] for i in range(1000, 1300)}
    rows = [*vectors.items(), *short.items(), (900, None), (901, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (902, []), (3, vectors[3])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = topk.top_inner_products(table, table.where("id % 50 = 0"), 5).collect()
    assert len(found) == 5 * (16 + 6)
    for group, names in ((vectors, range(0, 800, 50)), (short, range(1000, 1300, 50))):
        for query in names:
            assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == _best_products(group, query, 5)
    assert topk.top_inner_products(table.limit(0), table.limit(0), 5).count() == 0


def test_regions_that_cannot_hold_results_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(topk, "CELLS", 1000)
    searches = []
    search = topk._searched
    monkeypatch.setattr(topk, "_searched", lambda leaves, visits, k: searches.append((leaves, visits)) or search(leaves, visits, k))
    rng = np.random.default_rng(2)
    corners = np.array([[x, y, z] for x in (-1000, 1000) for y in (-1000, 1000) for z in (-1000, 1000)])
    vectors = {i: (corners[i % 8] + rng.integers(-20, 20, 3)).tolist() for i in range(2000)}
    table = spark.createDataFrame([*vectors.items()], "id long, vector array<long>")
    found = topk.top_inner_products(table, table.where("id % 80 < 8"), 5).collect()
    for query in (0, 1, 2, 3, 1920, 1927):
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == _best_products(vectors, query, 5)
    shards = searches[0][0].select("shard").distinct().count()
    assert shards >= 8 and searches[1][1].count() < 200 * (shards - 1) / 4


def test_vectors_in_fixed_point_equal_brute_force(spark, tmp_path):
    """Components are rounded down to 1/1024; rows with a null, an infinite or no number take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=5).astype(np.float32).tolist()) for i in range(300)]
    rows += [(400, None), (500, [1.0, None, 0.0, 0.0, 0.0]), (600, [math.nan] * 5), (700, [math.inf, 1.0, 1.0, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:300]}
    assert {r.query_id for r in found} == {0, 100, 200}
    for query in (0, 100, 200):
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == _best_products(vectors, query, 10)


def test_archives_give_back_what_was_written(spark):
    pages = {1: "<p>é</p>", 2: "x\r\n\r\nWARC/1.1\r\n", 3: "<p>é</p>", 4: None, 5: "", 6: "y" * 100_000}
    table = spark.createDataFrame([(i, "http://a/\nWARC-Type: x" if i == 1 else None, t, "z") for i, t in pages.items()],
                                  "page_id long, url string, html string, digest string")
    path = frames.shared_path(spark, "test-archive")
    warc.write_warc(table, path, "page_id", "url", "html")
    rows = {int(r.record_id[12:-1]): r for r in warc.read_warc(spark, path).collect()}
    assert set(rows) == set(pages)
    for i, text in pages.items():
        data = (text or "").encode()
        assert rows[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i].record_type == ("revisit" if i in (3, 5) else "response")
        assert rows[i].payload == (b"" if i in (3, 5) else data)
    assert rows[3].refers_to == "<urn:record:1>" and rows[1].target_uri == "http://a/%0AWARC-Type: x"
    light = warc.read_warc(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert light.count() == 2


def test_unwanted_payloads_are_not_read(spark, tmp_path):
    """The last record is cut off: a read that filters it out succeeds, one that needs its payload fails."""
    def record(kind, number, length, payload):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:record:{number}>\r\n"
                f"Content-Length: {length}\r\n\r\n{payload}\r\n\r\n")
    path = tmp_path / "cut.warc"
    path.write_bytes((record("response", 1, 5, "whole") + record("metadata", 2, 9_000_000, "cut off")).encode())
    rows = warc.read_warc(spark, str(path)).where("record_type = 'response'").collect()
    assert [(r.record_id, bytes(r.payload)) for r in rows] == [("<urn:record:1>", b"whole")]
    assert warc.read_warc(spark, str(path), "record_id string").count() == 2
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc(spark, str(path)).collect()


def test_archives_of_odd_tables(spark):
    schema = "page_id long, url string, html string"
    rows = [(1, "a", "same"), (1, "a", "same"), (2, "b", "same"), (None, None, "same"), (None, None, None), (3, "c", "other")]
    path = frames.shared_path(spark, "test-odd-archive")
    warc.write_warc(spark.createDataFrame(rows, schema), path, "page_id", "url", "html")
    found = Counter((r.record_id, r.record_type, r.refers_to, bytes(r.payload)) for r in warc.read_warc(spark, path).collect())
    assert found == {("<urn:record:1>", "response", None, b"same"): 2, ("<urn:record:2>", "revisit", "<urn:record:1>", b""): 1,
                     ("<urn:record:>", "response", None, b"same"): 1, ("<urn:record:>", "response", None, b""): 1,
                     ("<urn:record:3>", "response", None, b"other"): 1}
    path = frames.shared_path(spark, "test-empty-archive")
    warc.write_warc(spark.createDataFrame([], schema), path, "page_id", "url", "html")
    assert warc.read_warc(spark, path).count() == 0


def test_conversations_equal_brute_force(spark):
    # Chat turns made up for the test.
    rnd = random.Random(6)
    talks = {i: tuple(rnd.choice("ab") for _ in range(rnd.randint(1, 5))) for i in range(60)}
    talks.update({60: ("long " * 100_000,), 61: ("long " * 100_000, "end")})
    log = spark.createDataFrame([(i, at, "assistant" if at % 2 else "user", t) for i, talk in talks.items() for at, t in enumerate(talk)],
                                "conv_id long, turn long, role string, text string")
    whole = {i for i, talk in talks.items() if not any(
        other[:len(talk)] == talk and (len(other) > len(talk) or j < i) for j, other in talks.items() if j != i)}
    assert {r.conv_id for r in chat.chat_texts(log).collect()} == whole


def test_only_longest_conversations_are_rendered(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello<|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "hello<|im_end|>"), (3, 2, "user", None), (4, 0, "user", "bye"), (5, 0, "user", "bye"),
             (5, 0, "user", "bye"), (None, None, None, None)]
    log = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.chat_texts(log).collect()}
    assert set(found) == {3, 4, None} and found[4].n_snapshots == 2 and found[3].n_turns == 3
    assert found[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                             "<|im_start|>user\n<|im_end|>\n")
    assert chat.chat_texts(log.limit(0)).count() == 0


def test_benchmark_copies_are_found_though_edited(spark, docs):
    item = _text(99, 30)
    words = item.split()
    edited = " ".join("changed" if i % 7 == 3 else w for i, w in enumerate(words) if i != 10)
    tests = spark.createDataFrame([(1, item), (2, _text(77, 30)), (3, None), (4, "too short")], "item_id long, text string")
    rows = [(100, f"{_text(5)} {item.upper()} {_text(6)}"), (101, f"{_text(7)} {edited}"), (102, _text(8, 400)), (103, None)]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()
    hits = {r.doc_id: [(p.item, p.first_word, p.last_word) for p in r.passages] for r in found}
    assert hits[100] == [(1, 40, 69)] and [h[0] for h in hits[101]] == [1] and not hits[102] and not hits[103]
    assert decontaminate.find_passages(docs, tests.limit(0)).where("size(passages) > 0").count() == 0


@pytest.mark.parametrize("every, replace", [(5, True), (4, False), (3, True), (1, False)])
def test_copies_without_long_intact_runs_are_found(every, replace):
    items = [(i, _text(200 + i, 15 + 3 * i)) for i in range(12)]
    benchmark = decontaminate.Benchmark(items)
    for item, text in items:
        edited = [w for i, word in enumerate(text.split())
                  for w in ((["changed"] if replace else [word, "added"]) if i % every == every - 1 else [word])]
        found = decontaminate._passages(benchmark, f"{'before ' * 50}{' '.join(edited)}{' after' * 50}")
        assert item in [p["item"] for p in found]


def test_every_copy_of_an_item_is_found():
    item = _text(300, 20)
    benchmark = decontaminate.Benchmark([(1, item), (2, "again")])
    half = " ".join(item.split()[:12])
    found = decontaminate._passages(benchmark, f"{half} {item} {item} other words again again {item}")
    assert [(p["item"], p["first_word"], p["last_word"]) for p in found] == [
        (1, 12, 31), (1, 32, 51), (1, 56, 75), (2, 54, 54), (2, 55, 55), (1, 0, 11)]
    assert len(decontaminate._passages(benchmark, f"{item} " * 300)) == 300


def test_short_and_unspaced_items_are_found():
    items = [(1, "Photosynthesis"), (2, "Boyle's"), (3, "水的沸点是多少度"), (4, "one two three"), (5, "..."), (6, None)]
    benchmark = decontaminate.Benchmark(items)
    texts = {"photosynthesis": [1], "see boyle's law": [2], "boyle has s": [], "请问水的沸点是多少度呢": [3], "水的温度": [],
             "one two, three": [4], "one two four": [], "...": [], "": []}
    assert {t: [p["item"] for p in decontaminate._passages(benchmark, t)] for t in texts} == texts


def test_alignment_equals_the_plain_recurrence():
    rnd = random.Random(5)
    for _ in range(50):
        item, window = ([rnd.randrange(1, 5) for _ in range(n)] for n in (8, 20))
        score = np.zeros((9, 21), int)
        for i in range(1, 9):
            for j in range(1, 21):
                step = decontaminate.MATCH if item[i - 1] == window[j - 1] else decontaminate.MISMATCH
                score[i, j] = max(0, score[i - 1, j - 1] + step, score[i - 1, j] - 1, score[i, j - 1] - 1)
        assert decontaminate.align(np.array(item), np.array([window]))[0][0] == score.max()


def test_languages_on_held_out_texts(spark):
    endings = {"aa": ["ong", "esh", "ith"], "bb": ["ouille", "eaux", "ère"], "cc": ["ung", "keit", "schaft"]}
    rnd = random.Random(2)
    rows = [(" ".join(rnd.choice("bdfgklm") + rnd.choice(endings[k]) for _ in range(rnd.randint(3, 30))), k)
            for k in endings for _ in range(80)]
    table = spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.fit_languages(table.where("hash(text) % 4 <> 0"))
    held = table.where("hash(text) % 4 = 0 and lang is not null")
    right = held.select((language.identify_languages(held, model)["language"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.95
    assert model.predict([None, "", "12 !"]) == (["und"] * 3, [0.0] * 3)
    assert language.fit_languages(table.limit(0)).predict(["text"]) == (["und"], [0.0])


def test_toxic_words_are_found_in_disguise(spark):
    # Insults and texts made up for the test.
    rows = [(f"{_text(i)} {'you moron' if i % 4 == 0 else ''} {_text(i + 500)}", int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"),
                                   exceptions=("moron river",))
    for text in ("a MORON!", "such a m0r0n", "mоrоn here", "mo​ron", "plain " * 3000 + "moron"):
        assert lexicon.score(text) >= 0.5, text[:20]
    for text in (None, "", "plain text", "the moron river runs", "oxymoronic"):
        assert lexicon.score(text) < 0.5, text
    assert toxicity.fit_lexicon(spark.createDataFrame([], "text string, toxic int")).score("moron") < 0.5


def test_harmless_phrases_around_insults_are_learned(spark):
    # Insults and texts made up for the test: "clown" insults, but "clown fish" is harmless.
    rows = [(f"{_text(i)} {'you clown' if i % 4 == 0 else 'clown fish' if i % 20 == 1 else ''} {_text(i + 500)}", int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    for text in ("a clown", "such a c1own", "CL0WN!"):
        assert lexicon.score(text) >= 0.5, text
    assert lexicon.score("the clown fish swims") < 0.5


def test_tokens_equal_the_tokenizers_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, other = bpe.load_tokenizer(path), Tokenizer.from_file(path)
    rnd = random.Random(4)
    texts = ["".join(chr(rnd.choice([rnd.randint(32, 126), rnd.randint(0, 0x2FF), rnd.randint(0, 0xD7FF)]))
                     for _ in range(30)) for _ in range(500)]
    texts += ["", "it's I'LL x<|endoftext|>y", "thethethe" * 30, "ΣΑΣ İx ﬁne"]
    ids = own.encode(pa.array([*texts, None]))
    texts_again = bpe.decode(ids, bpe.token_names(own.source)).to_pylist()
    assert ids[len(texts)].as_py() == [] and texts_again[len(texts)] == ""
    for i, found in enumerate(other.encode_batch(texts, add_special_tokens=False)):
        assert ids[i].as_py() == found.ids
        assert texts_again[i] == other.decode(found.ids, skip_special_tokens=False)
    coded = docs.withColumn("ids", bpe.token_ids(docs, own))
    assert coded.where("text is null and size(ids) = 0").count() == 1
    assert coded.select(bpe.decoded_text(coded, own, "ids")).count() == docs.count()


def test_decoding_leaves_out_unknown_ids():
    names = pa.array(["a", None, "b"])
    coded = pa.array([[0, 7, 2], None, [1], [], [-1, 2]], pa.list_(pa.int32()))
    assert bpe.decode(coded, names).to_pylist() == ["a b", "", "", "", "b"]


def test_words_stay_right_when_the_memory_is_small(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, other = bpe.load_tokenizer(path), Tokenizer.from_file(path)
    texts = [_text(i) for i in range(20)]
    for _ in range(2):
        assert own.encode(pa.array(texts)).to_pylist() == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def _next_byte_chance(counts, context, byte):
    """The plain definition: counts of all contexts, and exclusion by escapes."""
    seen = counts.get(context)
    if seen and byte in seen:
        return (2 * seen[byte] - 1) / (2 * sum(seen.values()))
    shorter = (lambda b: _next_byte_chance(counts, context[1:], b)) if context else (lambda b: 1 / 255)
    if not seen:
        return shorter(byte)
    return len(seen) / (2 * sum(seen.values())) * shorter(byte) / (1 - sum(shorter(b) for b in seen))


@pytest.mark.parametrize("common", [0, 300, ppm.COMMON_CONTEXTS])
def test_likelihoods_are_probabilities(spark, docs, monkeypatch, common):
    monkeypatch.setattr(ppm, "COMMON_CONTEXTS", common)
    monkeypatch.setattr(ppm, "PIECE", 1000)
    training = docs.where("doc_id < 10")
    model = ppm.fit_contexts(training.select("text"))
    asked = [int.from_bytes(context + bytes([b])) for context in (b"river", b"xxxxe", b"zzzzz") for b in range(255)]
    chances = {r.packed: 10 ** r.chance for r in model.look_up(spark.createDataFrame([(a,) for a in asked], "packed long")).collect()}
    assert np.allclose(np.array([chances[a] for a in asked]).reshape(3, 255).sum(axis=1), 1, atol=1e-9)
    rows = {r.doc_id: r for r in ppm.score_documents(docs, training).collect()}
    pads, contexts = bytes([ppm.PAD]) * ppm.ORDER, {}
    lines = {r.doc_id: pads + b" ".join(ppm.tokens(r.text)) + ppm.END for r in docs.where("doc_id is not null").collect()}
    for i in range(10):
        for at in range(ppm.ORDER, len(lines[i])):
            for k in range(ppm.ORDER + 1):
                contexts.setdefault(lines[i][at - k:at], Counter())[lines[i][at]] += 1
    for i in (0, 9, 10, 11, 22, 23, 26):
        assert rows[i].score == pytest.approx(sum(
            math.log10(_next_byte_chance(contexts, lines[i][at - ppm.ORDER:at], lines[i][at]))
            for at in range(ppm.ORDER, len(lines[i]))))
    counts = Counter(w for r in training.collect() for w in [*ppm.tokens(r.text), ppm.END])
    total = sum(counts.values())
    for r in docs.where("doc_id is not null").collect():
        words = [*ppm.tokens(r.text), ppm.END]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        found = rows[r.doc_id]
        assert found.base_score == pytest.approx(base) and found.n_tokens == len(words)
        assert found.n_known == sum(w in counts for w in words) and found.score < 0
    assert rows[0].score > rows[11].score
    assert ppm.score_documents(docs, training.limit(0)).count() == docs.count()


def test_texts_that_share_an_id_are_not_duplicates(spark):
    one, two, three = (_text(i) for i in (400, 401, 402))
    rows = [(5, one), (5, two), (5, two), (3, one), (8, two), (9, three)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, one), (5, two), (9, three)]


def test_every_stage_takes_odd_documents(spark, docs, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        if name != "tokens":
            assert out.columns == docs.columns
        kept = [r.doc_id for r in out.collect()]
        assert set(range(12)) <= set(kept), name
        if name == "near_duplicates":
            assert 20 not in kept and kept.count(11) == 1 and None in kept
        if name == "language":
            assert not {22, 23, 24, 26} & set(kept)
        assert stage(spark, docs.limit(0), tables).count() == 0
