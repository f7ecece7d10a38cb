"""Lexical search, nearest vectors and the Merkle manifest against plain Python versions, on tables made up here."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from authlens.llm import dimension_scan, lexical, manifest

DOCS = "doc_id long, text string, lang string, score double, rank string, leaf string"
WORDS = "river mill stone bread corn old the the the of Ängste 42 x".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, a repeated row, a long text, and columns named like results."""
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 30))) for _ in range(90)]
    rows = [(i, t, rnd.choice(["en", "de", None, ""]), 0.5, "r", "l") for i, t in enumerate(texts)]
    rows += [(i, texts[3], "en", None, None, None) for i in range(100, 130)]
    rows += [(200, None, None, 1.0, "r", "l"), (201, "", "fr", 1.0, "r", "l"), (202, "River, mill! " * 20_000, "fr", 1.0, "r", "l"),
             (None, "river mill", "en", 0.5, "r", "l"), rows[7]]
    return spark.createDataFrame(rows, DOCS)


def _terms(text):
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranked(docs, items, k):
    """Every document scored for every item, by the formula as it is written."""
    held = [(r.doc_id, Counter(_terms(r.text))) for r in docs if r.doc_id is not None]
    documents, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for name, text in set(items):
        scores = []
        for doc, counts in held:
            norm = 50 + (50 * sum(counts.values()) * documents) // total
            scores.append((sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                               * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * norm))
                               for t in set(_terms(text)) if t in counts), doc))
        best = sorted((-s, d) for s, d in scores if s > 0)[:k]
        found += [(name, i, doc, -score) for i, (score, doc) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize(("block", "bytes_a_pass"), [(2_000_000, 8_000_000), (40, 30)])
def test_lexical_search_equals_brute_force(spark, docs, monkeypatch, block, bytes_a_pass):
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(lexical, "PASS_BYTES", bytes_a_pass)
    items = [(1, "The old MILL by the river"), (2, "bread"), (3, "nothing shared"), (4, None), (5, ""), (6, "42 ängste Ängste"),
             (7, "of the river of stone"), (2, "bread")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical.ranked_documents(docs, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _ranked(docs.collect(), items, 10)


def test_lexical_search_of_nothing(spark, docs):
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical.ranked_documents(docs.limit(0), asked).count() == 0
    assert lexical.ranked_documents(docs, asked.limit(0)).count() == 0


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _merge(nodes):
    """The root over ``nodes``, and for each of them the siblings before and after it at every merge."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    paths[leaf].append(("".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])))
        nodes, below = [_digest(*nodes[r.start:r.stop]) for r in runs], [[i for at in r for i in below[at]] for r in runs]
    return nodes[0], paths


@pytest.mark.parametrize("size", [0, 1, 8, 9, 65, 600])
def test_manifest_equals_plain_merkle_trees(spark, size):
    rnd = random.Random(size)
    rows = [(rnd.randint(0, 400), rnd.choice(["en", "de", None, "", "Ω", "ﬁ"]) if size != 65 else "en", f"text {i // 2}", "old")
            for i in range(size)]
    table = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    leaf = manifest.record_digest(F.col("id"), F.col("text"))
    sealed = manifest.manifest(table, F.col("lang"), F.col("id"), leaf)
    found = sealed.select("id", "lang", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")),
                          manifest.folded(F.col("path"), F.col("leaf")), manifest.folded(F.col("path"), F.lit("other"))).collect()
    trees = {}
    for name, lang, text, _ in rows:
        trees.setdefault(lang, []).append((name, _digest(f"{len(str(name))}:{name}", f"{len(text)}:{text}")))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    for leaves in trees.values():
        leaves.sort()
    merged = {t: _merge([d for _, d in trees[t]]) for t in order}
    root, over = _merge([merged[t][0] for t in order]) if order else (None, [])
    expected = Counter()
    for at, tree in enumerate(order):
        for (name, own), path in zip(trees[tree], merged[tree][1]):
            siblings = [s for step in path + over[at] for s in step]
            expected[name, tree, own, merged[tree][0], root, _digest(*siblings), root] += 1
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert all(r[7] != root for r in found)


def test_records_with_nulls_and_moved_borders_differ(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é", "x")]
    found = spark.createDataFrame(rows, "a string, b string").select(manifest.record_digest(F.col("a"), F.col("b"))).collect()
    assert len({r[0] for r in found}) == len(rows)
    assert found[2][0] == _digest("-", "3:abc") and found[5][0] == _digest("2:é", "1:x")


def _vectors(spark):
    """Vectors in groups, with copies, one much longer than the rest, other lengths and unusable ones."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 24)) * 2
    rows = [(i, (centres[i % 12] + random.standard_normal(24)).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[i % 3][1]) for i in range(60)] + [(6000, (np.array(rows[1][1]) * 50).tolist()), rows[4]]
    odd = [(7000, None), (7001, []), (7002, [0.0] * 24), (7003, [float("nan")] + [1.0] * 23), (7004, [None] + [1.0] * 23),
           (7005, [float("inf")] * 24), (None, [1.0] * 24), (7006, [1.0, 2.0]), (7007, [3.0, 1.0])]
    return rows, spark.createDataFrame(rows + odd, "id long, vector array<double>")


@pytest.mark.parametrize(("shard", "queries"), [(100_000, 20_000), (400, 50)])
def test_nearest_vectors_are_nearly_all_found(spark, monkeypatch, shard, queries):
    monkeypatch.setattr(dimension_scan, "SHARD_ROWS", shard)
    monkeypatch.setattr(dimension_scan, "QUERY_ROWS", queries)
    rows, table = _vectors(spark)
    found = {}
    for r in dimension_scan.nearest_vectors(table, table.where("id % 20 = 0 or id = 7006"), 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found.pop(7006) == [(1, 7007, 5.0)]
    distinct = dict(rows)
    ids, matrix = np.array(list(distinct)), np.array(list(distinct.values()))
    hits = 0
    assert found.keys() == {i for i in distinct if i % 20 == 0}
    for query, results in found.items():
        scores = dict(zip(ids.tolist(), (matrix * distinct[query]).sum(axis=1).tolist()))
        del scores[query]
        results.sort()
        assert [r[0] for r in results] == list(range(1, 11))
        assert all(score == pytest.approx(scores[name], abs=1e-9) for _, name, score in results)
        assert [(-s, i) for _, i, s in results] == sorted((-s, i) for _, i, s in results)
        hits += len({r[1] for r in results} & set(sorted(scores, key=lambda i: (-scores[i], i))[:10]))
    assert hits >= 0.9 * 10 * len(found)


def test_all_vectors_are_found_if_there_are_few(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "id long, vector array<float>")
    found = dimension_scan.nearest_vectors(table, table, 20)
    assert found.count() == 20 and dimension_scan.nearest_vectors(table.limit(0), table).count() == 0


def test_the_scan_keeps_what_reaches_the_floor_and_drops_most_others():
    random = np.random.default_rng(1)
    rows, query = random.standard_normal((5000, 64)), random.standard_normal(64)
    rotation, _ = np.linalg.qr(random.standard_normal((64, 64)))
    blocks, turned = dimension_scan.column_blocks(rows @ rotation), query @ rotation
    partial = dimension_scan.first_distances(blocks[0], turned[None])[0]
    scores = rows @ query
    floor = np.sort(scores)[-20]
    kept = dimension_scan.scan(np.arange(5000), partial, blocks, (rows ** 2).sum(axis=1), query, turned, floor)
    assert len(set(kept) & set(np.flatnonzero(scores >= floor))) >= 19 and len(kept) < 25
