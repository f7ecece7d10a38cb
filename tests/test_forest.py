"""Isolation forest: closed-form scores, invariance to order and partitioning, batching."""

import datetime as dt

import numpy as np
import pandas as pd

from authlens.operators import forest
from authlens.operators.scoring import isolation_scores


def test_closed_form_scores():
    same = np.ones((10, 4))
    assert np.allclose(forest.forest_scores(np.zeros(10, int), same), 0.5)
    nine = np.ones((9, 4))
    assert np.allclose(forest.forest_scores(np.zeros(9, int), nine), 0.0)
    one_off = np.ones((10, 4))
    one_off[9] = [4, 3, 0.5, 200]
    s = forest.forest_scores(np.zeros(10, int), one_off)
    assert np.allclose(s[:9], 0.432317, atol=1e-6) and abs(s[9] - 0.831192) < 1e-6
    sixty = np.ones((60, 4))
    sixty[0] = [9, 9, 0.9, 9]
    s = forest.forest_scores(np.zeros(60, int), sixty, seed=7)
    assert np.allclose(s[1:], 0.456407, atol=1e-6) and abs(s[0] - 0.909921) < 1e-6


def test_scores_are_bounded_and_outlier_ranks_first():
    rng = np.random.default_rng(3)
    X = rng.normal(50, 5, size=(61, 4))
    X[30] = [400, 300, 0.9, 900]
    s = forest.forest_scores(np.zeros(61, int), X)
    assert (s > 0).all() and (s < 1).all() and s.argmax() == 30


def test_groups_do_not_influence_each_other():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(40, 4)), rng.normal(size=(25, 4))
    together = forest.forest_scores(np.repeat([0, 1], [40, 25]), np.vstack([a, b]))
    assert np.allclose(together[:40], forest.forest_scores(np.zeros(40, int), a))
    assert np.allclose(together[40:], forest.forest_scores(np.zeros(25, int), b))


def test_large_series_sample_rows():
    rng = np.random.default_rng(11)
    X = rng.normal(size=(700, 4))
    X[123] = [30, 30, 30, 30]
    s = forest.forest_scores(np.zeros(700, int), X)
    assert s.argmax() == 123 and (s > 0).all() and (s < 1).all()


def test_series_split_across_batches_is_scored_whole():
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"k": np.repeat([1, 2, 3], 30), "bucket": np.tile(np.arange(30), 3)})
    for c in "abcd":
        frame[c] = rng.normal(size=90)
    whole = pd.concat(forest.score_frames(iter([frame]), ["k"], list("abcd"), 100, 42, 10, 256))
    parts = [frame.iloc[:17], frame.iloc[17:45], frame.iloc[45:]]
    split = pd.concat(forest.score_frames(iter(parts), ["k"], list("abcd"), 100, 42, 10, 256))
    assert np.allclose(whole.sort_values(["k", "bucket"])["anom_score"].to_numpy(),
                       split.sort_values(["k", "bucket"])["anom_score"].to_numpy())


def test_spark_scores_ignore_row_order_and_partitioning(spark):
    rng = np.random.default_rng(9)
    rows = []
    for key in ["a", "b", None]:
        for m in range(25):
            rows.append((key, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m),
                         int(rng.integers(1, 50)), int(rng.integers(0, 5)), float(rng.normal(100, 10)), float(rng.random())))
    schema = "channel string, bucket timestamp, attempts long, failures long, latency_ms double, fail_rate double"
    df = spark.createDataFrame(rows, schema)
    first = {(r.channel, r.bucket): r.anom_score for r in isolation_scores(df, ["channel"]).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(7)
    second = {(r.channel, r.bucket): r.anom_score for r in isolation_scores(shuffled, ["channel"]).collect()}
    assert first.keys() == second.keys() and len(first) == 75
    assert all(abs(first[k] - second[k]) < 1e-12 for k in first)
    alone = {(r.channel, r.bucket): r.anom_score
             for r in isolation_scores(df.where("channel = 'a'"), ["channel"]).collect()}
    assert all(abs(alone[k] - first[k]) < 1e-12 for k in alone)


def test_non_finite_features_still_score(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m), 5, 1, float(m), 0.2) for m in range(12)]
    rows[3] = (rows[3][0], 5, 1, float("nan"), 0.2)
    rows[7] = (rows[7][0], 5, 1, float("inf"), float("-inf"))
    schema = "bucket timestamp, attempts long, failures long, latency_ms double, fail_rate double"
    got = [r.anom_score for r in isolation_scores(spark.createDataFrame(rows, schema)).collect()]
    assert len(got) == 12 and all(0.0 < s < 1.0 for s in got)
