"""Positions within groups equal row_number, also when one group is spread over many bins."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from authlens.operators.ranking import with_position


def test_positions_equal_row_number_under_a_hot_group(spark):
    rnd = random.Random(4)
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randrange(0, 500), i)
            for i in range(3000)]
    rows += rows[:50]  # exact repeats take interchangeable positions
    df = spark.createDataFrame(rows, "g string, t int, i int")
    order = [F.col("t").desc(), F.col("i")]
    got = {}
    for r in with_position(df, ["g"], order, F.floor(F.col("t") / 50), "pos", descending=True).collect():
        got.setdefault((r.g, r.t, r.i), []).append(r.pos)
    want = {}
    w = Window.partitionBy("g").orderBy(*order)
    for r in df.withColumn("pos", F.row_number().over(w)).collect():
        want.setdefault((r.g, r.t, r.i), []).append(r.pos)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
