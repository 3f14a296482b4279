"""Distributed ranking and top-k against sorting in Python."""

import random

from pyspark.sql import functions as F

from retailmart.operators.ranking import rank_rows, top_k


def _rows(n, seed):
    rnd = random.Random(seed)
    # ties on the value are broken by the unique name
    return [(f"n{i:05d}", float(rnd.randint(0, 50))) for i in range(n)]


def test_rank_rows_matches_sorting(spark):
    rows = _rows(3000, 1)
    df = spark.createDataFrame(rows, "name string, v double").repartition(7)
    order = [F.col("v").desc(), F.col("name").asc()]
    got = sorted((r["rank"], r["name"]) for r in rank_rows(df, order, partitions=5).collect())
    expected = [(i + 1, name) for i, (name, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))]
    assert got == expected


def test_rank_rows_empty_and_single(spark):
    empty = spark.createDataFrame([], "name string, v double")
    assert rank_rows(empty, [F.col("v")]).count() == 0
    one = spark.createDataFrame([("a", 1.0)], "name string, v double")
    assert [r["rank"] for r in rank_rows(one, [F.col("v")]).collect()] == [1]


def test_top_k(spark):
    rows = _rows(500, 2)
    df = spark.createDataFrame(rows, "name string, v double")
    got = [(r["rank"], r["name"]) for r in top_k(df, [F.col("v").desc(), F.col("name").asc()], 10).orderBy("rank").collect()]
    expected = [(i + 1, name) for i, (name, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0]))[:10])]
    assert got == expected
