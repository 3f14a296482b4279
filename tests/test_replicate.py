"""Count expansion: counts -> rows -> counts is an exact round trip."""

from pyspark.sql import functions as F

from retailmart.operators.replicate import expand_counts


def test_round_trip_with_hot_and_empty_counts(spark):
    counts = [("a", 1), ("b", 7), ("hot", 23_456), ("zero", 0), ("none", None), ("edge", 2_000)]
    df = spark.createDataFrame(counts, "key string, k bigint")
    rows = expand_counts(df, "k", chunk_size=1_000)
    back = {r.key: r["count"] for r in rows.groupBy("key").count().collect()}
    assert back == {"a": 1, "b": 7, "hot": 23_456, "edge": 2_000}
    assert rows.columns == ["key"]


def test_hot_group_is_spread_over_tasks(spark):
    df = spark.createDataFrame([("hot", 50_000)], "key string, k bigint")
    rows = expand_counts(df, "k", chunk_size=1_000)
    per_task = rows.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 50_000
    assert len(per_task) > 1
