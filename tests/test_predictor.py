"""The late-delivery model on held-out orders."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retailmart.operators import predictor
from retailmart.plans import queries as q
from retailmart.plans.model import RetailModel


def test_held_out_quality(spark, data_root):
    m = RetailModel.from_folder(spark, os.path.join(data_root, "sf0.01"))
    features = predictor.order_features(m.clean("orders"), m.dim_order).filter(F.col("label").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    scored = predictor.train(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.58
    base, mean_p = scored.agg(F.avg("label"), F.avg(vector_to_array("probability")[1])).first()
    assert abs(base - mean_p) < 0.05


def test_scores_only_open_orders(spark, sf001):
    scored = q.late_delivery_predictor(spark, sf001)
    open_ids = {r.order_id for r in q.clean_orders(spark, sf001)
                .filter(F.col("shipped_date").isNull() & F.col("order_status").isin(1, 2)).collect()}
    rows = scored.collect()
    assert {r.order_id for r in rows} == open_ids
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)


def test_orders_are_dealt_to_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    n = F.col("id")
    spark.range(900).select(
        (n % 800).alias("order_id"), (n % 7).alias("customer_id"), (n % 5).alias("order_status"),
        F.lit("2018-03-01").alias("order_date"), F.lit("2018-03-05").alias("required_date"),
        F.when(n % 5 > 2, F.concat(F.lit("2018-03-0"), (n % 9 + 1).cast("string"))).alias("shipped_date"),
        (n % 3).alias("store_id"), (n % 4).alias("staff_id"),
    ).write.parquet(str(tmp_path / "shop_orders.parquet"))
    spark.range(7).select(n.alias("customer_id"), F.lit("a@b.c").alias("email"), F.lit("NY").alias("state")).write.parquet(
        str(tmp_path / "customers.parquet"))
    spark.range(3).select(n.alias("store_id"), F.lit("S").alias("store_name"), F.lit("NY").alias("state")).write.parquet(
        str(tmp_path / "stores.parquet"))
    tasks = []

    def cut(features, name):
        tasks.append(features.groupBy(F.spark_partition_id().alias("task")).count().collect())
        return features

    monkeypatch.setattr("retailmart.plans.model.DEALT_ROWS", 20, raising=False)
    monkeypatch.setattr(q, "cut_lineage", cut)
    scored = q.late_delivery_predictor(spark, str(tmp_path))
    expected = q.clean_orders(spark, str(tmp_path)).filter(F.col("shipped_date").isNull() & F.col("order_status").isin(1, 2))
    assert sorted(r.order_id for r in scored.collect()) == sorted(r.order_id for r in expected.collect())
    assert len(tasks[0]) > 30 and max(r["count"] for r in tasks[0]) <= 60
