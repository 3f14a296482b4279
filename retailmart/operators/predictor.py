"""Late-delivery prediction with Spark ML.

Orders with a known outcome (shipped, with a required date) train a
logistic-regression model of "shipped after the required date" from what is
known when the order is placed: store, staff member, promised lead time,
order month and weekday, and whether the customer is local.  Stores, staff, months and weekdays are hashed to features of
a fixed number, so no list of ids is gathered and new ones need no care.  Open orders
(not shipped, status pending or processing) are then scored.  Feature
encoding, training and scoring all run as distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("store_key", "staff_key", "month_key", "weekday_key")
NUMERIC = ("lead_days", "local")
OPEN_STATUSES = (1, 2)
#: Features that the categorical values are hashed to.
HASHED_FEATURES = 1 << 14


def order_features(orders: DataFrame, dim_order: DataFrame) -> DataFrame:
    """One row per cleaned order row with features and, when known, ``label``."""
    local = dim_order.select("order_id", F.col("is_local_customer").cast("double").alias("local"))
    lead = F.timestamp_diff("HOUR", F.col("order_date"), F.col("required_date")) / F.lit(24.0)
    shipped = F.col("shipped_date")
    return orders.join(local, "order_id", "left").select(
        "order_id", "store_id", "order_status", "shipped_date", "required_date",
        F.col("store_id").cast("string").alias("store_key"),
        F.col("staff_id").cast("string").alias("staff_key"),
        F.month("order_date").cast("string").alias("month_key"),
        F.weekday("order_date").cast("string").alias("weekday_key"),
        F.coalesce(lead, F.lit(-1.0)).alias("lead_days"),
        F.coalesce(F.col("local"), F.lit(0.0)).alias("local"),
        F.when(shipped.isNotNull() & F.col("required_date").isNotNull(),
               (shipped > F.col("required_date")).cast("double")).alias("label"),
    )


def build_model(reg_param: float = 0.01) -> Pipeline:
    hashed = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="hashed", numFeatures=HASHED_FEATURES)
    vec = VectorAssembler(inputCols=["hashed", *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[hashed, vec, lr])


def train(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return build_model(reg_param).fit(features.filter(F.col("label").isNotNull()))


def score_open_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """order_id, store_id, late_probability, predicted_late for open orders."""
    open_orders = features.filter(F.col("shipped_date").isNull() & F.col("order_status").isin(*OPEN_STATUSES))
    scored = model.transform(open_orders)
    return scored.select(
        "order_id", "store_id",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
    )
