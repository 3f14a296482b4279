"""Keeping a written sales fact up to date without rebuilding it.

The fact is stored by month of the order date.  A new export can touch any past
month: it may repeat old rows, add lines to old orders, or bring the header that
dates lines loaded long ago.  All of this happens within an order, so a refresh

1. computes the fact rows of the exported orders only, from all their rows;
2. compares them with the stored rows of the same orders;
3. writes the months anew in which anything differs, and no others.

Applying the same export again finds no difference and writes nothing.  Months
are replaced one by one, so a refresh that was stopped is completed by the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.functions.numeric import exact_money_sum
from retailmart.operators import marks as value_marks
from retailmart.operators.reports import period_of_date_id
from retailmart.plans.model import RetailModel
from retailmart.session import cut_lineage, remove_cut
from retailmart.sources.sinks import PARQUET_WRITE_OPTIONS

PERIOD = "period"


def write_fact(fact: DataFrame, path: str) -> None:
    """Store a whole sales fact at ``path``, by month."""
    fact.withColumn(PERIOD, period_of_date_id()).hint("rebalance", PERIOD).write.partitionBy(PERIOD).mode("overwrite").options(
        **PARQUET_WRITE_OPTIONS).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    # A month that lost all its rows keeps one of NULLs, as its files are
    # replaced, never deleted.
    return spark.read.parquet(path).withColumn(PERIOD, F.col(PERIOD).cast("date")).where("order_id is not null")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact stored at ``path``."""
    return _stored(spark, path).drop(PERIOD)


def _in_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of ``months``, which are few; the one without a date included."""
    return df.join(F.broadcast(months), df[PERIOD].eqNullSafe(months["_month"]), "left_semi")


def order_marks(orders: DataFrame) -> DataFrame:
    """Marks of all orders, with which rows of other orders are told apart."""
    return value_marks.value_marks(orders, ["order_id"])


def split_by_marks(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose order may be marked, and those whose order is not."""
    return value_marks.split_by_marks(rows, marks, ["order_id"])


def refresh_fact(
    spark: SparkSession, path: str, raw: Mapping[str, DataFrame], exported: DataFrame,
    currency: str = settings.TARGET_CURRENCY,
) -> DataFrame:
    """Bring the fact at ``path`` up to date with an export.

    ``raw`` holds all raw rows, the exported ones included (orders, order_items
    and exchange_rates or rate_payloads); ``exported`` the order_id of every
    exported header and line.  Returns each month that gained rows: period,
    lines_before, lines_after, revenue_before and revenue_after."""
    exported = cut_lineage(exported.select("order_id").distinct(), "exported-orders")
    marks = cut_lineage(order_marks(exported), "order-marks")

    def of_exported(rows: DataFrame) -> DataFrame:
        return split_by_marks(rows, marks)[0].join(exported, "order_id", "left_semi").select(*rows.columns)

    touched = {d: of_exported(raw[d]) for d in ("orders", "order_items")}
    new = RetailModel({**raw, **touched}, currency=currency).fact_sales.withColumn(PERIOD, period_of_date_id())
    new = cut_lineage(new, "refreshed-orders")
    stored = _stored(spark, path)
    old = of_exported(stored).select(*new.columns)

    changes = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    changes = changes.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    months = cut_lineage(changes.groupBy(F.col(PERIOD).alias("_month")).agg(
        (F.max("_n") > 0).alias("gained"), F.sum("_n").alias("_more")), "changed-months")

    def figures(rows: DataFrame, when: str) -> DataFrame:
        return _in_months(rows, months).groupBy(PERIOD).agg(
            F.count(F.lit(1)).alias(f"lines_{when}"), exact_money_sum("final_price_usd").alias(f"revenue_{when}"))

    before = cut_lineage(figures(stored, "before"), "figures-before")
    if not months.isEmpty():
        counted = months.join(before, F.col("_month").eqNullSafe(before[PERIOD]), "left")
        emptied = counted.where(F.coalesce("lines_before", F.lit(0)) + F.col("_more") == 0).select(
            *[F.col("_month").alias(c) if c == PERIOD else F.lit(None).cast(new.schema[c].dataType).alias(c) for c in new.columns])
        marked, others = split_by_marks(_in_months(stored, months).select(*new.columns), marks)
        kept = others.unionByName(marked.join(exported, "order_id", "left_anti").select(*new.columns))
        # Spark puts the new months in place of those it reads once all are written.
        kept.unionByName(_in_months(new, months)).unionByName(emptied).hint("rebalance", PERIOD).write.partitionBy(PERIOD).mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").options(**PARQUET_WRITE_OPTIONS).parquet(path)

    gained = months.where("gained and _month is not null").select(F.col("_month").alias(PERIOD))
    report = gained.join(before, PERIOD, "left").join(figures(_stored(spark, path), "after"), PERIOD, "left")
    report = cut_lineage(report.select(
        PERIOD, *[F.coalesce(f"lines_{w}", F.lit(0)).alias(f"lines_{w}") for w in ("before", "after")],
        *[F.coalesce(f"revenue_{w}", F.lit(0.0)).alias(f"revenue_{w}") for w in ("before", "after")]), "refresh-report")
    remove_cut(exported, marks, new, months, before)
    return report
