"""Publishing the star schema to a SQL warehouse and its named views.

``load_warehouse`` replaces each mart table in a JDBC warehouse and reads the
row counts back from the database.  ``publish_views`` defines the three named
views (yearly revenue, ranked product revenue, delivery performance by store)
in the Spark catalog over the mart tables, replacing earlier definitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import reports
from retailmart.sources import database

VIEWS = ("vw_yearly_revenue", "vw_top_products", "vw_delivery_performance")


def load_warehouse(
    spark: SparkSession,
    mart_tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite every mart table in the warehouse; return table_name, rows
    as counted by the warehouse after the load."""
    for name, df in mart_tables.items():
        database.load_db_table(df, url, name, properties)
    parts = [database.count_db_table(spark, url, name, properties) for name in mart_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def view_frames(mart_tables: Mapping[str, DataFrame], enriched_orders: DataFrame) -> dict[str, DataFrame]:
    fact = mart_tables["fact_sales"]
    return {
        "vw_yearly_revenue": reports.yearly_revenue(fact),
        "vw_top_products": reports.product_revenue_ranking(fact, mart_tables["dim_product"]),
        "vw_delivery_performance": reports.delivery_by_store(
            enriched_orders, mart_tables["dim_order"], mart_tables["dim_store"]
        ),
    }


def publish_views(
    spark: SparkSession, mart_tables: Mapping[str, DataFrame], enriched_orders: DataFrame
) -> DataFrame:
    """Create or replace the three views; return view_name, rows."""
    for name, df in view_frames(mart_tables, enriched_orders).items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows")
        for v in VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
