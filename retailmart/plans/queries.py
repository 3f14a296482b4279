"""One function per business question, each taking (spark, source_dir).

``source_dir`` is a folder holding the raw tables as Parquet
(``shop_orders.parquet``, ``order_items.parquet``, ...).  Every function
returns a lazy DataFrame over the whole input; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import baskets, enrich, forecast, planning, reports
from retailmart.operators.quality import null_cell_audit as _null_cell_audit
from retailmart.operators.quality import nulls_from_tokens
from retailmart.plans.model import RetailModel
from retailmart.schemas import DATASET_OF_TABLE
from retailmart.session import cut_lineage
from retailmart.sources import rates as rate_source
from retailmart.sources.tables import read_table


def _model(spark: SparkSession, source_dir: str) -> RetailModel:
    return RetailModel.from_folder(spark, source_dir)


# cleaning ----------------------------------------------------------------

def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order headers: tokens, status default, critical drops, exact
    deduplication, date parsing and the date/status window."""
    return _model(spark, source_dir).clean("orders")


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines: default discount, critical drops, exact
    deduplication and price/discount/quantity bounds."""
    return _model(spark, source_dir).clean("order_items")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("customers")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("products")


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("stores")


def clean_staffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("staffs")


def clean_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("brands")


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("categories")


def clean_stocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).clean("stocks")


LEDGER_DATASETS = (
    "orders", "order_items", "customers", "products", "brands", "categories",
    "stores", "staffs", "stocks",
)


def rejected_rows_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row removed by cleaning: dataset, record_key, reason."""
    m = _model(spark, source_dir)
    parts = [m.cleaning(d).ledger() for d in LEDGER_DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(model: RetailModel, datasets=None) -> DataFrame:
    datasets = datasets or (
        "orders", "order_items", "customers", "products", "stores", "staffs",
        "brands", "categories", "stocks", "exchange_rates",
    )
    parts = [model.cleaning(d).report() for d in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_token_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer file with textual null markers turned into NULL."""
    return nulls_from_tokens(read_table(spark, source_dir, "customers"))


def null_cell_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null cells per raw table and column after null markers become NULL."""
    parts = [
        _null_cell_audit(read_table(spark, source_dir, table), dataset)
        for table, dataset in DATASET_OF_TABLE.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# rates -------------------------------------------------------------------

def rates_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current exchange rates from the latest usable payload, else fallback."""
    return rate_source.current_rates(read_table(spark, source_dir, "rate_payloads"))


def rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable payload exploded into dated rates per currency."""
    return rate_source.rate_history(read_table(spark, source_dir, "rate_payloads"))


# enrichment --------------------------------------------------------------

def price_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).priced_items


def delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).delivery


def order_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).locality


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).enriched_orders


def enrich_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).enriched_products


def extraction_time_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.extraction_times(read_table(spark, source_dir, "shop_orders"))


# star schema -------------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_date


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_product


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_store


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_staff


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_order


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_sales


def fact_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.fact_orphan_audit(
        m.fact_sales,
        {
            "date_id": (m.dim_date, "date_id"),
            "customer_id": (m.dim_customer, "customer_id"),
            "product_id": (m.dim_product, "product_id"),
            "store_id": (m.dim_store, "store_id"),
            "staff_id": (m.dim_staff, "staff_id"),
            "order_id": (m.dim_order, "order_id"),
        },
    )


def conflicting_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.conflicting_customer_keys(m.clean("customers"), m.clean("orders"))


# reports -----------------------------------------------------------------

def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month of order date, all order statuses."""
    return reports.monthly_revenue(_model(spark, source_dir).fact_sales)


def monthly_revenue_local_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.monthly_revenue_local_currency(m.fact_sales, m.currency)


def yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_revenue(_model(spark, source_dir).fact_sales)


def yearly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_revenue_growth(reports.yearly_revenue(_model(spark, source_dir).fact_sales))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.top_products(m.fact_sales, m.dim_product)


def product_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.product_revenue_ranking(m.fact_sales, m.dim_product)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.category_revenue(m.fact_sales, m.dim_product)


def brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.brand_revenue(m.fact_sales, m.dim_product)


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_distribution(_model(spark, source_dir).dim_order)


def delivery_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, unshipped and on-time order rows per store name, each row with
    its order's first-row status (the order dimension's)."""
    m = _model(spark, source_dir)
    return reports.delivery_by_store_from_positions(m.enriched_orders_positioned, m.dim_store)


def top_customer_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customer_states(_model(spark, source_dir).dim_customer)


def discount_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.discount_vs_revenue(m.fact_sales, m.dim_product)


def discount_revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.discount_revenue_correlation(reports.discount_vs_revenue(m.fact_sales, m.dim_product))


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_delivery_rate(_model(spark, source_dir).delivery)


def local_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.local_customer_rate(_model(spark, source_dir).locality)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, orders, fact rows, late share, duplicates removed and
    null cells found, as one row.

    Three struct-valued scalar subqueries: the fact totals, the order
    figures and the cleaning counters.  The order dimension has one row per
    order id of the cleaned orders (its locality joins are left joins), so
    its row count is the number of distinct cleaned order ids.
    """
    from retailmart.functions.numeric import exact_money_sum

    m = _model(spark, source_dir)
    fact = m.fact_sales.agg(
        F.struct(
            exact_money_sum("final_price_usd").alias("revenue"),
            F.count(F.lit(1)).alias("rows"),
        )
    ).scalar()
    delivery = m.delivery
    orders = delivery.agg(
        F.struct(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("is_late_delivery"), True)).alias("late"),
        )
    ).scalar()
    counters = quality_report(m).agg(
        F.struct(
            F.sum("duplicates_found").cast("long").alias("duplicates"),
            F.sum("null_cells_found").cast("long").alias("nulls"),
        )
    ).scalar()
    return spark.range(1).select(
        fact["revenue"].alias("total_revenue"),
        orders["orders"].alias("orders"),
        fact["rows"].alias("fact_rows"),
        F.when(orders["rows"] > 0, F.lit(100.0) * orders["late"] / orders["rows"]).alias("late_pct"),
        counters["duplicates"].alias("duplicates_removed"),
        counters["nulls"].alias("null_cells"),
    )


def monthly_late_rate_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_late_rate_by_store(_model(spark, source_dir).delivery)


def store_latency_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_latency_stats(_model(spark, source_dir).delivery)


def staff_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.staff_revenue(m.fact_sales, m.dim_staff)


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_monthly_revenue(_model(spark, source_dir).fact_sales)


def store_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.store_stock_value(m.clean("stocks"), m.dim_store, m.dim_product)


def customer_revenue_top(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.customer_revenue_top(m.fact_sales, m.dim_customer)


def stock_out_products(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.stock_out_products(m.dim_product, m.clean("stocks"), m.fact_sales)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_model(spark, source_dir).fact_sales)


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_product_buyers(_model(spark, source_dir).fact_sales)


def approx_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_latency_quantiles(_model(spark, source_dir).delivery)


# analyses ----------------------------------------------------------------

def staff_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staff member's management chain: depth, top manager reached, and
    whether it ended at an unknown manager or in a cycle."""
    from retailmart.operators.hierarchy import reporting_chains

    return reporting_chains(_model(spark, source_dir).dim_staff)


def late_delivery_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a late-delivery model on shipped orders and score open orders."""
    from retailmart.operators import predictor

    m = _model(spark, source_dir).deal_by("orders", "order_id")
    features = predictor.order_features(m.clean("orders"), m.dim_order)
    features = cut_lineage(features, "order-features")
    model = predictor.train(features)
    return predictor.score_open_orders(model, features)


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ordering customers with two or more orders, per year."""
    return reports.repeat_customer_rate(_model(spark, source_dir).clean("orders"))


def order_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per month and order-value band."""
    return reports.order_value_bands(_model(spark, source_dir).fact_sales)


def linked_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer accounts joined by shared email addresses or phone numbers."""
    from retailmart.operators.accounts import linked_accounts

    return linked_accounts(clean_customers(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often customers buy each two products in one order."""
    return baskets.product_pairs(clean_order_items(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return planning.cohort_retention(clean_orders(spark, source_dir))


def monthly_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies that each month's latest usable rate payload covers."""
    return planning.rate_coverage(read_table(spark, source_dir, "rate_payloads"))


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that the stock of each store and product lasts."""
    m = _model(spark, source_dir)
    return planning.stock_cover(m.clean("stocks"), m.fact_sales, m.dim_date)


def store_staff_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staff member's orders and revenue against their store's mean."""
    m = _model(spark, source_dir)
    return planning.staff_load(m.dim_staff, m.fact_sales)


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual units per store, category and month of the last year,
    and the forecast for the month to come."""
    m = _model(spark, source_dir)
    return forecast.forecast_units(forecast.monthly_units(m.fact_sales, m.dim_product, m.dim_date))
