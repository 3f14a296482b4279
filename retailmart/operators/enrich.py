"""Enrichment: prices in two currencies, delivery metrics, status labels,
customer locality and product names.

Joins here are left equi-joins on one key, as the business rules ask: an order
matching k customer rows and m store rows yields k x m rows, and an unmatched
side yields one row with NULL attributes.  Join strategy is left to the
planner and adaptive execution (broadcast when a side is measured small,
sort-merge with skew splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.functions.numeric import money_round
from retailmart.functions.temporal import epoch_seconds_to_ntz, floor_days_between
from retailmart.sources.rates import target_rate
from retailmart.sources.tables import POS

PRICED_COLUMNS = (
    "order_id", "item_id", "product_id", "quantity", "discount",
    "list_price_usd", "list_price_{cur}", "final_price_usd", "final_price_{cur}",
)


def priced_columns(currency: str = settings.TARGET_CURRENCY) -> list[str]:
    cols = [c.format(cur=currency) for c in PRICED_COLUMNS]
    if currency.lower() == settings.BASE_CURRENCY.lower():
        cols = [c for c in cols if not c.endswith(f"_{currency}")]
    return cols


def final_price_usd() -> Column:
    """R(list_price x quantity x (1 - discount)); NULL quantity counts as 1 and
    NULL discount as 0."""
    qty = F.coalesce(F.col("quantity"), F.lit(1.0))
    keep = F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0))
    return money_round(F.col("list_price") * qty * keep)


def convert_prices(
    items: DataFrame, rates: DataFrame, currency: str = settings.TARGET_CURRENCY
) -> DataFrame:
    """Add list and final prices in US dollars and in ``currency``.

    The rate is a scalar subquery, evaluated once and inlined as a literal, so
    the large item table is neither shuffled nor joined.  Prices are rounded
    to cents half-to-even; the converted final price is computed left to right
    from unrounded inputs (price x rate x quantity x (1 - discount)).  A NULL
    quantity counts as 1 and a NULL discount as 0.
    """
    price = F.col("list_price")
    qty = F.coalesce(F.col("quantity"), F.lit(1.0))
    keep = F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0))
    extra = currency.lower() != settings.BASE_CURRENCY.lower()
    cols: list[Column] = [
        F.col("order_id"), F.col("item_id"), F.col("product_id"),
        F.col("quantity"), F.col("discount"), price.alias("list_price_usd"),
    ]
    if extra:
        rate = target_rate(rates, currency).scalar()
        cols.append(money_round(price * rate).alias(f"list_price_{currency}"))
    cols.append(final_price_usd().alias("final_price_usd"))
    if extra:
        cols.append(money_round(price * rate * qty * keep).alias(f"final_price_{currency}"))
    passthrough = [F.col(POS)] if POS in items.columns else []
    return items.select(*cols, *passthrough)


def delivery_columns() -> list[Column]:
    """latency_days, is_late_delivery and delivery_status of an order row."""
    shipped, required = F.col("shipped_date"), F.col("required_date")
    late = F.coalesce(shipped > required, F.lit(False))
    status = (
        F.when(shipped.isNull(), F.lit("Not Shipped"))
        .when(late, F.lit("Late"))
        .otherwise(F.lit("On-Time"))
    )
    return [
        floor_days_between("order_date", "shipped_date").alias("latency_days"),
        late.alias("is_late_delivery"),
        status.alias("delivery_status"),
    ]


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """One row per cleaned order row with its shipping latency and status."""
    return orders.select(
        "order_id", "store_id", "order_date", "required_date", "shipped_date",
        *delivery_columns(),
    )


def status_label(code: str | Column = "order_status", labels=settings.STATUS_LABELS) -> Column:
    """Label of an order status code; any other code or NULL is 'Unknown'."""
    code = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k).cast("long"), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), F.lit(settings.UNKNOWN_STATUS_LABEL))


def _positioned(df: DataFrame, name: str) -> list[Column]:
    return [F.col(POS).alias(name)] if POS in df.columns else []


def attach_locality(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-join each order row to every customer row of its customer_id and
    every store row of its store_id; add customer_state, store_state and
    is_local_customer (upper-cased states equal, false when either is NULL).

    When all three inputs carry ``_pos``, the result's ``_pos`` orders rows by
    order position, then customer, then store position.
    """
    cust = customers.select(
        F.col("customer_id").alias("_cid"), F.col("state").alias("customer_state"),
        *_positioned(customers, "_cpos"),
    )
    store = stores.select(
        F.col("store_id").alias("_sid"), F.col("state").alias("store_state"),
        *_positioned(stores, "_spos"),
    )
    joined = (
        orders.join(cust, orders["customer_id"] == cust["_cid"], "left")
        .join(store, F.col("store_id") == store["_sid"], "left")
        .drop("_cid", "_sid")
    )
    local = F.coalesce(
        F.upper("customer_state") == F.upper("store_state"), F.lit(False)
    ).alias("is_local_customer")
    out = joined.withColumn("is_local_customer", local)
    if {POS, "_cpos", "_spos"} <= set(out.columns):
        out = out.withColumn(
            POS, F.struct(F.col(POS).alias("o"), F.col("_cpos").alias("c"), F.col("_spos").alias("s"))
        ).drop("_cpos", "_spos")
    return out.drop("_cpos", "_spos")


def order_locality(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    return attach_locality(orders, customers, stores).select(
        "order_id", "customer_id", "store_id", "customer_state", "store_state",
        "is_local_customer",
    )


ENRICHED_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_status_label", "order_date",
    "required_date", "shipped_date", "store_id", "staff_id", "extraction_date",
    "latency_days", "is_late_delivery", "delivery_status", "customer_state",
    "store_state", "is_local_customer",
)


def enrich_orders(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Cleaned orders with export time decoded, status label, delivery metrics
    and locality (one row per locality match, fan-out included).

    What an order's own values give is added after the joins, so that they
    move the orders without it."""
    joined = attach_locality(orders, customers, stores)
    extra = [POS] if POS in joined.columns else []
    return joined.withColumns({
        "order_status_label": status_label("order_status"),
        "extraction_date": epoch_seconds_to_ntz("extraction_date"),
        **dict(zip(("latency_days", "is_late_delivery", "delivery_status"), delivery_columns())),
    }).select(*ENRICHED_ORDER_COLUMNS, *extra)


ENRICHED_PRODUCT_COLUMNS = (
    "product_id", "product_name", "brand_id", "category_id", "model_year",
    "list_price", "brand_name", "category_name",
)


def enrich_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product row with every brand row of its brand_id and every
    category row of its category_id (b x c rows; NULL names when unmatched).
    With positions on all inputs, ``_pos`` orders by product, brand, category."""
    b = brands.select(
        F.col("brand_id").alias("_bid"), "brand_name", *_positioned(brands, "_bpos")
    )
    c = categories.select(
        F.col("category_id").alias("_cid"), "category_name", *_positioned(categories, "_cpos")
    )
    joined = (
        products.join(b, products["brand_id"] == b["_bid"], "left")
        .join(c, F.col("category_id") == c["_cid"], "left")
    )
    extra = []
    if {POS, "_bpos", "_cpos"} <= set(joined.columns):
        extra = [F.struct(F.col(POS).alias("p"), F.col("_bpos").alias("b"), F.col("_cpos").alias("c")).alias(POS)]
    return joined.select(*ENRICHED_PRODUCT_COLUMNS, *extra)


def extraction_times(orders: DataFrame) -> DataFrame:
    """order_id, extraction_date as given, and extraction_time decoded."""
    return orders.select(
        "order_id", "extraction_date",
        epoch_seconds_to_ntz("extraction_date").alias("extraction_time"),
    )
