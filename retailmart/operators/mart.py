"""The sales star schema: one fact table and six dimensions.

Dimensions keep the *first* row of each key in input order.  Row order is not
something Spark preserves, so every input carries ``_pos`` (its place in the
input files) and a dimension keeps ``min_by(row, _pos)`` per key: a
partial-aggregating group-by that never gathers a key's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart import settings
from retailmart.functions.text import strip_unicode
from retailmart.operators.enrich import attach_locality, delivery_columns, status_label
from retailmart.operators.marks import repeat_marks, split_by_marks
from retailmart.sources.tables import POS


def keep_first(df: DataFrame, key: str, columns: list[str], order: str = POS) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``, as a whole
    (NULL cells included), restricted to ``columns``."""
    others = [c for c in columns if c != key]
    first = df.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(order)).alias("_first")
    )
    return first.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in columns])


def keep_first_of_written(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The same rows as :func:`keep_first`, from a table that is cheap to read
    several times: rows whose key does not repeat are kept without a shuffle."""
    repeated, single = split_by_marks(df, repeat_marks(df, [key]), [key])
    return keep_first(repeated, key, columns).unionByName(single.select(*columns))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space, a NULL part read as empty,
    stripped of surrounding white space; never NULL."""
    return strip_unicode(
        F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))
    )


DIM_DATE_COLUMNS = (
    "date_id", "date", "year", "quarter", "quarter_label", "month", "month_name",
    "week", "day", "day_of_week", "day_name", "is_weekend",
)


def date_id(ts: Column) -> Column:
    """Integer yyyyMMdd of a date or timestamp's calendar day."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day with at least one cleaned order."""
    days = orders.select(F.to_date("order_date").alias("date")).filter(F.col("date").isNotNull()).distinct()
    d = F.col("date")
    wd = F.weekday(d)
    return days.select(
        date_id(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        wd.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (wd >= 5).alias("is_weekend"),
    )


DIM_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "city", "state",
    "zip_code", "full_name",
)


def dim_customer(customers: DataFrame, *, written: bool = False) -> DataFrame:
    """One row per customer id; ``written`` customers are read from a layer."""
    keep = keep_first_of_written if written else keep_first
    first = keep(customers, "customer_id", [c for c in DIM_CUSTOMER_COLUMNS if c != "full_name"])
    return first.withColumn("full_name", full_name())


DIM_PRODUCT_COLUMNS = (
    "product_id", "product_name", "brand_name", "category_name", "model_year", "list_price",
)


def dim_product(enriched_products: DataFrame) -> DataFrame:
    return keep_first(enriched_products, "product_id", list(DIM_PRODUCT_COLUMNS))


DIM_STORE_COLUMNS = (
    "store_id", "store_name", "phone", "email", "street", "city", "state", "zip_code",
)


def dim_store(stores: DataFrame) -> DataFrame:
    return keep_first(stores, "store_id", list(DIM_STORE_COLUMNS))


DIM_STAFF_COLUMNS = (
    "staff_id", "first_name", "last_name", "email", "phone", "active", "store_id",
    "manager_id", "full_name",
)


def dim_staff(staffs: DataFrame) -> DataFrame:
    first = keep_first(staffs, "staff_id", [c for c in DIM_STAFF_COLUMNS if c != "full_name"])
    return first.withColumn("full_name", full_name())


DIM_ORDER_COLUMNS = (
    "order_id", "order_status", "order_status_label", "order_date", "required_date",
    "shipped_date", "latency_days", "is_late_delivery", "delivery_status",
    "is_local_customer", "customer_state", "store_state",
)


#: What an order row itself gives to its dimension row, all of fixed width.
_ORDER_VALUES = ("customer_id", "store_id", "order_status", "order_date", "required_date", "shipped_date")


def dim_order(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per order id: its first order row with the first customer and
    store row that match it.

    The order's values are kept one by one with a numbered position, which
    Spark does in a hash table without sorting; states and labels are added to
    the kept rows only."""
    first = orders.groupBy("order_id").agg(*[F.min_by(c, POS).alias(c) for c in _ORDER_VALUES])
    located = attach_locality(
        first, keep_first(customers, "customer_id", ["customer_id", "state"]), keep_first(stores, "store_id", ["store_id", "state"]))
    return _with_order_labels(located)


def dim_order_of_enriched(enriched_orders: DataFrame, *, written: bool = False) -> DataFrame:
    """The same dimension from enriched orders with ``_pos``, which already hold
    the states of each order row: nothing is joined again.  ``written`` orders
    are read from a layer."""
    keep = keep_first_of_written if written else keep_first
    kept = ["order_id", *_ORDER_VALUES[2:], "is_local_customer", "customer_state", "store_state"]
    return _with_order_labels(keep(enriched_orders, "order_id", kept))


def _with_order_labels(orders: DataFrame) -> DataFrame:
    return orders.withColumns({
        "order_status_label": status_label("order_status"),
        **dict(zip(("latency_days", "is_late_delivery", "delivery_status"), delivery_columns())),
    }).select(*DIM_ORDER_COLUMNS)


FACT_COLUMNS = (
    "order_id", "item_id", "date_id", "customer_id", "product_id", "store_id", "staff_id",
    "quantity", "list_price_usd", "discount", "final_price_usd", "final_price_{cur}",
)


def fact_columns(currency: str = settings.TARGET_CURRENCY) -> list[str]:
    cols = [c.format(cur=currency) for c in FACT_COLUMNS]
    if currency.lower() == settings.BASE_CURRENCY.lower():
        cols = cols[:-1]
    return cols


def fact_sales(
    priced_items: DataFrame, orders: DataFrame, currency: str = settings.TARGET_CURRENCY
) -> DataFrame:
    """One row per priced line and distinct order-key tuple of its order.

    Order keys are the distinct (order_id, customer_id, store_id, staff_id,
    order_date) tuples of the (cleaned or enriched) orders; a line with no tuple is kept
    with NULL keys.  date_id is the calendar day of the tuple's order date,
    which is the date dimension's key by construction, so no join to the date
    dimension is needed.  The one large join (lines to order keys on
    order_id) is a shuffle join on a near-unique key.
    """
    keys = (
        orders.select(
            F.col("order_id").alias("_oid"), "customer_id", "store_id", "staff_id", "order_date"
        )
        # one shuffle by order serves both the distinct tuples and the join
        .repartition("_oid")
        .distinct()
        .withColumn("date_id", date_id(F.col("order_date")))
    )
    joined = priced_items.join(keys, priced_items["order_id"] == keys["_oid"], "left")
    return joined.select(*fact_columns(currency))
