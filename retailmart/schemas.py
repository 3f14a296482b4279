"""Declared schemas of the raw tables and the dataset names they map to."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_status", _L),
        ("order_date", _S), ("required_date", _S), ("shipped_date", _S),
        ("store_id", _L), ("staff_id", _L), ("extraction_date", _L),
    ),
    "order_items": _schema(
        ("order_id", _L), ("item_id", _L), ("product_id", _L),
        ("quantity", _D), ("list_price", _D), ("discount", _D),
        ("extraction_date", _L),
    ),
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S),
        ("phone", _S), ("email", _S), ("street", _S), ("city", _S),
        ("state", _S), ("zip_code", _S),
    ),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("brand_id", _L),
        ("category_id", _L), ("model_year", _L), ("list_price", _S),
    ),
    "brands": _schema(("brand_id", _L), ("brand_name", _S)),
    "categories": _schema(("category_id", _L), ("category_name", _S)),
    "stores": _schema(
        ("store_id", _L), ("store_name", _S), ("phone", _S), ("email", _S),
        ("street", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ),
    "staffs": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("phone", _S), ("active", _L), ("store_id", _L),
        ("manager_id", _L),
    ),
    "stocks": _schema(("store_id", _L), ("product_id", _L), ("quantity", _L)),
    "rate_payloads": _schema(
        ("payload_id", _L), ("fetched_at", T.TimestampNTZType()),
        ("provider", _S), ("body", _S),
    ),
}

# Dataset name in the warehouse for each raw table; the order-header export is
# the "orders" dataset.
DATASET_OF_TABLE: dict[str, str] = {
    "shop_orders": "orders",
    "order_items": "order_items",
    "customers": "customers",
    "products": "products",
    "brands": "brands",
    "categories": "categories",
    "stores": "stores",
    "staffs": "staffs",
    "stocks": "stocks",
}
TABLE_OF_DATASET: dict[str, str] = {v: k for k, v in DATASET_OF_TABLE.items()}

# Tables exported from the order database versus files in the lake.
DB_TABLES = ("shop_orders", "order_items")
LAKE_TABLES = ("brands", "categories", "customers", "products", "staffs", "stocks", "stores")

EXCHANGE_RATES_SCHEMA = _schema(
    ("currency_code", _S), ("rate_to_usd", _D), ("payload_id", _L)
)
