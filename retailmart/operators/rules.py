"""Declarative cleaning rules per dataset.

A rule set names the dataset's own columns, its critical columns (a null there
drops the row), per-column fill values, the text columns parsed as
timestamps or numbers, the columns title-cased, and an optional validator.
The validator is a function from the dataset's cleaned columns to a boolean
Column; a row for which it is not true is a domain drop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailmart import settings

Validator = Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class CleaningRules:
    dataset: str
    columns: tuple[str, ...]
    critical: tuple[str, ...] = ()
    fill: Mapping[str, object] = field(default_factory=lambda: MappingProxyType({}))
    dates: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    title_case: tuple[str, ...] = ()
    validator: Validator | None = None
    validator_columns: tuple[str, ...] = ()


def _between(c: Column, bounds: tuple[float, float]) -> Column:
    return c.between(F.lit(bounds[0]), F.lit(bounds[1]))


def orders_validator(
    window=settings.ORDER_DATE_WINDOW,
    statuses=tuple(settings.STATUS_LABELS),
) -> Validator:
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in window)

    def check(c: Mapping[str, Column]) -> Column:
        return c["order_date"].between(lo, hi) & c["order_status"].isin(*statuses)

    return check


def order_items_validator(
    price=settings.PRICE_BOUNDS,
    discount=settings.DISCOUNT_BOUNDS,
    quantity=settings.QUANTITY_BOUNDS,
) -> Validator:
    def check(c: Mapping[str, Column]) -> Column:
        return (
            _between(c["list_price"], price)
            & _between(c["discount"], discount)
            & _between(c["quantity"], quantity)
        )

    return check


def products_validator(price=settings.PRICE_BOUNDS) -> Validator:
    def check(c: Mapping[str, Column]) -> Column:
        return _between(c["list_price"], price)

    return check


def _fill(*cols: str, value: object = settings.UNKNOWN_TEXT) -> Mapping[str, object]:
    return MappingProxyType({c: value for c in cols})


def default_rules() -> dict[str, CleaningRules]:
    """The warehouse's rule sets, keyed by dataset name."""
    return {
        "orders": CleaningRules(
            "orders",
            ("order_id", "customer_id", "order_status", "order_date", "required_date",
             "shipped_date", "store_id", "staff_id", "extraction_date"),
            critical=("order_id", "customer_id", "order_date", "store_id", "staff_id"),
            fill=MappingProxyType({"order_status": settings.DEFAULT_ORDER_STATUS}),
            dates=("order_date", "required_date", "shipped_date"),
            validator=orders_validator(),
            validator_columns=("order_date", "order_status"),
        ),
        "order_items": CleaningRules(
            "order_items",
            ("order_id", "item_id", "product_id", "quantity", "list_price", "discount",
             "extraction_date"),
            critical=("order_id", "item_id", "product_id", "quantity", "list_price"),
            fill=MappingProxyType({"discount": 0.0}),
            validator=order_items_validator(),
            validator_columns=("list_price", "discount", "quantity"),
        ),
        "customers": CleaningRules(
            "customers",
            ("customer_id", "first_name", "last_name", "phone", "email", "street", "city",
             "state", "zip_code"),
            critical=("customer_id", "email"),
            fill=_fill("phone", "street", "city", "state", "zip_code"),
            title_case=("first_name", "last_name", "city", "state"),
        ),
        "products": CleaningRules(
            "products",
            ("product_id", "product_name", "brand_id", "category_id", "model_year", "list_price"),
            critical=("product_id", "product_name", "list_price"),
            numbers=("list_price",),
            title_case=("product_name",),
            validator=products_validator(),
            validator_columns=("list_price",),
        ),
        "stores": CleaningRules(
            "stores",
            ("store_id", "store_name", "phone", "email", "street", "city", "state", "zip_code"),
            critical=("store_id", "store_name"),
            fill=_fill("phone", "email", "zip_code"),
            title_case=("store_name", "city", "state"),
        ),
        "staffs": CleaningRules(
            "staffs",
            ("staff_id", "first_name", "last_name", "email", "phone", "active", "store_id",
             "manager_id"),
            critical=("staff_id", "email"),
            fill=_fill("last_name", "phone"),
            title_case=("first_name", "last_name"),
        ),
        "brands": CleaningRules(
            "brands", ("brand_id", "brand_name"),
            critical=("brand_id", "brand_name"), title_case=("brand_name",),
        ),
        "categories": CleaningRules(
            "categories", ("category_id", "category_name"),
            critical=("category_id", "category_name"), title_case=("category_name",),
        ),
        "stocks": CleaningRules(
            "stocks", ("store_id", "product_id", "quantity"),
            critical=("store_id", "product_id", "quantity"),
        ),
        "exchange_rates": CleaningRules(
            "exchange_rates", ("currency_code", "rate_to_usd", "payload_id"),
            critical=("currency_code", "rate_to_usd"),
        ),
    }


def rules_for(dataset: str, columns: tuple[str, ...]) -> CleaningRules:
    """Rules of a known dataset; an unknown dataset gets only null tokens, the
    null audit and exact deduplication over its own columns."""
    known = default_rules()
    if dataset in known:
        return known[dataset]
    return CleaningRules(dataset, tuple(columns))
