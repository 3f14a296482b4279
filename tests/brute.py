"""A brute-force model of the warehouse in pandas, row by row in file order.

Used only by tests: it states the rules the plain way (Python's str.title,
pandas' keep-first deduplication, merges in input order) so the Spark plans
can be compared with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd

TOKENS = {"", "NULL", "null", "None", "none", "N/A", "n/a"}
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\Z")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LABELS = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}


def load(folder: str, table: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return df.astype(object).where(pd.notna(df), None)


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def tokens(df: pd.DataFrame) -> pd.DataFrame:
    out = df.map(lambda v: None if (isinstance(v, str) and v in TOKENS) or _null(v) else v).astype(object)
    return out.where(out.notna(), None)


def title(v):
    return None if v is None else v.strip().title()


def parse_ts(v):
    if v is None or not ISO.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def parse_num(v):
    if v is None:
        return None
    s = re.sub(r"(?u)^\s+|\s+$", "", v)
    return float(s) if NUMBER.match(s) else None


RULES = {
    "orders": dict(table="shop_orders", critical=["order_id", "customer_id", "order_date", "store_id", "staff_id"],
                   fill={"order_status": 1}),
    "order_items": dict(table="order_items", critical=["order_id", "item_id", "product_id", "quantity", "list_price"],
                        fill={"discount": 0.0}),
    "customers": dict(table="customers", critical=["customer_id", "email"],
                      fill={c: "unknown" for c in ["phone", "street", "city", "state", "zip_code"]},
                      title=["first_name", "last_name", "city", "state"]),
    "products": dict(table="products", critical=["product_id", "product_name", "list_price"], title=["product_name"]),
    "stores": dict(table="stores", critical=["store_id", "store_name"],
                   fill={c: "unknown" for c in ["phone", "email", "zip_code"]}, title=["store_name", "city", "state"]),
    "staffs": dict(table="staffs", critical=["staff_id", "email"], fill={"last_name": "unknown", "phone": "unknown"},
                   title=["first_name", "last_name"]),
    "brands": dict(table="brands", critical=["brand_id", "brand_name"], title=["brand_name"]),
    "categories": dict(table="categories", critical=["category_id", "category_name"], title=["category_name"]),
    "stocks": dict(table="stocks", critical=["store_id", "product_id", "quantity"]),
}


def clean(folder: str, dataset: str) -> tuple[pd.DataFrame, dict]:
    rule = RULES[dataset]
    raw = tokens(load(folder, rule["table"]))
    nulls = int(raw.isna().sum().sum())
    before = len(raw)
    df = raw.copy()
    for c, v in rule.get("fill", {}).items():
        df[c] = df[c].map(lambda x, v=v: v if x is None else x)
    ok = df[rule["critical"]].notna().all(axis=1)
    df = df[ok]
    dropped_null = before - len(df)
    dedup = df.drop_duplicates(keep="first")
    dups = len(df) - len(dedup)
    df = dedup.copy()
    for c in rule.get("title", []):
        df[c] = df[c].map(title)
    if dataset == "orders":
        for c in ["order_date", "required_date", "shipped_date"]:
            df[c] = df[c].map(parse_ts)
        lo, hi = dt.datetime(2015, 1, 1), dt.datetime(2020, 12, 31)
        keep = df.apply(lambda r: r.order_date is not None and lo <= r.order_date <= hi
                        and r.order_status in (1, 2, 3, 4), axis=1)
    elif dataset == "order_items":
        keep = df.apply(lambda r: 0.01 <= r.list_price <= 100000 and 0 <= r.discount <= 1
                        and 1 <= r.quantity <= 1000, axis=1)
    elif dataset == "products":
        df["list_price"] = df["list_price"].map(parse_num)
        keep = df["list_price"].map(lambda p: p is not None and 0.01 <= p <= 100000)
    else:
        keep = pd.Series(True, index=df.index)
    domain = int((~keep.astype(bool)).sum()) if len(df) else 0
    df = df[keep.astype(bool)] if len(df) else df
    report = dict(rows_before=before, null_cells_found=nulls, rows_dropped_null=dropped_null,
                  duplicates_found=dups, rows_dropped_domain=domain, rows_after=len(df))
    return df.reset_index(drop=True), report


def r2(x: float) -> float:
    return float(np.rint(x * 100.0) / 100.0)


def money(values) -> float:
    return float(sum((Decimal(repr(v)).quantize(Decimal("0.01")) for v in values if v is not None), Decimal(0)))


class Warehouse:
    def __init__(self, folder: str, egp_rate: float):
        self.c = {d: clean(folder, d)[0] for d in RULES}
        o, cu, st = self.c["orders"], self.c["customers"], self.c["stores"]
        items = self.c["order_items"].copy()
        items["final_price_usd"] = [r2(p * q * (1.0 - d)) for p, q, d in zip(items.list_price, items.quantity, items.discount)]
        self.items = items
        loc = o.merge(cu[["customer_id", "state"]].rename(columns={"state": "customer_state"}), on="customer_id", how="left")
        loc = loc.merge(st[["store_id", "state"]].rename(columns={"state": "store_state"}), on="store_id", how="left")
        loc["is_local_customer"] = [a is not None and b is not None and not _null(a) and not _null(b) and a.upper() == b.upper()
                                    for a, b in zip(loc.customer_state, loc.store_state)]
        loc["order_status_label"] = loc.order_status.map(lambda s: LABELS.get(s, "Unknown"))

        def status(r):
            if pd.isna(r.shipped_date):
                return "Not Shipped"
            late = not pd.isna(r.required_date) and r.shipped_date > r.required_date
            return "Late" if late else "On-Time"

        loc["delivery_status"] = loc.apply(status, axis=1) if len(loc) else []
        loc["is_late_delivery"] = [not pd.isna(s) and not pd.isna(r) and s > r for s, r in zip(loc.shipped_date, loc.required_date)]
        loc["latency_days"] = [None if pd.isna(s) else math.floor((s - d).total_seconds() / 86400)
                               for s, d in zip(loc.shipped_date, loc.order_date)]
        loc = loc.astype(object).where(loc.notna(), None)
        self.enriched_orders = loc
        p = self.c["products"].merge(self.c["brands"], on="brand_id", how="left").merge(
            self.c["categories"], on="category_id", how="left")
        p = p.astype(object).where(p.notna(), None)
        self.enriched_products = p
        self.dim_product = p.drop_duplicates("product_id", keep="first")
        self.dim_order = loc.drop_duplicates("order_id", keep="first")
        self.dim_customer = cu.drop_duplicates("customer_id", keep="first").copy()
        self.dim_customer["full_name"] = [
            re.sub(r"(?u)^\s+|\s+$", "", f"{a or ''} {b or ''}") for a, b in zip(self.dim_customer.first_name, self.dim_customer.last_name)]
        self.dim_staff = self.c["staffs"].drop_duplicates("staff_id", keep="first").copy()
        self.dim_staff["full_name"] = [
            re.sub(r"(?u)^\s+|\s+$", "", f"{a or ''} {b or ''}") for a, b in zip(self.dim_staff.first_name, self.dim_staff.last_name)]
        self.dim_store = st.drop_duplicates("store_id", keep="first")
        keys = o[["order_id", "customer_id", "store_id", "staff_id", "order_date"]].drop_duplicates()
        fact = items.merge(keys, on="order_id", how="left")
        fact["date_id"] = [None if pd.isna(d) else int(pd.Timestamp(d).strftime("%Y%m%d")) for d in fact.order_date]
        self.fact = fact
