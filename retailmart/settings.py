"""Business constants of the retail warehouse.

Every constant here is a default; the functions that use one take it as a
parameter so that a deployment can override it.
"""

from __future__ import annotations

import datetime as _dt

# Currency the source prices are quoted in, and the extra currency reported.
BASE_CURRENCY = "USD"
TARGET_CURRENCY = "EGP"

# Fallback exchange rates, in units per US dollar, used as a whole table when
# no landed rate payload is usable.
FALLBACK_RATES: tuple[tuple[str, float], ...] = (
    ("USD", 1.0),
    ("EGP", 48.65),
    ("EUR", 0.92),
    ("GBP", 0.79),
    ("SAR", 3.75),
    ("AED", 3.67),
)

# Order status codes and their labels; any other code is "Unknown".
STATUS_LABELS: dict[int, str] = {
    1: "Pending",
    2: "Processing",
    3: "Rejected",
    4: "Completed",
}
UNKNOWN_STATUS_LABEL = "Unknown"
DEFAULT_ORDER_STATUS = 1

# Inclusive validity bounds for order lines and products.
PRICE_BOUNDS = (0.01, 100000.0)
DISCOUNT_BOUNDS = (0.0, 1.0)
QUANTITY_BOUNDS = (1.0, 1000.0)

# Inclusive order-date window; the upper bound is midnight at the start of the
# last day.
ORDER_DATE_WINDOW = (_dt.datetime(2015, 1, 1), _dt.datetime(2020, 12, 31))

# Text values read as null in raw string columns (exact, case-sensitive).
NULL_TOKENS: tuple[str, ...] = ("", "NULL", "null", "None", "none", "N/A", "n/a")

# Text values a CSV reader also treats as null, on top of NULL_TOKENS.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "NULL",
    "null",
    "None",
    "N/A",
    "n/a",
)

# Value filled into missing contact fields.
UNKNOWN_TEXT = "unknown"

# Unix seconds beyond this magnitude cannot be a real export time (the range of
# a 64-bit nanosecond timestamp); such values, e.g. milliseconds, become null.
MAX_EPOCH_SECONDS = 9_223_372_036

# Lineage labels stamped on extracted tables.
DB_SOURCE_LABEL = "SQLite/DB_Tables"
LAKE_SOURCE_LABEL = "DeltaLake"
FALLBACK_SOURCE_LABEL = "fallback"
