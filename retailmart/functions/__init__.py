"""Column expressions shared by every stage: text, numbers and time."""

from retailmart.functions.numeric import exact_money_sum, lenient_double, money_round, nan_to_null
from retailmart.functions.temporal import epoch_seconds_to_ntz, floor_days_between, parse_timestamp_text
from retailmart.functions.text import null_if_token, strip_unicode, title_case

__all__ = [
    "epoch_seconds_to_ntz",
    "exact_money_sum",
    "floor_days_between",
    "lenient_double",
    "money_round",
    "nan_to_null",
    "null_if_token",
    "parse_timestamp_text",
    "strip_unicode",
    "title_case",
]
