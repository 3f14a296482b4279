"""Numeric expressions: lenient parsing, money rounding and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a two-decimal fixed-point number so that totals do not
# depend on partitioning or summation order.
MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent ("742.99", "-5", "1e3", ".5").
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN becomes NULL; NULL and numbers pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def lenient_double(c: str | Column) -> Column:
    """Parse text that is a plain decimal number (white space stripped) as a
    double; anything else, such as '1,299.99' or 'call for price', is NULL."""
    from retailmart.functions.text import strip_unicode

    s = strip_unicode(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def money_round(c: Column) -> Column:
    """Round to cents half-to-even on the scaled value: rint(x * 100) / 100.

    Spark's ``round`` rounds half up on the decimal expansion and ``bround``
    on the decimal value; scaling in double precision first and rounding the
    scaled double to even matches NumPy's ``round(x, 2)``.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def exact_money_sum(c: str | Column) -> Column:
    """Sum two-decimal money values exactly and return a double (0 when empty)."""
    total = F.sum(_col(c).cast(MONEY_TYPE))
    return F.coalesce(total, F.lit(0).cast(MONEY_TYPE)).cast("double")

