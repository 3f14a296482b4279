"""Telling rows apart by marks that reach every task.

A mark is one bit at a place hashed from some columns.  However many values are
marked, the marks of a table take some tens of MB, so its rows are told apart
where they are, without a shuffle.  Rows with unmarked values are sure to be
unmarked; a few others share a place with a marked value, so what is done with
marked rows has to be right for any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Groups of 64 marks; a table of all of them takes some tens of MB.
MARK_GROUPS = 1 << 20
PLACES = MARK_GROUPS * 64
#: Values are counted by digests of 40 bits: short to shuffle, rarely shared.
DIGESTS = 1 << 40


def _digest(columns: list[str], size: int) -> Column:
    return F.pmod(F.xxhash64(*(columns or [F.lit(0)])), F.lit(size))


def _marks_at(places: DataFrame) -> DataFrame:
    return places.groupBy(F.shiftright("_place", 6).alias("_group")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_bits"))


def value_marks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Marks of all values that ``columns`` take in ``rows``."""
    return _marks_at(rows.select(_digest(columns, PLACES).alias("_place")))


def repeat_marks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Marks of the values that ``columns`` take in more than one row."""
    # most digests occur once, so counting them before the shuffle would only fill memory
    digests = rows.select(_digest(columns, DIGESTS).alias("_digest")).repartition("_digest")
    counts = digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
    return _marks_at(counts.where("_n > 1").select(F.pmod("_digest", F.lit(PLACES)).alias("_place")))


def split_by_marks(rows: DataFrame, marks: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose values may be marked, and those whose values are not."""
    place = _digest(columns, PLACES)
    found = rows.join(F.broadcast(marks), F.shiftright(place, 6) == marks["_group"], "left")
    marked = F.coalesce(F.getbit("_bits", F.pmod(place, F.lit(64)).cast("int")) == 1, F.lit(False))
    return found.where(marked).select(*rows.columns), found.where(~marked).select(*rows.columns)


def hashable(rows: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` that hold plain values, which Spark can hash."""
    return [c for c in columns if isinstance(rows.schema[c].dataType, T.AtomicType)]
