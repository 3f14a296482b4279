"""Rule-driven cleaning with full accounting of removed rows.

Cleaning one dataset runs, in this order: null tokens to NULL (and NaN to
NULL), the null-cell audit, fills, the critical-column drop, exact
deduplication, date/number parsing and title case, and the validator.

All of it is planned around a single aggregation: rows are grouped on their
filled raw values, keeping the multiplicity, the null-cell total and the first
input position of each group ("copies").  Partial aggregation collapses
repeated rows on the map side before the shuffle, so even a group holding a
large share of the table costs one row per task.  From the copies frame

* the cleaned dataset is the groups that pass the critical and domain checks;
* every report counter is one global aggregate;
* the rejected-row ledger re-expands each group's removed copies.

Each row is removed by exactly one step, so
``rows_before = dropped_null + duplicates + dropped_domain + rows_after``.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.functions.numeric import lenient_double, nan_to_null
from retailmart.functions.temporal import parse_timestamp_text
from retailmart.functions.text import null_if_token, title_case
from retailmart.operators.marks import hashable, repeat_marks, split_by_marks
from retailmart.operators.replicate import expand_counts
from retailmart.operators.rules import CleaningRules
from retailmart.sources.tables import POS

COPIES = "_copies"
NULL_CELLS = "_null_cells"
CRITICAL_OK = "_critical_ok"
DOMAIN_OK = "_domain_ok"

REPORT_COLUMNS = (
    "dataset", "rows_before", "null_cells_found", "rows_dropped_null",
    "duplicates_found", "rows_dropped_domain", "rows_after",
)


def _floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _string(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def nulls_from_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null tokens in string columns and NaN in floating columns become NULL;
    every other value, padding included, is left as it was."""
    columns = list(df.columns) if columns is None else columns
    out = []
    for c in df.columns:
        if c in columns and _string(df, c):
            out.append(null_if_token(c).alias(c))
        elif c in columns and _floating(df, c):
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def null_cell_count(columns: list[str]) -> Column:
    """Number of NULL cells among ``columns`` in the current row."""
    if not columns:
        return F.lit(0).cast("long")
    return functools.reduce(
        operator.add, [F.col(c).isNull().cast("long") for c in columns]
    )


def _present(rules: CleaningRules, df: DataFrame) -> list[str]:
    return [c for c in rules.columns if c in df.columns]


def filled_rows(df: DataFrame, rules: CleaningRules, *, audit: bool = True) -> DataFrame:
    """Steps 1-3 on raw rows: null tokens and NaN to NULL, the per-row null
    count (``_null_cells``) when ``audit``, and the fills.  ``_pos`` is kept."""
    cols = _present(rules, df)
    has_pos = POS in df.columns
    tokens = nulls_from_tokens(df.select(*cols, *([POS] if has_pos else [])), cols)
    return tokens.select(
        *[
            (F.coalesce(F.col(c), F.lit(rules.fill[c])) if c in rules.fill else F.col(c)).alias(c)
            for c in cols
        ],
        *([null_cell_count(cols).alias(NULL_CELLS)] if audit else []),
        *([F.col(POS)] if has_pos else []),
    )


def critical_ok(rules: CleaningRules, cols: list[str]) -> Column:
    """True when every critical column present is non-NULL."""
    critical = [F.col(c).isNotNull() for c in rules.critical if c in cols]
    return functools.reduce(operator.and_, critical) if critical else F.lit(True)


def cleaned_values(rules: CleaningRules, cols: list[str]) -> list[Column]:
    """Parsing and title case of deduplicated raw values, one per column."""

    def cleaned(c: str) -> Column:
        if c in rules.dates:
            return parse_timestamp_text(c)
        if c in rules.numbers:
            return lenient_double(c)
        if c in rules.title_case:
            return title_case(c)
        return F.col(c)

    return [cleaned(c).alias(c) for c in cols]


def domain_ok(rules: CleaningRules, cols: list[str]) -> Column:
    """The validator on cleaned values; NULL counts as failing."""
    if rules.validator is not None and all(c in cols for c in rules.validator_columns):
        return F.coalesce(rules.validator({c: F.col(c) for c in cols}), F.lit(False))
    return F.lit(True)


def group_copies(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """The copies frame of a raw dataset (see the module docstring).

    Columns: the dataset's cleaned columns, ``_copies`` (raw rows in the
    group), ``_null_cells`` (their null cells before filling), ``_pos`` (the
    group's first input position, when the input has one), ``_critical_ok``
    and ``_domain_ok``.  Columns listed in the rules but absent from the
    input are skipped, and so are rules on them.
    """
    return _group_filled(filled_rows(df, rules), rules)


def _group_filled(filled: DataFrame, rules: CleaningRules) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(COPIES), F.sum(NULL_CELLS).alias(NULL_CELLS)]
    if POS in filled.columns:
        aggs.append(F.min(POS).alias(POS))
    return _judged(filled.groupBy(*_present(rules, filled)).agg(*aggs), rules)


def _judged(groups: DataFrame, rules: CleaningRules) -> DataFrame:
    cols = _present(rules, groups)
    staged = groups.select(
        *cleaned_values(rules, cols),
        COPIES, NULL_CELLS, *([POS] if POS in groups.columns else []),
        critical_ok(rules, cols).alias(CRITICAL_OK),
    )
    return staged.withColumn(DOMAIN_OK, domain_ok(rules, cols))


def group_repeated(
    df: DataFrame, rules: CleaningRules, keep: Callable[[DataFrame, str], DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """The same frame as :func:`group_copies`, for large inputs that can be read
    several times: only rows that may have copies are shuffled and grouped.

    ``keep`` saves a frame under a name and returns it read back.  What it
    saved, which the result reads, is returned as well."""
    filled = filled_rows(df, rules)
    cols = _present(rules, filled)
    # as grouping does, which makes -0.0 and 0.0 one value
    filled = filled.withColumns({
        c: (F.col(c) + F.lit(0.0)).cast(filled.schema[c].dataType) for c in cols if _floating(filled, c)})
    plain = hashable(filled, cols)
    marks = keep(repeat_marks(filled, plain), "marks")
    repeated, single = split_by_marks(filled, marks, plain)
    groups = keep(_group_filled(repeated, rules), "copies")
    alone = _judged(single.withColumn(COPIES, F.lit(1).cast("long")), rules)
    return groups.unionByName(alone), [marks, groups]


def valid_rows(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """The cleaned dataset with its exact copies and ``_pos``.

    For uses that keep one row of each key: the first row by position is the
    same with or without copies, and keeping it removes them."""
    cols = _present(rules, df)
    filled = filled_rows(df, rules, audit=False)
    return filled.filter(critical_ok(rules, cols)).select(*cleaned_values(rules, cols), POS).filter(domain_ok(rules, cols))


def cleaned_rows(copies: DataFrame, rules: CleaningRules, *, position: bool = False) -> DataFrame:
    """The cleaned dataset: one row per surviving group."""
    cols = [c for c in rules.columns if c in copies.columns]
    keep = cols + ([POS] if position and POS in copies.columns else [])
    return copies.filter(F.col(CRITICAL_OK) & F.col(DOMAIN_OK)).select(*keep)


def quality_counts(copies: DataFrame, dataset: str) -> DataFrame:
    """One report row with the step counters of a dataset."""
    crit, dom, n = F.col(CRITICAL_OK), F.col(DOMAIN_OK), F.col(COPIES)

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return copies.agg(
        total(n).alias("rows_before"),
        total(F.col(NULL_CELLS)).alias("null_cells_found"),
        total(F.when(~crit, n)).alias("rows_dropped_null"),
        total(F.when(crit, n - 1)).alias("duplicates_found"),
        F.count(F.when(crit & ~dom, True)).alias("rows_dropped_domain"),
        F.count(F.when(crit & dom, True)).alias("rows_after"),
    ).select(F.lit(dataset).alias("dataset"), *REPORT_COLUMNS[1:])


def rejected_rows(copies: DataFrame, dataset: str, key: str) -> DataFrame:
    """One row per removed raw row: dataset, record_key, reason.

    Each group yields its three removal counts in one projection (so the
    copies are computed once): all its rows when a critical value is missing,
    all but one as duplicates otherwise, and the kept one when it fails the
    validator.  The counts are then expanded back into rows.
    """
    crit, dom, n = F.col(CRITICAL_OK), F.col(DOMAIN_OK), F.col(COPIES)
    zero = F.lit(0).cast("long")
    reasons = F.array(
        F.struct(F.lit("null").alias("reason"), F.when(~crit, n).otherwise(zero).alias("k")),
        F.struct(F.lit("duplicate").alias("reason"), F.when(crit, n - 1).otherwise(zero).alias("k")),
        F.struct(F.lit("domain").alias("reason"), F.when(crit & ~dom, F.lit(1).cast("long")).otherwise(zero).alias("k")),
    )
    removed = copies.select(
        F.col(key).try_cast("long").alias("record_key"), F.explode(reasons).alias("_r")
    ).select("record_key", F.col("_r.reason").alias("reason"), F.col("_r.k").alias("_k"))
    return expand_counts(removed, "_k").select(
        F.lit(dataset).alias("dataset"), "record_key", "reason"
    )


@dataclass(frozen=True)
class CleanedDataset:
    """Cleaning of one dataset: its copies frame and what derives from it."""

    rules: CleaningRules
    copies: DataFrame

    def rows(self, *, position: bool = False) -> DataFrame:
        return cleaned_rows(self.copies, self.rules, position=position)

    def report(self) -> DataFrame:
        return quality_counts(self.copies, self.rules.dataset)

    def ledger(self) -> DataFrame:
        key = [c for c in self.rules.columns if c in self.copies.columns][0]
        return rejected_rows(self.copies, self.rules.dataset, key)


def clean_dataset(df: DataFrame, rules: CleaningRules) -> CleanedDataset:
    return CleanedDataset(rules, group_copies(df, rules))


def null_cell_audit(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """Null cells per column after null tokens and NaN become NULL: one row per
    (dataset, column_name), zero counts included, in one scan of the table."""
    columns = list(df.columns) if columns is None else columns
    tokens = nulls_from_tokens(df.select(*columns), columns)
    wide = tokens.agg(
        *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in columns]
    )
    return wide.unpivot([], columns, "column_name", "null_cells").select(
        F.lit(dataset).alias("dataset"), "column_name", F.col("null_cells").cast("long")
    )
