"""Types for files that no schema declares.

Every non-null value of a CSV column has a say: one aggregate over all rows
keeps, per column, whether every value so far is a whole number, a number or a
truth value.  These flags merge like any other partial aggregate, so one bad
value in the last file turns the column into text, however the files are split.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.sources.files import read_csv_file, read_json_column_form, read_json_records

_WHOLE = r"\A\s*[+-]?[0-9]+\s*\z"
_NUMBER = r"(?i)\A\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?)\s*\z"
_TRUTH = r"(?i)\A(?:true|false)\z"


@dataclass(frozen=True)
class InferredColumn:
    """A column's type (bigint, double, boolean or string) and its number of
    non-null values."""

    name: str
    type: str
    filled: int


def _number(c: Column) -> Column:
    return F.regexp_replace(c, r"\s+", "")


def infer_columns(text: DataFrame, names: list[str] | None = None) -> list[InferredColumn]:
    """The type that all values of each text column fit, from one pass over
    ``text``.

    Whole numbers beyond 64 bits make a column text, so no digit is lost.  A
    column without values is ``double``.  Only the counts reach the driver."""
    names = text.columns if names is None else names
    aggregates = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        whole = c.rlike(_WHOLE)
        fits = whole & _number(c).try_cast("bigint").isNotNull()
        misses = {"whole": ~fits, "number": ~(fits | (~whole & c.rlike(_NUMBER))), "truth": ~c.rlike(_TRUTH)}
        aggregates += [F.count(c).alias(f"filled{i}"), *[F.count_if(c.isNotNull() & v).alias(f"{k}{i}") for k, v in misses.items()]]
    row = text.agg(*aggregates).first() if names else {}

    def settled(i: int) -> str:
        if row[f"filled{i}"] == 0:
            return "double"
        return next((t for k, t in (("whole", "bigint"), ("number", "double"), ("truth", "boolean")) if row[f"{k}{i}"] == 0), "string")

    return [InferredColumn(name, settled(i), row[f"filled{i}"]) for i, name in enumerate(names)]


def with_types(text: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """``text`` with ``columns`` converted to their types; others stay."""
    types = {c.name: c.type for c in columns}

    def typed(name: str) -> Column:
        c = F.col(f"`{name}`")
        if types.get(name, "string") == "string":
            return c
        return (c if types[name] == "boolean" else _number(c)).cast(types[name]).alias(name)

    return text.select(*[typed(name) for name in text.columns])


def read_csv_inferred(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, list[InferredColumn]]:
    """CSV files without a declared schema: their rows with inferred types, and
    what was found about each column."""
    text = read_csv_file(spark, paths)
    columns = infer_columns(text)
    return with_types(text, columns), columns


def csv_types_summary(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """dataset, column_name, type and filled for each column of the CSV files at
    ``datasets`` (name -> path), as their rows are read."""
    rows = []
    for name, path in datasets.items():
        typed, columns = read_csv_inferred(spark, path)
        rows += [(name, c.name, typed.schema[c.name].dataType.simpleString(), c.filled) for c in columns]
    return spark.createDataFrame(rows, "dataset string, column_name string, type string, filled long")


def is_column_form(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether JSON documents are objects in column form,
    ``{column: {row position: value}}``, rather than records."""
    whole = spark.read.option("wholetext", "true").text(paths)
    columns = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,map<string,variant>>")
    found = whole.where(F.col("value").rlike(r"\A\s*\{")).select(columns.isNotNull().alias("c")).agg(F.bool_and("c")).first()[0]
    return bool(found)


def _column_form_schema(spark: SparkSession, paths: str | list[str]) -> T.StructType:
    """Columns of documents in column form and the type that their values share,
    whole numbers as bigint and other numbers as double."""
    columns = F.try_variant_get(F.parse_json("value"), "$", "map<string,map<string,variant>>")
    cells = spark.read.option("wholetext", "true").text(paths).select(F.explode(columns).alias("name", "rows"))
    found = cells.select("name", F.explode_outer("rows").alias("_row", "v")).groupBy("name").agg(
        F.schema_of_variant_agg("v").alias("type")).orderBy("name").collect()
    simple = lambda t: "double" if t.startswith("DECIMAL") or t in ("FLOAT", "VOID") else t.replace("OBJECT<", "STRUCT<")
    return T.StructType.fromDDL(", ".join(
        f"`{r['name'].replace('`', '``')}` {'string' if r['type'] == 'VARIANT' else simple(r['type'])}" for r in found))


def read_json_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON files without a declared schema, as records or in column form."""
    if is_column_form(spark, paths):
        return read_json_column_form(spark, paths, _column_form_schema(spark, paths))
    return read_json_records(spark, paths)
