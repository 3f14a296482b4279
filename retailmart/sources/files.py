"""Readers for lake files: CSV with textual null markers, JSON as records or
in column form, and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart import settings
from retailmart.functions.text import null_if_token
from retailmart.sources.sinks import CSV_READ_OPTIONS


def read_csv_file(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    null_tokens=settings.CSV_NULL_TOKENS,
) -> DataFrame:
    """CSV with a header and doubled-quote escapes; string fields equal to one
    of ``null_tokens`` (exact, untrimmed) become NULL.  Without a schema the
    columns are read as text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(paths)
    return df.select(
        *[
            null_if_token(c, null_tokens).alias(c)
            if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
            for c in df.columns
        ]
    )


def read_json_records(
    spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None
) -> DataFrame:
    """JSON files each holding one array of records (or JSON lines)."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_json_column_form(
    spark: SparkSession, paths: str | list[str], schema: T.StructType, position: str | None = None
) -> DataFrame:
    """JSON documents in column form, ``{column: {row position: value}}``,
    as ordinary rows with the declared ``schema``.

    Each document is parsed once as a VARIANT and exploded into
    (position, column, value) cells; the cells are then grouped by document
    and position across tasks and cast to the declared types.  Cells missing
    for a position read as NULL.  ``position`` names a column for each row's
    file and place in it.
    """
    docs = spark.read.option("wholetext", "true").text(paths).select(
        F.input_file_name().alias("_doc"),
        F.try_variant_get(F.parse_json("value"), "$", "map<string,map<string,variant>>").alias("_cols"),
    )
    cells = docs.select("_doc", F.explode("_cols").alias("_col", "_rows")).select(
        "_doc", "_col", F.explode("_rows").alias("_row", "_v")
    )
    names = schema.fieldNames()
    grouped = (
        cells.filter(F.col("_col").isin(*names))
        .groupBy("_doc", "_row")
        .agg(*[F.max(F.when(F.col("_col") == n, F.to_json("_v"))).alias(n) for n in names])
    )
    out = []
    for field in schema.fields:
        as_variant = F.try_parse_json(F.col(field.name))
        out.append(F.try_variant_get(as_variant, "$", field.dataType.simpleString()).alias(field.name))
    place = F.struct(F.col("_doc").alias("file"), F.lit(0).cast("long").alias("block"), F.col("_row").try_cast("long").alias("row"))
    return grouped.select(*out, *([place.alias(position)] if position else []))
