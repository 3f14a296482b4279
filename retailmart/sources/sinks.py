"""Layer writers and readers.

A layer is a folder with one sub-folder per table.  Parquet is the default;
CSV layers are written with a header, doubled-quote escaping, white space kept
and NULL as an empty field, and read back with the declared schema so every
value (quotes, tabs, no-break spaces, line breaks) survives a round trip.
Writes replace the table folder (Spark's ``overwrite`` mode), so a rerun after
a stop leaves one complete copy.  Spark names data files ``part-*``, never
with the leading underscore or dot that readers skip.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text may hold line breaks, so one task reads a whole CSV file; a bounded
# number of rows keeps each file small, however large the table.
CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Layers are written once and read by every later stage.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

# An unquoted empty field is read as NULL and a quoted empty field ("") as the
# empty string; the null marker is set to a character that never occurs in
# text so that the two stay apart.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def layer_path(root: str, layer: str, table: str) -> str:
    if table.startswith(("_", ".")):
        raise ValueError(f"table name {table!r} would be skipped by readers")
    return os.path.join(root, layer, table)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table folder at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    else:
        raise ValueError(f"unknown layer format {fmt!r}")
    return path


def read_table_folder(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv_layer(df: DataFrame, path: str) -> str:
    return write_table(df, path, "csv")


def read_csv_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table_folder(spark, path, "csv", schema)


def run_concurrently(tasks: Iterable[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent Spark actions (such as table writes) from a few driver
    threads, so that small jobs overlap instead of leaving executors idle.
    Results come back in task order; the first failure is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def write_tables(tables: dict[str, DataFrame], fmt: str = "parquet", max_workers: int = 4) -> list[str]:
    """Replace several table folders (path -> DataFrame) concurrently."""
    return run_concurrently(
        [lambda p=p, df=df: write_table(df, p, fmt) for p, df in tables.items()], max_workers
    )
