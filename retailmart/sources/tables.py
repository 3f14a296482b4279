"""Scans of the raw tables, each with its declared schema.

Every scan can carry ``_pos``, the row's place in the input: a struct of the
file path and the row's position inside the file.  "First row" semantics
(keep the first of equal rows, the first row of a key) order by it, so the
results do not depend on how Spark splits or shuffles the data.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.schemas import RAW_SCHEMAS

POS = "_pos"


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table below ``source_dir``: a Parquet file or folder."""
    return os.path.join(source_dir, f"{table}.parquet")


def parquet_position() -> Column:
    """Position of a Parquet row: (file path, row index in the file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def split_position() -> Column:
    """Position of a row from any file format: (file path, split start,
    increasing id).  Within one split the id grows with the row order."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


#: Bits of a numbered position that hold the row's place in its file.
ROW_BITS = 40


def number_positions(df: DataFrame) -> DataFrame:
    """``df``, read from Parquet files with :func:`parquet_position`, with
    ``_pos`` as one long in the same order: the file's place among all input
    files, then the row's place in it.

    A long is kept and compared without a sort, unlike a struct that holds a
    path, and takes 8 bytes a row."""
    # the listing writes file:///folder where positions have file:/folder
    files = sorted(re.sub(r"^([^/]+:)//(?=/)", r"\1", f) for f in df.inputFiles())
    row = F.col(f"{POS}.row")
    if len(files) < 2:
        return df.withColumn(POS, row)
    ranks = df.sparkSession.createDataFrame(
        [(path, rank << ROW_BITS) for rank, path in enumerate(files)], "_path string, _first long")
    return df.join(F.broadcast(ranks), F.col(f"{POS}.file") == F.col("_path"), "left").select(
        *[(F.col("_first") + row).alias(POS) if c == POS else F.col(c) for c in df.columns])


def read_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    *,
    position: bool = False,
) -> DataFrame:
    """Read a raw table with its declared schema; add ``_pos`` if asked."""
    schema = RAW_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(table_path(source_dir, table))
    if position:
        df = df.select(*schema.fieldNames(), parquet_position().alias(POS))
    return df

