"""Embedding rows that can be compared, and how to deal them to tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their ids, on the driver;
    of them, those as long as most."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").toPandas()["embedding"]
    return matrix(found[found.map(len) == found.map(len).mode()[0]]) if len(found) else np.zeros((0, 1))


def deal_blocks(left: DataFrame, right: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The rows of two tables with the same columns, dealt to pairs of blocks.

    Within each group of equal ``keys`` both sides are cut into blocks of about
    ``rows`` rows by a hash of their ids.  Every left block meets every right
    one under its own ``block``, so no task holds more than one of either,
    however large the group.  ``is_left`` tells the sides apart."""
    blocks = lambda df, name: df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))
    n = blocks(left, "_left").join(blocks(right, "_right"), keys)
    place = lambda count: F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.col(count)).cast("int")
    others = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias("_other")
    a = left.join(n, keys).select(*left.columns, place("_left").alias("_own"), others("_right"), "_right").select(
        *left.columns, (F.col("_own") * F.col("_right") + F.col("_other")).alias("block"), F.lit(True).alias("is_left"))
    b = right.join(n, keys).select(*right.columns, place("_right").alias("_own"), others("_left"), "_right").select(
        *right.columns, (F.col("_other") * F.col("_right") + F.col("_own")).alias("block"), F.lit(False).alias("is_left"))
    return a.unionByName(b)
