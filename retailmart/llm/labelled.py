"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether crc32 of the key's text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows_per_class: int
) -> DataFrame:
    """(doc_id, text, label) of at most ``rows_per_class`` documents for each of
    the labels 0 and 1, none of them held out.

    Which rows are taken depends on a hash of their id alone.  Only the chosen
    ids and labels, bounded by the parameter, are broadcast.  Rows without an
    id or a label are never taken; of a repeated id the largest label counts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(rows_per_class).unionByName(
        known.where("label = 0").orderBy(*order).limit(rows_per_class)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
