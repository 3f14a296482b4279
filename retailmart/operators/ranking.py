"""Global ranking without a single-partition window.

``rank_rows`` numbers rows 1..n in a total order.  The rows are range
partitioned on the order (Spark samples the bounds) and sorted inside each
partition; ``monotonically_increasing_id`` then encodes each row's partition
(upper bits) and its place in the sorted partition (lower 33 bits).  A row's
rank is its place plus the row counts of all earlier partitions.  The counts
are one row per partition, so only that tiny table is broadcast, and there is
a single shuffle (the range partitioning).  The numbered rows are written once
to the checkpoint folder, so counting and numbering do not compute the input
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` (int, 1..n) numbering rows in ``order``, which must be a
    total order (ties broken) for the numbering to be deterministic."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
    )
    # Both the counts and the numbering read the same numbered rows, so the
    # input is computed once.
    ids = cut_lineage(ids, "ranked")
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    # At most one row per partition: a proven bound for the broadcast.
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + local).cast("int"))
        .drop("_part", "_mid", "_off")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed take-ordered), numbered
    1..k.  Only the k kept rows are numbered in one place."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
