"""Turn a row carrying a multiplicity k back into k rows, at any k.

Each row is first cut into chunks of at most ``chunk_size`` units (one row
per chunk), the chunk rows are spread over tasks by a round-robin shuffle,
and only then exploded into units.  The shuffle carries one row per chunk,
not the expanded rows, and a hot group (possibly a large share of a table)
is expanded by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 10_000


def expand_counts(df: DataFrame, count_col: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """One output row per unit of ``count_col``; the count column is dropped.
    Rows with a count of zero or NULL produce nothing."""
    keep = [c for c in df.columns if c != count_col]
    k = F.col(count_col)
    chunk_idx = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(k / chunk_size).cast("long") - 1))
    chunks = (
        df.filter(k > 0)
        .select(*keep, k.alias("_k"), chunk_idx.alias("_chunk"))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    in_chunk = F.least(F.lit(chunk_size).cast("long"), F.col("_k") - F.col("_chunk") * chunk_size).cast("int")
    return chunks.select(*keep, F.explode(F.array_repeat(F.lit(True), in_chunk)).alias("_unit")).drop("_unit")
