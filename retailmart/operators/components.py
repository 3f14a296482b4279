"""Connected components of an undirected graph given as a table of links.

Every round rewrites the links as in the large-star/small-star scheme: each
node first hands its larger neighbours, then its smaller ones, to the smallest
node it knows.  Both steps are a minimum per node (combined before the
shuffle) joined back to the links, so a node with very many links is one row
per task in the aggregate and a skewed join side that adaptive execution
splits.  The rounds, about the logarithm of the longest path, end when every
component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.session import cut_lineage, remove_cut


def _summary(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "root").union(links.select("root", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link to another node: ``root`` is
    the smallest node of its component.  The smallest node itself is not
    listed.  Links with a null end, or from a node to itself, are ignored."""
    a, b = F.col(left), F.col(right)
    state = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    before = _summary(state)
    while before[0]:
        after = cut_lineage(_small_star(_large_star(state)), "links")
        summary = _summary(after)
        remove_cut(state)
        state = after
        if summary == before:
            break
        before = summary
    return state
