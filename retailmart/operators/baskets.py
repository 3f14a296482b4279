"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that one task pairs with all others of it.
SHARE = 64


def product_pairs(lines: DataFrame, share: int = SHARE) -> DataFrame:
    """How often each two products meet in one basket of ``lines`` (order_id,
    product_id): product_a, product_b, baskets, baskets_a, baskets_b and lift,
    the ratio to what independent purchases would give.

    Every pair of a basket is a result of its own, so a basket of thousands of
    products has millions.  Its products are dealt to shares that each meet the
    whole basket in another task; an ordinary basket is one share.  Pairs far
    outgrow the lines they come from, so the shares go to all shuffle partitions
    and not to the few that their own size would fill."""
    items = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    shares = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / share)
    items = items.withColumn("_shares", shares)
    own = items.select(
        "order_id", F.pmod(F.xxhash64("product_id"), F.col("_shares")).alias("_share"), F.col("product_id").alias("product_a"))
    all_ = items.select(
        "order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1)).alias("_share"), F.col("product_id").alias("product_b"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own, all_ = (side.repartition(parts, "order_id", "_share") for side in (own, all_))
    pairs = own.join(all_, ["order_id", "_share"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets"))
    each = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    side = lambda s: each.select(F.col("product_id").alias(f"product_{s}"), F.col("n").alias(f"baskets_{s}"))
    joined = pairs.join(side("a"), "product_a").join(side("b"), "product_b")
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return joined.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
