"""Mixing sources to target token shares by entropy balancing.

Each document gets a rate: how often the mix should take it.  Of all rates that
give every source its target number of tokens, those are wanted that lie
closest, in relative entropy per token, to the documents' prior rates.  The
convex dual has one multiplier per source, and the answer is the prior tilted
by its exponential, at most ``max_repeats``.  Newton steps find the multiplier
from a source's token totals per prior rate, which one distributed aggregate
supplies.

Rates become whole copies: every document is taken the whole part of its rate,
and one more time if its place in a repeatable random order, divided by the
rate's fraction, lies below the source's cut.  The cut is found on the tokens
themselves, from a histogram of the order and then the rows of one bin, so that
a source misses its target by less than one document; a last document closes
most of that gap.

Texts are counted whole.  A NULL text has no tokens and is never taken; a NULL
source is a source of its own.  Repeated rows share one place in the order and
are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.session import cut_lineage, remove_cut

#: Most often that a document may be taken.
MAX_REPEATS = 3
#: Documents of fewer words have half the prior rate of the others.
SHORT_WORDS = 40
#: Bins of the random order; the rows of one bin of a source are sorted together.
BINS = 1 << 16
NEWTON_STEPS = 40


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _keyed(df: DataFrame) -> DataFrame:
    """With ``key``: the source's name, marked, so that NULL has a key too."""
    return df.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))


def target_shares(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: the total size shared
    out by the weights 1, 2, 3 in the order of the sources' names, NULL last,
    none above ``max_repeats`` times its size.

    One row per source passes through these windows, not one per document."""
    size, limit, weight = F.col("source_size").cast("double"), F.col("limit"), F.col("weight")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    whole = Window.partitionBy(F.lit(0))
    before = Window.orderBy(limit / weight, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # The sources with the least room per weight are full first.  Each row's
    # level shares what the rows before it leave, were they full; the largest
    # level that its own row can hold is the true one.
    level = (F.sum(size).over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum(weight).over(whole) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    )
    return (
        sources.withColumns({"limit": size * max_repeats, "weight": ((rank - 1) % 3 + 1).cast("double")})
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * weight <= limit, F.col("level"))).over(whole))
        .withColumn("target", F.least(limit, F.col("level") * weight))
        .drop("limit", "weight", "level")
    )


def _tilt(classes: Column, target: Column, max_repeats: int) -> Column:
    """The multiplier that gives the (prior, tokens) pairs of ``classes`` their
    target; Newton steps that leave the known bracket are halved into it."""
    rate = lambda c, t: F.least(F.lit(float(max_repeats)), c["prior"] * F.exp(t))
    state = F.struct(F.lit(0.0).alias("t"), F.lit(-40.0).alias("low"), F.lit(5.0).alias("high"))

    def step(s: Column, _: Column) -> Column:
        taken = F.aggregate(classes, F.lit(0.0), lambda a, c: a + c["tokens"] * rate(c, s["t"]))
        slope = F.aggregate(classes, F.lit(0.0), lambda a, c: a + F.when(
            rate(c, s["t"]) < max_repeats, c["tokens"] * rate(c, s["t"])).otherwise(0.0))
        low, high = F.when(taken < target, s["t"]).otherwise(s["low"]), F.when(taken < target, s["high"]).otherwise(s["t"])
        newton = s["t"] - (taken - target) / slope
        return F.struct(
            F.when((slope > 0) & (newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("t"),
            low.alias("low"), high.alias("high"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), state, step, lambda s: s["t"])


def source_rates(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(key, source_size, target, tilt) for each source among ``sizes``
    (source, key, size, prior)."""
    sources = (
        sizes.groupBy("source", "key", "prior").agg(F.sum("size").alias("tokens"))
        .groupBy("source", "key").agg(
            F.sum("tokens").alias("source_size"),
            F.collect_list(F.struct("prior", F.col("tokens").cast("double").alias("tokens"))).alias("classes"),
        )
    )
    tilt = _tilt(F.col("classes"), F.col("target"), max_repeats)
    return target_shares(sources, max_repeats).select("key", "source_size", "target", tilt.alias("tilt"))


def _placed(docs: DataFrame, rates: DataFrame, max_repeats: int) -> DataFrame:
    """``docs`` (doc_id, source, size and others) with their source's columns
    and each document's rate and place in the random order."""
    prior = F.when(F.col("size") < SHORT_WORDS, 0.5).otherwise(1.0)
    order = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    part = F.col("rate") - F.col("whole")
    return (
        _keyed(docs).join(rates, "key")
        .withColumn("rate", F.least(F.lit(float(max_repeats)), prior * F.exp("tilt")))
        .withColumn("whole", F.floor(F.col("rate") + 1e-9))
        .withColumn("place", F.when((part > 1e-9) & (F.col("size") > 0), order / part))
        .withColumn("bin", F.least(F.floor(F.col("place") * (BINS // 4)), F.lit(BINS - 1)))
    )


def plan_mix(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (doc_id, source, size): its size, target
    and tilt, and where in the random order its additional copies end."""
    prior = F.when(F.col("size") < SHORT_WORDS, 0.5).otherwise(1.0)
    rates = cut_lineage(source_rates(_keyed(sizes).withColumn("prior", prior), max_repeats), "rates")
    rated = cut_lineage(_placed(sizes, rates, max_repeats), "rated")
    bins = rated.groupBy("key", "bin").agg(
        F.sum(F.when(F.col("bin").isNotNull(), F.col("size"))).alias("tokens"),
        F.sum(F.col("whole") * F.col("size")).alias("sure"), F.first("target").alias("target"),
    )
    of_source = Window.partitionBy("key")
    before = of_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - F.sum("sure").over(of_source) - F.coalesce(F.sum("tokens").over(before), F.lit(0))
    # The first bin that the missing tokens do not fill.
    cut = bins.withColumn("left", left).where("left < tokens").groupBy("key").agg(
        F.min(F.struct(F.col("bin").alias("cut"), "left")).alias("c")).select("key", "c.cut", "c.left")
    inside = rated.join(cut, "key").where("bin = cut").withColumn(
        "running", F.sum("size").over(of_source.orderBy("place", "doc_id")))
    edge = inside.where("running <= left").groupBy("key").agg(
        F.max(F.struct("place", "doc_id")).alias("edge"), F.max("running").alias("filled"))
    plan = rates.join(cut, "key", "left").join(edge, "key", "left").withColumn(
        "gap", F.col("left") - F.coalesce("filled", F.lit(0)))
    ends = cut_lineage(plan.select("key", "cut", "edge", "gap"), "cut")
    misses = F.abs(F.col("size") - F.col("gap"))
    closing = rated.join(ends, "key").where(F.col("place").isNotNull() & ~_more() & (misses < F.col("gap"))).groupBy(
        "key").agg(F.min_by("doc_id", F.struct(misses, "doc_id")).alias("closing"))
    done = cut_lineage(rates.join(ends, "key").join(closing, "key", "left"), "mix-plan")
    remove_cut(rated)
    return done


def _more() -> Column:
    """Whether a document lies before its source's cut."""
    at_cut = (F.col("bin") == F.col("cut")) & F.coalesce(F.struct("place", "doc_id") <= F.col("edge"), F.lit(False))
    return F.col("place").isNotNull() & (F.col("cut").isNull() | (F.col("bin") < F.col("cut")) | at_cut)


def apply_mix(docs: DataFrame, plan: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (doc_id, source, size and others) with source_size, target, rate
    and copies, the number of times the mix takes the row.  Columns of these four
    names are replaced, all others kept."""
    closes = F.coalesce(F.col("doc_id") == F.col("closing"), F.lit(False)) & F.col("place").isNotNull()
    copies = F.when(F.col("size") > 0, F.col("whole") + (_more() | closes).cast("long")).otherwise(0)
    added = ["source_size", "target", "rate", "copies"]
    own = docs.select("doc_id", "source", "size", F.struct(*docs.columns).alias("row"))
    return _placed(own, plan, max_repeats).withColumn("copies", copies.cast("int")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)
