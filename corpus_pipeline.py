"""From raw documents to packed training sequences.

Toxic documents go, then those of poor quality, then all but one of each class
of near copies.  What is left is mixed to target source shares and packed.
Every stage works on all that the stage before it kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm import packing, quality, shingle_join, source_mix, toxicity
from retailmart.llm.queries import read, tokenizer_path
from retailmart.session import cut_lineage, remove_cut


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"), F.lit(False))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality is at least one half."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"), F.lit(False))
    return quality.score(docs, model, "_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    classes = cut_lineage(shingle_join.near_duplicates(docs), "classes")
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = shingle_join.without_ids(docs, classes.where("doc_id <> component_id").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    sizes = cut_lineage(docs.select("doc_id", "source", source_mix.word_count().alias("size")), "sizes")
    plan = source_mix.plan_mix(sizes)
    whole = F.struct(*docs.columns).alias("document")
    mixed = source_mix.apply_mix(docs.select("doc_id", "source", source_mix.word_count().alias("size"), whole), plan)
    return mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``.  Each stage's output goes as soon
    as the next one is written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_cut(before)
    return docs
