"""One function per question, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm import (
    collocations, decontamination, license_scan, main_text, packing, quality, shingle_join, source_mix, toxicity, url_filter, vector_links, vector_search,
)
from retailmart.llm.labelled import in_fold
from retailmart.session import cut_lineage, ship_package

#: File of the tokenizer that documents are packed with.
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = main_text.extract_main_text(read(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with target source shares takes."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", source_mix.word_count().alias("size"))
    docs = cut_lineage(docs, "sizes")
    mixed = source_mix.apply_mix(docs, source_mix.plan_mix(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read(spark, source_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that a fifth of the ids are
    held out of."""
    docs, held_out = read(spark, source_dir, "documents"), in_fold(5, 0)
    model = toxicity.fit(docs, read(spark, source_dir, "labels"), held_out)
    return _judged(toxicity.score(docs.select("doc_id", "text"), model, "score"), held_out)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    found = license_scan.scan_licenses(read(spark, source_dir, "documents").select("doc_id", "text"))
    places, matches = F.col("licenses.places"), F.filter("licenses.matches", lambda m: m["closest"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    words = F.transform(places, lambda p: p["word"])
    best = F.array_max(F.transform(matches, lambda m: m["share"]))
    return found.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(places["label"]).alias("base_labels"), joined(F.concat(places["label"], matches["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a model that a third of the ids are held
    out of."""
    docs, held_out = read(spark, source_dir, "documents"), in_fold(3, 1)
    model = quality.fit(docs, read(spark, source_dir, "labels"), held_out)
    return _judged(quality.score(docs.select("doc_id", "text"), model, "score"), held_out)


def linked_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of each."""
    linked = vector_links.link_vectors(read(spark, source_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    vectors = read(spark, source_dir, "embeddings")
    return vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, 20)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return shingle_join.near_duplicates(read(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl keeps each page's URL, and by which rule."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontamination.find_contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that most exceed chance."""
    return collocations.find_collocations(read(spark, source_dir, "documents"))
