"""The pipeline from raw documents to packed sequences, whole and by stage."""

import os

import pytest

import corpus_pipeline as pipeline

CLASHING = ["size", "key", "rate", "place", "bin", "target", "cut", "gap", "copies", "source_size"]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def test_small_corpus_goes_through_all_stages(spark, data_root, documents, scratch):
    folder = os.path.join(data_root, "sf0.001")
    docs, kept = documents, [documents.count()]
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == documents.columns, name
        assert after.join(documents, documents.columns, "left_anti").where("lang is not null and source is not null").isEmpty()
        path = os.path.join(scratch, name)
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] > 0 and kept[3] > kept[0] / 2
    pieces = pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) == {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
    pieces["end"] = pieces["offset"] + pieces["length"]
    sequences = pieces.groupby("sequence_id").agg({"offset": "min", "end": "max", "length": "sum"})
    assert (sequences["offset"] == 0).all() and (sequences["end"] == sequences["length"]).all()


def test_mix_keeps_columns_of_any_name(spark, data_root):
    rows = [(i, "word " * (i % 50 + 1), "ab"[i % 2], *[f"{c}{i}" for c in CLASHING]) for i in range(300)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(c + ' string' for c in CLASHING)}")
    mixed = pipeline.mix(spark, docs, data_root)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixed.join(docs, docs.columns, "left_anti").isEmpty()


def test_no_documents(spark, data_root, documents):
    docs = documents.where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, os.path.join(data_root, "sf0.001")).count() == 0
