"""Benchmark passages in documents against a search of every place."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.llm import decontamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, t in items:
        sought = words_of(t)
        size = min(10, len(sought))
        for start in range(len(sought) - size + 1) if size else ():
            window = sought[start:start + size]
            for at in range(len(words) - size + 1):
                if words[at:at + size] == window:
                    hit.update(range(at, at + size))
                    found.add(item)
    spans = [(a, next(b for b in range(a, len(words) + 1) if b not in hit)) for a in sorted(hit) if a - 1 not in hit]
    return len(words), spans, sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    items = [(i, text(r.choice([1, 3, 9, 10, 11, 40]) if i % 5 == 0 else 30)) for i in range(30)]
    items = [(i, t) for i, t in items if len(words_of(t)) != 1] + [(100, None), (101, " . "), (None, text(12)), (3, items[3][1]), (7, text(15)), (102, "w1 other")]
    docs = []
    for i in range(120):
        parts = [text(r.choice([0, 1, 5, 50]))]
        for _ in range(r.choice([0, 1, 1, 3])):
            words = words_of(r.choice(items)[1])
            at = r.randrange(len(words) + 1)
            parts += [", ".join(words[at:at + r.choice([9, 10, 14])]).upper(), "foreign", text(r.choice([0, 4]))]
        docs.append((i, " ".join(parts), "x", i))
    docs += [(500, None, "x", 1), (501, "", "x", 1), (502, "...", "x", 1), docs[4], docs[4], (503, docs[5][1] * 40, None, None)]
    # further columns clash with names of the result
    return (spark.createDataFrame(docs, "doc_id long, text string, items string, mark int").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


def rows(found):
    return sorted((r["doc_id"], r["n_words"], [tuple(s) for s in r["spans"]], sorted(r["items"])) for r in found.collect())


@pytest.mark.parametrize("block", [1 << 18, 128])
def test_equals_a_search_of_every_place(tables, monkeypatch, block):
    """In one block of items, and in several."""
    docs, items, doc_rows, item_rows = tables
    monkeypatch.setattr(decontamination, "BLOCK", block)
    found = decontamination.find_contamination(docs, items)
    assert rows(found) == sorted((d[0], *searched(d[1], item_rows)) for d in doc_rows)


def test_without_items_or_documents(tables):
    docs, items, doc_rows, _ = tables
    none = decontamination.find_contamination(docs, items.where("false"))
    assert none.count() == len(doc_rows) and none.where(F.size("spans") + F.size("items") > 0).isEmpty()
    assert decontamination.find_contamination(docs.where("false"), items).collect() == []


def test_suffixes_are_sorted():
    r = np.random.default_rng(2)
    signs = np.append(np.tile(r.integers(0, 4, 60), 5), 0)
    own = [(0, i) if s == 0 else (s, 0) for i, s in enumerate(signs.tolist())]
    assert decontamination.suffix_order(signs).tolist() == sorted(range(len(signs)), key=lambda i: own[i:])
