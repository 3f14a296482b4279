"""Collocations against counts of every phrase in memory."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retailmart.llm import collocations


def counted(rows, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at:at + size])] += 1
    scored = []
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {(lang, words[i:j], a) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 1, len(words) + 1) if j - i < len(words)}
    for (lang, words), a in frequent.items():
        if (lang, words, a) in inside:
            continue
        n = sizes[lang]
        score, _, l, r = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                             for k in range(1, len(words)))
        scored.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    vocabulary = ["Un", "deux", "trois", "été", "four", "x'y", "(a)", "Z"]
    fixed = ["New York City", "in the long run we", "deux x'y"]
    rows = []
    for i in range(500):
        parts = r.choices(vocabulary, [9, 8, 7, 5, 3, 2, 1, 1], k=r.choice([1, 3, 12]))
        parts.insert(r.randrange(len(parts) + 1), r.choice(fixed))
        rows.append((r.choice(["en", "fr", None]), "".join(p + r.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for p in parts)))
    return rows + [("en", None), ("fr", ""), (None, " . ,"), ("en", "long run " * 3000), ("de", "too few"), rows[0], rows[0]]


@pytest.mark.parametrize("trie, top", [(1 << 19, 2000), (40, 7)])
def test_equals_counting_every_phrase(spark, texts, monkeypatch, trie, top):
    monkeypatch.setattr(collocations, "TRIE", trie)
    # further columns clash with names used inside
    df = spark.createDataFrame([(*t, "x", 1) for t in texts], "lang string, text string, phrase string, n int").repartition(3)
    found = collocations.find_collocations(df, 12, top).collect()
    assert sorted(map(tuple, found)) == sorted(counted(texts, 12, top))


def test_scores_are_exact(spark):
    r = random.Random(5)
    rows = [(r.randrange(100, 10**10), r.randrange(10**12, 10**16), r.randrange(10**10, 10**14), r.randrange(10**10, 10**14)) for _ in range(200)]
    rows.append((3, 7 * 10**15, 21 * 10**9, 10**9))
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").withColumn("score", collocations.cut_score()).collect()
    assert [x["score"] for x in found] == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_finds_its_phrases_only():
    r = np.random.default_rng(3)
    for n_words, size in ((3, 1), (20, 2), (700, 4)):
        phrases = np.unique(r.integers(0, n_words, (500, size)) // r.integers(1, 9, (500, 1)), axis=0)
        phrases = phrases[r.permutation(len(phrases))]
        trie = collocations.Trie(phrases, n_words)
        known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
        asked = np.concatenate((phrases, r.integers(0, n_words, (2000, size))))
        state = np.zeros(len(asked), np.int32)
        for word in asked.T:
            state = trie.advance(state, word)
        assert trie.phrase[state].tolist() == [known.get(tuple(a), -1) for a in asked.tolist()]


def test_large_batches_of_texts_take_little_memory_at_once():
    text = b" ".join(b"%d" % n for n in np.random.default_rng(5).integers(0, 5000, 200_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 8, "language": [1] * 8, "text": [text] * 8})
    tracemalloc.start()
    try:
        found = sum(sum(part["n"].to_pylist()) for part in collocations._count_words(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 8 * 200_000
    assert peak < 80e6, peak
