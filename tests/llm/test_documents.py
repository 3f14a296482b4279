"""Document operators on small rows made up for the tests, against brute-force
versions, exact round trips and held-out labels."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailmart.llm import license_scan, packing, quality, queries, shingle_join, source_mix, toxicity
from retailmart.llm.labelled import in_fold

DOCUMENT = "doc_id long, text string, source string, size string"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, blank and very long texts, repeated rows, null sources, and
    a column that clashes with one the operators add."""
    base = " ".join(f"{a}{b}" for a in WORDS for b in "abcdefgh")
    rows = [
        (1, None, "a", "x"), (2, "", "a", "x"), (3, " \n\t ", None, None), (4, base, "b", "x"),
        (5, base.replace("fivea", "changed"), "b", "x"), (6, base, None, "x"), (6, base, None, "x"),
        (7, "Short text", "b", "x"), (8, "short  TEXT", "a", "x"), (9, "word " * 30_000, "c", "x"),
        (10, "ÄÖ é 中文 naïve… don't!! 12,5", "c", "x"), (11, " ".join(reversed(base.split())), "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_copies_match_brute_force(odd_documents):
    found = shingle_join.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    expected = classes_by_brute_force({r.doc_id: r.text for r in odd_documents.collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert expected[5][1] == 4 and expected[8][1] == 7


def test_a_cluster_of_borderline_copies_matches_brute_force(spark):
    """Copies with a few changed words each, some just below the threshold."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for doc in range(1, 121):
        words = list(base)
        for at in rng.choice(120, rng.integers(0, 7), replace=False):
            words[at] = f"edit{doc}x{at}"
        texts[doc] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == classes_by_brute_force(texts)


def test_shared_shingles_are_found_whether_frequent_or_rare(spark, monkeypatch):
    """One shingle of all documents, which is known to be frequent, and rare ones
    of one or two documents, over several buckets."""
    monkeypatch.setattr(shingle_join, "BUCKET", 16)
    frequent = 7 | 5 << 56
    first = {doc: [100 + doc, 1000 + doc // 2, frequent] for doc in range(60)}
    rows = [(doc, 3, np.array(own, np.uint64).tobytes()) for doc, own in first.items()]
    documents = spark.createDataFrame(rows, "doc_id long, n long, first binary").repartition(4)
    found = {(r.shingle, r.doc_id) for r in shingle_join.shared_shingles(documents).collect()}
    assert found == {(shingle, doc) for doc in first for shingle in (1000 + doc // 2, frequent)}


def test_no_documents(no_documents, tokenizer_file):
    assert shingle_join.near_duplicates(no_documents).count() == 0
    assert packing.pack(no_documents, tokenizer_file).count() == 0
    assert license_scan.scan_licenses(no_documents).count() == 0
    sizes = no_documents.select("doc_id", "source", source_mix.word_count().alias("size"))
    assert source_mix.apply_mix(sizes, source_mix.plan_mix(sizes)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path()


def test_packed_pieces_are_the_documents_tokens(odd_documents, tokenizer_file):
    pieces = packing.pack(odd_documents.dropDuplicates(["doc_id"]), tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in odd_documents.collect():
        own = sorted(by_document[r.doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist()
        length = sum(p.length for p in own)
        assert length <= 2048 and length & (length - 1) == 0


def test_added_tokens_keep_their_ids(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [text for t in added for text in (f"One{t} two", f"{t}", f"A, {t.upper()} b{t}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for p in sorted(packing.pack(docs, tokenizer_file).collect(), key=lambda p: p.start):
        found[p.doc_id] += np.frombuffer(bytes(p.ids), "<u4").tolist()
    assert added and found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_license_places_match_a_plain_search(spark):
    texts = [
        "Under the GNU General\nPublic License. And gnu general public license, again", "MIT license mit License",
        "cc-by and CC BY 4.0", None, "", "Apache\tLicense apache  LICENSE", "the public gnu general license",
        "noise " * 500 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files" + " noise" * 500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = sorted((i, label) for phrase, label in license_scan.PHRASES.items()
                        for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert found[doc].n_words == len(words)
        assert sorted((p.word, p.label) for p in found[doc].places) == places
    assert [m.label for m in found[7].matches] == ["mit"] and found[7].matches[0].share == 1.0
    assert not any(found[d].matches for d in range(7))


def test_license_stretches_match_every_block_compared_with_every_template(spark):
    notices = {label: text for text, label in license_scan.TEMPLATES.items()}
    half = max(len(t.split()) for t in license_scan.TEMPLATES) * 5 // 4
    filler = [f"{w}{i}" for i in range(20) for w in WORDS]
    # block borders cut each notice at every place
    texts = [(" ".join(filler[:n] + [text] + filler), label) for label, text in notices.items() for n in range(half, 2 * half)]
    far = " ".join(filler)
    texts += [(f"{notices['mit']} {far} {notices['mit']}", "mit"), (far, ""), (None, ""), ("", ""),
              (f"{notices['mit']} {notices['agpl']}", "agpl,mit"), (notices["gpl"].replace("modify", "alter"), "gpl")]
    docs = spark.createDataFrame(texts, "text string, label string").repartition(8)
    for row in license_scan.scan_licenses(docs).collect():
        words, expected = (row.text or "").split(), set()
        for start in range(0, len(words), half):
            block = set(words[start:start + 2 * half])
            expected |= {(label, start) for text, label in license_scan.TEMPLATES.items()
                         if len(block & set(text.split())) >= license_scan.THRESHOLD * len(set(text.split()))}
        firsts = sorted((label, at) for label, at in expected if (label, at - half) not in expected)
        last = lambda label, at: last(label, at + half) if (label, at + half) in expected else at
        stretches = [(label, at, min(last(label, at) + 2 * half, len(words))) for label, at in firsts]
        assert sorted((m.label, m.word, m.end_word) for m in row.licenses.matches) == stretches, row.text
        assert ",".join(sorted({m.label for m in row.licenses.matches if m.closest})) == row.label
        if row.text and row.text.count(notices["mit"]) == 2:
            assert len([m for m in row.licenses.matches if m.label == "mit"]) == 2


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, ["a", "b", None, "d"][i % 4 if i % 3 else 0], int(rng.integers(0, 400))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    run = lambda: source_mix.apply_mix(docs, source_mix.plan_mix(docs)).collect()
    found = run()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, run()), key=str)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    weights = {"a": 1, "b": 2, "d": 3, None: 1}
    expected, open_sources, left = {}, set(weights), sum(size.values())
    while open_sources:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * size[s]}
        expected |= {s: 3 * size[s] for s in full} if full else share
        left -= sum(3 * size[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s in weights:
        assert target[s] == pytest.approx(expected[s])
        assert taken[s] == pytest.approx(target[s], rel=0.005)


def test_odd_sizes_are_mixed(odd_documents):
    sizes = odd_documents.select("doc_id", "source", source_mix.word_count().alias("size"))
    found = source_mix.apply_mix(sizes, source_mix.plan_mix(sizes)).collect()
    assert len(found) == odd_documents.count()
    assert all(r.copies == 0 for r in found if r.size == 0)


@pytest.mark.parametrize("operator, label, fold", [(toxicity, "toxic", (5, 0)), (quality, "quality", (3, 1))])
def test_classifiers_on_held_out_documents(spark, data_root, odd_documents, operator, label, fold):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    model = operator.fit(docs, labels, in_fold(*fold))
    held = [r.doc_id for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % fold[0] == fold[1]]
    truth = labels.where(F.col("doc_id").isin(held))
    rows = operator.score(docs, model, "score").join(truth, "doc_id").select("score", "lang", label).collect()
    right = [(r.score >= 0.5) == r[label] for r in rows]
    of_class = lambda c, *langs: np.mean([ok for ok, r in zip(right, rows) if r[label] == c and r.lang in langs])
    others = ("de", "es", "fr")
    for langs in (("en",), ("en", *others)):
        assert of_class(0, *langs) > 0.98 and of_class(1, *langs) > 0.8
    assert of_class(1, *others) > 0.7 and all(of_class(1, lang) > 0 for lang in others)
    odd = operator.score(odd_documents, model, "size")
    assert odd.columns == odd_documents.columns
    scores = odd.collect()
    assert len(scores) == 12 and all(0 <= r["size"] <= 1 for r in scores)


def test_a_misspelt_word_is_still_close_to_the_toxic_dictionary(spark):
    # the words are made up for the test
    model = toxicity.ToxicityModel(
        b" grumblewort ", b" meadow  river ", b" and the of ", (-1.0, *[1.0] * 2 * toxicity.DISTANCES))
    texts = {"whole": "a grumblewort", "misspelt": "a grumblxwort", "clean": "a meadow", "unknown": "a quixotism", "empty": ""}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    scores = {r["name"]: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert scores["whole"] > scores["misspelt"] > scores["empty"]
    assert scores["clean"] == scores["unknown"] == scores["empty"]


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_without_labels(spark, odd_documents, operator, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    scored = operator.score(odd_documents, operator.fit(odd_documents, labels, F.lit(False)), "score")
    assert len({round(r.score, 3) for r in scored.collect()}) == 1
