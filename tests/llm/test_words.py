import re

import numpy as np
import pyarrow as pa

from retailmart.llm import words
from retailmart.llm.words import Numbers, read_words, separators

BLANK = separators((9, 13), (32, 32))


def test_words_of_a_column(monkeypatch):
    texts = ["Some words\there", None, "", "end", "start and END  ", "ÄÖ some", " \n ", "x" * 100, "here"]
    monkeypatch.setattr(words, "CHUNK", 16)
    for column in (pa.array(texts).cast(pa.binary()), pa.array(["cut off", *texts]).cast(pa.binary()).slice(1)):
        found = read_words(column, BLANK)
        expected = [re.findall(r"\S+", t or "") for t in texts]
        assert list(found.per_row) == [len(w) for w in expected]
        flat = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for row in expected for w in row]
        assert [bytes(found.data[b:e]).lower().decode() for b, e in zip(found.begin, found.end)] == flat
        assert len(set(found.hashes)) == len(set(flat))
        assert len(set(zip(found.hashes, flat))) == len(set(flat))


def test_no_rows():
    assert len(read_words(pa.array([], pa.binary()), BLANK).hashes) == 0
    assert len(read_words(pa.array([None, b""]), BLANK).hashes) == 0


def test_numbers():
    r = np.random.default_rng(1)
    for n in (0, 1, 2, 700):
        known = np.unique(r.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        asked = np.concatenate((known[::-1], r.integers(0, 1 << 63, 500, np.uint64) * np.uint64(2) + np.uint64(1), [np.uint64(2**64 - 1), np.uint64(0)]))
        place = {h: i for i, h in enumerate(known.tolist())}
        assert Numbers(known)(asked).tolist() == [place.get(h, -1) for h in asked.tolist()]


def test_parts_hold_every_row_once(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"id": list(range(9)), "text": [b"a" * n if n else None for n in (0, 3, 9, 30, 0, 1, 1, 1, 8)]})
    monkeypatch.setattr(words, "PART", 10)
    parts = list(words.in_parts(iter([batch, batch.slice(0, 0)])))
    assert pa.Table.from_batches(parts)["id"].to_pylist() == list(range(9)) and len(parts) > 2
