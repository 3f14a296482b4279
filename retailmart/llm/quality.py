"""Text quality by a factorisation machine.

A document is a set of features: hashed words, each with an equal share of one
unit of weight, and the ranges its structure statistics fall in (length, share
of letters, digits, symbols and capitals, repetition, word and line length).
Every feature has a weight and a short vector; each pair of features adds the
product of their vectors.  The sum over all pairs takes time linear in the
number of features, because it is half of the squared sum less the sum of
squares.

Whole texts are read.  A NULL text counts as an empty one, which has no words
and the lowest range of every statistic.  Without labelled rows of both
classes every document scores the share of good rows, or 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.labelled import labelled_sample

#: Buckets that words are hashed to.
WORD_BUCKETS = 4096
#: Ranges of each structure statistic.
RANGES = 16
#: Length of a feature's vector.
RANK = 6

_LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 128)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_COMMON = b" \t\r\n.,;:'\"-()?"
STATISTICS = 9
FEATURES = WORD_BUCKETS + STATISTICS * RANGES


def _features(text: bytes | None) -> tuple[list[int], int]:
    """Feature numbers, the words' first, and how many are words."""
    text = text or b""
    words = text.lower().split()
    size, n = max(len(text), 1), max(len(words), 1)
    distinct = set(words)
    share = lambda kept: 1 - len(text.translate(None, kept)) / size if text else 0.0
    letters, capitals, digits, common = map(share, (_LETTERS, _CAPITALS, _DIGITS, _COMMON))
    other = max(0.0, 1 - letters - digits - common) if text else 0.0
    statistics = (
        np.log1p(len(text)) / 14, letters, capitals, min(1.0, 4 * digits), min(1.0, 4 * other),
        len(distinct) / n if words else 0.0, min(1.0, size / n / 24), min(1.0, np.log1p(size / (1 + text.count(b"\n"))) / 10),
        min(1.0, 4 * text.count(b"!") / n),
    )
    found = list({zlib.crc32(word) % WORD_BUCKETS for word in distinct})
    ranges = [WORD_BUCKETS + k * RANGES + min(RANGES - 1, int(RANGES * v)) for k, v in enumerate(statistics)]
    return found + ranges, len(found)


class FactorisationMachine:
    """Bias, a weight and a vector for each feature."""

    def __init__(self, bias: float = 0.0, seed: int = 7):
        self.bias = bias
        self.weights = np.zeros(FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, RANK))

    def raw(self, rows: list[tuple[list[int], int]]):
        """Scores before the logistic curve, and what a gradient needs."""
        lengths = np.array([len(f) for f, _ in rows])
        index = np.concatenate([f for f, _ in rows]).astype(np.int64)
        row = np.repeat(np.arange(len(rows)), lengths)
        starts = np.cumsum(lengths) - lengths
        n_words = np.array([n for _, n in rows])
        is_word = np.arange(len(index)) - starts[row] < n_words[row]
        x = np.where(is_word, 1 / np.sqrt(np.maximum(n_words, 1))[row], 1.0)
        v = self.vectors[index] * x[:, None]
        total = np.add.reduceat(v, starts)
        pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((v**2).sum(1), starts))
        return self.bias + np.add.reduceat(self.weights[index] * x, starts) + pairs, (index, row, x, v, total)

    def fit(self, rows: list[tuple[list[int], int]], labels: np.ndarray, epochs: int = 12, batch: int = 256,
            rate: float = 0.08, decay: float = 2e-5, seed: int = 7) -> FactorisationMachine:
        """Adaptive gradient steps on the logistic loss, both classes weighing
        the same."""
        mass = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        seen_w, seen_v, seen_b = np.full(FEATURES, 1e-2), np.full((FEATURES, RANK), 1e-2), 1e-2
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            shuffled = order.permutation(len(rows))
            for at in range(0, len(rows), batch):
                part = shuffled[at:at + batch]
                z, (index, row, x, v, total) = self.raw([rows[i] for i in part])
                error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part]) * mass[part] / len(part) * 16
                e = error[row] * x
                grad = np.bincount(index, e, FEATURES) + decay * self.weights
                seen_w += grad**2
                self.weights -= rate * grad / np.sqrt(seen_w)
                for k in range(RANK):
                    grad = np.bincount(index, e * (total[row, k] - v[:, k]), FEATURES) + decay * self.vectors[:, k]
                    seen_v[:, k] += grad**2
                    self.vectors[:, k] -= rate * grad / np.sqrt(seen_v[:, k])
                seen_b += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen_b)
        return self

    def probability(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 500):
            z, _ = self.raw([_features(t) for t in texts[at:at + 500]])
            out[at:at + 500] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return out


def _read_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        found = [_features(t) for t in b["text"]]
        yield pd.DataFrame({"label": b["label"], "features": [f for f, _ in found], "words": [n for _, n in found]})


def train(sample: DataFrame) -> FactorisationMachine:
    """Fit on (doc_id, text, label) rows, whose number the caller bounds; a row
    brings at most ``FEATURES`` numbers to the driver, never its text."""
    rows = (
        sample.orderBy("doc_id").select(F.col("text").cast("binary").alias("text"), "label")
        .mapInPandas(_read_features, "label int, features array<int>, words int").toPandas()
    )
    labels = rows["label"].to_numpy(float)
    if len(set(labels)) < 2:
        share = labels.mean() if len(labels) else 0.5
        constant = FactorisationMachine(float(np.log((share + 1e-6) / (1 - share + 1e-6))))
        constant.vectors[:] = 0
        return constant
    return FactorisationMachine().fit(list(zip(rows["features"], rows["words"])), labels)


def score(docs: DataFrame, model: FactorisationMachine, name: str = "quality") -> DataFrame:
    """``docs`` with the column ``name``: 0 to 1, higher for good text.  A
    column of that name is replaced."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(texts))

    return docs.withColumn(name, quality(F.col("text").cast("binary")))


def fit(docs: DataFrame, labels: DataFrame, held_out, rows_per_class: int = 3000) -> FactorisationMachine:
    """Train on at most ``rows_per_class`` labelled documents of each class."""
    return train(labelled_sample(docs, labels, "quality", held_out, rows_per_class))
