"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled documents: one holds the
character runs that mark toxic text, the other those that are common in
ordinary text.  Every window of text is compressed with both.  One that the
toxic dictionary shortens more speaks for toxicity, and the difference of the
two compressed lengths is its distance.  Pieces that toxic and ordinary words
share by chance shorten both, so that the ordinary dictionary must be large.
Windows are whole words set between the same known context, so that a distance
depends on the word alone and is computed once per distinct word.  ASCII
punctuation separates words.  How many windows of a document reach each distance,
in bytes and as a share of the window, decides its score, through thresholds
calibrated on labelled documents that the dictionaries have not seen.

Every window of every text is scored; a NULL or empty text has no window and
gets the score of a text without evidence.  Without labelled rows of both
classes every score is the share of toxic rows among them, or 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.labelled import labelled_sample

#: Length of the character runs that dictionaries are made of, in bytes.  This
#: and the two thresholds below had the least calibration loss on labelled rows
#: of four languages; shorter runs of toxic words are common inside ordinary
#: words of languages that build long ones.
RUN = 9
#: Most bytes of each dictionary's own part.
TOXIC_BYTES = 1600
ORDINARY_BYTES = 110_000
#: A run marks toxic text if it is so many times as frequent there.
CONTRAST = 25.0
#: Least number of documents a run must occur in.
MIN_DOCUMENTS = 3
#: Longest window in bytes; longer words are read as overlapping windows.
WINDOW = 64
#: Distances from 1 to this are told apart, larger ones count as this; so are
#: tenths of the window that they make up.
DISTANCES = 8
#: Distinct words whose distance a task remembers, about 120 bytes each.
REMEMBERED = 300_000

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """``toxic`` and ``ordinary``: dictionary contents; ``context``: the known
    text around each window; ``weights``: of the bias, of the number of windows
    that reach each distance, and of the number that reach each share."""

    toxic: bytes
    ordinary: bytes
    context: bytes
    weights: tuple[float, ...]


def _words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(_TO_BLANKS).split() if text else []


def _runs(word: bytes) -> Iterator[bytes]:
    word = b" " + word + b" "
    for i in range(max(1, len(word) - RUN + 1)):
        yield word[i:i + RUN]


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(run, toxic, ordinary): documents of each class with the run, added up
    over the batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update({r for w in set(_words(text)) for r in _runs(w)})
        runs = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({
            "run": runs, "toxic": [counts[1][r] for r in runs], "ordinary": [counts[0][r] for r in runs],
        })


def _joined(runs: list[bytes]) -> bytes:
    """Overlapping runs put together to longer ones, the most telling last,
    where a compressor reaches them most cheaply."""
    left = dict.fromkeys(runs)
    pieces = []
    while left:
        piece = next(iter(left))
        del left[piece]
        while (after := next((r for r in left if r[:-1] == piece[1 - RUN:]), None)) is not None:
            piece += after[-1:]
            del left[after]
        while (before := next((r for r in left if r[1:] == piece[:RUN - 1]), None)) is not None:
            piece = before[:1] + piece
            del left[before]
        pieces.append(piece)
    return b"".join(reversed(pieces))


def _toxic_runs(counts: DataFrame, toxic: int, ordinary: int) -> list[bytes]:
    """The most telling runs of toxic text, of so many documents of each class."""
    share, other = F.col("toxic") / toxic, (F.col("ordinary") + 0.5) / ordinary
    rows = (
        counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (share > CONTRAST * other))
        .orderBy((F.col("toxic") * F.log(share / other)).desc(), "run").limit(TOXIC_BYTES // RUN).collect()
    )
    return [bytes(r["run"]) for r in rows]


def _common_runs(counts: DataFrame) -> list[bytes]:
    """The runs that most ordinary documents have."""
    rows = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "run").limit(ORDINARY_BYTES // RUN).collect()
    return [bytes(r["run"]) for r in rows]


class _Distances(dict):
    """Word -> how much shorter the toxic dictionary makes it than the ordinary
    one, in bytes and in tenths of the word; found when first asked."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=16, hash_log=17, search_log=6, min_match=6, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self._context = model.context
        self._lengths = []
        for own in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(own + model.context, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self._lengths.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)

    def _distance(self, window: bytes) -> tuple[int, int]:
        framed = self._context + b" " + window + b" " + self._context[:24]
        ordinary, toxic = self._lengths
        distance = max(0, len(ordinary(framed)) - len(toxic(framed)))
        return min(distance, DISTANCES), min(math.ceil(10 * distance / (len(window) + 2)), DISTANCES)

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(word) > WINDOW:
            return max(self._distance(word[i:i + WINDOW]) for i in range(0, len(word), WINDOW // 2))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self._distance(word)
        return found


def _evidence(texts: pd.Series, distances: _Distances) -> np.ndarray:
    """Per text: 1, then log(1 + windows that reach it) for each distance from 1
    up, then the same for each share."""
    distance = distances.__getitem__
    windows = np.zeros((len(texts), 2, DISTANCES + 1))
    for row, text in zip(windows, texts):
        for (size, share), n in Counter(map(distance, _words(text))).items():
            row[0, size] += n
            row[1, share] += n
    reached = windows[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    return np.hstack([np.ones((len(texts), 1)), np.log1p(reached).reshape(len(texts), 2 * DISTANCES)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps."""
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    keep[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(keep), x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on (doc_id, text, label) rows, whose number the caller bounds.

    Two thirds of the rows make the dictionaries; the rest calibrate."""
    sample = sample.select("doc_id", F.col("text").cast("binary").alias("text"), "label")
    third = F.pmod(F.xxhash64(F.lit("calibration"), F.col("doc_id")), F.lit(3)) == 0
    n = {(r["third"], r["label"]): r["count"] for r in sample.groupBy(third.alias("third"), "label").count().collect()}
    toxic, ordinary = n.get((False, 1), 0), n.get((False, 0), 0)
    total = sum(n.values())
    share = sum(v for (_, label), v in n.items() if label == 1) / total if total else 0.0
    prior = math.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if len(n) < 4:
        return ToxicityModel(b"", b"", b" ", (prior, *[0.0] * 2 * DISTANCES))
    counts = (
        sample.where(~third).drop("doc_id")
        .mapInPandas(_count_runs, "run binary, toxic long, ordinary long")
        .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    ).cache()
    context = b"".join(bytes(r["run"]) for r in counts.orderBy(F.desc("ordinary"), "run").limit(16).collect())
    marking = _joined(_toxic_runs(counts, toxic, ordinary))
    common = b"".join(r for r in reversed(_common_runs(counts)) if r not in marking)
    model = ToxicityModel(marking, common, context, (prior,))
    counts.unpersist()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distances = _Distances(model)
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "evidence": list(_evidence(b["text"], distances))})

    seen = sample.where(third).drop("doc_id").mapInPandas(measure, "label int, evidence array<double>").toPandas()
    weights = _logistic(np.stack(seen["evidence"]), seen["label"].to_numpy(float))
    return ToxicityModel(model.toxic, model.ordinary, context, tuple(map(float, weights)))


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: 0 to 1, higher for toxic text.  A
    column of that name is replaced."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distances = _Distances(model)  # gone with the task
        for texts in batches:
            z = _evidence(texts, distances) @ np.array(model.weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(name, toxicity(F.col("text").cast("binary")))


def fit(docs: DataFrame, labels: DataFrame, held_out, rows_per_class: int = 4000) -> ToxicityModel:
    """Train on at most ``rows_per_class`` labelled documents of each class."""
    return train(labelled_sample(docs, labels, "toxic", held_out, rows_per_class))
