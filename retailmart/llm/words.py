"""Words of whole columns of text at once, as 64-bit hashes.

Arrow hands a batch's texts over as one run of bytes, so words are found and
hashed with array arithmetic instead of a loop over strings.  A word's hash is a
polynomial in its bytes modulo 2**64 whose coefficients are random numbers, one
per byte value; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; longer words are taken whole.
CHUNK = 1 << 20
#: Bytes of text in a part of a batch, about.
PART = 1 << 23

_FACTOR = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1 << 62, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power(factor: int, n: int) -> np.ndarray:
    """1, factor, factor**2 ... modulo 2**64, at least ``n`` of them."""
    if len(_powers.get(factor, ())) < n:
        steps = np.full(max(n, CHUNK + 1), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps)
    return _powers[factor]


@dataclass(frozen=True)
class Words:
    """Words of a column: ``hashes``; where each one begins and ends in ``data``;
    and ``first``, the number of each row's first word, with the total behind."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of the bytes that separate words, given as inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def read_words(column: pa.Array, separator: np.ndarray) -> Words:
    """The words of a binary column, which end at ``separator`` bytes and at the
    end of their row.  NULL has none."""
    column = column.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(column) else np.zeros(1, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    touching = offsets[inside[offsets] & inside[offsets + 1]]
    opens[touching] = closes[touching] = True
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes, at = np.empty(len(begin), np.uint64), 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(end, begin[at] + CHUNK, "right")))
        b, e = begin[at:to] - begin[at], end[at:to] - begin[at]
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(_VALUES[data[begin[at]:end[to - 1]]] * _power(_FACTOR, e[-1])[:e[-1]], out=sums[1:])
        hashes[at:to] = (sums[e] - sums[b]) * _power(pow(_FACTOR, -1, 1 << 64), e[-1])[b]
        at = to
    return Words(data, begin, end, hashes, np.searchsorted(begin, offsets))


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts whose ``column`` is about ``size`` bytes long
    (``PART`` when not given), so that arrays over their words stay small."""
    for batch in batches:
        sizes = np.array(pc.binary_length(batch[column]).fill_null(0), np.int64)
        part = (np.cumsum(sizes) - sizes) // (size or PART)
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(low, high - low)


class Numbers:
    """The place of each hash in a sorted list of distinct ones, or -1."""

    def __init__(self, known: np.ndarray):
        bits = len(known).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        starts = np.searchsorted(known, np.arange(1 << bits, dtype=np.uint64) << self._shift)
        self._most = int(np.diff(np.append(starts, len(known))).max())
        self._starts = starts.astype(np.int32)
        # a repeated last hash lets every search run over the end
        self._known = np.append(known, np.repeat(known[-1:], self._most + 1)) if len(known) else np.zeros(1, np.uint64)
        self._n = len(known)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = self._starts[hashes >> self._shift]
        found = np.full(len(hashes), -1, np.int32)
        for _ in range(self._most):
            np.copyto(found, at, where=self._known[at] == hashes)
            at = at + 1
        return np.minimum(found, self._n - 1)
