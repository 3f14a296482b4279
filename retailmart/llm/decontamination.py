"""Benchmark passages in training text, found with an FM-index per shard.

A test item is read as windows of ten consecutive words; a shorter item is one
window.  Every task indexes its documents in shards and searches all windows in
each shard at once:

1. A shard's words are numbered, its suffixes sorted, and the word before each
   suffix is stored in a wavelet matrix, which counts any word in any prefix.
2. Backward search narrows the range of suffixes that begin with a window, from
   its last word to its first.
3. Positions are kept for every eighth word only; an occurrence steps back
   through the index until it meets one.
4. Occurrences that overlap are merged to spans.

Words that no searched item has cannot match, so they all are one sign that also
separates documents.  Items are searched in blocks of bounded size, each a pass
over the documents.

Letters A-Z are lower-cased; words are runs of letters, digits and non-ASCII
characters, and are compared by 64-bit hashes.  NULL and empty texts have no
words.  An item without id marks words but is not listed.  A document lies whole
in one shard of about ``words.PART`` bytes, which takes some 60 bytes of memory a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.llm.words import Numbers, in_parts, read_words, separators
from retailmart.session import cut_lineage

#: Words of a window.
WINDOW = 10
#: Words of the test items that are broadcast together, about (8 bytes each).
BLOCK = 1 << 18
#: Every such word's position is stored.
SAMPLED = 8

_BETWEEN = separators((0, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class Items:
    """A block of test items: ids, words, and the first word of each item."""

    ids: list[str | None]
    words: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Windows:
    """The distinct windows of a block: ``words`` by number, -1 in front of short
    ones; ``known``: the hash of each number; ``items``: those that have window
    w, at ``first[w]`` to ``first[w + 1]``."""

    words: np.ndarray
    known: np.ndarray
    items: np.ndarray
    first: np.ndarray


def windows(items: Items) -> Windows:
    known, number = np.unique(items.words, return_inverse=True)
    sizes = np.diff(items.first)
    count = np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), count)
    start = items.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    at = start[:, None] + np.arange(WINDOW) - np.maximum(WINDOW - sizes[item], 0)[:, None]
    words = np.where(at >= items.first[item][:, None], np.append(number, -1)[np.minimum(at, len(number))], -1)
    distinct, window = np.unique(words, axis=0, return_inverse=True)
    owners = np.unique(np.stack((window.ravel(), item)), axis=1) if len(item) else np.zeros((2, 0), np.int64)
    return Windows(distinct, known, owners[1], np.searchsorted(owners[0], np.arange(len(distinct) + 1)))


def suffix_order(signs: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  Every 0 is a sign of its own, ordered by
    position, so equal stretches end there; the last sign must be 0."""
    n = len(signs)
    rank = np.empty(n, np.int64)
    ends = signs == 0
    n_ends = int(ends.sum())
    rank[ends] = np.arange(n_ends)
    rank[~ends] = signs[~ends] + (n_ends - 1)
    width = int(rank.max()).bit_length() or 1
    known = max(1, 62 // width)
    key = rank.copy()
    for ahead in range(1, known):
        key <<= width
        key[:-ahead] |= rank[ahead:]
    order = np.argsort(key)
    places, key = np.arange(n), key[order]
    while len(places):
        opens = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = places[np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))]
        places = places[~(opens & np.append(opens[1:], True))]
        moved = order[places]
        key = rank[moved] * n + rank[np.minimum(moved + known, n - 1)]
        sort = np.argsort(key)
        order[places], key = moved[sort], key[sort]
        known *= 2
    return order


class FmIndex:
    """Index of a run of signs, numbers from 1 to ``most`` with 0 between them,
    that ends with 0."""

    def __init__(self, signs: np.ndarray, most: int):
        order = suffix_order(signs)
        before = signs[order - 1]
        after_end = np.append(True, signs[:-1] == 0)
        kept = after_end | (np.arange(len(signs)) % SAMPLED == 0)
        self._kept, self._positions = self._count(kept[order]), order[kept[order]]
        self.n = len(signs)
        self._levels = []
        for bit in reversed(range(most.bit_length())):
            ones = (before >> bit & 1).astype(bool)
            self._levels.append((bit, self.n - int(ones.sum()), self._count(ones)))
            before = np.concatenate((before[~ones], before[ones]))
        # where each sign's suffixes begin, less where the matrix puts the sign
        opens = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        sizes = np.bincount(signs, minlength=most + 1)
        self._shift = np.cumsum(sizes) - sizes
        self._shift[before[opens]] -= opens

    @staticmethod
    def _count(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits in words of 64, and how many are set before each word."""
        packed = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed.view(np.uint8)[:(len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        sums = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
        return packed, np.append(0, sums[:-1])

    @staticmethod
    def _rank(counted: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set bits before ``at``, and the bit there."""
        word, bit = counted[0][at >> 6], (at & 63).astype(np.uint64)
        low = word & ((np.uint64(1) << bit) - np.uint64(1))
        return counted[1][at >> 6] + np.bitwise_count(low), (word >> bit & np.uint64(1)).astype(bool)

    def _extend(self, sign: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that begin with ``sign`` and go on as those before
        ``at`` end."""
        for bit, zeros, counted in self._levels:
            ones, _ = self._rank(counted, at)
            at = np.where(sign >> bit & 1, zeros + ones, at - ones)
        return at + self._shift[sign]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of all occurrences; 0 in front of a phrase is no
        part of it."""
        phrase = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in reversed(range(phrases.shape[1])):
            sign = phrases[phrase, column]
            low, high = (np.where(sign > 0, self._extend(sign, at), at) for at in (low, high))
            found = low < high
            phrase, low, high = phrase[found], low[found], high[found]
        many = high - low
        row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(phrase, many), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position, waiting, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(waiting):
            place, kept = self._rank(self._kept, row)
            position[waiting[kept]] = self._positions[place[kept]] + steps
            waiting, row = waiting[~kept], row[~kept]
            sign = np.zeros(len(row), np.int64)
            for bit, zeros, counted in self._levels:
                ones, one = self._rank(counted, row)
                row = np.where(one, zeros + ones, row - ones)
                sign |= one.astype(np.int64) << bit
            row, steps = row + self._shift[sign], steps + 1
        return position


def _distinct_pairs(a: np.ndarray, b: np.ndarray, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(a * n_b + b), max(n_b, 1))


def _repeated(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many`` numbers from ``first`` on, for each pair of them."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def search_shard(hashes: np.ndarray, per_row: np.ndarray, sought: Windows, numbers: Numbers) -> tuple[np.ndarray, ...]:
    """Spans and items in documents of ``per_row`` words each: the spans'
    documents, first words and ends, and the distinct (document, item) pairs."""
    ends = np.cumsum(per_row + 1) - 1  # a 0 follows each document
    is_word = np.ones(len(hashes) + len(per_row), bool)
    is_word[ends] = False
    signs = np.zeros(len(is_word), np.int64)
    signs[is_word] = numbers(hashes) + 1
    window, start = FmIndex(signs, len(sought.known)).find(sought.words + 1)
    change = np.bincount(start, minlength=len(signs) + 1)
    change -= np.bincount(start + (sought.words >= 0).sum(axis=1)[window], minlength=len(signs) + 1)
    hit = np.concatenate(([False], np.cumsum(change) > 0))
    opens, closes = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    doc = np.searchsorted(ends, opens)
    begins = (ends - per_row)[doc]
    found, window = _distinct_pairs(np.searchsorted(ends, start), window, len(sought.words))
    many = np.diff(sought.first)[window]
    owned = sought.items[_repeated(sought.first[window], many)]
    return doc, opens - begins, closes - begins, *_distinct_pairs(np.repeat(found, many), owned, int(owned.max(initial=0)) + 1)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The test items (item_id, text) in blocks of about ``BLOCK`` words.  Long
    items are cut to parts that overlap, so that every window lies in one."""
    size = BLOCK // 16

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = read_words(batch["text"], _BETWEEN)
            rows, parts = [], []
            for row, (at, end) in enumerate(zip(words.first[:-1], words.first[1:])):
                for start in range(at, max(at + 1, end - WINDOW + 1), size):
                    if at < end:
                        rows.append(row)
                        parts.append(words.hashes[start:min(end, start + size + WINDOW - 1)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(rows, pa.int64())), pa.array(parts, pa.binary())], ["item_id", "words"])

    parts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    parts = cut_lineage(parts.mapInArrow(read, "item_id string, words binary").distinct(), "test-items")
    total = parts.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-total // (8 * BLOCK)))
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        words = [np.frombuffer(r["words"], np.uint64) for r in rows]
        yield Items(
            [r["item_id"] for r in rows], np.concatenate([np.zeros(0, np.uint64), *words]),
            np.cumsum([0, *map(len, words)]))


def _search(docs: DataFrame, items: Items) -> DataFrame:
    told = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought, names = windows(told.value), pa.array(told.value.ids, pa.string())
        numbers = Numbers(sought.known)
        for shard in in_parts(batches):
            words = read_words(shard["text"], _BETWEEN)
            doc, first, end, found, item = search_shard(words.hashes, words.per_row, sought, numbers)
            rows = np.arange(shard.num_rows + 1)
            yield pa.RecordBatch.from_arrays([
                shard["doc_id"], shard["mark"], pa.array(words.per_row, pa.int64()),
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, rows), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(first), pa.array(end)], ["first_word", "end_word"])),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(found, rows), pa.int32()), names.take(pa.array(item))),
            ], ["doc_id", "mark", "n_words", "spans", "items"])

    kept = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    found = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "mark long, n_words long, spans array<struct<first_word: long, end_word: long>>, items array<string>")])
    return kept.mapInArrow(run, found)


def _merged(spans):
    """Sorted spans with those that touch made one."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        return F.when(last["end_word"] >= span["first_word"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, ``spans`` of
    words that windows of ``items`` (item_id, text) cover, first word and end, and
    the ids of the ``items`` that have such windows."""
    found = [_search(docs, block) for block in item_blocks(items)]
    if len(found) == 1:
        return found[0].select("doc_id", "n_words", "spans", F.array_compact("items").alias("items"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    # Equal rows have equal results, so each group stands for its copies.
    return every.groupBy("doc_id", "mark", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count(F.lit(1)) / len(found)).cast("int").alias("copies"),
    ).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_words", _merged(F.col("spans")).alias("spans"), F.array_compact("items").alias("items"))
