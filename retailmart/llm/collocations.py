"""Phrases whose words stand together more often than chance, by language.

Texts are split into pieces at punctuation and line breaks, and pieces into words
at blanks.  Phrases of two to five words that occur often enough are counted
exactly, one length after the other:

1. A phrase can only be frequent if both its parts without one end word are.
   Places where two such parts overlap are added up, and what reaches the least
   count is a candidate.
2. The candidates of one length are laid into a double-array trie, which all
   tasks get.  Every task advances the states of all its text positions at once,
   word by word, counts the accepting states, and the counts are added up.
3. The same pass lists the candidates that are one word longer.

Candidates that do not fit into one trie are dealt to several, each a pass over
the texts; a trie then cannot tell whether the second part of a longer phrase is
frequent, and lists a few more candidates.

A phrase is scored at the cut where its parts are the least surprising together:
``1000 * a * n / (l * r)``, rounded down, for its count a, the language's words n
and the counts of both parts.  Phrases that only ever occur inside a longer one
are dropped.  A NULL text has no words; a NULL language is ``und``.  Words are
compared by 64-bit hashes that differ between languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.words import Numbers, Words, in_parts, read_words, separators
from retailmart.session import cut_lineage, remove_cut

#: Words of the longest phrases.
LONGEST = 5
#: Phrases of a trie, about (8 bytes a word for the driver, and up to 128 bytes
#: a node for each task).
TRIE = 1 << 19
#: Bytes of text whose phrases are counted at once, about; each takes some 50
#: bytes of memory.
COUNTED = 1 << 21

_BREAKS = separators((10, 13), *((ord(c), ord(c)) for c in ".,;:!?"))
_BETWEEN = _BREAKS | separators((9, 9), (32, 32))
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bits of a digit; a word's number is written in several.
_DIGIT = 4


class Trie:
    """Double-array trie of equally long phrases, given as word numbers.

    A word is written as ``digits`` numbers below 16.  The node in slot s has its
    child for digit d in slot ``base[s] + d``, and ``owner`` of that slot is s.
    Nodes with several children own 16 slots in a row; only children fill the
    gaps."""

    def __init__(self, phrases: np.ndarray, n_words: int):
        self.digits = max(1, -(-int(n_words).bit_length() // _DIGIT))
        order = np.lexsort(phrases.T[::-1])
        shifts = _DIGIT * np.arange(self.digits)[::-1]
        written = (phrases[order][:, :, None] >> shifts & 15).reshape(len(phrases), phrases.shape[1] * self.digits)
        opens = np.zeros(len(phrases), bool)
        opens[:1] = True
        parent = np.zeros(len(phrases), np.int64)
        levels, n_nodes = [], 1
        for digit in written.T:
            opens = opens | np.append(True, digit[1:] != digit[:-1])[:len(opens)]
            levels.append((n_nodes + np.arange(opens.sum()), parent[opens], digit[opens]))
            parent = n_nodes + np.cumsum(opens) - 1
            n_nodes += int(opens.sum())
        node, above, digit = map(np.concatenate, zip(*levels))
        children = np.bincount(above, minlength=n_nodes)
        several = children > 1
        # 16 slots for each of the nodes with several children, after the root's own
        block = np.where(several, 16 * np.cumsum(several), 0)
        slot = np.zeros(n_nodes, np.int64)
        slot[node] = np.where(several[above], block[above] + digit, 0)
        used = np.zeros(16 * (int(several.sum()) + 1) + n_nodes, bool)
        used[:16] = used[slot] = True
        alone = node[~several[above]]
        slot[alone] = np.flatnonzero(~used)[:len(alone)]
        size = int(slot.max(initial=0)) + 17
        self.base, self.owner = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slot[above]] = slot[node] - digit
        self.owner[slot[node]] = slot[above]
        self.phrase = np.full(size, -1, np.int32)
        self.phrase[slot[parent]] = order

    def advance(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """States after one more word; slot 1 stands for no phrase."""
        for shift in reversed(range(0, _DIGIT * self.digits, _DIGIT)):
            to = self.base[state] + (word >> shift & 15)
            state = np.where(self.owner[to] == state, to, 1)
        return state


@dataclass(frozen=True)
class Candidates:
    """Phrases of one length: their ids, their trie, the hashes of the words they
    consist of, and whether these are all phrases of that length."""

    ids: np.ndarray
    length: int
    trie: Trie
    known: np.ndarray
    complete: bool


def _pieces(words: Words) -> np.ndarray:
    """How many words are left in its piece, for each word."""
    breaks = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(_BREAKS[words.data], dtype=np.int32, out=breaks[1:])
    part = breaks[words.begin]
    opens = np.append(True, part[1:] != part[:-1])[:len(part)]
    opens[words.first[:-1][words.per_row > 0]] = True
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(part)))
    return np.repeat(starts + sizes, sizes) - np.arange(len(part))


def _own(words: Words, languages: pa.Array) -> np.ndarray:
    """Hashes of words that differ between languages."""
    mixed = (words.hashes ^ np.repeat(languages.to_numpy().view(np.uint64), words.per_row)) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, size=COUNTED):
        words = read_words(batch["text"], _BETWEEN)
        own, at, n = np.unique(_own(words, batch["language"]), return_index=True, return_counts=True)
        text = words.data.tobytes()
        yield pa.RecordBatch.from_arrays([
            batch["lang"].take(pa.array(np.searchsorted(words.first, at, "right") - 1)),
            pa.array([text[b:e].lower() for b, e in zip(words.begin[at], words.end[at])], pa.binary()),
            pa.array(own.view(np.int64)), pa.array(n),
        ], ["lang", "word", "code", "n"])


def _count_phrases(texts: DataFrame, candidates: Candidates) -> DataFrame:
    """(id, next, n): how often each phrase occurs, where ``next`` is NULL, and
    how often it is followed by the word with the hash ``next``."""
    told = texts.sparkSession.sparkContext.broadcast(candidates)

    def counted(ids: np.ndarray, following: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        following = pa.nulls(len(ids), pa.int64()) if following is None else pa.array(following.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(ids), following, pa.array(n)], ["id", "next", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = told.value
        numbers, length = Numbers(c.known), c.length
        first = c.trie.advance(np.zeros(len(c.known), np.int32), np.arange(len(c.known), dtype=np.int32))
        total = np.zeros(len(c.ids), np.int64)
        for batch in in_parts(batches, size=COUNTED):
            words = read_words(batch["text"], _BETWEEN)
            own, left = _own(words, batch["language"]), _pieces(words)
            number = numbers(own)
            at = np.flatnonzero((number >= 0) & (left >= length))
            state = first[number[at]]
            for ahead in range(1, length):
                alive = (state != 1) & (number[at + ahead] >= 0)
                at, state = at[alive], state[alive]
                state = c.trie.advance(state, number[at + ahead])
            at, phrase = at[state != 1], c.trie.phrase[state[state != 1]]
            total += np.bincount(phrase, minlength=len(total))
            if length == LONGEST:
                continue
            longer = left[at] > length
            if c.complete:
                begins = np.zeros(len(own) + 1, bool)
                begins[at] = True
                longer &= begins[at + 1]
            at, phrase = at[longer], phrase[longer]
            following = own[at + length]
            _, some, n = np.unique(following * _MIX + phrase.astype(np.uint64), return_index=True, return_counts=True)
            yield counted(c.ids[phrase[some]], following[some], n)
        yield counted(c.ids[total > 0], None, total[total > 0])

    return texts.select("text", "language").mapInArrow(run, "id long, next long, n long")


def _tries(phrases: DataFrame, length: int) -> Iterator[Candidates]:
    """The phrases (id, codes) of one length in tries of about ``TRIE`` each."""
    blocks = max(1, -(-phrases.count() // TRIE))
    for block in range(blocks):
        rows = phrases.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", F.explode("codes").alias("code"))
        table = rows.toArrow()
        ids, codes = table["id"].to_numpy()[::length], table["code"].to_numpy().view(np.uint64)
        known, number = np.unique(codes, return_inverse=True)
        yield Candidates(ids, length, Trie(number.reshape(-1, length), len(known)), known, blocks == 1)


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, n) of all phrases of up to ``LONGEST`` words that
    occur ``least`` times in ``texts`` (lang, text), and (lang, n) with the words
    of each language."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = texts.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word binary, code long, n long").groupBy("lang", "word", "code").agg(
        F.sum("n").alias("n"))
    words = cut_lineage(words, "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    word = F.col("word").cast("string")
    frequent = words.where(F.col("n") >= least)
    phrases = cut_lineage(frequent.select(
        F.monotonically_increasing_id().alias("id"), "lang", word.alias("phrase"), F.array("code").alias("codes")), "phrases")
    followers = frequent.select(F.col("code").alias("next"), word.alias("_word"))
    found = []
    for length in range(1, LONGEST + 1):
        counts = None
        for candidates in _tries(phrases, length):
            some = _count_phrases(texts, candidates)
            counts = some if counts is None else counts.unionByName(some)
        counts = cut_lineage(counts.groupBy("id", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")
        found.append(cut_lineage(phrases.join(counts.where("next is null"), "id").select(
            "lang", "phrase", F.lit(length).alias("length"), "n"), "frequent-phrases"))
        longer = counts.where("next is not null").drop("n").join(phrases, "id").join(followers, "next").select(
            F.monotonically_increasing_id().alias("id"), "lang", F.concat_ws(" ", "phrase", "_word").alias("phrase"),
            F.concat("codes", F.array("next")).alias("codes"))
        before, phrases = phrases, cut_lineage(longer, "phrases")
        remove_cut(before, counts)
        if phrases.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every, sizes


def cut_score() -> Column:
    """Score of a phrase cut into two, from the columns a, n, l and r.  Products
    may pass 64 bits."""
    return F.expr("1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")


def find_collocations(texts: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``texts`` (lang, text): lang, rank,
    phrase, its count a, the counts l and r of its parts, n and score."""
    counts, sizes = frequent_phrases(texts, least)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    longer = counts.where("length > 2").select("lang", "length", "n", F.explode(F.array(
        part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase")).select("lang", "phrase", "n").distinct()
    kept = counts.where("length > 1").join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        part(F.lit(1), F.col("cut")).alias("_left"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("_right"))
    parts = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = (
        cuts.join(parts("_left", "l"), ["lang", "_left"]).join(parts("_right", "r"), ["lang", "_right"])
        .join(F.broadcast(sizes), "lang").withColumn("score", cut_score())
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
