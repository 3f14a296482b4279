"""URL filtering with cascades of Bloom filters.

A list of keys (hosts and path beginnings, such as ``example.org/es/``) is
turned into a filter that answers exactly for every key that the corpus can
ask about.  Level 0 is a Bloom filter of the listed keys; level 1 one of the
unlisted keys of the corpus that level 0 lets through; level 2 one of the
listed keys that level 1 lets through, and so on until none is left.  The
first level that does not know a key decides: an odd one says listed, an even
one unlisted.  URLs are then judged where they are, without a join.

A cascade costs a few bytes per listed key.  Keys are dealt to as many shards
as keep each shard's filters below ``SHARD_KEYS`` keys, which bounds what a
task loads at a time.

A URL's host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; its path follows up to ``?``, ``#`` or the end.  A
NULL URL, or one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.session import cut_lineage, remove_cut

#: Bits of a level for each key it encodes, and bits set for a key.
BITS_PER_KEY = 10
HASHES = 7
#: Keys that one shard of a cascade may encode: 40 MB of filter at most.
SHARD_KEYS = 1 << 25
#: Bits of a level that one task puts together.
PART_BITS = 1 << 20
#: Words in a host's labels that mark gambling, adult and pharmacy spam.
SPAM_WORDS = ("casino", "poker", "betting", "porn", "xxx", "viagra", "cialis", "payday")


@dataclass(frozen=True)
class Rule:
    """``key`` (a host, then the beginning of a path) and whether it allows."""

    key: str
    allow: bool

    @property
    def host(self) -> str:
        return self.key.partition("/")[0]

    @property
    def path(self) -> str:
        return self.key[len(self.host):]


RULES = (
    Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False),
    Rule("com/fr/", True), Rule("com/de/", False),
)


def _lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host and path."""
    rest = F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1)
    host = _lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def hashes(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a key."""
    return F.xxhash64(F.lit(1), key), F.xxhash64(F.lit(2), key)


def _bits(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit numbers of each key, one column per hash."""
    a, b = h1.astype(np.uint64), h2.astype(np.uint64) | np.uint64(1)
    steps = np.arange(1 + level * HASHES, 1 + (level + 1) * HASHES, dtype=np.uint64)
    mixed = a[:, None] + b[:, None] * steps
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class Cascade:
    """The levels of one shard, each a bit array packed to bytes."""

    levels: list[np.ndarray] = field(default_factory=list)

    def passes(self, h1: np.ndarray, h2: np.ndarray, level: int) -> np.ndarray:
        bits = _bits(h1, h2, level, 8 * len(self.levels[level]))
        return (self.levels[level][bits >> 3] >> (bits & 7).astype(np.uint8) & 1).all(axis=1)

    def listed(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key is listed."""
        answer, open_rows = np.full(len(h1), len(self.levels) % 2 == 1), np.arange(len(h1))
        for level in range(len(self.levels)):
            through = self.passes(h1[open_rows], h2[open_rows], level)
            answer[open_rows[~through]] = level % 2 == 1
            open_rows = open_rows[through]
        return answer


def _encode(keys: DataFrame, level: int, n: int) -> np.ndarray:
    """A level's bytes.  Each part of them is put together in a task of its own,
    so what reaches the driver is the filter itself."""
    size = 8 * max(8, -(-n * BITS_PER_KEY // 8))

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part, bit = np.divmod(np.unique(_bits(b["h1"].to_numpy(), b["h2"].to_numpy(), level, size)), PART_BITS)
            parts, starts = np.unique(part, return_index=True)
            own = np.split(bit.astype(np.uint32), starts[1:]) if len(parts) else []
            yield pd.DataFrame({"part": parts, "bits": [o.tobytes() for o in own]})

    def merge(b: pd.DataFrame) -> pd.DataFrame:
        on = np.zeros(PART_BITS, bool)
        for bits in b["bits"]:
            on[np.frombuffer(bits, np.uint32)] = True
        return pd.DataFrame({"part": b["part"][:1], "bytes": [np.packbits(on, bitorder="little").tobytes()]})

    dealt = keys.select("h1", "h2").mapInPandas(positions, "part long, bits binary")
    out = np.zeros(-(-size // PART_BITS) * PART_BITS // 8, np.uint8)
    for row in dealt.groupBy("part").applyInPandas(merge, "part long, bytes binary").toLocalIterator():
        at = row["part"] * PART_BITS // 8
        out[at:at + PART_BITS // 8] = np.frombuffer(row["bytes"], np.uint8)
    return out[:size // 8].copy()


def _passes(cascade: Cascade, level: int) -> Column:
    @F.pandas_udf("boolean")
    def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(cascade.passes(h1.to_numpy(), h2.to_numpy(), level))

    return passes("h1", "h2")


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade of ``keys`` (h1, h2, listed), one row per key of the corpus."""
    cascade = Cascade()
    listed, other = keys.where("listed"), keys.where("not listed")
    made: list[DataFrame] = []
    while n := listed.count():
        cascade.levels.append(_encode(listed, len(cascade.levels), n))
        level = len(cascade.levels) - 1
        # the next level encodes what this one wrongly lets through
        wrong = cut_lineage(other.where(_passes(cascade, level)), f"level-{level}")
        made.append(wrong)
        listed, other = wrong, listed
    remove_cut(*made)
    return cascade


class KeyList:
    """An exact test for membership in a list of keys, over a known universe."""

    def __init__(self, universe: DataFrame, listed: Column):
        """``universe`` has the column ``key``, one row for each key that will
        be asked about; ``listed`` says which are on the list."""
        h1, h2 = hashes(F.col("key"))
        keys = cut_lineage(universe.select(h1.alias("h1"), h2.alias("h2"), listed.alias("listed")), "url-keys")
        self.size = keys.where("listed").count()
        self._shards = max(1, -(-self.size // SHARD_KEYS))
        in_shard = lambda s: keys.where(F.pmod("h1", F.lit(self._shards)) == s)
        context = universe.sparkSession.sparkContext
        self._cascades = [context.broadcast(build_cascade(in_shard(s))) for s in range(self._shards)]
        remove_cut(keys)

    def contains(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is on the list."""
        cascades, shards = self._cascades, self._shards

        @F.pandas_udf("boolean")
        def member(h1: pd.Series, h2: pd.Series) -> pd.Series:
            a, b = h1.to_numpy(), h2.to_numpy()
            out, shard = np.zeros(len(a), bool), a % shards
            for s in np.unique(shard):
                mine = shard == s
                out[mine] = cascades[s].value.listed(a[mine], b[mine])
            return pd.Series(out)

        return member(*hashes(key))


def rule_keys(host: Column, path: Column, rules: Sequence[Rule]) -> list[Column]:
    """What a URL would be listed as, the longest first: for each shape of rule
    (labels of the host, length of the path) the URL's own key, or NULL."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}, reverse=True)
    labels = F.split(host, r"\.", -1)
    return [
        F.when((F.size(labels) >= n) & (F.length(path) >= length) & (host != ""),
               F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, length)))
        for n, length in shapes
    ]


def _listed_hosts(hosts: DataFrame) -> tuple[DataFrame, list[int]]:
    """The keys of a table of hosts, and the numbers of labels that these have
    (a host has 127 at most)."""
    keys = hosts.where("host <> ''").select(F.concat(F.lit("host:"), _lower(F.col("host"))).alias("key"), F.lit(True).alias("_listed"))
    counts = keys.select(F.size(F.split("key", r"\.", -1)).alias("n")).distinct().collect()
    return keys.distinct(), sorted(row["n"] for row in counts)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, spam_words: Sequence[str] = SPAM_WORDS,
               blocked_hosts: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule (the longest that fits, or NULL) and
    verdict: the rule's, else ``block`` for a spam host and ``allow`` for any
    other.  Columns of these names are replaced.

    ``blocked_hosts`` is a block list of any length in a column ``host``.  It
    covers each host's subdomains; NULL and empty entries block nothing."""
    host, path = url_parts()
    pages = pages.withColumns({"host": host, "path": path})
    listed, counts = _listed_hosts(blocked_hosts) if blocked_hosts is not None else (None, [])
    labels = F.split("host", r"\.", -1)
    domains = [F.concat(F.lit("host:"), F.col("host"))] + [
        F.when(F.size(labels) > n, F.concat(F.lit("host:"), F.array_join(F.slice(labels, -n, n), "."))) for n in counts]
    keys = F.array(*rule_keys(F.col("host"), F.col("path"), rules), *domains)
    universe = pages.select(F.explode(keys).alias("key")).where("key is not null").distinct()
    universe = universe.withColumn("_listed", F.lit(False)) if listed is None else universe.join(listed, "key", "left")
    universe = cut_lineage(universe, "universe")
    spam = F.col("key").rlike(rf"^host:(.*[.-])?({'|'.join(spam_words)})([.-]|$)")
    on = {a: F.col("key").isin([r.key for r in rules if r.allow == a]) for a in (True, False)}
    allowed = KeyList(universe, on[True])
    blocked = KeyList(universe, on[False] | spam | F.coalesce("_listed", F.lit(False)))
    remove_cut(universe)
    names = [f"_key{i}" for i in range(len(rule_keys(F.col("host"), F.col("path"), rules)))]
    asked = pages.withColumns(dict(zip(names, rule_keys(F.col("host"), F.col("path"), rules))))
    answers = {n: (allowed.contains(F.col(n)), blocked.contains(F.col(n))) for n in names}
    asked = asked.withColumns({f"{n}_{k}": a[k] for n, a in answers.items() for k in (0, 1)} | {
        "_spam": reduce(or_, [d.isNotNull() & blocked.contains(d) for d in domains])})
    fits = lambda n: F.col(n).isNotNull() & (F.col(f"{n}_0") | F.col(f"{n}_1"))
    best = F.greatest(*[F.when(fits(n), F.struct(
        F.length(n).alias("length"), F.col(n).alias("rule"), F.col(f"{n}_0").alias("allow"))) for n in names], F.lit(None))
    return asked.withColumn("_best", best).withColumns({
        "rule": F.col("_best.rule"),
        "verdict": F.when(F.coalesce(F.col("_best.allow"), ~F.col("_spam")), "allow").otherwise("block"),
    }).drop("_best", "_spam", *names, *[f"{n}_{k}" for n in names for k in (0, 1)])
