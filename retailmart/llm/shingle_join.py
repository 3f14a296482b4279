"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document is the set of its five-word shingles.  Two documents link when at
least three quarters of the shingles of either are shared.  The join compares
documents with groups of documents instead of with each other:

1. Equal sets become one.
2. All shingles are put in one order, the frequent ones last.  Linked documents
   must share several of the first three tenths or so of their shingles; only
   those are dealt out, and only the ones that occur twice go on.
3. Each document is compared with one other that has such a shingle, in rounds.
   What links becomes a class; shingles within one class have done their work.
4. Documents that have the same most common shingle left form a group.  The
   token-group matrix keeps the union of each group's first shingles.  How many
   of them a document shares with a group bounds how many it can share with any
   member.  Groups whose bound is too low stay closed to it.
5. The members of a group and the documents that open it are compared in blocks
   of bounded size.  A document that is known to belong to a class is not
   compared again, and a block returns only links that hold classes together,
   so neither a group of thousands of near copies nor one of thousands that just
   miss the threshold turns into a row per pair.

Letters A-Z are lower-cased, ASCII white space separates words, and whole texts
are read.  A shorter text is one shingle; a text without words, or NULL, links
with nothing.  Shingles are compared by 56-bit hashes.  Rows that repeat an id
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.components import connected_components
from retailmart.session import cut_lineage, remove_cut

#: Words of a shingle.
WORDS = 5
#: Least similarity in hundredths.
PERCENT = 75
#: Shingles whose frequency is told to all tasks (12 bytes each); the others
#: count as rare.  Which ones are told affects speed alone, not the links.
FREQUENT = 1 << 19
#: Documents counted together, and how many of them must have a shingle for it
#: to count as frequent there.
BATCH, FREQUENT_IN_BATCH = 3000, 4
#: Rounds of comparisons with one document per shingle, at most.
ROUNDS = 2
#: Rarer shingles that are matched in one Python call, about.
BUCKET = 1 << 20
#: Shingles that a block of documents has, about.
BLOCK = 1 << 17
#: Ids that are broadcast at most; longer lists are joined.
BROADCAST_IDS = 1 << 22

_HASH_BITS = np.uint64((1 << 56) - 1)
#: Bits below a shingle's frequency.
_LEVEL = np.uint64(56)
_digest = xxhash.xxh3_64_intdigest


def shingles(text: bytes | None) -> np.ndarray:
    """The distinct shingles' hashes, sorted."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_digest, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - size + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out = np.sort((out ^ (out >> np.uint64(29))) & _HASH_BITS)
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def early_size(size: int) -> int:
    """How many of its first shingles a document of ``size`` shingles deals out:
    all but the three quarters that any partner shares, and a sixteenth of
    those besides, so that partners meet in several."""
    shared = -(-size * PERCENT // 100)
    return size - shared + shared // 16 + 1 if size else 0


def _meetings(n: Column, other_n: Column) -> Column:
    """In how many dealt shingles two linked documents of these sizes meet at
    least.  They share ``PERCENT`` of their union; what a document does not deal
    out can hide only so many of those."""
    shared = F.ceil((n + other_n) * PERCENT / (100 + PERCENT))

    def held_back(size: Column) -> Column:
        least = F.ceil(size * PERCENT / 100)
        return least - F.floor(least / 16) - 1

    return F.greatest(F.lit(1), shared - F.greatest(held_back(n), held_back(other_n)))


def _fewest_meetings(n: Column, least: Column | None = None, most: Column | None = None) -> Column:
    """At most the meetings of a document with any partner of ``least`` to
    ``most`` shingles: those of the smallest or the largest that could link."""
    smallest, largest = F.ceil(n * PERCENT / 100), F.floor(n * 100 / PERCENT)
    smallest = smallest if least is None else F.greatest(least, smallest)
    largest = largest if most is None else F.least(most, largest)
    fewest = F.least(_meetings(n, smallest), _meetings(n, largest)) - 1
    return F.when(smallest <= largest, fewest)


def _count_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for at in range(0, len(b), BATCH):
            found, n = np.unique(np.concatenate([shingles(t) for t in b["text"][at:at + BATCH]]), return_counts=True)
            often = n >= FREQUENT_IN_BATCH
            yield pd.DataFrame({"shingle": found[often].astype(np.int64), "n": n[often].astype(np.int64)})


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the size of each one's count."""
    rows = (
        texts.select("text").mapInPandas(_count_frequent, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
        .sort_values("shingle")
    )
    levels = 1 + np.minimum(40, np.log2(rows["n"].to_numpy(float)) * 2).astype(np.uint64) if len(rows) else np.zeros(0, np.uint64)
    return rows["shingle"].to_numpy().astype(np.uint64), levels


def _ordered(own: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles in the common order, each with its frequency in front."""
    if len(frequent) and len(own):
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        known = frequent[at] == own
        own = own | np.where(known, levels[at], 0).astype(np.uint64) << _LEVEL
        own.sort()
    return own


SUMMARY = "doc_id long, n_shingles long, sum long, mix long, first binary"


def summarise(texts: DataFrame) -> DataFrame:
    """Per document: the size of its set, two checksums of it, and its first
    shingles in the common order."""
    context = texts.sparkSession.sparkContext
    told = context.broadcast(frequent_shingles(texts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, levels = told.value
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):
                own = shingles(text)
                n = len(own)
                early = early_size(n)
                mixed = own * (own | np.uint64(1))
                rows.append((doc, n, int(own.sum(dtype=np.uint64).astype(np.int64)),
                             int(np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(31)), initial=np.uint64(0)).astype(np.int64)),
                             _ordered(own, frequent, levels)[:early].tobytes() if n else b""))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum", "mix", "first"])

    return texts.mapInPandas(run, SUMMARY)


def shared_shingles(documents: DataFrame) -> DataFrame:
    """(shingle, doc_id, n): the first shingles that two or more ``documents``
    (doc_id, n, first) have.

    Shingles known to be frequent are listed as they are, so none of them gathers
    in one place; a few may turn out to have one document only.  The others are
    dealt to as many buckets as keep each near ``BUCKET`` shingles."""
    total = documents.agg(F.sum(F.length("first")) / 8).first()[0] or 0
    buckets = max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // BUCKET))

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own = [np.frombuffer(f, np.uint64) for f in b["first"]]
            own = [o[o >> _LEVEL > 0] for o in own]
            sizes = [len(o) for o in own]
            yield pd.DataFrame({
                "shingle": np.concatenate([*own, np.zeros(0, np.uint64)]).astype(np.int64),
                "doc_id": np.repeat(b["doc_id"].to_numpy(), sizes), "n": np.repeat(b["n"].to_numpy(), sizes)})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own = [np.frombuffer(f, np.uint64) for f in b["first"]]
            own = [o[o >> _LEVEL == 0] for o in own]
            if not own:
                continue
            tokens = np.concatenate(own)
            row = np.repeat(np.arange(len(own), dtype=np.uint32), [len(o) for o in own])
            bucket = (tokens % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ids, sizes = b["doc_id"].to_numpy(), b["n"].to_numpy()
            out = []
            for start, end in zip(starts, np.append(starts[1:], len(order))):
                part = order[start:end]
                docs, at = np.unique(row[part], return_inverse=True)
                out.append((bucket[start], tokens[part].tobytes(), at.astype(np.uint32).tobytes(), ids[docs].tobytes(), sizes[docs].tobytes()))
            yield pd.DataFrame(out, columns=["bucket", "tokens", "row", "docs", "sizes"])

    def meet(b: pd.DataFrame) -> pd.DataFrame:
        tokens = np.concatenate([np.frombuffer(t, np.uint64) for t in b["tokens"]])
        at = [np.frombuffer(r, np.uint32) for r in b["row"]]
        docs = np.concatenate([np.frombuffer(d, np.int64)[r] for d, r in zip(b["docs"], at)])
        sizes = np.concatenate([np.frombuffer(s, np.int64)[r] for s, r in zip(b["sizes"], at)])
        order = np.argsort(tokens, kind="stable")
        tokens, docs, sizes = tokens[order], docs[order], sizes[order]
        same = tokens[1:] == tokens[:-1]
        many = np.concatenate((same, [False])) | np.concatenate(([False], same))
        return pd.DataFrame({"shingle": tokens.astype(np.int64), "doc_id": docs, "n": sizes})[many]

    first, found = documents.select("doc_id", "n", "first"), "shingle long, doc_id long, n long"
    dealt = first.mapInPandas(deal, "bucket long, tokens binary, row binary, docs binary, sizes binary")
    return first.mapInPandas(frequent, found).unionByName(dealt.groupBy("bucket").applyInPandas(meet, found))


def _sizes_fit(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _told(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is among ``ids``."""
    return docs.join(_told(ids), "doc_id", "left_anti").select(*docs.columns)


def similar(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (doc_id, other) whose documents link."""
    ids = cut_lineage(pairs.select("doc_id").union(pairs.select("other")).distinct(), "pair-ids")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), BATCH):
                part = b[at:at + BATCH]
                yield pd.DataFrame({"id": part["doc_id"], "own": [shingles(t).astype(np.int64) for t in part["text"]]})

    known = cut_lineage(texts.join(_told(ids), "doc_id", "left_semi").mapInPandas(sets, "id long, own array<long>"), "pair-sets")

    shared = F.size(F.array_intersect("a", "b"))
    found = (
        pairs.join(known.withColumnsRenamed({"id": "doc_id", "own": "a"}), "doc_id")
        .join(known.withColumnsRenamed({"id": "other", "own": "b"}), "other")
        .where(100 * shared >= PERCENT * (F.size("a") + F.size("b") - shared)).select("doc_id", "other")
    )
    found = cut_lineage(found, "similar")
    remove_cut(ids, known)
    return found


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """(doc_id, group) for the documents that ``groups`` and ``links`` join to
    one with a smaller id."""
    if groups is not None:
        links = links.unionByName(groups.withColumnRenamed("group", "other"))
    return connected_components(links, "doc_id", "other").withColumnsRenamed({"node": "doc_id", "root": "group"})


def _between_groups(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """(shingle, doc_id, n, group) for the shingles that more than one group
    has; those within one group have done their work."""
    placed = shared.withColumn("group", F.col("doc_id"))
    if groups is not None:
        placed = shared.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        several = placed.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
        placed = placed.join(several.select("shingle"), "shingle", "left_semi")
    return cut_lineage(placed.select("shingle", "doc_id", "n", "group"), "between-groups")


def _with_one_each(between: DataFrame, round_: int) -> DataFrame:
    """(doc_id, other) to compare: each document with one document of another
    class for each shingle."""
    order = F.xxhash64(F.lit(round_), "doc_id")
    some = between.groupBy("shingle").agg(F.min_by(
        F.struct(F.col("doc_id").alias("other"), F.col("n").alias("other_n"), F.col("group").alias("met")), order,
    ).alias("one")).select("shingle", "one.*")
    pairs = between.join(some, "shingle").where((F.col("group") != F.col("met")) & _sizes_fit("n", "other_n"))
    pairs = pairs.groupBy("doc_id", "other", "n", "other_n").agg(F.count(F.lit(1)).alias("shared"))
    return cut_lineage(pairs.where(F.col("shared") >= _meetings(F.col("n"), F.col("other_n"))).select("doc_id", "other"), "pairs")


def _opened_groups(between: DataFrame) -> DataFrame:
    """(home, doc_id, n, group): the members of each token group, and the
    documents of later groups that share enough of their first shingles with its
    token union to link with a member."""
    common = between.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    homes = between.join(common, "shingle").groupBy("doc_id", "n", "group").agg(
        F.max_by("shingle", F.struct("documents", "shingle")).alias("home"), F.count(F.lit(1)).alias("left"))
    # The others have too few shingles left to link with any other class.
    homes = cut_lineage(homes.where(F.col("left") >= _fewest_meetings(F.col("n"))).drop("left"), "homes")
    placed = cut_lineage(between.select("shingle", "doc_id").join(homes, "doc_id"), "placed")
    matrix = placed.groupBy("shingle", F.col("home").alias("met")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    bound = placed.join(matrix, (placed["shingle"] == matrix["shingle"]) & (F.col("met") < F.col("home"))).groupBy(
        "doc_id", "n", "group", "met").agg(
        F.count(F.lit(1)).alias("bound"), F.min("least").alias("least"), F.max("most").alias("most"))
    visitors = bound.where(F.col("bound") >= _fewest_meetings(F.col("n"), F.col("least"), F.col("most"))).select(
        F.col("met").alias("home"), "doc_id", "n", "group")
    opened = cut_lineage(homes.select("home", "doc_id", "n", "group").unionByName(visitors), "opened")
    remove_cut(homes, placed)
    return opened


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links among the documents of a block (doc_id, group, text) that join all
    those that links or common classes lead to."""
    ids, classes = block["doc_id"].to_numpy(), block["group"].to_numpy()
    sets = [shingles(t) for t in block["text"]]
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    own = np.zeros(tokens.max() + 1, np.uint8)
    waiting, links = np.ones(len(ids), bool), []
    for first in range(len(ids)):
        if not waiting[first]:
            continue
        reached = list(np.flatnonzero(waiting & (classes == classes[first])))
        waiting[reached] = False
        while reached and waiting.any():
            at = reached.pop()
            mine = tokens[starts[at]:starts[at] + sizes[at]]
            own[mine] = 1
            shared = np.add.reduceat(own[tokens], starts, dtype=np.int64)
            own[mine] = 0
            for other in np.flatnonzero(waiting & (100 * shared >= PERCENT * (sizes + sizes[at] - shared))):
                links.append((ids[at], ids[other]))
                more = np.flatnonzero(waiting & (classes == classes[other]))
                waiting[more] = False
                reached.extend(more)
    return pd.DataFrame(links, columns=["doc_id", "other"], dtype=np.int64)


def _links_in_groups(texts: DataFrame, opened: DataFrame) -> DataFrame:
    """(doc_id, other): links between the classes that meet in a group."""
    blocks = opened.groupBy("home").agg(
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.min("group").alias("a"), F.max("group").alias("b"))
    # Every two blocks of a group meet once, in the task (lower, upper).
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("_other")
    dealt = (
        opened.join(blocks.where("a < b").select("home", "blocks"), "home")
        .select("home", "doc_id", "group", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other"))
        .select("home", "doc_id", "group", F.least("_own", other).alias("lower"), F.greatest("_own", other).alias("upper"))
    )
    dealt = cut_lineage(dealt, "dealt")
    known = texts.join(_told(dealt.select("doc_id").distinct()), "doc_id", "left_semi")
    found = dealt.join(known, "doc_id").groupBy("home", "lower", "upper").applyInPandas(_link_block, "doc_id long, other long")
    found = cut_lineage(found, "group-links")
    remove_cut(dealt)
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    summary = cut_lineage(summarise(texts), "summary")
    content = ["n_shingles", "sum", "mix"]
    one = cut_lineage(
        summary.where("n_shingles > 0 and doc_id is not null").groupBy(*content)
        .agg(F.min(F.struct("doc_id", "first")).alias("one"))
        .select(*content, F.col("one.doc_id").alias("doc_id"), F.col("one.first").alias("first")),
        "distinct-sets")
    shared = cut_lineage(shared_shingles(one.withColumnRenamed("n_shingles", "n")), "shared-shingles")
    texts = texts.where("doc_id is not null")

    groups = None
    for round_ in range(ROUNDS):
        between = _between_groups(shared, groups)
        compared = _with_one_each(between, round_)
        links = similar(texts, compared)
        groups, before = _merged(groups, links), groups
        none = links.isEmpty()
        remove_cut(between, compared, links, *([before] if before else []))
        if none:
            break
    between = _between_groups(shared, groups)
    opened = _opened_groups(between)
    links = _links_in_groups(texts, opened)
    if not links.isEmpty():
        groups = _merged(groups, links)
    remove_cut(shared, between, opened, links)
    classes = one.join(groups, "doc_id", "left").select(*content, F.coalesce("group", "doc_id").alias("component_id"))
    return summary.join(classes, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
