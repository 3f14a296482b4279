"""Approximate nearest neighbours with learned partitions.

On a bounded sample the graph of nearest neighbours is cut into equal parts
that keep neighbours together.  A small classifier then learns, from a vector
alone, in which parts its neighbours lie.  Every vector is indexed under its
most probable part; a query is compared with all vectors of its several most
probable parts.  How many parts it takes for the wanted recall is measured on
the sample.

Nearness is the inner product in double precision; ties go to the smaller id.
Vectors that are NULL, zero or have NULL or non-finite components take no part,
nor do vectors of another length than most.  Repeated rows count once, and of
several vectors with one id the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.vectors import bounded_sample, comparable, deal_blocks, matrix
from retailmart.session import cut_lineage

#: Vectors that the partition and the classifier are fitted on.
SAMPLE = 6144
#: Most parts, and vectors of the sample per part at least.
PARTS, PART_ROWS = 16, 256
#: Neighbours of each vector in the graph.
NEIGHBOURS = 16
#: Share of the true neighbours that the number of searched parts aims at.
RECALL = 0.96
#: Vectors of either side that a task compares at a time.
BLOCK = 4096


def _balanced(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """The part of most affinity for each row, no part above ``capacity``; the
    rows that care most choose first."""
    ranked = np.argsort(-affinity, axis=1, kind="stable")
    best = np.take_along_axis(affinity, ranked[:, :2], axis=1)
    part, room = np.zeros(len(affinity), np.int64), np.full(affinity.shape[1], capacity)
    for i in np.argsort(best[:, -1] - best[:, 0], kind="stable"):
        part[i] = next(p for p in ranked[i] if room[p])
        room[part[i]] -= 1
    return part


@dataclass(frozen=True)
class PartitionModel:
    """Weights (one row per component, the last for the bias) that give each
    part's score, and the number of parts to search."""

    weights: np.ndarray
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def fit_partitions(sample: np.ndarray, k: int, recall: float = RECALL, seed: int = 3) -> PartitionModel:
    """Partition the sample's neighbour graph and learn to route."""
    n, parts = len(sample), min(PARTS, len(sample) // PART_ROWS)
    if parts < 2:
        return PartitionModel(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = np.empty((n, max(k, NEIGHBOURS)), np.int64)
    for at in range(0, n, 1024):
        scores = sample[at:at + 1024] @ sample.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 1024] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    graph = near[:, :NEIGHBOURS]
    capacity = -(-n * 21 // (parts * 20))
    centres = sample[np.random.default_rng(seed).permutation(n)[:parts]]
    part = _balanced(sample @ centres.T, capacity)

    def lies(neighbours: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Share of each row's neighbours in each part."""
        rows = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
        counts = np.bincount(rows * parts + part[neighbours.ravel()], minlength=len(neighbours) * parts)
        return counts.reshape(-1, parts) / neighbours.shape[1]

    for _ in range(12):
        centres = np.stack([sample[part == p].mean(axis=0) for p in range(parts)])
        pull = sample @ centres.T
        part = _balanced(lies(graph, part) + pull / max(np.abs(pull).max(), 1e-12), capacity)

    x = np.hstack([sample, np.ones((n, 1))])
    weights, moment, square = (np.zeros((x.shape[1], parts)) for _ in range(3))
    wanted = 0.5 * lies(graph, part) + 0.5 * np.eye(parts)[part]
    for step in range(1, 301):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        gradient = x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / n + 1e-5 * weights
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.3 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    model = PartitionModel(weights, parts)
    order = model.ranked(sample)
    found = np.take_along_axis(lies(near[:, :k], order[:, 0]), order, axis=1).cumsum(axis=1).mean(axis=0)
    return PartitionModel(weights, min(parts, int(np.searchsorted(found, recall)) + 1))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest ids of ``rows`` for each query."""
    rows = rows.sort_values("vec_id")
    ids, x = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    for at in range(0, len(queries), 512):
        own = queries["vec_id"].to_numpy()[at:at + 512]
        q = matrix(queries["embedding"].iloc[at:at + 512])
        scores = np.where(own[:, None] == ids, -np.inf, q @ x.T)
        best = scores if len(firsts) == len(ids) else np.maximum.reduceat(scores, firsts, axis=1)
        least = np.partition(best, -min(k, len(firsts)), axis=1)[:, -min(k, len(firsts))]
        # All that may tie with the last one are scored again, in one fixed order of summing.
        slack = 1e-9 * np.abs(np.where(np.isfinite(scores), scores, 0)).max(axis=1)
        i, j = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
        found = pd.DataFrame({"query_id": own[i], "vec_id": ids[j], "score": (q[i] * x[j]).sum(axis=1)})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(
            ["query_id", "vec_id"])
        yield found.groupby("query_id").head(k)


def search(queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows of ``vectors``
    found for each row of ``queries`` (both vec_id, embedding), itself
    excepted."""
    of = lambda df: df.select("vec_id", "embedding").where(comparable(F.col("embedding"))).distinct()
    vectors, queries = of(vectors), of(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return queries.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    vectors, queries = (df.where(F.size("embedding") == lengths["n"]) for df in (vectors, queries))
    model = fit_partitions(bounded_sample(vectors, SAMPLE), k, recall)

    def route(probes: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if len(b):
                    yield b.assign(parts=list(model.ranked(matrix(b["embedding"]))[:, :probes]))
        return run

    kind = "vec_id long, embedding array<float>, parts array<int>"
    indexed, asked = (
        cut_lineage(df.mapInPandas(route(n), kind).select("vec_id", "embedding", F.explode("parts").alias("part")), name)
        for df, n, name in ((vectors, 1, "indexed"), (queries, model.probes, "queries"))
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        q, rows = block[block["is_left"]], block[~block["is_left"]]
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(_nearest(q, rows, k)) if len(q) and len(rows) else empty

    found = deal_blocks(asked, indexed, ["part"], BLOCK).groupBy("part", "block").applyInPandas(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
