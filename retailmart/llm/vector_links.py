"""Near-duplicate embeddings by an exact metric range join.

Vectors on the unit sphere link when their distance is at most that of the
cosine threshold.  Pivots cut the sphere into cells, each vector at home with
its nearest pivot.  A vector is also copied to every other cell that could hold
a partner: by the triangle inequality, one whose border plane with the home
cell lies no farther than the range.  Each cell is then joined for itself, in
blocks of bounded size.  Where nothing can be ruled out, as among vectors that
fill the space evenly, a vector is copied to all cells, and the join is a
complete comparison in blocks.

Only vectors of one label and length are compared.  Equal vectors are joined as
one and counted as many.  A block returns how many links each vector has and a
few links that hold its components together, never all pairs.

Vectors that are NULL, zero or have NULL or non-finite components, and those
without a label, link with nothing.  Repeated rows are one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.vectors import bounded_sample, comparable, deal_blocks, matrix, unit_rows
from retailmart.operators.components import connected_components
from retailmart.session import cut_lineage, remove_cut

#: Least cosine of a link.
THRESHOLD = 0.93
#: Numbers of pivots to choose from by what the sample says of their cost.
PIVOTS = (4, 8, 16, 32, 64, 128, 256)
#: Comparisons that take as long as one copy of a vector.
COPY_COST = 500
#: Vectors that pivots are chosen from.
SAMPLE = 2048
#: Vectors of either side that a task compares at a time.
BLOCK = 2048


def _cells(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and for each cell whether it could hold a
    vector within ``radius`` (its home among them)."""
    squared = np.maximum(0, 2 - 2 * x @ pivots.T)
    home = squared.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    # Distance to the plane between the home pivot and each other one.
    to_border = (squared - squared.min(axis=1, keepdims=True)) / np.maximum(2 * between, 1e-12)
    return home, to_border <= radius + 1e-9


def choose_pivots(sample: np.ndarray, radius: float, rows: int, labels: int) -> np.ndarray:
    """Distinct sample vectors to serve as pivots for ``rows`` vectors under so
    many ``labels``: the number that costs least in comparisons and copies."""
    found = np.unique(unit_rows(sample), axis=0) if len(sample) else sample
    order = np.random.default_rng(5).permutation(len(found))
    best, least = found[order[:1]], np.inf
    for n in PIVOTS:
        if n <= len(found) // 4:
            pivots = found[order[:n]]
            home, near = _cells(found, pivots, radius)
            scale = rows / len(found)
            comparisons = np.bincount(home, minlength=n) @ near.sum(axis=0) * scale**2 / max(labels, 1)
            cost = comparisons + COPY_COST * near.sum() * scale
            if cost < least:
                best, least = pivots, cost
    return best


def _join_block(x: pd.DataFrame, y: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each row of ``x`` among ``y``, and a root for each row of both
    that is the smallest id its links within the block lead to."""
    a, b = x["vec_id"].to_numpy(), y["vec_id"].to_numpy()
    near = unit_rows(matrix(x["embedding"])) @ unit_rows(matrix(y["embedding"])).T >= threshold
    near &= a[:, None] != b[None, :]
    links = near @ y["copies"].to_numpy()
    root_a, root_b = a.copy(), b.copy()
    rows, columns = near.any(axis=1), near.any(axis=0)
    linked = near[rows][:, columns]
    top = np.iinfo(np.int64).max
    while linked.size:
        before = root_b[columns]
        root_a[rows] = np.minimum(root_a[rows], np.where(linked, before, top).min(axis=1))
        root_b[columns] = np.minimum(before, np.where(linked, root_a[rows][:, None], top).min(axis=0))
        if (root_b[columns] == before).all():
            break
    return links, root_a, root_b


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding, label): vec_id,
    n_links and component_id, the smallest vec_id that links lead to."""
    radius = float(np.sqrt(2 - 2 * threshold))
    vectors = vectors.select("vec_id", "embedding", "label").distinct()
    known = vectors.where(comparable(F.col("embedding")) & F.col("label").isNotNull())
    groups = cut_lineage(
        known.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    size = groups.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("labels")).first()
    pivots = choose_pivots(bounded_sample(groups, SAMPLE), radius, size["rows"], size["labels"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            length = b["embedding"].map(len)
            b = b.assign(length=length, home=0, cells=[[0]] * len(b))
            fits = (length == pivots.shape[1]).to_numpy()
            if fits.any():
                home, near = _cells(unit_rows(matrix(b["embedding"][fits])), pivots, radius)
                b.loc[fits, "home"] = home
                b.loc[fits, "cells"] = pd.Series([np.flatnonzero(n) for n in near], index=b.index[fits])
            yield b

    placed = cut_lineage(groups.mapInPandas(
        place, "label int, embedding array<float>, vec_id long, copies long, length int, home int, cells array<int>"), "placed")
    columns = ["vec_id", "embedding", "copies", "label", "length"]
    dealt = deal_blocks(
        placed.select(*columns, F.col("home").alias("cell")), placed.select(*columns, F.explode("cells").alias("cell")),
        ["label", "length", "cell"], BLOCK,
    )

    def join(block: pd.DataFrame) -> pd.DataFrame:
        x, y = block[block["is_left"]], block[~block["is_left"]]
        if not len(x) or not len(y):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
        links, root_x, root_y = _join_block(x, y, threshold)
        out = pd.DataFrame({
            "vec_id": np.concatenate([x["vec_id"], y["vec_id"]]),
            "links": np.concatenate([links, np.zeros(len(y), np.int64)]), "root": np.concatenate([root_x, root_y]),
        })
        return out[(out["links"] > 0) | (out["root"] != out["vec_id"])]

    found = cut_lineage(
        dealt.groupBy("label", "length", "cell", "block").applyInPandas(join, "vec_id long, links long, root long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    of_group = groups.join(links, "vec_id", "left").join(roots, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "vec_id").alias("root"))
    remove_cut(placed)
    # Rows that are no part of any group find none here: NULL or unfit vectors differ from all groups.
    return vectors.join(of_group, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"))
