"""Cheapest repair of chat conversations whose turns were lost or garbled.

A conversation is fit for training if its roles read: an optional system turn,
then user and assistant in turn, ending with the assistant; an empty one is fit
too.  Each turn is kept (K), given the role that is due (R) or deleted (D), and
empty turns may be inserted (I).  The cheapest edits win, and among equally cheap
ones those whose letters come first in ASCII order:

1. Faults are found by Spark: blank turns and repeats must go, truncated ones
   cost extra if they stay.
2. A cost table, filled from a conversation's end, holds the least cost of what
   is left for each turn and each state of the role pattern.
3. Every edit that lies on a cheapest way is a node.  Nodes are ranked by the
   letters of the next 1, 2, 4, 8 ... edits, each round by two ranks of the round
   before, while pointers to the edit so many steps ahead double as well.
4. The best-ranked first edit and the doubled pointers give all edits in order.

Turns are ordered by turn number, missing ones first; equal numbers by role and
text.  A NULL text counts as blank, a NULL role fits nowhere, and rows without
conversation id form one conversation.  Other columns are not read.  A
conversation is planned in one task that holds about 200 bytes a turn and none
of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.session import cut_lineage

#: Cost of each edit; a truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

LETTERS = "DIKR"
_WHITE = " \t\n\x0b\x0c\r"
#: States of the role pattern: nothing yet, after system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a turn of the role that is due.
_DUE = np.array([_USER, _USER, _ASSISTANT, _USER])
_NEVER = 4
#: State after keeping a turn, by its role's initial (s, u, a, other) and state.
_KEPT = np.array([
    [_SYSTEM, _NEVER, _NEVER, _NEVER],
    [_USER, _USER, _NEVER, _USER],
    [_NEVER, _NEVER, _ASSISTANT, _NEVER],
    [_NEVER] * 4,
])
_FAR = 1 << 60


def mark_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault): each turn's place in its
    conversation, from 1, and its first fault: blank, duplicate (role and text
    occurred before), truncated (no end mark) or NULL."""
    in_order = Window.partitionBy("conv_id").orderBy(*[F.asc_nulls_first(c) for c in ("turn", "role", "text")])
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE)), -1, 1)
    return turns.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(in_order)).withColumn(
        "fault", F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(*".!?"), "truncated"))


def count_faults(marked: DataFrame) -> DataFrame:
    """Per conversation of :func:`mark_faults`: missing turn numbers, turns with
    each fault, and neighbours whose roles do not follow each other."""
    before = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(*[F.substring(F.coalesce(r, F.lit(" ")), 1, 1) for r in (F.lag("role").over(before), F.col("role"))])
    rows = marked.select(
        "conv_id", "turn", "fault", ((F.col("place") > 1) & ~pair.isin("su", "ua", "au")).alias("_illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))).alias("_new"))
    many = lambda condition: F.count_if(condition).cast("long")
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - many("_new"), F.lit(0)).cast("long").alias("gaps"),
        *[many(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        many("_illegal").alias("illegal"))


def least_costs(first: np.ndarray, initial: np.ndarray, drop: np.ndarray, late: np.ndarray) -> np.ndarray:
    """Least cost from each row on, by state.  Every conversation, beginning where
    ``first`` is set, is followed by one row for its end."""
    ends = np.append(np.flatnonzero(first)[1:], len(first)) - 1
    left = np.repeat(ends, np.diff(np.append(np.flatnonzero(first), len(first)))) - np.arange(len(first))
    order = np.argsort(left, kind="stable")
    bounds = np.searchsorted(left[order], np.arange(left.max() + 2))
    cost = np.full((len(first), 5), _FAR)
    for d in range(len(bounds) - 1):
        rows = order[bounds[d]:bounds[d + 1]]
        if d == 0:
            best = np.tile([0, _FAR, _FAR, 0], (len(rows), 1))
        else:
            after = cost[rows + 1]
            stays = np.minimum(np.take_along_axis(after, _KEPT[initial[rows]], 1), after[:, _DUE] + REROLE) + late[rows, None]
            best = np.minimum(after[:, :4] + DELETE, np.where(drop[rows, None], _FAR, stays))
        for state in (_USER, _ASSISTANT, _USER, _SYSTEM, _START):
            best[:, state] = np.minimum(best[:, state], best[:, _DUE[state]] + INSERT)
        cost[rows, :4] = best
    return cost


def cheapest_edits(first: np.ndarray, initial: np.ndarray, drop: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, step, letter, state after it) of all edits, for rows as in
    :func:`least_costs`."""
    cost = least_costs(first, initial, drop, late)
    is_end = np.append(first[1:], True)
    rows, states = np.arange(len(first))[:, None], np.arange(4)[None]
    after = np.minimum(rows + 1, len(first) - 1)
    stays = np.where((is_end | drop)[:, None], _FAR, late[:, None])
    # what each letter costs, and the row and state it leads to
    ways = [
        (np.where(is_end[:, None], _FAR, DELETE), after, states),
        (np.full((len(first), 1), INSERT), rows, _DUE[None]),
        (stays, after, _KEPT[initial]),
        (stays + REROLE, after, _DUE[None]),
    ]
    found = []
    for letter, (price, row, state) in enumerate(ways):
        row, state = np.broadcast_to(row, (len(first), 4)), np.broadcast_to(state, (len(first), 4))
        at, q = np.nonzero((cost[:, :4] < _FAR) & (price + cost[row, state] == cost[:, :4]))
        found.append((4 * at + q, np.full(len(at), letter), 4 * row[at, q] + state[at, q]))
    node, letter, to = map(np.concatenate, zip(*found))

    # The edit after the last one is a stand-in that ranks first and stays.
    none = len(node)
    rank = np.append(letter + 1, 0)

    def best_from(nodes: np.ndarray) -> np.ndarray:
        order = np.lexsort((rank[:-1], node))
        at = np.searchsorted(node[order], nodes)
        known = np.append(order, none)[np.minimum(at, none)]
        return np.where(np.append(node, -1)[known] == nodes, known, none)

    ahead = np.append(best_from(to), none)
    jumps = []
    while not jumps or (ahead != none).any():
        jumps.append(ahead)
        rank = np.unique(rank * (none + 4) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
    edit = best_from(4 * np.flatnonzero(first))
    edit = edit[edit != none]
    step = np.zeros(len(edit), np.int64)
    for k, jump in enumerate(jumps):
        more = jump[edit]
        edit, step = np.append(edit, more[more != none]), np.append(step, step[more != none] + (1 << k))
    return node[edit] // 4, step, letter[edit], to[edit] % 4


def _plan(batch: pa.Table) -> pa.RecordBatch:
    """Edits of whole conversations (conv_id, place, initial, fault)."""
    place = batch["place"].to_numpy()
    starts = np.flatnonzero(place == 1)
    ends = np.append(starts[1:], len(place))
    # one more row for each conversation's end
    at = np.insert(np.arange(len(place)), ends, ends - 1)
    is_end = np.insert(np.zeros(len(place), bool), ends, True)
    fault = np.array(batch["fault"].to_pylist(), object)[at]
    initial = np.array(["sua".find(i or " ") % 4 for i in batch["initial"].to_pylist()])[at]
    drop, late = np.isin(fault, ["blank", "duplicate"]), np.where(fault == "truncated", TRUNCATED, 0)
    first = np.append(True, is_end[:-1])
    row, step, letter, state = cheapest_edits(first, initial, drop, late)
    price = np.array([DELETE, INSERT, 0, REROLE])[letter] + np.where(letter >= 2, late[row], 0)
    return pa.RecordBatch.from_arrays([
        batch["conv_id"].combine_chunks().take(pa.array(at[row])),
        pa.array(step + 1, pa.int64()), pa.array(np.array(list(LETTERS))[letter].tolist(), pa.string()),
        pa.array(price, pa.int64()), pa.array(place[at[row]], pa.int32(), mask=letter == 1),
        pa.array(np.where(state == _USER, "user", "assistant").tolist(), pa.string(), mask=~np.isin(letter, [1, 3])),
    ], ["conv_id", "step", "edit", "cost", "place", "new_role"])


def _plan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan conversations as they become complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["place"].to_numpy() == 1)
        if held and len(starts):
            yield _plan(pa.Table.from_batches([*held, batch.slice(0, starts[0])]))
            held = []
        if not held and len(starts) > 1:
            yield _plan(pa.Table.from_batches([batch.slice(starts[0], starts[-1] - starts[0])]))
        if batch.num_rows:
            held.append(batch.slice(starts[-1]) if len(starts) else batch)
    if held:
        yield _plan(pa.Table.from_batches(held))


def _of_type(name: str, turns: DataFrame, rest: str) -> T.StructType:
    return T.StructType([T.StructField(name, turns.schema[name].dataType), *T.StructType.fromDDL(rest)])


def repair(marked: DataFrame) -> DataFrame:
    """(conv_id, step, edit, cost, turn, role, text): the edits of every
    conversation of :func:`mark_faults` in order.  ``role`` and ``text`` are those
    of the repaired turn; of a deleted one, what it had."""
    narrow = marked.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    edits = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _plan_all, _of_type("conv_id", marked, "step long, edit string, cost long, place int, new_role string"))
    old = marked.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "turn", "role", "text")
    joined = edits.join(old, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    inserted: Column = F.col("edit") == "I"
    return joined.select(
        "conv_id", "step", "edit", "cost", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, letters and text hash of conversations whose edits come in order."""
    conv, cost, audit, text = None, 0, bytearray(), hashlib.sha256()

    def finished(ids: list[pa.Scalar], rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([i.as_py() for i in ids], ids[0].type), *map(pa.array, zip(*rows))],
            ["conv_id", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        ids, rows = [], []
        for i, (step, edit, price, line) in enumerate(zip(*[batch[c].to_pylist() for c in ("step", "edit", "cost", "line")])):
            if step == 1:
                if conv is not None:
                    ids.append(conv)
                    rows.append((cost, audit.decode(), text.hexdigest()))
                conv, cost, audit, text, between = batch["conv_id"][i], 0, bytearray(), hashlib.sha256(), b""
            cost += price
            audit += edit.encode()
            if line is not None:
                text.update(between + line.encode())
                between = b"\n"
        if ids:
            yield finished(ids, rows)
    if conv is not None:
        yield finished([conv], [(cost, audit.decode(), text.hexdigest())])


def digest_repairs(edits: DataFrame) -> DataFrame:
    """(conv_id, cost, audit, repaired_sha256) of the edits of :func:`repair`:
    their letters, and the hash of the repaired ``role:text`` lines.  The lines
    stream by in order, so no conversation's text is held."""
    line = F.when(F.col("edit") != "D", F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    return (
        edits.select("conv_id", "step", "edit", "cost", line.alias("line"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "step")
        .mapInArrow(_digest, _of_type("conv_id", edits, "cost long, audit string, repaired_sha256 string"))
    )


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its
    faults, and the cost, letters and digest of its cheapest repair."""
    marked = cut_lineage(mark_faults(turns), "marked-turns")
    digests = digest_repairs(repair(marked)).withColumnRenamed("conv_id", "_conv")
    faults = count_faults(marked)
    return faults.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
