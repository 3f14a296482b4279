"""Management chains of the staff dimension.

From every member the chain steps to the member named by ``manager_id`` while
that id is non-NULL, present and not yet visited on this chain.  Chains are
followed by pointer doubling: each round joins every pointer with the pointer of
the member it leads to, so its reach doubles and the rounds grow with the
logarithm of the longest chain.  Chains that reach a top end there.  A round in
which no more do leaves only those that run into a cycle; these are settled
apart: first the members on cycles, then how far the others are from one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.session import cut_lineage, remove_cut

CHAIN_COLUMNS = ("staff_id", "depth", "top_manager_id", "dangling", "cycle")


def _doubled(pointers: DataFrame) -> DataFrame:
    """``pointers`` (id, to, steps, at_end) followed twice as far; those at their
    end stay."""
    ahead = pointers.select(
        F.col("id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"), F.col("at_end").alias("_at_end"))
    moved = pointers.where("not at_end").join(ahead, "to").select(
        "id", F.col("_to").alias("to"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_at_end").alias("at_end"))
    return moved.unionByName(pointers.where("at_end"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Double ``pointers`` until no more of them reach an end."""
    count = lambda df: df.where("at_end").count()
    pointers = cut_lineage(pointers, "pointers")
    ended = count(pointers)
    while True:
        further = cut_lineage(_doubled(pointers), "pointers")
        now = count(further)
        remove_cut(pointers)
        pointers = further
        if now == ended:
            return pointers
        ended = now


def _cycles(managers: DataFrame) -> DataFrame:
    """(id, length, before) of the members on cycles of ``managers`` (id, to),
    where everyone's chain runs into one; ``before`` is who reports to them on the
    cycle."""
    # The more steps everyone takes, the fewer members are reached, down to those
    # on cycles.
    reach = cut_lineage(managers, "reach")
    reached = reach.select("to").distinct().count()
    while True:
        further = cut_lineage(reach.join(reach.select(F.col("id").alias("to"), F.col("to").alias("_to")), "to").select("id", F.col("_to").alias("to")), "reach")
        now = further.select("to").distinct().count()
        remove_cut(reach)
        reach = further
        if now == reached:
            break
        reached = now
    members = cut_lineage(managers.join(reach.select(F.col("to").alias("id")).distinct(), "id", "left_semi"), "cycles")
    # The smallest id names a cycle.
    least = cut_lineage(members.select("id", "to", F.least("id", "to").alias("least")), "least")
    while True:
        ahead = least.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("least").alias("_least"))
        further = cut_lineage(least.join(ahead, "to").select(
            "id", F.col("_to").alias("to"), F.least("least", "_least").alias("least"), (F.col("_least") < F.col("least")).alias("changed")), "least")
        settled = further.where("changed").isEmpty()
        remove_cut(least)
        least = further
        if settled:
            break
    length = least.groupBy("least").agg(F.count(F.lit(1)).alias("length"))
    before = members.select(F.col("to").alias("id"), F.col("id").alias("before"))
    found = cut_lineage(least.select("id", "least").join(length, "least").join(before, "id").select("id", "length", "before"), "cycle-lengths")
    remove_cut(reach, members, least)
    return found


def reporting_chains(staff: DataFrame) -> DataFrame:
    """staff_id, depth, top_manager_id, dangling, cycle for every member of
    ``staff`` (one row per staff_id, as in the staff dimension)."""
    staff = cut_lineage(staff.select(F.col("staff_id").alias("id"), F.col("manager_id").alias("to")), "chain")
    tops = staff.join(staff.select(F.col("id").alias("to")), "to", "left_anti").select("id", F.col("to").isNotNull().alias("dangling"))
    one_step = staff.join(tops, "id", "left").select(
        "id", F.when(F.col("dangling").isNull(), F.col("to")).otherwise(F.col("id")).alias("to"),
        F.when(F.col("dangling").isNull(), 1).otherwise(0).alias("steps"), F.col("dangling").isNotNull().alias("at_end"))
    chains = _follow(one_step)

    def finished(df: DataFrame, depth, top, dangling, cycle: bool) -> DataFrame:
        return df.select(
            F.col("id").alias("staff_id"), depth.cast("int").alias("depth"), top.alias("top_manager_id"),
            dangling.alias("dangling"), F.lit(cycle).alias("cycle"))

    ended = chains.where("at_end").join(tops.withColumnRenamed("id", "to"), "to")
    out = finished(ended, F.col("steps"), F.col("to"), F.col("dangling"), False)
    endless = chains.where("not at_end").select("id")
    if endless.isEmpty():
        return out
    managers = cut_lineage(staff.join(endless, "id", "left_semi"), "endless")
    cycles = _cycles(managers)
    on_cycle = F.col("length").isNotNull()
    entries = _follow(managers.join(cycles, "id", "left").select(
        "id", F.when(on_cycle, F.col("id")).otherwise(F.col("to")).alias("to"), F.when(on_cycle, 0).otherwise(1).alias("steps"),
        on_cycle.alias("at_end")))
    looped = entries.join(cycles.withColumnRenamed("id", "to"), "to")
    return out.unionByName(finished(looped, F.col("steps") + F.col("length") - 1, F.col("before"), F.lit(False), True))
