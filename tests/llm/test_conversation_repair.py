"""Conversation repair against a search over all edits.  All chat turns are made
up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from retailmart.llm import conversation_repair as repair

FIT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
DUE = {"": "user", "s": "user", "a": "user", "u": "assistant"}


def searched(turns):
    """Summary of one conversation's repair, trying every edit of every turn."""
    turns = sorted(turns, key=lambda t: tuple((v is not None, v) for v in t))
    seen, faults = set(), []
    for _, role, text in turns:
        last = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserted=0):
        """(cost, letters, lines) from turn ``i`` on."""
        found = []

        def add(cost, letter, line, after):
            if after:
                found.append((cost + after[0], letter + after[1], ((line,) if line is not None else ()) + after[2]))

        if i == len(turns) and state in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            add(3, "I", f"{DUE[state]}:", best(i, DUE[state][0], inserted + 1))
        if i < len(turns):
            _, role, text = turns[i]
            add(4, "D", None, best(i + 1, state))
            if faults[i] in (None, "truncated"):
                late = 3 if faults[i] else 0
                if (state, (role or " ")[:1]) in FIT:
                    add(late, "K", f"{role}:{text}", best(i + 1, role[0]))
                add(3 + late, "R", f"{DUE[state]}:{text}", best(i + 1, DUE[state][0]))
        return min(found) if found else None

    cost, audit, lines = best(0, "")
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [(r or " ")[:1] for _, r, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def check(spark, conversations):
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]
    # the last two columns clash with names the operator uses itself
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, place int")
    found = {r["conv_id"]: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in repair.repair_summary(df).collect()}
    assert found == {c: searched(t) for c, t in conversations.items()}
    return found


def test_known_repairs(spark):
    found = check(spark, {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
        2: [(0, "assistant", "Hello.")],
        3: [(0, "user", "Hi."), (1, "user", "Hi."), (3, "assistant", "Hello")],
        4: [(0, "system", "Be kind.")],
        5: [(None, "user", " \n")],
    })
    assert [found[c]["audit"] for c in range(1, 6)] == ["KKK", "IK", "KDK", "D", "D"]
    assert found[3]["gaps"] == 1 and found[3]["duplicate"] == 1 and found[3]["truncated"] == 1


def test_random_conversations_equal_the_search(spark):
    r = random.Random(5)
    texts = ["Yes.", "No!", "Why", "", " \t", None, "Well?", "ok ."]
    roles = ["user", "assistant", "system", None, "tool", ""]
    made = {
        c if c else None: [
            (r.choice([None, *range(6)]), r.choices(roles, [9, 9, 2, 1, 1, 1])[0], r.choices(texts, [9, 9, 4, 1, 1, 1, 9, 2])[0])
            for _ in range(r.choice([1, 2, 3, 5, 9]))]
        for c in range(400)
    }
    check(spark, made)


def test_long_conversation_in_many_batches(spark):
    """Batches end inside conversations; the longest spans several."""
    r = random.Random(6)
    made = {c: [(t, r.choice(["user", "assistant"]), f"Text {t}{r.choice(['.', ''])}") for t in range(n)] for c, n in enumerate([3, 200, 1, 90, 4])}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        check(spark, made)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_no_conversations(spark, kind):
    df = spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")
    assert repair.repair_summary(df).collect() == []
