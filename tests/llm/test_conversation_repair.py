"""Conversation repair against a search over all edits; every chat turn here is made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from grantscope.llm import conversation_repair
from grantscope.llm.conversation_repair import Plan, repair_plans, repair_report, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """Cost, edits and result for (role initial, fault) pairs, cheapest first and then in order of letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        following = NEXT[roles[-1:]]
        if edits.count("I") <= len(turns) + 1:
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + following))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                if initial == following or (initial == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + initial))
                heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, roles + following))


@pytest.mark.parametrize("held", [1 << 20, 3])
def test_plans_equal_a_search_over_all_edits(monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", held)
    rng = random.Random(held)
    for _ in range(250):
        turns = [(rng.choice(["u", "a", "u", "a", "s", ""]), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randrange(8))]
        plan = Plan()
        for initial, fault in reversed(turns):
            plan.add(initial, fault)
        assert plan.edits() == cheapest(turns), turns


def test_faults_are_counted_and_mended(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes?", "x"),
        (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 3, "assistant", "No", None),
        (3, None, "user", " \n", None), (3, 7, None, "Ok!  ", None), (3, 8, "user", None, None),
        (None, 1, "assistant", "Sure.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair_plans(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # turns, gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {1: (2, 0, 0, 0, 0, 0, 0, "KK"), 2: (3, 2, 0, 1, 1, 1, 7, "KDK"),
                   3: (3, 0, 2, 0, 0, 2, 12, "DDD"), None: (1, 0, 0, 0, 0, 0, 3, "IK")}
    mended = repaired_turns(turns, plans)
    assert [tuple(r)[1:] for r in mended.where("conv_id = 2").orderBy("position").collect()] == [
        (0, "user", "Hi.", "K"), (1, "assistant", "No", "K")]
    assert [tuple(r)[1:] for r in mended.where("conv_id IS NULL").orderBy("position").collect()] == [
        (0, "user", "", "I"), (1, "assistant", "Sure.", "K")]


def test_report_covers_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", None), (1, 1, "assistant", "Yes.", None)], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert (got[2].cost, got[2].audit, got[2].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(nothing, nothing).isEmpty()


def test_a_long_conversation_is_repaired_in_order(spark):
    rows = [(1, turn, NAMES["ua"[turn % 2]], f"Turn {turn}.", None) for turn in range(30_001) if turn != 20_000]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    plans = repair_plans(turns)
    (plan,) = plans.collect()
    assert (plan.gaps, plan.illegal, plan.cost) == (1, 1, 6)
    mended = [r.role for r in repaired_turns(turns, plans).orderBy("position").collect()]
    assert mended == ["user", "assistant"] * (len(mended) // 2)
