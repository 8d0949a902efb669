"""Repair of chats, against an exhaustive search over edits. All chats are made up for the test."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from barwise.llm import conversation_repair
from barwise.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def brute_force(rows: str) -> tuple[int, str]:
    """Cost and letters of the best of all edit sequences with up to two inserts in a row."""

    @lru_cache(maxsize=None)
    def rest(i: int, roles: str, inserted: int) -> tuple[int, str]:
        # Only the last role matters for what may follow, and whether there was one.
        options = []
        if i == len(rows) and roles in ("", "a"):
            options.append((0, ""))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        if inserted < 2:
            options += [(5 + c, "I" + e) for r in follows if r != "s" for c, e in [rest(i, r, inserted + 1)]]
        if i < len(rows):
            options += [(2 + c, "D" + e) for c, e in [rest(i + 1, roles, 0)]]
            if rows[i] not in "0123":
                late, own = 5 * rows[i].isupper(), rows[i].lower()
                if own in follows:
                    options += [(late + c, "K" + e) for c, e in [rest(i + 1, own, 0)]]
                options += [(late + 1 + c, "R" + e) for r in follows if r != "s" for c, e in [rest(i + 1, r, 0)]]
        return min(options, default=(10**6, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_then_the_first_in_ascii_order():
    draw = random.Random(3)
    for _ in range(3000):
        rows = "".join(draw.choices("suaxSUAX0123", [4, 9, 9, 2, 1, 5, 5, 1, 1, 1, 1, 1], k=draw.randrange(1, 14)))
        size = draw.randrange(1, 15)
        edits = cheapest_edits(tuple(rows[i : i + size] for i in range(0, len(rows), size)))
        assert (sum(cost for cost, _, _ in edits), "".join(letters for _, letters, _ in edits)) == brute_force(rows), rows


def lines(repaired, conv_id):
    rows = repaired.where(f"conv_id = {conv_id}").orderBy("place", "step").collect()
    return [(r.role, r.text) for r in rows]


@pytest.mark.parametrize("bits", [9, 1])
def test_report_and_repaired_turns(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    chats = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello."), (5, "user", "Why?"), (6, "user", "So.")],
        2: [(None, "user", "What?"), (0, "user", "What?"), (1, "assistant", " \t"), (1, "assistant", "cut off")],
        3: [(3, None, None), (3, "", "x"), (4, "tool", "y.")],
        4: [(0, "user", "One."), (0, "user", "One."), (1, "assistant", "Two.\n")],
        None: [(0, "user", "One.")],
    }
    rows = [(conv_id, *turn, "p") for conv_id, turns in chats.items() for turn in turns]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, letters
    assert found[1] == (2, 0, 0, 0, 1, 1, "KKKKR")
    assert found[2] == (0, 1, 1, 1, 2, 8, "DDDD")
    assert found[3][:5] == (0, 1, 0, 1, 2)
    assert found[4] == (0, 0, 1, 0, 1, 2, "KDK")
    assert set(found) == {1, 2, 3, 4}
    assert lines(repaired, 1) == [
        ("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello."), ("user", "Why?"), ("assistant", "So."),
    ]
    assert lines(repaired, 4) == [("user", "One."), ("assistant", "Two.\n")]
    for conv_id in found:
        roles = "".join(role[0] for role, _ in lines(repaired, conv_id)).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_inserted_turns_are_empty_and_stand_where_they_belong(spark):
    # Deleting is cheaper than inserting at the usual costs, so the edits are given here.
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", None), (1, 1, "user", "Bye.", None), (1, 2, "tool", "x", None)], SCHEMA)
    rows = turns.selectExpr("conv_id", "turn + 10 as place", "role", "xxhash64(text) as content")
    edits = spark.createDataFrame([(1, 10, "KIRDI", " au u")], "conv_id long, first long, letters string, roles string")
    repaired = conversation_repair._repaired(turns, rows, edits, ["conv_id", "role", "text"])
    assert lines(repaired, 1) == [("user", "Hi."), ("assistant", ""), ("user", "Bye."), ("user", "")]


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
