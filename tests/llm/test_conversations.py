"""Conversation repair against plain searches. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from tagloom.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_plan(turns: str) -> tuple[int, str]:
    """The cheapest edits by trying all from the front, cheapest and first in order first."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, letters + "I", at, follows))
        if at < len(turns):
            turn, extra = turns[at].lower(), int(turns[at].isupper())
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, last))
            if turn != "x":
                heapq.heappush(waiting, (cost + 2 + extra, letters + "R", at + 1, follows))
            if turn == follows or (turn == "s" and last == ""):
                heapq.heappush(waiting, (cost + extra, letters + "K", at + 1, turn))
    raise AssertionError


def test_search_from_both_ends_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choices("xsuaoSUAO", k=rng.randint(0, 12)))
        size = rng.randint(1, 5)
        want = plain_plan(turns)
        assert conversations.repair_plan([turns]) == want
        assert conversations.repair_plan([turns[i : i + size] for i in range(0, len(turns), size)]) == want


def test_long_conversations_are_cut_into_blocks(spark):
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}.", "x") for i in range(3000)]
    plan = conversations.plans(spark.createDataFrame(rows, SCHEMA)).first()
    turns = "".join(r[2][0] for r in rows)
    assert (plan.cost, plan.audit) == conversations.repair_plan([turns[i : i + 256] for i in range(0, 3000, 256)])
    assert plan.cost == plain_plan(turns)[0]


TURNS = [
    # In order.
    (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello!", None), (1, 2, "assistant", "Hi.", None),
    # A missing turn, an answer given twice, and one without words.
    (2, 0, "user", "One?", None), (2, 3, "assistant", "One.", None), (2, 3, "assistant", "One.", None), (2, 4, "user", "\t\n", None),
    # Ends with a question; the null turn comes first.
    (3, None, "user", "A.", None), (3, 5, "assistant", "B.", None), (3, 6, "user", "C?", None),
    # Nulls and an unknown role.
    (4, 1, None, "Who?", None), (4, 2, "tool", None, None), (4, 3, "assistant", "Cut off", None),
    (None, 1, "user", "Nobody's.", None),
]


def test_report_of_small_conversations(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    rows = {r.conv_id: r for r in conversations.repair_report(turns, everyone).collect()}
    texts = {
        1: "system:Be kind.\nuser:Hello!\nassistant:Hi.", 2: "user:One?\nassistant:One.",
        3: "user:A.\nassistant:B.\nuser:C?\nassistant:", 4: "user:Who?\nassistant:Cut off", 5: "",
    }
    for number, text in texts.items():
        assert rows[number].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = {i: tuple(r[f] for f in fields) for i, r in rows.items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 1, 6, "KKDD"), 3: (0, 0, 0, 0, 0, 2, "KKKI"),
        4: (0, 1, 0, 1, 2, 6, "RDK"), 5: (0, 0, 0, 0, 0, 0, ""),
    }


def test_repaired_turns_keep_their_order(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    rows = conversations.repaired(turns, conversations.plans(turns)).where("conv_id = 3").collect()
    assert [(r.place, r.role, r.text) for r in rows] == [(0, "user", "A."), (1, "assistant", "B."), (2, "user", "C?"), (3, "assistant", "")]
    empty = turns.where("false")
    assert conversations.repair_report(empty, empty).count() == 0
