"""Conversation repair against Dijkstra's search over all edits.

All conversations here are made up for the tests.
"""

import hashlib
import heapq
import random

import pytest

from hawkerlens.llm import conversation_repair as repair


def plain_repair(turns):
    """Cost and edits of the cheapest repair; of equal ones the first in the alphabet."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", i, due))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, due))
                if initial == due or (last, initial) == ("", "s"):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, initial))


def made_up_turns(rng, most):
    faults = ["sound"] * 5 + ["blank", "duplicate", "truncated"]
    return [(rng.choice(["s", "u", "u", "a", "a", " ", ""]), rng.choice(faults)) for _ in range(rng.randint(0, most))]


@pytest.mark.parametrize("stretch, most", [(10, 9), (3, 12)])
def test_cheapest_and_first_edits(monkeypatch, stretch, most):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(200):
        turns = made_up_turns(rng, most)
        assert repair.repair(turns) == plain_repair(turns), turns


def test_long_conversation():
    turns = [("ua"[i % 2], "sound") for i in range(300)]
    assert repair.repair(turns) == (0, "K" * 300)
    turns[150:151] = []
    assert repair.repair(turns) == plain_repair(turns)


def test_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Yes."),
            (2, 0, "user", "Hi?"), (2, 1, "user", "Hi?"), (2, 2, "assistant", "No"), (2, 3, "user", " "),
            (3, None, None, None), (None, 5, "assistant", "Well!"), (None, 6, "user", "So.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as cost", "'x' as digest")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hi?", "assistant:Yes.")),
        2: (0, 1, 1, 1, 1, 11, "KDKD", sha("user:Hi?", "assistant:No")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 0, 0, 0, 6, "IKKI", sha("user:", "assistant:Well!", "user:So.", "assistant:")),
    }
    assert repair.repair_conversations(turns.limit(0)).collect() == []
