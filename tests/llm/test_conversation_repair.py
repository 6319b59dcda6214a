"""Conversation repair against a search through all edit sequences. All turns are made up."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from meetpulse.llm import conversation_repair as repair

LEGAL = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """The cheapest audit of ``(role, text, fault)`` turns: every sequence in order of cost, then letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, done, roles = heapq.heappop(queue)
        if done == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", done, roles + role))
        if done < len(turns):
            role, _, fault = turns[done]
            heapq.heappush(queue, (cost + 4, audit + "D", done + 1, roles))
            if fault in ("", "truncated"):
                left = 3 if fault else 0
                heapq.heappush(queue, (cost + left, audit + "K", done + 1, roles + (role[:1] or "?")))
                for other in "ua":
                    heapq.heappush(queue, (cost + left + 3, audit + "R", done + 1, roles + other))


@pytest.mark.parametrize("seed", range(150))
def test_edits_are_the_cheapest_and_first_by_letters(seed):
    pick = random.Random(seed)
    turns = [(pick.choice(["user", "assistant", "assistant", "system", "tool", ""]), "x",
              pick.choice(["", "", "", "truncated", "blank", "duplicate"]))
             for _ in range(pick.randrange(5))]
    found = list(repair.cheapest_edits(iter(turns)))
    assert (found[-1][2], "".join(letters for letters, _, _ in found)) == brute_force(turns)


def test_agreed_edits_leave_memory():
    """In a sound conversation each edit is certain a few turns later."""
    seen = 0

    def turns():
        nonlocal seen
        for i in range(10_000):
            seen += 1
            yield ("user", "assistant")[i % 2], f"{i}.", ""

    for given, _ in enumerate(repair.cheapest_edits(turns())):
        assert seen - given < 10


def conversation(conv_id, *turns):
    return [(conv_id, n, role, text, "a", 1) for n, role, text in turns]


SCHEMA = "conv_id bigint, turn int, role string, text string, fault string, part int"


def reports(spark, rows):
    found = repair.repair_reports(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    return {r.conv_id: r.asDict() for r in found.collect()}


def test_reports_of_odd_conversations(spark):
    rows = (conversation(1, (0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Yes."))
            + conversation(2, (0, "user", "One."), (4, "user", "One."), (4, "assistant", "Two"))
            + conversation(3, (None, None, None), (None, "user", " \t"))
            + conversation(None, (7, "assistant", "Alone.\u2028")))
    found = reports(spark, rows)
    digest = lambda text: sha256(text.encode()).hexdigest()
    expect = lambda *values: dict(zip(
        ["audit", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "sha256"], values))
    assert found.keys() == {1, 2, 3, None}
    for conv_id, report in {
            1: expect("KKK", 0, 0, 0, 0, 0, 0, digest("system:Be kind.\nuser:Hi?\nassistant:Yes.")),
            # Turns of one number go by role: the assistant's comes first.
            2: expect("KKD", 3, 0, 1, 1, 0, 7, digest("user:One.\nassistant:Two")),
            3: expect("DD", 0, 2, 0, 0, 1, 8, digest("")),
            # A Unicode line separator is no white space here, so the turn does not end in a stop.
            None: expect("D", 0, 0, 0, 1, 0, 4, digest(""))}.items():
        assert found[conv_id] == {"conv_id": conv_id, **report}


def test_parts_of_a_long_conversation_join_up(spark):
    turns = [(i, ("user", "assistant")[i % 2], f"{i}!") for i in range(4_500)]
    rows = conversation(5, *turns)
    random.Random(1).shuffle(rows)
    parts = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(parts) == 5
    joined = [(t.role, t.text) for p in sorted(parts, key=lambda p: p.part) for t in p.turns]
    assert joined == [t[1:] for t in turns]
    assert [p.report.cost for p in parts if p.report] == [0]


def test_no_conversations(spark):
    assert reports(spark, []) == {}
