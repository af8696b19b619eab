"""Cheapest repairs of conversations against exhaustive search. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from shopflow.llm.conversations import apply_edits, cheapest_edits, plan_repairs, repair_digests, repaired_turns

FORM = re.compile("(s?(ua)+)?")


def brute_force(initials, faults):
    """Cheapest edits by uniform-cost search over whole edit strings, checked by pattern only at the end."""
    heap, seen = [(0, "", "", 0)], set()
    while heap:
        cost, edits, roles, place = heapq.heappop(heap)
        if place == len(initials) and FORM.fullmatch(roles):
            return cost, edits
        if (place, roles[-1:], "s" in roles[1:], cost, edits) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((place, roles[-1:], "s" in roles[1:], cost, edits))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", roles + role, place))
        if place < len(initials):
            heapq.heappush(heap, (cost + 2, edits + "D", roles, place + 1))
            if faults[place] in "-t":
                extra = 5 * (faults[place] == "t")
                heapq.heappush(heap, (cost + extra, edits + "K", roles + initials[place], place + 1))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", roles + role, place + 1))


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    for _ in range(60):
        n = rng.randrange(7)
        initials = "".join(rng.choices("sua-", [1, 4, 4, 1], k=n))
        faults = "".join(rng.choices("-tbd", [6, 1, 1, 1], k=n))
        assert cheapest_edits(initials, faults) == brute_force(initials, faults), (initials, faults)


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(9)
    cases = [("".join(rng.choices("sua", [1, 6, 6], k=60)), "".join(rng.choices("-tb", [8, 1, 1], k=60))) for _ in range(20)]
    whole = [cheapest_edits(*case) for case in cases]
    monkeypatch.setattr("shopflow.llm.conversations._BLOCK", 5)
    assert [cheapest_edits(*case) for case in cases] == whole


def test_a_very_long_conversation():
    initials = "uau" * 10_000
    cost, edits = cheapest_edits(initials, "-" * len(initials))
    roles = "".join(role[0] for role, _ in apply_edits(edits, ((i, "") for i in initials)))
    assert cost == 15_000  # three turns of every six change their role
    assert FORM.fullmatch(roles)


def test_repairs_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", " \n"),
        (2, None, "user", "So"), (2, 3, "assistant", "No. "),
        (3, 0, None, None),
        (None, 0, "system", "Be kind."), (None, 1, "user", "é!"), (None, 2, "user", "Well."), (None, 2, "user", "x" * 100_000 + "."),
    ]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, id string, plan int")
    plans = {r.id: tuple(r)[1:] for r in plan_repairs(table).collect()}
    assert plans["1"] == (2, 1, 1, 0, 1 + 0, 4, "KKDD")
    assert plans["2"] == (0, 0, 0, 1, 0, 4, "DD")
    assert plans["3"] == (0, 1, 0, 0, 0, 2, "D")
    assert plans[None][:6] == (0, 0, 0, 0, 2, 3)
    turns = {}
    for r in repaired_turns(table).orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[1] == ["user:Hi.", "assistant:Yes?"] and turns.keys() == {1, None}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(table).collect()}
    assert digests == {i: hashlib.sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, None)}
    assert repair_digests(table.limit(0)).count() == repaired_turns(table.limit(0)).count() == 0
