"""Cheapest repairs against trying every edit, on made-up conversations."""

from __future__ import annotations

import random
import re

from quarry.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, faults, repair, repair_conversations


def every_repair(roles, found):
    """The cheapest edits, then the first by letters, of all that add at most three turns."""
    best = [(4 * len(roles), "D" * len(roles))]

    def go(i, made, cost, edits):
        if cost > best[0][0]:
            return
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            best[0] = min(best[0], (cost, edits))
        if edits.count("I") < 3:
            for role in "ua":
                go(i, made + role, cost + 3, edits + "I")
        if i < len(roles):
            go(i + 1, made, cost + 4, edits + "D")
            if found[i] in (SOUND, TRUNCATED):
                stays = cost + 3 * (found[i] == TRUNCATED)
                go(i + 1, made + roles[i], stays, edits + "K")
                for role in "ua":
                    go(i + 1, made + role, stays + 3, edits + "R")

    go(0, "", 0, "")
    return best[0]


def test_cheapest_repair():
    rng = random.Random(2)
    for _ in range(400):
        n = rng.randint(0, 5)
        roles = [rng.choice("suaut") for _ in range(n)]
        found = [rng.choice([BLANK, DUPLICATE, TRUNCATED, SOUND, SOUND]) for _ in range(n)]
        assert repair(roles, found) == every_repair(roles, found), (roles, found)


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "Hi."), ("assistant", "Hi"), ("assistant", "Hi"), ("user", "Hi! \t")]
    assert faults(turns) == [SOUND, BLANK, BLANK, DUPLICATE, TRUNCATED, DUPLICATE, SOUND]


def test_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes."),
            (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, None, None, None), (None, 3, "assistant", "No."),
            *((3, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000))]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {
        1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 0, 2, 11, "DKDI"), 3: (0, 0, 0, 0, 0, 0, "K" * 3000),
        9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 3, "IK")}
    assert [tuple(t) for t in got[2].repaired] == [("user", "Who?"), ("assistant", "")] and got[9].repaired == []
    assert repair_conversations(turns.limit(0)).collect() == []
