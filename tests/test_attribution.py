"""Orders credited to campaigns across visits."""

from __future__ import annotations

import datetime
import random
import re
from collections import defaultdict

import pytest

from quarry.operators.attribution import campaign_attribution

SCHEMA = "uid long, visit_id string, tstamp timestamp_ntz, action string, campaign string"


def _log(spark, rows):
    start = datetime.datetime(2026, 3, 2, 23, 0)
    return spark.createDataFrame([(u, v, start + datetime.timedelta(hours=h), a, c) for u, v, h, a, c in rows], SCHEMA)


def test_touches_of_earlier_days_and_of_the_order_itself_count(spark):
    rows = [(1, "a", 0, "landed", "x"), (1, "b", 30, "landed", "y"), (1, "b", 30, "landed", "z"),
            (1, "b", 30, " order", None), (1, "c", 60, "order", "x"), (1, "c", 90, "landed", "late"),
            (2, "d", 5, "order", None), (2, "d", 6, "landed", "x"), (3, "e", 7, "Order", "x")]
    got = {r["campaign"]: tuple(r)[1:3] + (round(r["shared"], 9),) for r in campaign_attribution(_log(spark, rows * 2)).collect()}
    assert got == {"x": (2, 1, round(1 / 3 + 2 / 4, 9)), "y": (0, 0, round(1 / 3 + 1 / 4, 9)),
                   "z": (0, 1, round(1 / 3 + 1 / 4, 9)), None: (1, 1, 1.0)}


def test_empty_log_credits_nobody(spark):
    assert campaign_attribution(_log(spark, [])).count() == 0


def _expected(rows):
    """Every order set against all touches of its user up to it; touches without a time come before all orders, uncredited."""
    orders = {(u, v, h) for u, v, h, a, _ in rows if a and a.strip() == "order" and None not in (u, h)}
    touches = {(u, h, c) for u, _, h, _, c in rows if None not in (u, c)}
    want = defaultdict(lambda: [0, 0, 0.0])
    for user, _, hour in orders:
        seen = [c for h, c in sorted((h, c) for u, h, c in touches if u == user and h is not None and h <= hour)]
        untimed = sum(u == user and h is None for u, h, _ in touches)
        want[seen[0] if seen else None][0] += 1
        want[seen[-1] if seen else None][1] += 1
        for c in seen or [None] * (not untimed):
            want[c][2] += 1 / (len(seen) + untimed or 1)
    return {c: (first, last, pytest.approx(shared)) for c, (first, last, shared) in want.items() if shared}


@pytest.mark.parametrize("busy_share", [0.5, 0.001])
def test_users_cut_into_days_get_the_same_credit(spark, busy_share):
    """One user has most of the log; repeated rows and rows without user, visit, time or action are among them."""
    dice = random.Random(5)
    odd = lambda value: None if dice.random() < 0.05 else value
    rows = [(odd(dice.choice([1, 1, 1, 1, 2, 3, 4])), odd(dice.choice("abc")), odd(dice.randrange(200)),
             odd(dice.choice(["landed", "order", "order\t", "Order"])), dice.choice([None, "", "x", "y", "é"])) for _ in range(400)]
    log = spark.createDataFrame([(u, v, None if h is None else datetime.datetime(2026, 3, 2) + datetime.timedelta(hours=h), a, c)
                                 for u, v, h, a, c in rows + rows[:50]], SCHEMA)
    assert {r["campaign"]: tuple(r)[1:] for r in campaign_attribution(log, busy_share).collect()} == _expected(rows)


def test_log_is_shuffled_by_user_only_once(spark):
    """Users that are not cut need their steps merged and then brought together, in one pass over the log."""
    rows = [(u, "a", u, "landed", "x") for u in range(20)]
    plan = campaign_attribution(_log(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Scan ExistingRDD", plan)) == 1
