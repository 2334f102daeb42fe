"""G-tests between experiment arms, checked against the formula in plain Python."""

from __future__ import annotations

import math

import pytest

from quarry.operators import experiments as X
from quarry.plans import weblog_jobs as W


def _g_test(a1, a2, b1, b2):
    cells = [a1, a2, b1, b2]
    n = sum(cells)
    expected = [(a1 + a2) * (a1 + b1) / n, (a1 + a2) * (a2 + b2) / n,
                (b1 + b2) * (a1 + b1) / n, (b1 + b2) * (a2 + b2) / n]
    moved = [o - 0.5 if o > e else o + 0.5 if o < e else o for o, e in zip(cells, expected)]
    g = 2 * sum(o * math.log(o / e) if o else 0.0 for o, e in zip(moved, expected))
    return g, math.erfc(math.sqrt(g / 2))


@pytest.mark.parametrize("job,metric", [(W.arm_signup_gtests, "signups"), (W.order_gtests, "orders")])
def test_gtests_match_formula(spark, medium_dir, job, metric):
    arms = {r["arm"]: r for r in W.experiment_arm_counts(spark, medium_dir).collect()}
    rows = job(spark, medium_dir).collect()
    assert [(r["arm_a"], r["arm_b"]) for r in rows] == [(1, 2), (3, 4)]
    for r in rows:
        a, b = arms[r["arm_a"]], arms[r["arm_b"]]
        assert (r[f"{metric}_a"], r["landings_a"]) == (a[metric], a["landings"])
        g, p = _g_test(a[metric], a["landings"] - a[metric], b[metric], b["landings"] - b[metric])
        assert r["g_stat"] == pytest.approx(g, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-7)


def test_log_with_two_arms_and_no_landings(spark):
    """Missing arms count zero, and tests without data are null."""
    events = spark.createDataFrame([(1, "v", "order", [1, 3]), (2, "w", "signup", [3, 1])],
                                   "uid long, visit_id string, action string, experiments array<int>")
    bots = spark.createDataFrame([], "uid long")
    funnel = {r.arm: r for r in X.arm_funnel_summary(events, bots).collect()}
    assert sorted(funnel) == [1, 2, 3, 4]
    assert (funnel[2].users, funnel[2].orders, funnel[2].orders_per_visit) == (0, 0, None) and funnel[3].visits == 2
    arms = spark.createDataFrame([(a, 0, 0, 0) for a in (1, 2, 3, 4)], "arm int, landings long, signups long, orders long")
    for tested in (X.arm_signup_gtests(arms), X.arm_order_gtests(arms)):
        assert [(r.g_stat, r.p_value) for r in tested.collect()] == [(None, None)] * 2


def test_arm_summary_holds_each_id_once(spark, capsys):
    rows = [("u1", "v1", [1, 3], "landed"), ("u1", "v2", [4, 1], "signup"), ("u2", "v3", [2, 3], "landed"), ("u2", "v3", [2, 3], "order"),
            ("u3", "v4", [1, 2], "landed"), ("u4", "v5", None, "landed")]
    events = spark.createDataFrame(rows, "uid string, visit_id string, experiments array<int>, action string")
    got = X.arm_funnel_summary(events, spark.createDataFrame([], "uid string"))
    assert {tuple(r)[:6] for r in got.collect()} == {(1, 1, 2, 1, 1, 0), (2, 1, 1, 1, 0, 1), (3, 2, 2, 2, 0, 1), (4, 1, 1, 0, 1, 0)}
    got.explain()
    assert "Expand" not in capsys.readouterr().out  # copies of every row, one for each distinct count
