"""Tests of user behaviour between experiment arms."""

from __future__ import annotations

import pytest

from quarry.operators.user_metrics import arm_metric_tests, user_measures


def _tests(spark, rows):
    events = spark.createDataFrame(rows, "uid long, visit_id string, action string, experiments array<int>")
    users = user_measures(events, spark.createDataFrame([(99,)], "uid long"))
    return {(r["arm_a"], r["measure"]): r for r in arm_metric_tests(users).collect()}


def test_users_of_both_arms_and_bots_are_left_out(spark):
    rows = [(u, f"{u}-{i}", " order", [1 if u < 6 else 2, 3]) for u, n in
            zip(range(1, 11), (1, 2, 2, 4, 5, 2, 4, 6, 7, 8)) for i in range(n)]
    rows += [(50, "b", "order", [1, 3]), (50, "b", "order", [4, 2]), (99, "c", "order", [1, 3])]
    got = _tests(spark, rows)
    assert len(got) == 8
    orders = got[1, "orders"]
    assert (orders["n_a"], orders["n_b"], orders["mean_a"], orders["mean_b"]) == (5, 5, 2.8, 5.4)
    assert (orders["u"], orders["t"]) == (4.5, pytest.approx(-1.9941089710))
    assert got[1, "signups"]["mean_a"] == 0 and got[1, "signups"]["u"] is None
    assert (got[3, "visits"]["n_a"], got[3, "visits"]["n_b"], got[3, "visits"]["mean_b"]) == (10, 0, None)


def test_no_users_give_eight_rows_without_figures(spark):
    got = _tests(spark, [])
    assert len(got) == 8
    assert all(tuple(r)[3:] == (0, 0, None, None, None, None, None, None) for r in got.values())
