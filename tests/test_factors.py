"""Tests of many factors at once: association with an outcome and shifts of a mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.factors import mix_shift, outcome_factors
from quarry.operators.significance import goodness_of_fit, independence_chi_square, mann_whitney


def _rows(spark, counts):
    """Rows (origin, v, late) from counts per value."""
    rows = [("A", v, late) for (v, late), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "origin string, v string, late boolean")


def test_two_by_two_table_is_corrected(spark):
    rows = _rows(spark, {("p", True): 8, ("p", False): 2, ("q", True): 1, ("q", False): 5})
    got = {r["factor"]: r for r in outcome_factors(rows, {"v": "v", "all": "1"}, F.col("late")).collect()}
    v, same = got["v"], got["all"]
    assert (v["n"], v["levels"], v["dof"]) == (16, 2, 1)
    assert [v["chi_square"], v["p_value"], v["g_stat"], v["g_p_value"]] == pytest.approx(
        [3.8095238095, 0.0509619370, 3.9353300050, 0.0472818629])
    assert v["strength"] == pytest.approx((3.8095238095 / 16) ** 0.5)
    assert (same["levels"], same["dof"], same["chi_square"], same["p_value"], same["g_p_value"]) == (1, 0, 0, 1, 1)


def test_larger_table_is_not_corrected_and_constant_outcome_has_no_test(spark):
    rows = _rows(spark, {("p", True): 4, ("q", False): 4, ("r", True): 4, ("r", False): 4})
    got = outcome_factors(rows, {"v": "v"}, F.col("late")).first()
    assert (got["dof"], got["chi_square"]) == (2, pytest.approx(8.0))
    got = outcome_factors(rows.where("late"), {"v": "v"}, F.col("late")).first()
    assert (got["levels"], got["dof"], got["chi_square"], got["g_p_value"]) == (2, 0, 0.0, 1.0)


def test_mix_shift_ignores_unseen_values_and_needs_both_tables(spark):
    before = {("a", True): 16, ("b", True): 16, ("c", True): 16, ("d", True): 16, ("e", True): 16, ("f", True): 8}
    now = dict(zip(before, [16, 18, 16, 14, 12, 12])) | {("new", True): 3}
    got = mix_shift(_rows(spark, before), _rows(spark, now), {"v": "v"}).first()
    assert (got["n"], got["unseen"], got["levels"], got["dof"]) == (88, 3, 6, 5)
    assert (got["statistic"], got["p_value"]) == (pytest.approx(3.5), pytest.approx(0.6233876277))
    only_new = mix_shift(_rows(spark, before), _rows(spark, {("new", True): 3}), {"v": "v"}).first()
    assert (only_new["n"], only_new["unseen"], only_new["statistic"], only_new["p_value"]) == (0, 3, None, None)
    assert mix_shift(_rows(spark, before), _rows(spark, {}), {"v": "v"}).count() == 0
    gone = {("a", True): 5}
    assert mix_shift(_rows(spark, before), _rows(spark, gone), {"v": "v"}, lam=-1.0).first()["statistic"] is None


def test_fit_takes_expected_counts_and_fitted_parameters(spark):
    row = spark.createDataFrame([([16, 18, 16, 14, 12, 12], [16.0, 16.0, 16.0, 16.0, 16.0, 8.0])], "counts array<long>, e array<double>")
    got = {r["lambda_name"]: r for r in goodness_of_fit(row, expected="e", ddof=1).collect()}
    assert (got["pearson"]["statistic"], got["pearson"]["dof"]) == (pytest.approx(3.5), 4)


def test_independence_with_correction_and_other_divergence(spark):
    rows = _rows(spark, {("p", True): 8, ("p", False): 2, ("q", True): 1, ("q", False): 5})
    domains = {"v": ("p", "q"), "late": (True, False)}
    for lam, wanted in ((1.0, 3.8095238095), (0.0, 3.9353300050)):
        got = independence_chi_square(rows, ["origin"], domains, correction=True, lam=lam).first()
        assert got["statistic"] == pytest.approx(wanted)


def test_rank_test_takes_any_columns(spark):
    rows = [("x", 1, 1, v) for v in (1, 2, 2, 4, 5)] + [("x", 1, 2, v) for v in (2, 4, 6, 7, 8)]
    got = mann_whitney(spark.createDataFrame(rows, "shop string, year int, side int, price int"), ["shop", "year"], "side", "price").first()
    assert (got["shop"], got["year"], got["u"], got["p_value"]) == ("x", 1, 4.5, pytest.approx(0.0558058841))
