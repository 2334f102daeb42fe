"""Contingency tables of any columns against published values and plain Python."""

from __future__ import annotations

import random

import pytest

from quarry.operators.contingency import category_fit, expected_frequencies, independence_test, margins


def _table(spark, values, dims):
    """Rows of level numbers with their count, from nested lists."""
    def flat(v, at=()):
        if isinstance(v, int):
            yield (*at, v)
        else:
            for i, part in enumerate(v):
                yield from flat(part, (*at, i))
    return spark.createDataFrame(list(flat(values)), ", ".join(f"{d} int" for d in dims) + ", k long")


TWO_WAY = [[10, 10, 20], [20, 20, 20]]
FOUR_WAY = [[[[12, 17], [11, 16]], [[11, 12], [15, 16]]], [[[23, 15], [30, 22]], [[14, 17], [15, 16]]]]


def test_two_way_table(spark):
    rows = _table(spark, TWO_WAY, ["a", "b"])
    got = {(r.a, r.b): r.expected for r in expected_frequencies(rows, ["a", "b"], count="k").collect()}
    assert got == pytest.approx({(0, 0): 12, (0, 1): 12, (0, 2): 16, (1, 0): 18, (1, 1): 18, (1, 2): 24})
    assert tuple(independence_test(rows, ["a", "b"], count="k").first()) == pytest.approx((100, 2.7777777777777777, 2, 0.24935220877729619))
    g = independence_test(rows, ["a", "b"], count="k", lam=0.0).first()
    assert (g.statistic, g.p_value) == pytest.approx((2.7688587616781319, 0.25046668010954165))


def test_four_way_table(spark):
    dims = ["a", "b", "c", "d"]
    got = independence_test(_table(spark, FOUR_WAY, dims), dims, count="k").first()
    assert (got.statistic, got.p_value, got.dof) == pytest.approx((8.7584514426741897, 0.64417725029295503, 11))


def test_groups_nulls_and_empty_cells(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice(["x", "y", None]), rng.choice([1, 2, 3])) for g in ("p", None) for _ in range(40)]
    rows = [r for r in rows if r[1:] != ("x", 1)] + [("one", "x", 5)]
    data = spark.createDataFrame(rows, "g string, u string, v int")
    table = expected_frequencies(data, ["u", "v"], ["g"]).collect()
    assert len(table) == 9 + 9 + 1
    for r in table:
        own = [x for x in rows if x[0] == r.g]
        u, v = sum(x[1] == r.u for x in own), sum(x[2] == r.v for x in own)
        assert r.observed == own.count((r.g, r.u, r.v)) and r.expected == pytest.approx(u * v / len(own))
    assert {(r.dimension, r.level): r.total for r in margins(data, ["u", "v"], ["g"]).where("g = 'one'").collect()} == {("u", "x"): 1, ("v", "5"): 1}
    tests = {r.g: tuple(r)[1:] for r in independence_test(data, ["u", "v"], ["g"]).collect()}
    assert tests["one"] == (1, 0.0, 0, 1.0) and tests["p"][2] == 4
    assert tuple(independence_test(data.limit(0), ["u", "v"]).first()) == (0, None, None, None)


def test_negative_counts_stop(spark):
    with pytest.raises(Exception, match="negative"):
        independence_test(_table(spark, [[1, -1], [2, 3]], ["a", "b"]), ["a", "b"], count="k").collect()


def test_category_fit(spark):
    counts = [16, 18, 16, 14, 12, 12]
    rows = spark.createDataFrame([("g", i) for i, n in enumerate(counts) for _ in range(n)], "g string, c int")
    got = category_fit(rows, "c", ["g"]).first()
    assert (got.n, got.statistic, got.dof, got.p_value) == (88, pytest.approx(2.0), 5, pytest.approx(0.8491450361))
    got = category_fit(rows, "c", shares={0: 3, 1: 3, 9: 1}).first()
    expected = [34 * 3 / 7, 34 * 3 / 7, 34 / 7]
    assert got.statistic == pytest.approx(sum((o - e) ** 2 / e for o, e in zip([16, 18, 0], expected))) and (got.n, got.dof) == (34, 2)
