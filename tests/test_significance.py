"""Statistical tests: textbook check values on tiny samples, and a brute-force
pandas computation over the flight table."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from quarry.operators import significance as S
from quarry.plans import stats_jobs

A = [1, 2, 2, 4, 5]
B = [2, 4, 6, 7, 8]
C = [3, 5, 8, 9, 9]
DELAY_COLUMNS = "origin string, airline string, dow int, year int, month int, dom int, sched_dep_time int, " \
                "taxi_time_in string, delay bigint"


def _delays(spark, rows):
    return spark.createDataFrame(rows, DELAY_COLUMNS)


def _two_samples(spark, first=A, second=B, origin="X"):
    rows = [(origin, "AA", 1, 2024, 1, 1, 900, "5", v) for v in first]
    rows += [(origin, "BB", 6, 2024, 1, 1, 900, "5", v) for v in second]
    return _delays(spark, rows)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_two_way_independence_check_value(spark):
    table = [[10, 10, 20], [20, 20, 20]]
    rows = [("g", i, j) for i, row in enumerate(table) for j, n in enumerate(row) for _ in range(n)]
    cells = spark.createDataFrame(rows, "grp string, x int, y int")
    got = _one(S.independence_chi_square(cells, ["grp"], {"x": (0, 1), "y": (0, 1, 2)}))
    assert got["dof"] == 2
    assert got["statistic"] == pytest.approx(2.7777777778, rel=1e-9)
    assert got["p_value"] == pytest.approx(0.2493522088, rel=1e-8)


def test_independence_null_when_a_level_is_empty(spark):
    cells = spark.createDataFrame([("g", 0, 0), ("g", 0, 1)], "grp string, x int, y int")
    got = _one(S.independence_chi_square(cells, ["grp"], {"x": (0, 1), "y": (0, 1)}))
    assert got["statistic"] is None and got["p_value"] is None


def test_expected_counts_sum_to_n(spark):
    rows = [("g", 1 + i % 2, 3 + (i % 5 == 0), ("landed", "signup", "order")[i % 3]) for i in range(50)]
    cells = spark.createDataFrame(rows, "grp string, arm_a int, arm_b int, action string")
    table = S.expected_counts(cells, ["grp"], S.experiment_domains()).collect()
    assert len(table) == 12
    assert sum(r["expected"] for r in table) == pytest.approx(50)
    assert sum(r["observed"] for r in table) == 50


def test_power_divergence_check_value(spark):
    row = spark.createDataFrame([([16, 18, 16, 14, 12, 12],)], "counts array<bigint>")
    got = {r["lambda_name"]: r for r in S.goodness_of_fit(row).collect()}
    assert set(got) == {name for name, _ in S.POWER_DIVERGENCE_LAMBDAS}
    assert got["pearson"]["statistic"] == pytest.approx(2.0)
    assert got["pearson"]["p_value"] == pytest.approx(0.8491450361, rel=1e-8)
    obs, e = np.array([16, 18, 16, 14, 12, 12], float), 88 / 6
    assert got["log-likelihood"]["statistic"] == pytest.approx(2 * np.sum(obs * np.log(obs / e)))
    assert got["mod-log-likelihood"]["statistic"] == pytest.approx(2 * np.sum(e * np.log(e / obs)))
    lam = 2 / 3
    assert got["cressie-read"]["statistic"] == pytest.approx(
        2 / (lam * (lam + 1)) * np.sum(obs * ((obs / e) ** lam - 1)))


def test_power_divergence_zero_counts(spark):
    row = spark.createDataFrame([([0, 4, 4, 4],), ([0, 0, 0, 0],)], "counts array<bigint>")
    got = S.goodness_of_fit(row).collect()
    nonzero = {r["lambda_name"]: r["statistic"] for r in got if r["n"] == 12}
    assert nonzero["neyman"] is None and nonzero["freeman-tukey"] is None and nonzero["mod-log-likelihood"] is None
    assert nonzero["log-likelihood"] == pytest.approx(2 * 12 * math.log(4 / 3))
    assert all(r["statistic"] is None for r in got if r["n"] == 0)


def test_ks_check_value(spark):
    assert _one(S.ks_two_sample(_two_samples(spark)))["d"] == pytest.approx(0.6)


def test_mann_whitney_check_value(spark):
    got = _one(S.mann_whitney(_two_samples(spark)))
    assert got["u"] == pytest.approx(4.5)
    assert got["p_value"] == pytest.approx(0.0558058841, rel=1e-8)


def test_rank_sum_check_value(spark):
    got = _one(S.rank_sum_test(_two_samples(spark)))
    assert got["z"] == pytest.approx(-1.6711454972, rel=1e-9)
    assert got["p_value"] == pytest.approx(0.0946929426, rel=1e-8)


def test_pooled_t_check_value(spark):
    got = _one(S.pooled_t_test(_two_samples(spark)))
    assert got["t"] == pytest.approx(-1.9941089710, rel=1e-9)
    assert got["dof"] == 8


def test_empty_sample_gives_nulls(spark):
    one_sided = _two_samples(spark, second=[])
    for fn, col in ((S.mann_whitney, "u"), (S.rank_sum_test, "z"), (S.ks_two_sample, "d"), (S.pooled_t_test, "t")):
        got = _one(fn(one_sided))
        assert got[col] is None and got["p_value"] is None and got["n2"] == 0


def _three_airlines(spark):
    rows = [("X", airline, 1, 2024, 1, 1, 900, "5", v)
            for airline, values in (("AA", A), ("BB", B), ("CC", C)) for v in values]
    return _delays(spark, rows)


def test_kruskal_wallis_check_value(spark):
    got = _one(S.kruskal_wallis(_three_airlines(spark)))
    assert got["groups"] == 3 and got["n"] == 15
    assert got["h"] == pytest.approx(5.6608695652, rel=1e-9)
    assert got["p_value"] == pytest.approx(0.0589872015, rel=1e-8)


def test_nested_f_check_value(spark):
    got = _one(S.nested_f_test(_three_airlines(spark)))
    assert got["e_r"] == pytest.approx(104.0)
    assert got["e_f"] == pytest.approx(62.8)
    assert got["f"] == pytest.approx(3.9363057325, rel=1e-9)


def test_friedman_check_value(spark):
    blocks = [(1, 2, 3), (2, 4, 5), (2, 6, 8), (4, 7, 9), (5, 8, 9)]
    times = (800, 1300, 1800)
    rows = [("X", "AA", 1, 2024, 1, day + 1, t, "5", v)
            for day, block in enumerate(blocks) for t, v in zip(times, block)]
    # A date with no evening flight is dropped.
    rows.append(("X", "AA", 1, 2024, 2, 1, 800, "5", 7))
    got = _one(S.friedman_test(_delays(spark, rows)))
    assert got["blocks"] == 5
    assert got["statistic"] == pytest.approx(10.0)


def test_friedman_ties_within_blocks(spark):
    blocks = [(1, 1, 2), (3, 3, 3), (1, 2, 3)]
    times = (800, 1300, 1800)
    rows = [("X", "AA", 1, 2024, 1, day + 1, t, "5", v)
            for day, block in enumerate(blocks) for t, v in zip(times, block)]
    got = _one(S.friedman_test(_delays(spark, rows)))
    # Ranks (1.5, 1.5, 3), (2, 2, 2), (1, 2, 3): R = 4.5, 5.5, 8; tie sum 6 + 24.
    r = np.array([4.5, 5.5, 8.0])
    c = 1 - 30 / (3 * 3 * 8)
    assert got["statistic"] == pytest.approx((12 / (3 * 3 * 4) * np.sum(r ** 2) - 3 * 3 * 4) / c)


def test_wilks_lambda_bounds_and_value(spark):
    rows = [("X", "AA", 1, 2024, 1, 1, 900, str(t), d) for d, t in ((1, 5), (2, 7), (4, 6))]
    rows += [("X", "BB", 1, 2024, 1, 1, 900, str(t), d) for d, t in ((6, 9), (8, 12), (7, 10))]
    rows.append(("X", "BB", 1, 2024, 1, 1, 900, "n/a", 50))  # taxi time not digits: left out
    got = _one(S.wilks_lambda(_delays(spark, rows)))
    x = np.array([[1, 5], [2, 7], [4, 6], [6, 9], [8, 12], [7, 10]], float)
    t = np.cov(x.T, bias=True) * 6
    w = np.cov(x[:3].T, bias=True) * 3 + np.cov(x[3:].T, bias=True) * 3
    assert got["n"] == 6 and got["airlines"] == 2
    assert got["wilks_lambda"] == pytest.approx(np.linalg.det(w) / np.linalg.det(t))


# ----------------------------------------------------- brute force on a table


def _pandas_delays(folder):
    h = pd.read_parquet(f"{folder}/flight_history.parquet").drop_duplicates("flight_id")
    h = h[h["cancelled"].isin(["0", "NA"]) & h["dep_delay"].fillna("").str.fullmatch(r"-?[0-9]+")]
    return h.assign(delay=h["dep_delay"].astype(np.int64))


def test_rank_tests_match_pandas_on_table(spark, medium_dir):
    d = _pandas_delays(medium_dir)
    want = {}
    for origin, g in d.groupby("origin"):
        ranks = g["delay"].rank(method="average")
        wk = g["dow"].between(1, 5)
        we = g["dow"].isin([6, 7])
        n1, n2 = int(wk.sum()), int(we.sum())
        pooled = g[wk | we]
        r = pooled["delay"].rank(method="average")
        r1 = float(r[wk[wk | we]].sum())
        nn = n1 + n2
        z = (r1 - n1 * (nn + 1) / 2) / math.sqrt(n1 * n2 * (nn + 1) / 12) if n1 and n2 else None
        groups = g.groupby("airline").apply(lambda x: ranks[x.index].sum() ** 2 / len(x), include_groups=False)
        n = len(g)
        t = g["delay"].value_counts().to_numpy(float)
        tie = 1 - np.sum(t ** 3 - t) / (n ** 3 - n) if n > 1 else None
        h = (12 / (n * (n + 1)) * groups.sum() - 3 * (n + 1)) / tie if len(groups) >= 2 and tie else None
        want[origin] = (n1, n2, z, h)
    jobs = {r["origin"]: r for r in stats_jobs.rank_sum_test(spark, medium_dir).collect()}
    kw = {r["origin"]: r for r in stats_jobs.kruskal_wallis(spark, medium_dir).collect()}
    assert set(jobs) == set(want) == set(kw)
    for origin, (n1, n2, z, h) in want.items():
        assert (jobs[origin]["n1"], jobs[origin]["n2"]) == (n1, n2)
        assert jobs[origin]["z"] == pytest.approx(z, rel=1e-9) if z is not None else jobs[origin]["z"] is None
        assert kw[origin]["h"] == pytest.approx(h, rel=1e-9) if h is not None else kw[origin]["h"] is None


def test_moment_tests_match_pandas_on_table(spark, medium_dir):
    d = _pandas_delays(medium_dir)
    f_rows = {r["origin"]: r for r in stats_jobs.nested_f_test(spark, medium_dir).collect()}
    t_rows = {r["origin"]: r for r in stats_jobs.pooled_t_test(spark, medium_dir).collect()}
    ks_rows = {r["origin"]: r for r in stats_jobs.ks_two_sample(spark, medium_dir).collect()}
    for origin, g in d.groupby("origin"):
        x = g["delay"].to_numpy(float)
        e_r = float(np.sum((x - x.mean()) ** 2))
        e_f = float(sum(np.sum((v - v.mean()) ** 2) for v in (a["delay"].to_numpy(float)
                                                               for _, a in g.groupby("airline"))))
        assert f_rows[origin]["e_r"] == pytest.approx(e_r, rel=1e-9, abs=1e-9)
        assert f_rows[origin]["e_f"] == pytest.approx(e_f, rel=1e-9, abs=1e-9)
        s1 = g.loc[g["dow"].between(1, 5), "delay"].to_numpy(float)
        s2 = g.loc[g["dow"].isin([6, 7]), "delay"].to_numpy(float)
        if len(s1) and len(s2) and len(s1) + len(s2) >= 3:
            sp2 = (np.sum((s1 - s1.mean()) ** 2) + np.sum((s2 - s2.mean()) ** 2)) / (len(s1) + len(s2) - 2)
            if sp2 > 0:
                t = (s1.mean() - s2.mean()) / math.sqrt(sp2 * (1 / len(s1) + 1 / len(s2)))
                assert t_rows[origin]["t"] == pytest.approx(t, rel=1e-9)
        if len(s1) and len(s2):
            grid = np.union1d(s1, s2)
            gap = np.max(np.abs(np.searchsorted(np.sort(s1), grid, side="right") / len(s1)
                                - np.searchsorted(np.sort(s2), grid, side="right") / len(s2)))
            assert ks_rows[origin]["d"] == pytest.approx(gap, rel=1e-12)


def _pandas_cells(folder):
    w = pd.read_parquet(f"{folder}/weblog.parquet")
    ws = " \t\n\r\f\x0b"
    w = w.assign(act=w["action"].str.strip(ws))

    def arms(x):
        if x is None or len(x) != 2:
            return None
        a, b = sorted(x)
        return (a, b) if a in (1, 2) and b in (3, 4) else None

    w = w.assign(arms=w["experiments"].map(arms))
    cells = w[w["arms"].notna() & w["act"].isin(["landed", "signup", "order"])]
    return cells.assign(day=cells["tstamp"].dt.date, arm_a=cells["arms"].str[0], arm_b=cells["arms"].str[1]), w


def test_independence_and_uniform_fit_match_pandas_on_table(spark, medium_dir):
    cells, w = _pandas_cells(medium_dir)
    got = {r["day"]: r for r in stats_jobs.independence_test(spark, medium_dir).collect()}
    assert set(got) == set(cells["day"])
    for day, g in cells.groupby("day"):
        n = len(g)
        ma, mb, mc = g["arm_a"].value_counts(), g["arm_b"].value_counts(), g["act"].value_counts()
        obs = g.groupby(["arm_a", "arm_b", "act"]).size()
        stat, ok = 0.0, True
        for a in (1, 2):
            for b in (3, 4):
                for c in ("landed", "signup", "order"):
                    e = ma.get(a, 0) * mb.get(b, 0) * mc.get(c, 0) / n ** 2
                    if e == 0:
                        ok = False
                        continue
                    stat += (obs.get((a, b, c), 0) - e) ** 2 / e
        assert got[day]["n"] == n and got[day]["dof"] == 7
        if ok:
            assert got[day]["statistic"] == pytest.approx(stat, rel=1e-9)
            assert 0.0 <= got[day]["p_value"] <= 1.0
        else:
            assert got[day]["statistic"] is None
    landed = w[w["act"] == "landed"]
    counts = np.bincount(landed["tstamp"].dt.hour, minlength=24).astype(float)
    fit = {r["lambda_name"]: r for r in stats_jobs.power_divergence_fit(spark, medium_dir).collect()}
    e = counts.sum() / 24
    assert fit["pearson"]["n"] == int(counts.sum()) and fit["pearson"]["dof"] == 23
    assert fit["pearson"]["statistic"] == pytest.approx(np.sum((counts - e) ** 2 / e), rel=1e-9)


def test_weekday_spread_matches_pandas_on_table(spark, medium_dir):
    h = pd.read_parquet(f"{medium_dir}/flight_history.parquet").drop_duplicates("flight_id")
    got = {r["origin"]: r for r in stats_jobs.chi_square_fit(spark, medium_dir).collect()}
    assert set(got) == set(h["origin"])
    for origin, g in h.groupby("origin"):
        o = np.array([(g["dow"] == d).sum() for d in range(1, 8)], float)
        e = o.sum() / 7
        assert got[origin]["n"] == int(o.sum())
        assert got[origin]["statistic"] == pytest.approx(np.sum((o - e) ** 2 / e), rel=1e-9)


def test_wilks_is_null_for_points_on_a_line(spark):
    rows = [("AAA", "XY"[i % 2], 0.1 * i, str(3 * i)) for i in range(7)]
    got = S.wilks_lambda(spark.createDataFrame(rows, "origin string, airline string, delay double, taxi_time_in string"))
    assert [r.wilks_lambda for r in got.collect()] == [None]


@pytest.mark.parametrize("n", [7, 1_000_003])
def test_ranks_of_equal_values_give_nulls(spark, n):
    rows = spark.range(n).select(F.lit("X").alias("origin"), (F.col("id") % 3 % 2 + 1).cast("int").alias("sample"), F.lit(5).alias("delay"))
    got = S.mann_whitney(rows, sample="sample").first()
    assert got.n1 + got.n2 == n and got.u is None and got.p_value is None
    got = S.kruskal_wallis(rows, sample="sample").first()
    assert (got.groups, got.n, got.h, got.p_value) == (2, n, None, None)


def test_ranks_of_many_distinct_values(spark):
    """Real numbers of one group, cut into ranges, against pandas."""
    rng = np.random.default_rng(4)
    values, sample = rng.normal(size=20_000).round(3), rng.integers(1, 3, 20_000)
    rows = spark.createDataFrame(pd.DataFrame({"origin": None, "sample": sample, "delay": values}), "origin string, sample int, delay double")
    ranks = pd.Series(values).rank()
    u1 = ranks[sample == 1].sum() - (n1 := (sample == 1).sum()) * (n1 + 1) / 2
    assert S.mann_whitney(rows, sample="sample").first().u == min(u1, n1 * (len(values) - n1) - u1)


BLOCKS = [(1, 2, 3, 4, 5), (2, 1, 4, 3, 5), (1, 2, 2, 4, 6)]


def test_friedman_of_any_treatments(spark):
    cells = [("g", b, t, float(v)) for b, block in enumerate(BLOCKS) for t, v in enumerate(block)]
    cells += [("g", 9, 0, 1.0), ("g", 9, 1, None), ("one", 0, 0, 1.0), (None, 0, 0, 1.0), (None, 0, 1, 1.0), (None, 0, 2, 1.0)]
    ranked = S.block_ranks(spark.createDataFrame(cells, "g string, b int, t int, v double"), ["b"], "t", "v", ["g"])
    got = {r.g: tuple(r)[1:] for r in S.friedman_statistic(ranked, "t", ["g"]).collect()}
    assert got["g"] == pytest.approx((3, 5, 10.5084745763, 4, 0.0326804549))
    assert got["one"][2] is None and got[None][:3] == (1, 3, None)


def test_multivariate_test_of_three_columns(spark):
    earlier, recent = [(1, 2, 3), (2, 1, 5), (4, 3, 3), (3, 5, 4)], [(5, 4, 8), (6, 7, 5), (8, 6, 7)]
    rows = [("x", s, *v) for s, values in enumerate([earlier, recent]) for v in values] + [("line", s, i, i, i) for s in (0, 1) for i in range(5)]
    rows += [("x", None, 1, 1, 1), ("x", 0, None, 1, 1), ("single", 0, 1, 2, 3)]
    got = {r.g: r for r in S.multivariate_test(spark.createDataFrame(rows, "g string, s int, a int, b int, c int"), "s", ["a", "b", "c"], ["g"]).collect()}
    scatter = lambda x: np.cov(np.array(x, float).T, bias=True) * len(x)
    share = np.linalg.det(scatter(earlier) + scatter(recent)) / np.linalg.det(scatter(earlier + recent))
    assert (got["x"].n, got["x"].wilks_lambda, got["x"].f) == (7, pytest.approx(share), pytest.approx(7.4276260316))
    assert got["line"].wilks_lambda is None and got["single"].f is None
