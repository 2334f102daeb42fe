"""Backtests and consistency tests of whole jobs against pandas and known answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.plans import flight_jobs, stats_jobs, weblog_jobs
from quarry.plans.delay_backtest import foreseen_flights
from quarry.sources.tables import read_table


def test_monthly_ranking_gains(spark, small_dir):
    tables = [read_table(spark, small_dir, f"flight_{t}") for t in ("history", "schedule")]
    tested, flights = (t.toPandas() for t in foreseen_flights(*tables))
    rows = flights.merge(tested[["flight_id", "margin"]], on="flight_id", how="left")
    rows["risk"] = rows.margin.round(9).fillna(-np.inf)
    want = []
    for period, month in rows[rows.period > rows.period.min()].groupby("period"):
        month = month.sort_values(["risk", "flight_id"], ascending=False).reset_index(drop=True)
        month["tenth"] = -(-10 * (month.index + 1) // len(month))
        late, other = month.risk[month.label == 1].to_numpy(), month.risk[month.label == 0].to_numpy()
        auc = ((late[:, None] > other) + (late[:, None] == other) / 2).mean() if len(late) and len(other) else None
        seen = 0
        for tenth, part in month.groupby("tenth"):
            seen += part.label.sum()
            want.append((period // 12, period % 12 + 1, tenth, len(part), part.label.sum(), part.label.mean(),
                         seen / len(late) if len(late) else None, auc))
    got = sorted(map(tuple, flight_jobs.monthly_ranking_gains(spark, small_dir).collect()))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, abs=1e-9)


def test_airlines_and_operations(spark, small_dir):
    history = read_table(spark, small_dir, "flight_history").toPandas().drop_duplicates("flight_id")
    late = history[history.cancelled.isin(["0", "NA"]) & history.dep_delay.astype(str).str.fullmatch("-?[0-9]+")].copy()
    late["delay"] = late.dep_delay.astype(int)
    got = stats_jobs.airline_punctuality(spark, small_dir).toPandas().set_index("airline")
    assert set(got.index) == set(history.airline)
    means = late.groupby("airline").delay.agg(["count", "mean"])
    for airline, row in means.iterrows():
        assert (got.flights[airline], got.mean_delay[airline]) == pytest.approx(tuple(row))
    months = late.groupby(["year", "month", "airline"]).delay.mean().unstack().reindex(columns=sorted(set(history.airline))).dropna()
    assert set(got.months) == {len(months)}
    for airline, rank in months.rank(axis=1).mean().items():
        assert got.mean_rank[airline] == pytest.approx(rank, nan_ok=True)
    digits = late[late.taxi_time_in.astype(str).str.fullmatch("[0-9]+") & late.taxi_time_out.astype(str).str.fullmatch("[0-9]+")]
    shifts = stats_jobs.origin_operation_shift(spark, small_dir).toPandas().set_index("origin")
    assert set(shifts.index) == set(digits.origin)
    for origin, own in digits.groupby("origin"):
        recent = own.year == history.year.max()
        assert (shifts.n_recent[origin], shifts.n_earlier[origin]) == (recent.sum(), (~recent).sum())
        values = own[["delay", "taxi_time_in", "taxi_time_out"]].astype(float)
        if recent.all() or not recent.any() or len(own) < 8:
            continue
        scatter = lambda x: np.cov(x.to_numpy().T, bias=True) * len(x)
        share = np.linalg.det(scatter(values[recent]) + scatter(values[~recent])) / np.linalg.det(scatter(values))
        assert shifts.wilks_lambda[origin] == pytest.approx(share, rel=1e-6)
        assert shifts.delay_shift[origin] == pytest.approx(values.delay[recent].mean() - values.delay[~recent].mean())


def test_experiment_balance(spark, small_dir):
    log = read_table(spark, small_dir, "weblog").toPandas()
    bots = {r.uid for r in weblog_jobs.detect_bots(spark, small_dir).collect()}
    users = []
    for uid, rows in log[~log.uid.isin(bots)].groupby("uid"):
        pairs = [set(e) for e in rows.experiments if e is not None and len(e) == 2 and len(set(e) & {1, 2}) == len(set(e) & {3, 4}) == 1]
        arms = set().union(*pairs)
        if len(arms & {1, 2}) == len(arms & {3, 4}) == 1:
            first, sent = rows.tstamp.min(), rows[rows.campaign.notna()]
            users.append((min(arms), max(arms), first.weekday(), first.hour,
                          min(zip(sent.tstamp, sent.campaign))[1] if len(sent) else "none"))
    users = pd.DataFrame(users, columns=["a", "b", "weekday", "hour", "campaign"])
    want = {}
    for name, arm in (("split_1_2", "a"), ("split_3_4", "b")):
        counts = users[arm].value_counts()
        want[name] = ((counts - len(users) / 2) ** 2 / (len(users) / 2)).sum(), 1
    for name in ("arms", "weekday", "hour", "campaign"):
        dims = ["a", "b"] + [name] * (name != "arms")
        shares = [users[d].value_counts(normalize=True) for d in dims]
        cells = pd.MultiIndex.from_product([s.index for s in shares])
        observed = users.groupby(dims).size().reindex(cells, fill_value=0).astype(float)
        expected = pd.Series([len(users) * np.prod([s[v] for s, v in zip(shares, cell)]) for cell in cells], cells)
        dof = len(cells) - sum(map(len, shares)) + len(dims) - 1
        if dof == 1:
            observed += 0.5 * np.sign(expected - observed)
        want[name] = ((observed - expected) ** 2 / expected).sum(), dof
    got = {r.test: r for r in stats_jobs.experiment_balance_tests(spark, small_dir).collect()}
    assert set(got) == set(want)
    for name, (statistic, dof) in want.items():
        assert (got[name].n, got[name].statistic, got[name].dof) == (len(users), pytest.approx(statistic), dof), name


@pytest.mark.parametrize("limit", [3])
def test_run_limit_covers_the_first_airports(spark, small_dir, limit):
    from quarry.plans.flight_ranking import rank_flights

    history, schedule = (read_table(spark, small_dir, f"flight_{t}") for t in ("history", "schedule"))
    rows = pd.concat([history.select("origin", "dest").toPandas(), schedule.select("origin", "dest").toPandas()])
    first = sorted({*rows.origin, *rows.dest})[:limit]
    ranked = rank_flights(history, schedule, max_airports=limit).toPandas()
    wanted = schedule.where(schedule.origin.isin(first)).toPandas()
    assert sorted(ranked.flight_id) == sorted(wanted.flight_id) and list(ranked.sort_values("rank")["rank"]) == list(range(1, len(wanted) + 1))
