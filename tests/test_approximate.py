"""Approximate queries stay within their stated error of exact pandas answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from quarry.plans import flight_jobs, weblog_jobs


def test_daily_reach_within_three_percent(spark, medium_dir):
    bots = {r["uid"] for r in weblog_jobs.detect_bots(spark, medium_dir).collect()}
    w = pd.read_parquet(f"{medium_dir}/weblog.parquet")
    human = w[~w["uid"].isin(bots)].assign(day=lambda d: d["tstamp"].dt.date)
    exact = human.groupby("day").agg(events=("uid", "size"), users=("uid", "nunique"),
                                     visits=("visit_id", "nunique"))
    got = {r["day"]: r for r in weblog_jobs.approx_daily_reach(spark, medium_dir).collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        assert got[day]["events"] == row["events"]
        for col in ("users", "visits"):
            assert abs(got[day][col] - row[col]) <= 0.03 * row[col]
            assert got[day][col] >= 1


def test_delay_quantiles_rank_within_one_percent(spark, medium_dir):
    h = pd.read_parquet(f"{medium_dir}/flight_history.parquet").drop_duplicates("flight_id")
    h = h[h["cancelled"].isin(["0", "NA"]) & h["dep_delay"].fillna("").str.fullmatch(r"-?[0-9]+")]
    samples = {o: np.sort(g["dep_delay"].astype(np.int64).to_numpy()) for o, g in h.groupby("origin")}
    got = {r["origin"]: r for r in flight_jobs.approx_delay_quantiles(spark, medium_dir).collect()}
    assert set(got) == set(samples)
    for origin, x in samples.items():
        n = len(x)
        assert got[origin]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[origin][col]
            first = int(np.searchsorted(x, value, side="left")) + 1
            last = int(np.searchsorted(x, value, side="right"))
            assert last >= first, "the value must occur in the sample"
            target = math.ceil(q * n)
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n


def test_campaign_query_map_nests_the_conversions(spark, medium_dir):
    flat = {(r["campaign"], r["query"]): r["conversions"]
            for r in weblog_jobs.campaign_conversions(spark, medium_dir).collect()}
    nested = {(r["campaign"], q): n for r in weblog_jobs.campaign_query_map(spark, medium_dir).collect()
              for q, n in r["queries"].items()}
    assert nested == {k: v for k, v in flat.items() if v > 0}
