"""The monthly backtest equals models fitted one by one with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import flights as FL
from quarry.operators.models import fit_fold_scalers, fit_fold_svms, svm_weights
from quarry.plans.delay_backtest import monthly_delay_backtest
from quarry.sources.flights import union_flights
from quarry.sources.tables import read_table


def test_backtest_matches_single_models(spark, small_dir):
    history, schedule = (read_table(spark, small_dir, t) for t in ("flight_history", "flight_schedule"))
    busiest = [r["origin"] for r in history.groupBy("origin").count().orderBy(F.desc("count"), "origin").limit(3).collect()]
    history, schedule = (t.where(F.col("origin").isin(busiest)) for t in (history, schedule))
    got = {(r["origin"], r["year"], r["month"]): r for r in monthly_delay_backtest(history, schedule).collect()}
    both = union_flights(history, schedule)
    flights = FL.flight_features(both, keep=("year", "month")).where("NOT scheduled").toPandas()
    wanted = 0
    for origin, own in flights.groupby("origin"):
        period = own["year"] * 12 + own["month"]
        x, late = np.array(own["features"].tolist()), own["label"].to_numpy() == 1
        for p in sorted(set(period))[1:]:
            train, test = (period < p).to_numpy(), (period == p).to_numpy()
            std = x[train].std(axis=0, ddof=1) if train.sum() > 1 else np.zeros(9)
            varies = (x[train] != x[train][0]).any(axis=0)
            z = np.where(varies, (x - x[train].mean(axis=0)) / np.where(varies, std, 1), 0.0)
            foreseen = z[test] @ svm_weights(z[train], np.where(late[train], 1.0, -1.0)) > 1e-9
            row = got[origin, (p - 1) // 12, (p - 1) % 12 + 1]
            assert (row["n_train"], row["n_test"], row["late"]) == (train.sum(), test.sum(), late[test].sum())
            assert (row["predicted_late"], row["hits"]) == (foreseen.sum(), (foreseen & late[test]).sum())
            if 0 < late[test].sum() < test.sum():
                assert row["auc"] == pytest.approx((foreseen[late[test]].mean() + (~foreseen[~late[test]]).mean()) / 2)
            else:
                assert row["auc"] is None
            wanted += 1
    assert len(got) == wanted


def test_folds_of_a_large_origin(spark):
    """Their deviations and weights come from sums over months, and equal those of all earlier rows."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(900, 9)), 2)
    x[:, 4] = 6.35  # the same in all rows
    period, late = rng.integers(10, 14, len(x)), x[:, 0] + rng.normal(size=len(x)) > 0.5
    flights = spark.createDataFrame([("AAA", int(p), int(label), row) for p, label, row in zip(period, late, x.tolist())],
                                    "origin string, period int, label int, features array<double>").repartition(3)
    folds = fit_fold_scalers(flights)
    models = {r["origin"]: r for r in fit_fold_svms(flights, folds, max_group_rows=50).collect()}
    assert set(models) == {f"{p}/AAA" for p in (11, 12, 13)}
    for fold in folds.collect():
        train = period < fold["fold"]
        std = np.where(np.arange(9) == 4, 0.0, x[train].std(axis=0, ddof=1))
        assert fold["mean"] == pytest.approx(x[train].mean(axis=0).tolist()) and fold["std"] == pytest.approx(std.tolist())
        z = np.where(std > 0, (x[train] - x[train].mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
        model = models[fold["model"]]
        assert (model["n_train"], model["n_late"]) == (train.sum(), late[train].sum())
        assert model["weights"] == pytest.approx(svm_weights(z, np.where(late[train], 1.0, -1.0)).tolist(), abs=1e-9)
