"""The per-origin model chain against brute-force numpy and pandas versions,
and the raw-file ranking job end to end."""

from __future__ import annotations

import collections
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import flights as FL
from quarry.operators import models as M
from quarry.plans.flight_ranking import FlightModelRun, rank_flights, rank_scheduled_flights
from quarry.sources.flights import write_flights


@pytest.fixture(scope="module")
def run(spark, medium_dir):
    history = spark.read.parquet(f"{medium_dir}/flight_history.parquet")
    schedule = spark.read.parquet(f"{medium_dir}/flight_schedule.parquet")
    return FlightModelRun(history, schedule)


@pytest.fixture(scope="module")
def standardized_rows(run):
    return run.standardized.collect()


def _svm(x, y, iterations=450):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = 1.0 / np.sqrt(t)
        active = y * (x @ w) < 1.0
        w = (1.0 - eta) * w + (eta / len(y)) * (y[active, None] * x[active]).sum(axis=0)
    return w


def test_standardized_train_rows_have_zero_mean_unit_std(standardized_rows):
    by_origin = collections.defaultdict(list)
    for r in standardized_rows:
        if r["kind"] == "train":
            by_origin[r["origin"]].append(r["features"])
    assert by_origin
    for rows in by_origin.values():
        x = np.array(rows)
        for j in range(9):
            col = x[:, j]
            if len(col) > 1 and np.any(col != 0):
                assert col.mean() == pytest.approx(0.0, abs=1e-9)
                assert col.std(ddof=1) == pytest.approx(1.0, rel=1e-9)


def test_scalers_use_training_rows_only(run):
    feats = {r["flight_id"]: r["features"] for r in run.features.collect()}
    kinds = {r["flight_id"]: (r["origin"], r["kind"]) for r in run.standardized.select("flight_id", "origin", "kind")
             .collect()}
    train = collections.defaultdict(list)
    for fid, (origin, kind) in kinds.items():
        if kind == "train":
            train[origin].append(feats[fid])
    for r in M.scaler_table(run.scalers).collect():
        x = np.array(train[r["origin"]])[:, r["feature"] - 1]
        assert r["n_train"] == len(x)
        assert r["mean"] == pytest.approx(x.mean(), rel=1e-12, abs=1e-12)
        if len(x) > 1:
            assert r["std"] == pytest.approx(x.std(ddof=1), rel=1e-9, abs=1e-12)
        else:
            assert r["std"] is None


def test_svm_weights_match_numpy(run, standardized_rows):
    rows = collections.defaultdict(list)
    for r in standardized_rows:
        if r["kind"] == "train":
            rows[r["origin"]].append((1.0 if r["label"] == 1 else -1.0, r["features"]))
    models = {r["origin"]: r for r in run.models.collect()}
    assert set(models) == set(rows)
    for origin in sorted(rows)[:25]:
        y = np.array([v for v, _ in rows[origin]])
        x = np.array([f for _, f in rows[origin]])
        assert models[origin]["n_train"] == len(y)
        assert models[origin]["n_late"] == int((y > 0).sum())
        assert np.allclose(models[origin]["weights"], _svm(x, y), rtol=1e-9, atol=1e-12)


def test_predictions_auc_and_scores(run, spark, medium_dir):
    preds = run.predictions.collect()
    assert all(r["prediction"] == (1 if r["margin"] > 0 else 0) for r in preds)
    assert len({r["flight_id"] for r in preds}) == len(preds)
    by_origin = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in preds:
        if r["kind"] == "test":
            cell = by_origin[r["origin"]]
            cell[(r["label"] == 1) * 2 + r["prediction"]] += 1
    auc = {r["origin"]: r for r in run.auc.collect()}
    for origin, (tn, fp, fn, tp) in by_origin.items():
        row = auc[origin]
        assert (row["n_pos"], row["n_neg"]) == (fn + tp, tn + fp)
        if fn + tp and tn + fp:
            assert row["auc"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
        else:
            assert row["auc"] is None
    schedule = spark.read.parquet(f"{medium_dir}/flight_schedule.parquet")
    scores = run.scores.collect()
    assert sorted(r["flight_id"] for r in scores) == sorted(r["flight_id"] for r in schedule.collect())
    for r in scores:
        if not r["has_history"]:
            assert r["prediction"] is None and r["score"] == 0.0
        else:
            a = auc.get(r["origin"])
            expected = (r["prediction"] or 0) * a["auc"] if a and a["auc"] is not None else 0.0
            assert r["score"] == pytest.approx(expected)


def test_ranking_order(run):
    ranked = run.ranked().orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["score"], -r["flight_id"]) for r in ranked]
    assert keys == sorted(keys)


def test_raw_files_job_writes_ids_in_rank_order_and_resumes(spark, medium_dir, tmp_out):
    history = spark.read.parquet(f"{medium_dir}/flight_history.parquet")
    schedule = spark.read.parquet(f"{medium_dir}/flight_schedule.parquet")
    write_flights(history, f"{tmp_out}/history")
    write_flights(schedule, f"{tmp_out}/schedule")
    work = f"{tmp_out}/work"
    first = rank_scheduled_flights(spark, f"{tmp_out}/history", f"{tmp_out}/schedule", work_dir=work,
                                   output=f"{tmp_out}/ranked")
    want = [r["flight_id"] for r in first.orderBy("rank").collect()]
    lines = []
    for name in sorted(os.listdir(f"{tmp_out}/ranked")):
        if name.startswith("part-"):
            with open(f"{tmp_out}/ranked/{name}") as fh:
                lines.extend(int(x) for x in fh.read().split())
    assert lines == want
    models_before = spark.read.parquet(f"{work}/models").count()
    again = rank_flights(history, schedule, work_dir=work)
    assert spark.read.parquet(f"{work}/models").count() == models_before
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_unknown_category_value_stops_the_job(spark, medium_dir):
    flights = spark.read.parquet(f"{medium_dir}/flight_schedule.parquet")
    codes = FL.category_codes(flights).where(~((F.col("dictionary") == "airline") & (F.col("code") == 1)))
    with pytest.raises(Exception, match="no airline code"):
        FL.flight_features(flights.withColumn("scheduled", F.lit(True)), codes).collect()


def test_cold_start_flights_explain_every_forced_zero(run):
    cold = {r["flight_id"]: r for r in M.cold_start_flights(run.scores, run.models, run.auc).collect()}
    scores = {r["flight_id"]: r for r in run.scores.collect()}
    auc = {r["origin"]: r["auc"] for r in run.auc.collect()}
    models = {r["origin"] for r in run.models.collect()}
    for fid, r in scores.items():
        usable = r["has_history"] and r["origin"] in models and auc.get(r["origin"]) is not None
        assert (fid in cold) == (not usable)
        if fid in cold:
            assert r["score"] == 0.0
            assert (cold[fid]["reason"] == "no_history") == (not r["has_history"])


def test_origins_without_training_rows_keep_their_flights(spark):
    """Their features, margins and predictions are 0, and their test rows count."""
    rows = spark.createDataFrame([(1, "AAA", "train", 1, [1.0] * 9), (2, "AAA", "train", 0, [3.0] * 9), (3, "BBB", "test", 1, [5.0] * 9),
                                  (4, "BBB", "score", None, [5.0] * 9)], "flight_id long, origin string, kind string, label int, features array<double>")
    scaled = M.standardize(rows, M.fit_scalers(rows.where("kind = 'train'")))
    assert {r.flight_id: r.features for r in scaled.collect()}[4] == [0.0] * 9
    models = spark.createDataFrame([("AAA", [1.0] * 9)], "origin string, weights array<double>")
    predicted = M.predict(scaled, models)
    assert sorted((r.flight_id, r.margin, r.prediction) for r in predicted.collect()) == [(3, 0.0, 0), (4, 0.0, 0)]
    auc = M.test_auc(predicted, rows.select("origin").distinct())
    assert {r.origin: r.n_test for r in auc.collect()} == {"AAA": 0, "BBB": 1}


def test_all_trainers_give_the_same_weights(spark):
    """Grouped, with gradients exchanged between tasks, and with one aggregation per step."""
    rng = np.random.default_rng(8)
    rows = [(o, int(rng.random() < 0.4), rng.normal(size=M.N_FEATURES).tolist()) for o in ("AAA", "BBB") for _ in range(150)]
    train = spark.createDataFrame(rows, "origin string, label int, features array<double>")
    grouped = {r.origin: r for r in M.fit_svms(train, iterations=12).collect()}
    for other in (M.fit_svms_together(train, iterations=12, tasks=3), M.fit_svms_distributed(train, iterations=12),
                  M.fit_svms(train, iterations=12, max_group_rows=100)):
        got = {r.origin: r for r in other.collect()}
        assert set(got) == set(grouped)
        for origin, model in grouped.items():
            assert (got[origin].n_train, got[origin].n_late) == (model.n_train, model.n_late)
            assert got[origin].weights == pytest.approx(model.weights, abs=1e-12)


def test_training_does_not_copy_all_rows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300_000, 9))
    y = np.where(x[:, 0] > 1, 1.0, -1.0)
    tracemalloc.start()
    M.svm_weights(x, y, iterations=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2


def test_a_large_origin_is_trained_without_gathering_its_rows(spark):
    """One task gets the few rows near their margin, and the weights are those of all rows."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, M.N_FEATURES))
    late = x[:, 0] + x[:, 1] + 0.3 * rng.normal(size=len(x)) > 0
    rows = [("AAA", int(label), row) for label, row in zip(late, x.tolist())]
    train = spark.createDataFrame(rows, "origin string, label int, features array<double>").repartition(3)
    gathered = spark.sparkContext.accumulator(0)
    training = M._training

    def counted(*args):
        run = training(*args)

        def count(key, screened):
            gathered.add(len(screened))
            return run(key, screened)
        return count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "_training", counted)
        model = M.fit_svms(train, max_group_rows=60).first()
    assert model.weights == pytest.approx(_svm(x, np.where(late, 1.0, -1.0)).tolist(), abs=1e-9)
    assert (model.n_train, model.n_late) == (6000, late.sum())
    assert gathered.value < 6000
