"""One late-departure classifier per origin airport.

The per-airport loop of a classic pipeline becomes a grouping key: rows are
split by a seeded hash of the flight id, scalers and models are fitted per
origin in one job, and scoring joins the small per-origin model table back.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import sized_broadcast
from quarry.session import materialize, persisted

N_FEATURES = 9
TRAIN_SHARE = 0.82
SPLIT_SEED = 11241969
ITERATIONS = 450
REG = 1.0
STEP = 1.0
# A model with at most this many training rows is trained on them in one task. Of a larger
# one, a task gets up to ten times as many rows, and sums over all others.
MAX_GROUP_ROWS = 2_000
# Training rows that a task screens at once.
CHUNK = 250_000
# Distances between weights, by which rows are counted.
RADII = np.geomspace(1e-5, 10, 61)
# Rows whose share of a gradient is summed at once.
STRETCH = 65_536


def modelled_origins(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Origins with at least one historic and at least one scheduled flight."""
    return history.select("origin").distinct().join(schedule.select("origin").distinct(), "origin", "left_semi")


def split_score(flight_id: F.Column, seed: int = SPLIT_SEED) -> F.Column:
    """A uniform number in [0, 1) from md5 of 'seed:flight_id': the same on every run and partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), flight_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_test_split(history_features: DataFrame, origins: DataFrame, train: float = TRAIN_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """History rows of modelled origins with ``is_train`` (probability ``train`` per flight)."""
    rows = history_features.join(sized_broadcast(origins), "origin", "left_semi")
    return rows.withColumn("is_train", split_score(F.col("flight_id"), seed) < F.lit(train))


def modelling_rows(features: DataFrame, origins: DataFrame, train: float = TRAIN_SHARE,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Rows of modelled origins with ``kind``: 'train', 'test' (other history) or 'score' (scheduled)."""
    rows = features.join(sized_broadcast(origins), "origin", "left_semi")
    kind = (F.when(F.col("scheduled"), F.lit("score"))
            .when(split_score(F.col("flight_id"), seed) < F.lit(train), F.lit("train"))
            .otherwise(F.lit("test")))
    return rows.select("flight_id", "origin", kind.alias("kind"), "label", "features")


def fit_scalers(rows: DataFrame) -> DataFrame:
    """Per origin: training-row count and per-feature mean and sample standard deviation (arrays)."""
    train = rows.where(F.col("kind") == "train")
    aggs = [F.count(F.lit(1)).alias("n_train")]
    aggs += [F.avg(F.get("features", i)).alias(f"m{i}") for i in range(N_FEATURES)]
    aggs += [F.stddev_samp(F.get("features", i)).alias(f"s{i}") for i in range(N_FEATURES)]
    return (train.groupBy("origin").agg(*aggs)
            .select("origin", "n_train",
                    F.array(*[F.col(f"m{i}") for i in range(N_FEATURES)]).alias("mean"),
                    F.array(*[F.col(f"s{i}") for i in range(N_FEATURES)]).alias("std")))


def fit_fold_scalers(rows: DataFrame) -> DataFrame:
    """Per origin and period but its first: count, means and sample standard deviations of all rows of earlier periods.

    They are put together from the figures of single periods, so no row is read once per later period.
    The columns are those of folds (see ``fit_fold_svms``); ``model`` is 'period/origin'.
    """
    each = {"total": F.sum, "spread": F.var_pop, "low": F.min, "high": F.max}
    periods = rows.groupBy("origin", "period").agg(F.count(F.lit(1)).alias("n"), *[
        f(F.get("features", i)).alias(f"{name}{i}") for name, f in each.items() for i in range(N_FEATURES)])
    arrays = [F.array(*[f"{name}{i}" for i in range(N_FEATURES)]).alias(name) for name in each]

    def earlier(key, own):
        own = own.sort_by("period")
        n, (total, spread, low, high) = own["n"].to_numpy()[:, None], (_matrix(own[name]) for name in each)
        folds = []
        for i, period in enumerate(own["period"].to_pylist()[1:], 1):
            count = n[:i].sum()
            mean = total[:i].sum(axis=0) / count
            squares = (n[:i] * (spread[:i] + (total[:i] / n[:i] - mean) ** 2)).sum(axis=0)
            varies = low[:i].min(axis=0) < high[:i].max(axis=0)
            std = np.where(varies, np.sqrt(squares / max(1, count - 1)), 0.0)
            origin = key[0].as_py()
            folds.append({"model": f"{period}/{origin}", "origin": origin, "fold": period, "n_train": int(count),
                          "mean": mean.tolist(), "std": std.tolist()})
        return pa.Table.from_pylist(folds, _FOLDS)

    return periods.select("origin", "period", "n", *arrays).groupBy("origin").applyInArrow(
        earlier, "model string, origin string, fold int, n_train long, mean array<double>, std array<double>")


def scaler_table(scalers: DataFrame) -> DataFrame:
    """Scalers as one row per (origin, feature 1..9)."""
    return scalers.select("origin", "n_train", F.posexplode(F.arrays_zip("mean", "std")).alias("i", "ms")).select(
        "origin", (F.col("i") + 1).cast("int").alias("feature"), "n_train",
        F.col("ms.mean").alias("mean"), F.col("ms.std").alias("std"))


def standardize(rows: DataFrame, scalers: DataFrame) -> DataFrame:
    """(x − mean) / std per feature with the origin's training scalers; 0 where std is 0 or null.

    An origin without training rows has no scalers, so all its features are 0.
    """
    scaled = F.zip_with(
        F.zip_with("features", "mean", lambda x, m: F.struct(x.alias("x"), m.alias("m"))), "std",
        lambda xm, s: F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((xm["x"] - xm["m"]) / s))
    zeros = F.transform("features", lambda _: F.lit(0.0))
    return (rows.join(sized_broadcast(scalers.select("origin", "mean", "std")), "origin", "left")
            .select("flight_id", "origin", "kind", "label", F.coalesce(scaled, zeros).alias("features")))


def svm_weights(x: np.ndarray, y: np.ndarray, iterations: int = ITERATIONS, reg: float = REG,
                step: float = STEP) -> np.ndarray:
    """Full-batch sub-gradient descent for a linear SVM without intercept.

    From w = 0, for t = 1..iterations with η = step/√t:
    w ← (1 − η·reg)·w + (η/n)·Σ y·x over rows with y·(w·x) < 1.
    The sum is taken over stretches of rows, so that no step copies all of them.
    """
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        w = svm_step(w, t, gradient(x, y, w), x.shape[0], reg, step)
    return w


def gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Σ y·x over rows with y·(w·x) < 1."""
    grad = np.zeros(len(w))
    for i in range(0, len(x), STRETCH):
        part, sign = x[i:i + STRETCH], y[i:i + STRETCH]
        active = sign * (part @ w) < 1.0
        grad += (sign[active, None] * part[active]).sum(axis=0)
    return grad


def svm_step(w: np.ndarray, t: int, grad: np.ndarray, n: float, reg: float, step: float) -> np.ndarray:
    """The weights after step ``t`` from the gradient's sum over ``n`` rows."""
    eta = step / np.sqrt(t)
    return (1.0 - eta * reg) * w + (eta / n) * grad


MODEL_SCHEMA = "origin string, n_train long, n_late long, weights array<double>"
_FOLDS = pa.schema([("model", pa.string()), ("origin", pa.string()), ("fold", pa.int32()), ("n_train", pa.int64()),
                    ("mean", pa.list_(pa.float64())), ("std", pa.list_(pa.float64()))])
_ROWS = pa.schema([("origin", pa.string()), ("label", pa.int32()), ("features", pa.list_(pa.float64()))])


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def fit_svms(train: DataFrame, iterations: int = ITERATIONS, reg: float = REG, step: float = STEP,
             max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """One linear SVM per origin from standardised training rows (origin, label, features)."""
    same = [F.array(*[F.lit(v)] * N_FEATURES) for v in (0.0, 1.0)]
    folds = train.groupBy("origin").agg(F.count(F.lit(1)).alias("n_train")).select(
        F.col("origin").alias("model"), "origin", F.lit(1).alias("fold"), "n_train", same[0].alias("mean"), same[1].alias("std"))
    return fit_fold_svms(train.select("origin", F.lit(0).alias("period"), "label", "features"), folds, iterations, reg, step, max_group_rows)


def fit_fold_svms(rows: DataFrame, folds: DataFrame, iterations: int = ITERATIONS, reg: float = REG, step: float = STEP,
                  max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """One linear SVM per fold (model, origin, fold, n_train, mean, std), named by its ``model`` in the column ``origin``.

    A fold trains on the rows (origin, period, label, features) of its origin with a period before
    ``fold``, standardised with its own mean and deviation. Rows are neither copied per fold nor gathered.
    While weights stay within a radius of where they were, a row further than that from
    its margin keeps its part in the gradient, so tasks sum up such rows where they lie. Only the others go
    to the task that trains the fold. It takes steps until the weights leave the radius; then rows are
    screened anew around the new weights. The result is that of ``svm_weights`` over all rows.
    Only the folds' means, deviations and weights pass through the driver.
    """
    state = {f["model"]: {**f.asDict(), "weights": [0.0] * N_FEATURES, "steps": 0, "radius": 0.0} for f in folds.collect()}
    schema = f"{MODEL_SCHEMA}, steps int, radius double"
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    models = None
    while state or models is None:
        screened = rows.select("origin", "period", F.col("label").cast("int").alias("label"), "features").mapInArrow(
            _screening(state, max_group_rows), "model string, label int, features array<double>")
        # Few rows are left but as many models to train as before, so tasks are not merged by size.
        trained = materialize(screened.repartition(tasks, "model").groupBy("model").applyInArrow(
            _training(state, iterations, reg, step, max_group_rows), schema), "fold-models")
        done = trained.where(F.col("steps") == iterations).select("origin", "n_train", "n_late", "weights")
        models = done if models is None else models.unionByName(done)
        state = {m["origin"]: {**state[m["origin"]], **m.asDict(), "origin": state[m["origin"]]["origin"]}
                 for m in trained.where(F.col("steps") < iterations).collect()}
    return models


def _screening(state: dict, max_group_rows: int):
    """Per fold: the rows whose part in the gradient may change, and one row of sums over the others, without a label."""
    by_origin: dict = {}
    for name, f in state.items():
        std = np.array([s or np.inf for s in f["std"]])  # a feature without spread becomes 0
        by_origin.setdefault(f["origin"], []).append(
            (name, f["fold"], np.array(f["mean"]), std, np.array(f["weights"]), f["radius"], f["n_train"] <= max_group_rows))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= CHUNK:
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held)

    def out(name: str, label: list | np.ndarray, features: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
        return pa.record_batch([pa.array([name] * len(features), pa.string()), pa.array(label, pa.int32()),
                                pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))], ["model", "label", "features"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for table in chunks(batches):
            origin = table["origin"].combine_chunks().dictionary_encode()
            group, period = origin.indices.to_numpy(), table["period"].to_numpy()
            order = np.lexsort((period, group))
            group, period, late, x = group[order], period[order], table["label"].to_numpy()[order] == 1, _matrix(table["features"])[order]
            for i, name_of in enumerate(origin.dictionary.to_pylist()):
                first, last = np.searchsorted(group, [i, i + 1])
                for name, fold, mean, std, w, radius, whole in by_origin.get(name_of, ()):
                    end = first + np.searchsorted(period[first:last], fold)
                    if end == first:
                        continue
                    z, is_late = (x[first:end] - mean) / std, late[first:end]
                    if whole:
                        yield out(name, is_late.astype(np.int32), z)
                        continue
                    y = np.where(is_late, 1.0, -1.0)
                    margin = y * (z @ w)
                    with np.errstate(divide="ignore"):
                        away = np.abs(1.0 - margin) / np.sqrt(np.einsum("ij,ij->i", z, z))
                    # The least distance allows for rounding.
                    unsure = away <= radius + 1e-9 if radius else np.zeros(len(z), bool)
                    part = np.concatenate([[len(z), is_late.sum()], (y * ((margin < 1.0) & ~unsure)) @ z,
                                           np.bincount(np.searchsorted(RADII, away), minlength=len(RADII) + 1)])
                    sums[name] = sums.get(name, 0.0) + part
                    if unsure.any():
                        yield out(name, is_late[unsure].astype(np.int32), z[unsure])
        for name, part in sums.items():
            yield out(name, [None], part[None, :])

    return run


def _training(state: dict, iterations: int, reg: float, step: float, max_group_rows: int):
    """The steps of one fold for which its screened rows suffice, and the radius to screen with next."""
    weights_of = {name: (np.array(f["weights"]), f["steps"], f["radius"]) for name, f in state.items()}

    def run(key, rows):
        name = key[0].as_py()
        start, steps, radius = weights_of[name]
        summed = rows["label"].is_null()
        own, parts = rows.filter(pc.invert(summed)), rows.filter(summed)
        late = own["label"].to_numpy() == 1
        x, y = _matrix(own["features"]) if len(own) else np.zeros((0, N_FEATURES)), np.where(late, 1.0, -1.0)
        if len(parts) == 0:
            n, n_late, w, steps = len(late), late.sum(), svm_weights(x, y, iterations, reg, step), iterations
        else:
            n, n_late, *rest = _matrix(parts["features"]).sum(axis=0)
            sure, counts = np.array(rest[:N_FEATURES]), np.cumsum(rest[N_FEATURES:])
            w = start
            while steps < iterations and np.linalg.norm(w - start) <= radius:
                steps += 1
                w = svm_step(w, steps, sure + gradient(x, y, w), n, reg, step)
            moved = np.linalg.norm(w - start)
            # Rows come nearer by no more than the weights have moved.
            room = np.append(0.0, RADII)[np.searchsorted(counts[:-1], 10 * max_group_rows, "right")]
            radius = max(0.0, min(room - moved, 2 * moved if radius else moved / 2))
        return pa.table({"origin": pa.array([name], pa.string()), "n_train": [int(n)], "n_late": [int(n_late)], "weights": [w.tolist()],
                         "steps": pa.array([steps], pa.int32()), "radius": [float(radius)]})

    return run


def fit_svms_together(train: DataFrame, iterations: int = ITERATIONS, reg: float = REG, step: float = STEP,
                      tasks: int | None = None) -> DataFrame:
    """The same SVM update in one job: tasks keep their share of the rows in memory and add up their gradients at every step.

    Should an executor be lost, Spark starts all the tasks anew. Memory holds ten numbers per row, over all tasks.
    """
    tasks = tasks or train.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches), _ROWS)
        own = held["origin"].to_pylist()
        x = held["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
        late = held["label"].to_numpy() == 1
        y = np.where(late, 1.0, -1.0)
        context = BarrierTaskContext.get()
        gather = lambda part: context.allGather(json.dumps(part))
        origins = sorted(set().union(*map(json.loads, gather(sorted(set(own))))))
        place = {o: i for i, o in enumerate(origins)}
        group = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
        order = np.argsort(group, kind="stable")  # one stretch of rows per origin
        group, x, y, late = group[order], x[order], y[order], late[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))

        def total(values: np.ndarray) -> np.ndarray:
            """Sums per origin over the rows of all tasks; added in one order, so every task gets the same."""
            sums = np.zeros((len(origins), values.shape[1]))
            if len(first):
                sums[group[first]] = np.add.reduceat(values, first)
            return np.sum([json.loads(s) for s in gather(sums.tolist())], axis=0).reshape(sums.shape)

        n, n_late = total(np.stack([np.ones(len(y)), late], axis=1)).T
        weights = np.zeros((len(origins), N_FEATURES))
        for t in range(1, iterations + 1):
            eta = step / np.sqrt(t)
            active = y * (x * weights[group]).sum(axis=1) < 1.0
            weights = (1.0 - eta * reg) * weights + eta / n[:, None] * total((y * active)[:, None] * x)
        if context.partitionId() == 0:
            yield pa.record_batch([pa.array(origins, pa.string()), pa.array(n.astype(np.int64)), pa.array(n_late.astype(np.int64)),
                                   pa.array(weights.tolist(), pa.list_(pa.float64()))], ["origin", "n_train", "n_late", "weights"])

    rows = train.select("origin", F.col("label").cast("int").alias("label"), "features")
    return rows.repartition(tasks).mapInArrow(run, MODEL_SCHEMA, barrier=True)


def fit_svms_distributed(train: DataFrame, iterations: int = ITERATIONS, reg: float = REG,
                         step: float = STEP) -> DataFrame:
    """The same SVM update with the gradient summed by Spark at every step.

    Only the per-origin weight vectors (nine numbers each) travel to the
    driver between steps.
    """
    spark = train.sparkSession
    rows = train.select("origin", F.when(F.col("label") == 1, 1.0).otherwise(-1.0).alias("y"), "features")
    stats = rows.groupBy("origin").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("y") > 0).alias("n_late")).collect()
    n = {r["origin"]: r["n"] for r in stats}
    weights = {o: np.zeros(N_FEATURES) for o in n}
    for t in range(1, iterations + 1):
        eta = step / np.sqrt(t)
        current = spark.createDataFrame([(o, w.tolist()) for o, w in weights.items()],
                                        "origin string, w array<double>")
        margin = F.aggregate(F.zip_with("w", "features", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        active = rows.join(F.broadcast(current), "origin").where(F.col("y") * margin < 1.0)
        sums = active.groupBy("origin").agg(
            *[F.sum(F.col("y") * F.get("features", i)).alias(f"g{i}") for i in range(N_FEATURES)]).collect()
        grads = {r["origin"]: np.array([r[f"g{i}"] for i in range(N_FEATURES)]) for r in sums}
        for o in weights:
            weights[o] = (1.0 - eta * reg) * weights[o] + (eta / n[o]) * grads.get(o, np.zeros(N_FEATURES))
    out = [(r["origin"], r["n"], r["n_late"], weights[r["origin"]].tolist()) for r in stats]
    return spark.createDataFrame(out, MODEL_SCHEMA)


def margin_of(weights: str = "weights", features: str = "features") -> F.Column:
    return F.aggregate(F.zip_with(weights, features, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Margin and 0/1 prediction for test and score rows; without a model both are 0."""
    scored = rows.where(F.col("kind").isin("test", "score")).join(
        sized_broadcast(models.select("origin", "weights")), "origin", "left")
    margin = F.coalesce(margin_of(), F.lit(0.0))
    return scored.select("flight_id", "origin", "kind", "label", margin.alias("margin")).withColumn(
        "prediction", F.when(F.col("margin") > 0, 1).otherwise(0).cast("int"))


def test_auc(predictions: DataFrame, origins: DataFrame) -> DataFrame:
    """Per modelled origin: test rows, positives, negatives and (TPR + TNR) / 2 of the 0/1 predictions."""
    test = predictions.where(F.col("kind") == "test")
    per = test.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 (F.col("tp") / F.col("n_pos") + F.col("tn") / F.col("n_neg")) / 2.0)
    return (origins.join(per, "origin", "left")
            .select("origin", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_test", "n_pos", "n_neg")], auc.alias("auc")))


def scheduled_scores(schedule: DataFrame, history: DataFrame, predictions: DataFrame, auc: DataFrame) -> DataFrame:
    """Every scheduled flight: has_history, its 0/1 prediction and score = prediction × origin AUC (else 0)."""
    with_history = history.select("origin").distinct().select("origin", F.lit(True).alias("has_history"))
    preds = predictions.where(F.col("kind") == "score").select("flight_id", "prediction")
    return (schedule.select("flight_id", "origin").distinct()
            .join(sized_broadcast(persisted(with_history)), "origin", "left")
            .join(preds, "flight_id", "left")
            .join(sized_broadcast(auc.select("origin", "auc")), "origin", "left")
            .select("flight_id", "origin", F.coalesce("has_history", F.lit(False)).alias("has_history"),
                    F.when(F.col("has_history"), F.col("prediction")).cast("int").alias("prediction"),
                    F.when(F.col("has_history") & F.col("auc").isNotNull() & F.col("prediction").isNotNull(),
                           F.col("prediction") * F.col("auc")).otherwise(F.lit(0.0)).cast("double").alias("score")))


def cold_start_flights(scores: DataFrame, models: DataFrame, auc: DataFrame) -> DataFrame:
    """Scheduled flights scored 0.0 for want of a usable model, with the reason.

    'no_history': the origin has no historic flight; 'no_training_rows': it
    has history but no training row fell to it; 'no_auc': its test rows lack
    a late or an on-time flight, so the AUC is undefined.
    """
    has_model = models.select("origin", F.lit(True).alias("has_model"))
    usable = auc.select("origin", F.col("auc").isNotNull().alias("has_auc"))
    reason = (F.when(~F.col("has_history"), F.lit("no_history"))
              .when(~F.coalesce(F.col("has_model"), F.lit(False)), F.lit("no_training_rows"))
              .when(~F.coalesce(F.col("has_auc"), F.lit(False)), F.lit("no_auc")))
    return (scores.join(sized_broadcast(materialize(has_model, "origin-models")), "origin", "left")
            .join(sized_broadcast(materialize(usable, "origin-auc")), "origin", "left")
            .select("flight_id", "origin", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
