"""Flight jobs over ``<folder>/flight_history.parquet`` and ``<folder>/flight_schedule.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import flights as FL
from quarry.operators import models as M
from quarry.operators.factors import mix_shift, outcome_factors
from quarry.operators.grouping import sum_by_key
from quarry.plans import delay_backtest
from quarry.plans.flight_ranking import FlightModelRun
from quarry.session import materialize, scratch_path
from quarry.sources.flights import union_flights
from quarry.sources.libsvm import read_libsvm
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table

# Attributes known before departure, as SQL expressions, whose mix is compared between history and schedule.
MIX_FACTORS = {"hour": "sched_dep_time div 100",
               **{c: c for c in ("dow", "airline", "dest", "plane_model", "seat_configuration")}}
# Those that late departure may depend on.
DELAY_FACTORS = {**MIX_FACTORS, "month": "month", "dom": "dom"}
FACTOR_COLUMNS = ("origin", "sched_dep_time", "month", "dom", "dow", "airline", "dest", "plane_model", "seat_configuration")


def _history(spark, folder):
    return read_table(spark, folder, "flight_history")


def _schedule(spark, folder):
    return read_table(spark, folder, "flight_schedule")


def _both(spark, folder):
    return union_flights(_history(spark, folder), _schedule(spark, folder))


def _run(spark, folder) -> FlightModelRun:
    return FlightModelRun(_history(spark, folder), _schedule(spark, folder))


def delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    return FL.delay_labels(_history(spark, folder))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return FL.category_codes(_both(spark, folder))


def flight_features(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flight_features(_both(spark, folder))


def training_vectors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Feature lines per flight, also written as text with one folder per origin and kind."""
    lines = materialize(FL.training_vectors(FL.flight_features(_both(spark, folder))), "vector-lines")
    write_lines(lines, output or scratch_path(spark, "training-vectors"), partition_by=["origin", "kind"])
    return lines


def vector_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Vector files as another program would read them: rows, late rows and mean features of each kind, to compare with the tables.

    Labels of rows to be scored are flight ids, so only training rows have a late share.
    """
    path = scratch_path(spark, "training-vectors")
    training_vectors(spark, folder, path)
    parts = []
    for kind in ("train", "score"):
        rows = read_libsvm(spark, f"{path}/*/kind={kind}")
        late = F.count_if(F.col("label") == 1) if kind == "train" else F.lit(None).cast("long")
        parts.append(rows.agg(F.lit(kind).alias("kind"), F.count("*").alias("vectors"), late.alias("late"),
                              F.array(*[F.avg(F.get("features", F.lit(i))) for i in range(M.N_FEATURES)]).alias("means")))
    return parts[0].unionByName(parts[1])


def airline_taxi_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes that each airline's flights queued on the way out of each airport, of totals above one; texts that are no numbers are skipped."""
    return sum_by_key(FL.distinct_flights(_history(spark, folder), "origin", "airline", "taxi_time_out"), ["origin", "airline"], "taxi_time_out", min_total=2)


def origin_run_list(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    return FL.origin_run_list(_both(spark, folder), n)


def origin_airline_taxi_totals(spark: SparkSession, folder: str) -> DataFrame:
    return FL.origin_airline_taxi_totals(_history(spark, folder))


def origin_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FL.origin_delay_summary(_history(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return FL.approx_delay_quantiles(_history(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    origins = M.modelled_origins(history, _schedule(spark, folder))
    flights = FL.distinct_flights(history, "origin")
    return M.train_test_split(flights, origins).select("flight_id", "origin", "is_train")


def origin_feature_scalers(spark: SparkSession, folder: str) -> DataFrame:
    return M.scaler_table(_run(spark, folder).scalers)


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).standardized


def origin_svm_models(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).models.select("origin", "n_train", "n_late", "weights")


def flight_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).predictions


def origin_test_auc(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).auc


def scheduled_flight_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).scores


def cold_start_flights(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return M.cold_start_flights(run.scores, run.models, run.auc)


def rank_scheduled_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).ranked()


def load_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder)


def monthly_delay_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return delay_backtest.monthly_delay_backtest(_history(spark, folder), _schedule(spark, folder))


def monthly_ranking_gains(spark: SparkSession, folder: str) -> DataFrame:
    return delay_backtest.monthly_ranking_gains(_history(spark, folder), _schedule(spark, folder))


def flight_factor_tests(spark: SparkSession, folder: str) -> DataFrame:
    """What late departure depends on at each origin."""
    flights = FL.distinct_flights(_history(spark, folder), *FACTOR_COLUMNS, "dep_delay", "cancelled")
    return outcome_factors(flights, DELAY_FACTORS, FL.late_label() == 1)


def schedule_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each origin's scheduled flights have the mix of its history."""
    return mix_shift(*[FL.distinct_flights(table(spark, folder), *FACTOR_COLUMNS) for table in (_history, _schedule)],
                     MIX_FACTORS)
