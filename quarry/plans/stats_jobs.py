"""Statistical-test jobs over ``<folder>/weblog.parquet`` and ``<folder>/flight_history.parquet``.

The web-log tests read the experiment table of each day; the flight tests
compare departure delays per origin between weekdays and weekends, between
airlines, or between times of day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import digits_value
from quarry.operators import contingency as C
from quarry.operators import significance as S
from quarry.operators.bots import bot_set
from quarry.operators.flights import distinct_flights
from quarry.operators.significance import ARM_A_LEVELS, ARM_B_LEVELS
from quarry.operators.user_metrics import experiment_users
from quarry.session import materialize, persisted
from quarry.sources.tables import read_table


def _cells(spark, folder):
    return S.experiment_cells(read_table(spark, folder, "weblog"))


def _delays(spark, folder, *columns):
    return S.flight_delays(read_table(spark, folder, "flight_history"), *columns)


def contingency_margins(spark: SparkSession, folder: str) -> DataFrame:
    return C.margins(_cells(spark, folder), list(S.experiment_domains()), ["day"])


def expected_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    table = S.expected_counts(_cells(spark, folder), ["day"], S.experiment_domains())
    return table.select("day", "arm_a", "arm_b", "action", "observed", "expected")


def independence_test(spark: SparkSession, folder: str) -> DataFrame:
    return S.independence_chi_square(_cells(spark, folder), ["day"], S.experiment_domains()).select(
        "day", "n", "statistic", F.col("dof").cast("int"), "p_value")


def power_divergence_fit(spark: SparkSession, folder: str) -> DataFrame:
    counts = S.landings_per_hour(read_table(spark, folder, "weblog"))
    return S.goodness_of_fit(counts).select("lambda_name", "lambda", "n", "statistic", F.col("dof").cast("int"),
                                        "p_value")


def chi_square_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each origin's distinct flights spread evenly over the days of the week."""
    flights = distinct_flights(read_table(spark, folder, "flight_history"), "origin", "dow")
    return C.category_fit(flights, "dow", ["origin"], shares=dict.fromkeys(range(1, 8), 1)).drop("dof")


def ks_two_sample(spark: SparkSession, folder: str) -> DataFrame:
    return S.ks_two_sample(_delays(spark, folder, "dow"))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return S.mann_whitney(_delays(spark, folder, "dow"))


def rank_sum_test(spark: SparkSession, folder: str) -> DataFrame:
    return S.rank_sum_test(_delays(spark, folder, "dow"))


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    return S.kruskal_wallis(_delays(spark, folder, "airline"))


def friedman_test(spark: SparkSession, folder: str) -> DataFrame:
    return S.friedman_test(_delays(spark, folder, "year", "month", "dom", "sched_dep_time"))


def pooled_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return S.pooled_t_test(_delays(spark, folder, "dow"))


def nested_f_test(spark: SparkSession, folder: str) -> DataFrame:
    return S.nested_f_test(_delays(spark, folder, "airline"))


def wilks_lambda(spark: SparkSession, folder: str) -> DataFrame:
    return S.wilks_lambda(_delays(spark, folder, "airline", "taxi_time_in"))


def airline_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines by how late they leave month after month, and whether their order is consistent (Friedman test over months)."""
    history = read_table(spark, folder, "flight_history")
    delays = S.flight_delays(history, "airline", "year", "month")
    airlines = history.select("airline").distinct()
    months = delays.groupBy("year", "month", "airline").agg(F.avg("delay").alias("value"))
    ranked = persisted(S.block_ranks(months, ["year", "month"], "airline", "value", treatments=airlines.count()))
    test = S.friedman_statistic(ranked, "airline").first()
    figures = [F.lit(test[c] if test["statistic"] is not None else None).cast(kind).alias(c)
               for c, kind in (("statistic", "double"), ("dof", "int"), ("p_value", "double"))]
    totals = delays.groupBy("airline").agg(F.count("*").alias("flights"), F.avg("delay").alias("mean_delay"))
    ranks = ranked.groupBy("airline").agg(F.avg("midrank").alias("mean_rank"))
    return (airlines.join(totals, "airline", "left").join(ranks, "airline", "left")
            .select("airline", F.coalesce("flights", F.lit(0)).alias("flights"), "mean_delay",
                    F.lit(test["blocks"] or 0).cast("long").alias("months"), "mean_rank", *figures))


def origin_operation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether departure delay and taxi times of an origin changed together in the latest year."""
    history = read_table(spark, folder, "flight_history")
    latest = history.agg(F.max("year")).first()[0]
    measures = {"delay": F.col("delay"), "taxi_in": digits_value("taxi_time_in"), "taxi_out": digits_value("taxi_time_out")}
    flights = S.flight_delays(history, "year", "taxi_time_in", "taxi_time_out").select(
        "origin", (F.col("year") == F.lit(latest)).alias("recent"), *[c.alias(m) for m, c in measures.items()]).dropna()
    recent = lambda f, c, of: f(F.when(F.col("recent") == of, F.col(c)))
    means = flights.groupBy("origin").agg(
        recent(F.count, "delay", True).alias("n_recent"), recent(F.count, "delay", False).alias("n_earlier"),
        *[(recent(F.avg, m, True) - recent(F.avg, m, False)).alias(f"{m}_shift") for m in measures])
    test = S.multivariate_test(flights, "recent", list(measures), ["origin"])
    tested = F.col("f").isNotNull()
    return means.join(test, "origin").select(*means.columns, *[F.when(tested, F.col(c)).alias(c) for c in ("wilks_lambda", "f", "p_value")])


def experiment_balance_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether users fell to the experiments' arms in equal shares, whenever they came and whatever brought them."""
    events = read_table(spark, folder, "weblog")
    users = materialize(experiment_users(events, bot_set(events)), "experiment-users")
    tests = {"split_1_2": C.category_fit(users, "arm_a", shares=dict.fromkeys(ARM_A_LEVELS, 1)),
             "split_3_4": C.category_fit(users, "arm_b", shares=dict.fromkeys(ARM_B_LEVELS, 1)),
             "arms": C.independence_test(users, ["arm_a", "arm_b"]),
             **{c: C.independence_test(users, ["arm_a", "arm_b", c]) for c in ("weekday", "hour", "campaign")}}
    known = F.when(F.col("n") > 0, F.col("dof")).cast("int").alias("dof")
    rows = [t.select(F.lit(name).alias("test"), "n", "statistic", known, "p_value") for name, t in tests.items()]
    return reduce(DataFrame.unionByName, rows)
