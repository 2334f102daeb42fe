"""Backtest of the late-departure classifiers: each month is foreseen from the months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import flights as FL
from quarry.operators import models as M
from quarry.operators.joins import sized_broadcast
from quarry.operators.ranking import roc_auc, running_totals
from quarry.session import materialize
from quarry.sources.flights import union_flights

# A margin must exceed this for a late prediction, so that rounding around zero decides nothing.
MARGIN = 1e-9


def foreseen_flights(history: DataFrame, schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each past flight's margin under a model of its origin's earlier months, and all past flights.

    An origin and the month to foresee are one fold. A flight is a test row of its own month's
    fold and a training row of the folds of all later months; one training job fits all folds
    at once and holds each flight once. Category codes come from both tables, as in the models that score scheduled flights.
    """
    both = union_flights(history, schedule)
    features = FL.flight_features(both.where("NOT scheduled"), FL.category_codes(both), keep=("year", "month"))
    flights = materialize(features.withColumn("period", F.col("year") * 12 + F.col("month") - 1), "backtest-flights")
    folds = materialize(M.fit_fold_scalers(flights), "backtest-folds")
    models = materialize(M.fit_fold_svms(flights, folds), "backtest-models")

    # The model functions group by ``origin``; here it names the fold.
    rows = flights.select("flight_id", F.concat_ws("/", "period", "origin").alias("origin"), F.lit("test").alias("kind"), "label", "features")
    scalers = folds.select(F.col("model").alias("origin"), "mean", "std")
    tested = M.standardize(rows, scalers).join(sized_broadcast(models), "origin")
    return tested.select("flight_id", "origin", "label", "n_train", M.margin_of().alias("margin")), flights


def monthly_delay_backtest(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per origin and past month with earlier flights: how well a model of the earlier months foresaw it."""
    tested, _ = foreseen_flights(history, schedule)
    late, foreseen = F.col("label") == 1, F.col("margin") > MARGIN
    counts = tested.groupBy("origin").agg(
        F.max("n_train").alias("n_train"), F.count("*").alias("n_test"), F.count_if(late).alias("late"),
        F.count_if(foreseen).alias("predicted_late"), F.count_if(late & foreseen).alias("hits"))
    on_time = F.col("n_test") - F.col("late")
    passed = on_time - (F.col("predicted_late") - F.col("hits"))
    fold = F.split("origin", "/", 2)
    period = fold[0].cast("int")
    return counts.select(
        fold[1].alias("origin"), F.floor(period / 12).cast("int").alias("year"), (period % 12 + 1).cast("int").alias("month"),
        "n_train", "n_test", "late", "predicted_late", "hits",
        ((F.try_divide("hits", "late") + F.try_divide(passed, on_time)) / 2).alias("auc"))


def monthly_ranking_gains(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per past month and tenth of its flights, ranked by foreseen risk over all origins: how many were late.

    Flights of origins without earlier months come last. ``found`` is the share of the month's late
    flights in this and earlier tenths, ``auc`` how well the whole month was ranked.
    """
    tested, flights = foreseen_flights(history, schedule)
    first = flights.agg(F.min("period")).first()[0]
    margins = tested.select("flight_id", F.round("margin", 9).alias("margin"))
    risk = F.coalesce("margin", F.lit(float("-inf")))
    months = materialize(flights.where(F.col("period") > F.lit(first)).join(margins, "flight_id", "left")
                         .select("period", "flight_id", "label", risk.alias("risk")), "foreseen-months")
    order = F.struct((-F.col("risk")).alias("r"), (-F.col("flight_id")).alias("f"))
    placed = running_totals(months.select("period", "label", order.alias("place"), F.lit(1).alias("one")), ["period"], "place", ["one"])
    sizes = months.groupBy("period").agg(F.count("*").alias("n"))
    tenth = F.ceil(10 * (F.col("before_one") + 1) / F.col("n")).cast("int")
    tenths = placed.join(F.broadcast(sizes), "period").groupBy("period", tenth.alias("tenth")).agg(
        F.count("*").alias("flights"), F.count_if(F.col("label") == 1).alias("late"))
    whole = Window.partitionBy("period")
    found = F.try_divide(F.sum("late").over(whole.orderBy("tenth")), F.sum("late").over(whole))
    return tenths.withColumn("found", found).join(F.broadcast(roc_auc(months, "risk", "label", ["period"])), "period").select(
        F.floor(F.col("period") / 12).cast("int").alias("year"), (F.col("period") % 12 + 1).cast("int").alias("month"), "tenth",
        "flights", "late", (F.col("late") / F.col("flights")).alias("late_share"), "found", "auc")
