"""Flight preparation: labels, category codes, feature vectors and per-origin summaries.

Historic rows may be delivered twice, but two rows with one flight_id are
identical, so "distinct flights" is a distinct over the needed columns:
Spark removes copies with a partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import digits_value, is_positive_digits, signed_integer
from quarry.operators.joins import sized_broadcast
from quarry.session import persisted

NOT_CANCELLED = ("0", "NA")

# Dictionaries of category codes and the flight columns each one numbers.
DICTIONARIES = (
    ("airline", ("airline",)),
    ("airport", ("origin", "dest")),
    ("plane", ("plane_model",)),
    ("seat", ("seat_configuration",)),
)

# The nine features, in model order, and the dictionary behind each coded one.
FEATURE_NAMES = ("dep_hour", "month", "dom", "dow", "airline", "dest", "plane_model",
                 "seat_configuration", "distance")
CODED = (("airline", "airline"), ("dest", "airport"), ("plane_model", "plane"), ("seat_configuration", "seat"))


def distinct_flights(flights: DataFrame, *cols: str) -> DataFrame:
    """One row per flight_id with the given columns (copies of a flight are identical)."""
    return flights.select("flight_id", *[c for c in cols if c != "flight_id"]).distinct()


def not_cancelled() -> F.Column:
    return F.coalesce(F.col("cancelled").isin(*NOT_CANCELLED), F.lit(False))


def late_label() -> F.Column:
    """1 when dep_delay is all digits and above zero and the flight was not cancelled, else 0."""
    return F.when(is_positive_digits("dep_delay") & not_cancelled(), 1).otherwise(0).cast("int")


def delay_value() -> F.Column:
    """The integer delay of a flight that was not cancelled and whose delay is '-'? digits; else null."""
    return F.when(not_cancelled(), signed_integer("dep_delay"))


def delay_labels(history: DataFrame) -> DataFrame:
    """One row per historic flight with its late label."""
    return (distinct_flights(history, "origin", "dep_delay", "cancelled")
            .select("flight_id", "origin", late_label().alias("label")))


def category_codes(flights: DataFrame, dictionaries=DICTIONARIES) -> DataFrame:
    """(dictionary, value, code): each dictionary's distinct values numbered from 1 in byte order."""
    entries = [F.struct(F.lit(name).alias("dictionary"), F.col(c).alias("value"))
               for name, cols in dictionaries for c in cols]
    values = (flights.select(F.explode(F.array(*entries)).alias("e"))
              .select("e.dictionary", "e.value")
              .where(F.col("value").isNotNull())
              .distinct())
    return values.withColumn(
        "code", F.row_number().over(Window.partitionBy("dictionary").orderBy("value")).cast("int"))


def encode_categories(df: DataFrame, codes: DataFrame, columns=CODED) -> DataFrame:
    """Add ``<column>_code`` for each coded column; a value without a code stops the job."""
    out = df
    for column, dictionary in columns:
        lookup = codes.where(F.col("dictionary") == dictionary).select(
            F.col("value").alias(f"__{column}"), F.col("code").alias(f"{column}_code"))
        out = out.join(sized_broadcast(lookup), F.col(column).eqNullSafe(F.col(f"__{column}")), "left").drop(
            f"__{column}")
        out = out.withColumn(f"{column}_code", F.when(
            F.col(column).isNotNull() & F.col(f"{column}_code").isNull(),
            F.raise_error(F.concat(F.lit(f"no {dictionary} code for value: "), F.col(column)))
        ).otherwise(F.col(f"{column}_code")))
    return out


def feature_vector() -> F.Column:
    """The nine model features as an array of doubles (departure HHMM / 100, calendar, codes, distance)."""
    return F.array(
        (F.col("sched_dep_time") / F.lit(100.0)).cast("double"),
        F.col("month").cast("double"), F.col("dom").cast("double"), F.col("dow").cast("double"),
        F.col("airline_code").cast("double"), F.col("dest_code").cast("double"),
        F.col("plane_model_code").cast("double"), F.col("seat_configuration_code").cast("double"),
        F.col("distance").cast("double"))


def flight_features(flights: DataFrame, codes: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct flight of the stacked table: origin, scheduled flag, label, features and the columns ``keep``.

    ``flights`` carries the ``scheduled`` flag; codes default to those built over it.
    """
    codes = persisted(category_codes(flights) if codes is None else codes)
    rows = distinct_flights(flights, "origin", "scheduled", "dep_delay", "cancelled", "sched_dep_time", "month",
                            "dom", "dow", "airline", "dest", "plane_model", "seat_configuration", "distance", *keep)
    coded = encode_categories(rows, codes)
    return coded.select("flight_id", "origin", "scheduled",
                        F.when(~F.col("scheduled"), late_label()).cast("int").alias("label"),
                        feature_vector().alias("features"), *keep)


def libsvm_line(label: F.Column, features: str = "features", size: int = 9) -> F.Column:
    """'label 1:v1 … n:vn' with six decimals per value."""
    parts = [F.format_string(f"{i + 1}:%.6f", F.get(F.col(features), i)) for i in range(size)]
    return F.concat_ws(" ", label, *parts)


def training_vectors(features: DataFrame) -> DataFrame:
    """Text lines per flight: the late label for history rows, the flight id for scheduled rows."""
    label = F.when(F.col("scheduled"), F.col("flight_id").cast("string")).otherwise(F.col("label").cast("string"))
    return features.select(
        "origin", F.when(F.col("scheduled"), "score").otherwise("train").alias("kind"), "flight_id",
        libsvm_line(label).alias("line"))


def first_in_text_order(values: DataFrame, column: str, n: int, name: str) -> DataFrame:
    """The first ``n`` distinct values in byte order of their text, numbered from 1.

    The cut is the feature: at most ``n`` rows ever reach the final numbering.
    """
    text = F.col(column).cast("string")
    kept = values.select(column).distinct().orderBy(text).limit(n)
    return kept.select(F.row_number().over(Window.orderBy(text)).cast("int").alias("position"),
                       F.col(column).alias(name))


def origin_run_list(flights: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` airport codes (origins and destinations of both files) in text order."""
    airports = flights.select(F.explode(F.array("origin", "dest")).alias("airport")).where(
        F.col("airport").isNotNull())
    return first_in_text_order(airports, "airport", n, "airport")


def origin_airline_taxi_totals(history: DataFrame) -> DataFrame:
    """Per (origin, airline): distinct flights and the sum of distinct all-digit taxi-in times."""
    rows = distinct_flights(history, "origin", "airline", "taxi_time_in")
    return (rows.groupBy("origin", "airline")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum_distinct(digits_value("taxi_time_in")).cast("bigint").alias("taxi_in_total")))


def origin_delay_summary(history: DataFrame) -> DataFrame:
    """Per origin: flights, late count and share, cancellations, and mean delay of usable delays."""
    rows = distinct_flights(history, "origin", "dep_delay", "cancelled")
    return (rows.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum(late_label()).cast("bigint").alias("late"),
                 F.count_if(F.col("cancelled") == "1").alias("cancelled"),
                 F.count(delay_value()).alias("delayed_flights"),
                 F.avg(delay_value()).alias("mean_delay"))
            .select("origin", "flights", "late", (F.col("late") / F.col("flights")).alias("late_share"),
                    "cancelled", "delayed_flights", "mean_delay"))


def delay_sample(history: DataFrame, *cols: str) -> DataFrame:
    """Distinct flights with a usable delay: (flight_id, origin, *cols, delay)."""
    rows = distinct_flights(history, "origin", "dep_delay", "cancelled", *cols)
    return (rows.select("flight_id", "origin", *cols, delay_value().alias("delay"))
            .where(F.col("delay").isNotNull()))


def approx_delay_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin: sample size and approximate 50th, 90th and 99th percentile delays."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (delay_sample(history).groupBy("origin")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("origin", "n", F.get("q", 0).cast("bigint").alias("p50"),
                    F.get("q", 1).cast("bigint").alias("p90"), F.get("q", 2).cast("bigint").alias("p99")))
