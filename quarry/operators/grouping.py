"""Grouping helpers shared by the pipelines: tolerant sums and run lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.flights import first_in_text_order
from quarry.operators.joins import join_keys


def sum_by_key(df: DataFrame, keys: list[str], value: str, min_total: int | None = None) -> DataFrame:
    """Per key, the sum of ``value`` read as an integer; values that are not integers are skipped.

    ``min_total`` keeps only totals of at least that. Spark sums partially before the shuffle.
    """
    total = df.groupBy(*keys).agg(F.sum(F.col(value).cast("string").try_cast("bigint")).alias("total"))
    total = total.where(F.col("total").isNotNull())
    return total.where(F.col("total") >= min_total) if min_total is not None else total


def limit_groups(df: DataFrame, key: str, n: int = 100_000) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among the first ``n`` distinct keys in text order.

    This throttles a run to part of the keys; the kept keys are joined back as
    a key table, broadcast only when their count allows.
    """
    kept = first_in_text_order(df.select(key), key, n, key).select(key)
    return join_keys(df, kept, key, "left_semi")
