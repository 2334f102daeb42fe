"""Global ranks without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def global_rank(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order) at any size.

    Rows are range-partitioned and sorted on the order, numbered inside each
    partition, and shifted by the row counts of the partitions before them.
    The partitioned table is written once so both uses see the same split.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = (df.repartitionByRange(n, *order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))))
    parted = materialize(parted, "ranked")
    counts = parted.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("__offset"))
    return (parted.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.coalesce("__offset", F.lit(0)) + F.col("__local")).cast("bigint"))
            .drop("__part", "__local", "__offset"))


def running_totals(rows: DataFrame, by: Sequence[str], value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``before_<column>``: the sum of a column over the rows of the same group with a smaller ``value``.

    ``rows`` has one row per group (``by``) and value, so a group may hold any number of values: groups
    are cut into ranges, summed within each range, and shifted by the sums of the ranges before it.
    """
    n = rows.sparkSession.sparkContext.defaultParallelism
    parted = materialize(rows.repartitionByRange(n, *by, value).withColumn("__part", F.spark_partition_id()), "ranges")
    ranges = parted.groupBy(*by, "__part").agg(*[F.sum(c).alias(f"__{c}") for c in columns])
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(*[F.col(k).alias(f"__key_{k}") for k in by], F.col("__part").alias("__of"),
                           *[F.sum(f"__{c}").over(earlier).alias(f"__{c}") for c in columns])
    below = Window.partitionBy(*by, "__part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(below), F.lit(0)) for c in columns})
    match = F.col("__part") == F.col("__of")
    for k in by:  # a missing key is a group too
        match = match & F.col(k).eqNullSafe(F.col(f"__key_{k}"))
    return local.join(shifts, match).select(
        *rows.columns, *[(F.col(f"before_{c}") + F.coalesce(f"__{c}", F.lit(0))).alias(f"before_{c}") for c in columns])


def roc_auc(rows: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group, rows labelled 1 (``n_pos``) and 0 (``n_neg``), and the area under the ROC curve of ``score``.

    The area is the share of pairs of both labels whose 1 has the higher score; equal scores count
    half. It is null without either label. Rows without score or label take no part.
    """
    counts = rows.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("__score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    won = F.col("pos") * (F.col("before_neg") + F.col("neg") / 2.0)
    per = running_totals(counts, by, "__score", ["neg"]).groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg"), F.sum(won).alias("won"))
    return per.select(*by, "n_pos", "n_neg", F.try_divide("won", F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"))
