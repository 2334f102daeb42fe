"""Contingency tables over any columns: totals per level, expected counts and tests of independence.

Rows are counted once per combination of levels; all else works on those counts. Levels are
those that occur in a group, null included. ``count`` may name a column of ready counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_tail
from quarry.operators.significance import divergence_term, moved_half


def cell_counts(rows: DataFrame, dims: Sequence[str], by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """(by, dims, observed): rows of every combination of levels that occurs; negative counts stop the job."""
    n = F.lit(1) if count is None else F.when(F.col(count) < 0, F.raise_error(F.lit("counts must not be negative"))).otherwise(F.col(count))
    return rows.groupBy(*by, *dims).agg(F.sum(n).cast("long").alias("observed"))


def _level_totals(cells: DataFrame, dims: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per group, dimension (its number ``__dim``) and level, which stands in the dimension's own column."""
    sets = [[*by, d] for d in dims]
    which = reduce(lambda rest, i: F.when(F.grouping(dims[i]) == 0, i).otherwise(rest), range(len(dims)), F.lit(None).cast("int"))
    return cells.groupingSets(sets, *by, *dims).agg(F.sum("observed").alias("total"), which.alias("__dim"))


def margins(rows: DataFrame, dims: Sequence[str], by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """(by, dimension, level, total): totals of each dimension's levels, as text."""
    totals = _level_totals(cell_counts(rows, dims, by, count), dims, by)
    level = reduce(lambda rest, i: F.when(F.col("__dim") == i, F.col(dims[i]).cast("string")).otherwise(rest), range(len(dims)), F.lit(None).cast("string"))
    return totals.select(*by, F.get(F.array(*map(F.lit, dims)), F.col("__dim")).alias("dimension"), level.alias("level"), "total")


def expected_frequencies(rows: DataFrame, dims: Sequence[str], by: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """(by, dims, observed, expected, n, dof) for every combination of a group's levels, those without rows included.

    expected = Π (total of each level) / n^(d − 1), dof = cells − Σ levels + d − 1 for d dimensions.
    """
    cells = cell_counts(rows, dims, by, count)
    totals = _level_totals(cells, dims, by)
    levels = [F.collect_list(F.when(F.col("__dim") == i, F.struct(F.col(d).alias("level"), "total"))).alias(f"__{i}") for i, d in enumerate(dims)]
    grid = totals.groupBy(*by).agg(*levels, F.sum(F.when(F.col("__dim") == 0, F.col("total"))).alias("n"))
    sizes = [F.size(f"__{i}") for i in range(len(dims))]
    grid = grid.withColumn("dof", reduce(Column.__mul__, sizes) - reduce(Column.__add__, sizes) + len(dims) - 1)
    for i in range(len(dims)):
        grid = grid.withColumn(f"__{i}", F.explode(f"__{i}"))
    product = reduce(Column.__mul__, [F.col(f"__{i}.total").cast("double") for i in range(len(dims))])
    expected = F.coalesce(F.try_divide(product, F.pow(F.col("n").cast("double"), F.lit(len(dims) - 1.0))), F.lit(0.0))
    named = [F.col(f"__{i}.level").alias(d) for i, d in enumerate(dims)]
    empty = grid.select(*by, *named, F.lit(0).cast("long").alias("observed"), expected.alias("expected"), "n", "dof")
    # Counts are added to the empty table by grouping, which treats null as a level.
    return (empty.unionByName(cells, allowMissingColumns=True).groupBy(*by, *dims)
            .agg(F.sum("observed").alias("observed"), *[F.max(c).alias(c) for c in ("expected", "n", "dof")]))


def independence_test(rows: DataFrame, dims: Sequence[str], by: Sequence[str] = (), correction: bool = True,
                      lam: float = 1.0, count: str | None = None) -> DataFrame:
    """(by, n, statistic, dof, p_value): are the dimensions mutually independent within each group?

    ``lam`` chooses the power divergence: 1 is Pearson's chi-square, 0 the G statistic. With one
    degree of freedom ``correction`` moves counts half towards their expectation; with none the
    statistic is 0 and p 1. Both are null without rows or where the statistic is infinite.
    """
    table = expected_frequencies(rows, dims, by, count)
    observed, dof = F.col("observed").cast("double"), F.col("dof")
    if correction:
        observed = F.when(dof == 1, moved_half(observed, F.col("expected"))).otherwise(observed)
    term = F.when(F.col("expected") > 0, divergence_term(observed, F.col("expected"), lam))
    per = table.withColumn("term", term).groupBy(*by).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("dof").alias("dof"),
        F.when(F.count_if(F.col("term").isNull()) == 0, F.sum("term")).alias("statistic"))
    statistic = F.when((dof == 0) & (F.col("n") > 0), F.lit(0.0)).otherwise(F.col("statistic"))
    out = per.select(*by, "n", statistic.alias("statistic"), "dof")
    return out.withColumn("p_value", F.when(dof == 0, F.when(F.col("n") > 0, F.lit(1.0))).otherwise(
        chi2_upper_tail(F.col("statistic"), F.greatest(dof, F.lit(1)))))


def category_fit(rows: DataFrame, category: str, by: Sequence[str] = (), shares: Mapping[object, float] | None = None,
                 ddof: int = 0, lam: float = 1.0, count: str | None = None) -> DataFrame:
    """(by, n, statistic, dof, p_value): do the categories of each group occur in the expected shares?

    ``shares`` maps each category to its share; rows of others do not count. Without it, all
    categories that occur in the group are expected equally often. ``ddof`` lowers the degrees of freedom.
    """
    cells = cell_counts(rows, [category], by, count).withColumnRenamed(category, "__category")
    held = F.collect_list(F.struct(F.col("__category").alias("c"), F.col("observed").alias("o")))
    if shares is None:
        grouped = cells.groupBy(*by).agg(F.transform(held, lambda x: F.struct(x["o"].alias("o"), F.lit(1.0).alias("s"))).alias("cells"))
    else:
        of = lambda c: F.coalesce(F.sum(F.when(F.col("__category") == c, F.col("observed"))), F.lit(0))
        grouped = cells.groupBy(*by).agg(F.array(*[F.struct(of(c).alias("o"), F.lit(float(s)).alias("s")) for c, s in shares.items()]).alias("cells"))
    added = lambda field, zero: F.aggregate("cells", zero, lambda total, x: total + x[field])
    grouped = grouped.withColumns({"n": added("o", F.lit(0).cast("long")), "__shares": added("s", F.lit(0.0))})
    terms = F.transform("cells", lambda x: divergence_term(x["o"].cast("double"), F.col("n") * x["s"] / F.col("__shares"), lam))
    statistic = F.when(F.col("n") > 0, F.aggregate(terms, F.lit(0.0), lambda total, t: total + t))
    out = grouped.select(*by, "n", statistic.alias("statistic"), (F.size("cells") - 1 - ddof).alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_upper_tail(F.col("statistic"), F.greatest("dof", F.lit(1)))))
