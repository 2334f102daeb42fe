"""Tests of many attributes of a table at once: what an outcome depends on, and whether a mix has shifted.

Factors are named SQL expressions. Every factor is counted by value in one aggregation with partial sums
before its shuffle; the tests then see one row per group, factor and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_tail
from quarry.operators.significance import BY, divergence_term, moved_half


def _factor_values(rows: DataFrame, by: Sequence[str], factors: dict[str, str], counted: Column) -> DataFrame:
    """(by, factor, value, counted): each row once per factor."""
    values = [F.struct(F.lit(name).alias("factor"), F.expr(value).cast("string").alias("value"))
              for name, value in factors.items()]
    return rows.select(*by, counted.alias("counted"), F.explode(F.array(*values)).alias("f")).select(
        *by, "f.factor", "f.value", "counted")


def outcome_factors(rows: DataFrame, factors: dict[str, str], outcome: Column, by: Sequence[str] = BY) -> DataFrame:
    """Per group and factor, tests of whether a yes-or-no ``outcome`` depends on the factor's value.

    Pearson's chi-square and the G statistic, with Yates' correction where there is one
    degree of freedom; ``strength`` is √(chi_square / n). An outcome that never varies, or
    a factor with one value, gives dof 0, statistics 0 and p-values 1.
    """
    counts = _factor_values(rows, by, factors, outcome).groupBy(*by, "factor", "value").agg(
        F.count_if(F.col("counted")).alias("yes"), F.count_if(~F.col("counted")).alias("no"))
    whole = Window.partitionBy(*by, "factor")
    n_yes, n_no = F.sum("yes").over(whole), F.sum("no").over(whole)
    table = counts.withColumns({"n_yes": n_yes, "n_no": n_no, "levels": F.count("*").over(whole)})
    table = table.withColumn("dof", F.when((F.col("n_yes") > 0) & (F.col("n_no") > 0), F.col("levels") - 1).otherwise(0))

    def part(lam: float) -> Column:
        terms = []
        for cell, total in (("yes", "n_yes"), ("no", "n_no")):
            expected = (F.col("yes") + F.col("no")) * F.col(total).cast("double") / (F.col("n_yes") + F.col("n_no"))
            observed = F.col(cell).cast("double")
            observed = F.when(F.col("dof") == 1, moved_half(observed, expected)).otherwise(observed)
            terms.append(divergence_term(observed, expected, lam))
        return F.sum(F.when(F.col("dof") > 0, terms[0] + terms[1]).otherwise(0.0))

    tested = table.groupBy(*by, "factor").agg(
        F.sum(F.col("yes") + F.col("no")).alias("n"), F.count("*").alias("levels"), F.max("dof").cast("int").alias("dof"),
        part(1.0).alias("chi_square"), part(0.0).alias("g_stat"))
    tail = lambda statistic: F.when(F.col("dof") == 0, 1.0).otherwise(chi2_upper_tail(F.col(statistic), F.col("dof")))
    return tested.select(*by, "factor", "n", "levels", "dof", "chi_square", tail("chi_square").alias("p_value"),
                         "g_stat", tail("g_stat").alias("g_p_value"),
                         F.sqrt(F.col("chi_square") / F.col("n")).alias("strength"))


def mix_shift(past: DataFrame, current: DataFrame, factors: dict[str, str], by: Sequence[str] = BY,
              lam: float = 1.0, ddof: int = 0) -> DataFrame:
    """Per factor and group present in both tables, whether ``current`` still has the mix of values of ``past``.

    ``unseen`` rows hold a value that the group's past lacks; the other ``n`` are compared with
    the past shares by a power divergence with parameter ``lam``. Statistic and p-value are
    null without such rows, without a degree of freedom, or where the statistic is infinite.
    """
    both = _factor_values(past, by, factors, F.lit(False)).unionByName(
        _factor_values(current, by, factors, F.lit(True)))
    counts = both.groupBy(*by, "factor", "value").agg(
        F.count_if(~F.col("counted")).alias("before"), F.count_if(F.col("counted")).alias("now"))
    whole, known = Window.partitionBy(*by, "factor"), F.col("before") > 0
    table = counts.withColumns({"n": F.sum(F.when(known, F.col("now")).otherwise(0)).over(whole),
                                "n_before": F.sum("before").over(whole)})
    expected = F.col("n") * (F.col("before").cast("double") / F.col("n_before"))
    compared = known & (F.col("n") > 0)
    term = F.when(compared, divergence_term(F.col("now").cast("double"), expected, lam))
    tested = table.groupBy(*by, "factor").agg(
        F.max("n").alias("n"), F.sum(F.when(known, 0).otherwise(F.col("now"))).alias("unseen"),
        F.count_if(known).alias("levels"), F.sum("now").alias("rows_now"),
        F.when(F.count_if(compared & term.isNull()) == 0, F.sum(term)).alias("statistic"))
    dof = (F.col("levels") - 1 - ddof).cast("int")
    out = tested.where("levels > 0 AND rows_now > 0").select(
        *by, "factor", "n", "unseen", "levels", F.when(dof >= 1, F.col("statistic")).alias("statistic"), dof.alias("dof"))
    return out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("dof")))
