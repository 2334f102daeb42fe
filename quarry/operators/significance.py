"""Statistical tests over large tables, computed as Spark aggregations.

Every test first reduces the rows to small sufficient statistics (counts,
sums, central moments) per group with partial aggregation before the
shuffle, and only then applies the formula. Rank tests never sort a group's
rows: rows are first counted per (group, value), mid-ranks come from running
sums over ranges of those distinct values, and rank sums are counts times
mid-ranks. A hot group is thus spread over tasks. Tail probabilities are the only Python step, one value per group.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arms import arm_a, arm_b
from quarry.functions.distributions import (chi2_upper_tail, determinant_ratio, f_upper_tail, kolmogorov_upper_tail,
                                            normal_upper_tail, t_two_sided_tail)
from quarry.functions.text import digits_value, trimmed
from quarry.operators.flights import delay_value
from quarry.operators.ranking import running_totals

# The cells of the experiment table: arm of experiment one, arm of
# experiment two, and the funnel action.
ARM_A_LEVELS = (1, 2)
ARM_B_LEVELS = (3, 4)
CELL_ACTIONS = ("landed", "signup", "order")

# The power-divergence family: name and lambda of each statistic.
POWER_DIVERGENCE_LAMBDAS = (
    ("pearson", 1.0),
    ("log-likelihood", 0.0),
    ("freeman-tukey", -0.5),
    ("mod-log-likelihood", -1.0),
    ("neyman", -2.0),
    ("cressie-read", 2.0 / 3.0),
)

BY = ("origin",)

WEEKDAYS = (1, 2, 3, 4, 5)
WEEKEND = (6, 7)

# Departure bands of the Friedman test, by scheduled HHMM time.
MORNING_END = 1200
EVENING_START = 1700


# ---------------------------------------------------------------- contingency


def experiment_cells(events: DataFrame) -> DataFrame:
    """(day, arm_a, arm_b, action) for every event with a valid arm pair and a funnel action.

    Bots and repeated rows count: the table describes traffic as logged.
    """
    action = trimmed("action")
    return (events.where(arm_a().isNotNull() & action.isin(*CELL_ACTIONS))
            .select(F.to_date("tstamp").alias("day"), arm_a().alias("arm_a"), arm_b().alias("arm_b"),
                    action.alias("action")))


def expected_counts(cells: DataFrame, group_keys: list[str], domains: dict[str, tuple]) -> DataFrame:
    """Observed and independence-expected count of every cell of each group's table.

    expected = Π (margin of each dimension) / N^(d − 1) for a d-dimensional
    table with N rows. Empty cells are included with observed 0. All cells are
    counted in one aggregation, so the rows are read once.
    """
    dims = list(domains)
    counted = [F.struct(*[F.lit(v).alias(d) for d, v in zip(dims, levels)],
                        F.count_if(reduce(Column.__and__, [F.col(d) == v for d, v in zip(dims, levels)])).alias("observed"))
               for levels in itertools.product(*domains.values())]
    full = (cells.groupBy(*group_keys).agg(F.array(*counted).alias("cells"))
            .select(*group_keys, F.explode("cells").alias("c")).select(*group_keys, "c.*"))
    n = F.sum("observed").over(Window.partitionBy(*group_keys))
    product = F.lit(1.0)
    for d in dims:
        product = product * F.sum("observed").over(Window.partitionBy(*group_keys, d))
    expected = F.try_divide(product, F.pow(F.col("n").cast("double"), F.lit(float(len(dims) - 1))))
    return full.withColumn("n", n).withColumn("expected", F.coalesce(expected, F.lit(0.0)))


def moved_half(observed: Column, expected: Column) -> Column:
    """Yates' correction: the count moved 0.5 towards its expectation."""
    return F.when(observed > expected, observed - 0.5).when(observed < expected, observed + 0.5).otherwise(observed)


def independence_chi_square(cells: DataFrame, group_keys: list[str], domains: dict[str, tuple],
                            correction: bool = False, lam: float = 1.0) -> DataFrame:
    """Per group, a test of mutual independence of the dimensions.

    ``lam`` chooses the power divergence: 1 is Pearson's chi-square, 0 the G statistic.
    ``correction`` applies Yates' correction where there is one degree of freedom.
    dof = Π levels − Σ levels + d − 1; statistic and p_value are null when any
    expected count is 0.
    """
    sizes = [len(v) for v in domains.values()]
    dof = math.prod(sizes) - sum(sizes) + len(sizes) - 1
    table = expected_counts(cells, group_keys, domains)
    observed, expected = F.col("observed").cast("double"), F.col("expected")
    if correction and dof == 1:
        observed = moved_half(observed, expected)
    term = F.when(expected > 0, divergence_term(observed, expected, lam))
    per_group = table.groupBy(*group_keys).agg(
        F.first("n").cast("bigint").alias("n"), F.when(F.count_if(term.isNull()) == 0, F.sum(term)).alias("statistic"))
    return per_group.select(*group_keys, "n", "statistic", F.lit(dof).alias("dof")).withColumn(
        "p_value", chi2_upper_tail(F.col("statistic"), F.col("dof")))


def experiment_domains() -> dict[str, tuple]:
    return {"arm_a": ARM_A_LEVELS, "arm_b": ARM_B_LEVELS, "action": CELL_ACTIONS}


# ------------------------------------------------------------ goodness of fit


def divergence_term(observed: Column, expected: Column, lam: float) -> Column:
    """One category's part of the Cressie–Read power divergence; null where it is infinite.

    Parts of one table add up to the statistic, given that its observed and expected counts
    have equal sums. A zero count is infinite under a negative λ.
    """
    if lam == 1.0:
        return (observed - expected) * (observed - expected) / expected
    if lam == 0.0:
        return F.when(observed == 0, F.lit(0.0)).otherwise(2.0 * observed * F.log(observed / expected))
    if lam == -1.0:
        return F.when(observed > 0, 2.0 * expected * F.log(expected / observed))
    part = 2.0 / (lam * (lam + 1.0)) * observed * (F.pow(observed / expected, F.lit(lam)) - 1.0)
    return part if lam > 0 else F.when(observed > 0, part)


def power_divergence(counts: Column, lam: float, expected: Column | None = None) -> Column:
    """Cressie–Read power divergence of an array of counts against ``expected`` (by default a uniform spread).

    Null when the statistic is infinite or when all counts are 0.
    """
    n = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, o: acc + o)
    if expected is None:
        expected = F.transform(counts, lambda _: n.cast("double") / F.size(counts))
    terms = F.zip_with(counts, expected, lambda o, e: divergence_term(o.cast("double"), e, lam))
    return F.when(n > 0, F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))


def goodness_of_fit(counts_row: DataFrame, counts: str = "counts", expected: str | None = None,
                    ddof: int = 0) -> DataFrame:
    """The six named power-divergence statistics of rows of category counts, one row each.

    ``expected`` names an array column of expected counts (by default uniform); ``ddof`` lowers
    the degrees of freedom by the number of fitted parameters.
    """
    k = F.size(F.col(counts))
    rows = [F.struct(F.lit(name).alias("lambda_name"), F.lit(lam).alias("lambda"),
                     power_divergence(F.col(counts), lam, F.col(expected) if expected else None).alias("statistic"))
            for name, lam in POWER_DIVERGENCE_LAMBDAS]
    n = F.aggregate(F.col(counts), F.lit(0).cast("bigint"), lambda acc, o: acc + o)
    out = counts_row.select(n.alias("n"), (k - 1 - ddof).alias("dof"), F.explode(F.array(*rows)).alias("r"))
    return out.select("r.lambda_name", "r.lambda", "n", "r.statistic", "dof").withColumn(
        "p_value", chi2_upper_tail(F.col("statistic"), F.col("dof")))


def landings_per_hour(events: DataFrame) -> DataFrame:
    """One row: the array of landing counts for hours 0 to 23, bots and repeats included."""
    hour = F.hour("tstamp")
    landed = events.where(trimmed("action") == "landed")
    return landed.agg(F.array(*[F.count_if(hour == h).cast("bigint") for h in range(24)]).alias("counts"))


# -------------------------------------------------------------------- samples
#
# The tests take any table: ``by`` names the columns that group its rows, ``sample`` the column that
# tells samples apart (1 and 2 where a test compares two), and ``value`` the measured number.
# The defaults are those of flight delays.


def flight_delays(history: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct historic flight that departed: origin, ``columns`` and its integer delay.

    Cancelled flights and delays that are not an optional '-' and digits are
    left out. Only the named columns are read: copies of a flight are
    identical, so the distinct needs no other column.
    """
    cols = ["origin", *[c for c in columns if c != "origin"]]
    flights = history.select("flight_id", *cols, "dep_delay", "cancelled").distinct()
    return (flights.withColumn("delay", delay_value()).where(F.col("delay").isNotNull())
            .drop("dep_delay", "cancelled"))


def weekday_sample() -> Column:
    """1 for weekday departures, 2 for weekend ones."""
    return F.when(F.col("dow").isin(*WEEKDAYS), 1).when(F.col("dow").isin(*WEEKEND), 2)


def _sample(column: str | None) -> Column:
    """The column that holds 1 and 2 for the two samples; weekdays and weekends by default."""
    return F.col(column) if column else weekday_sample()


def _value_counts(rows: DataFrame, by: Sequence[str], group: Column, value: str) -> DataFrame:
    """(by, g, value, c): rows per group and distinct value."""
    return (rows.select(*by, group.alias("g"), F.col(value).alias("value"))
            .where(F.col("g").isNotNull() & F.col("value").isNotNull())
            .groupBy(*by, "g", "value").agg(F.count(F.lit(1)).alias("c")))


def _ranked(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's mid-rank and tie size t within its key's pooled values.

    The mid-rank is the number of values below, which a running total over ranges of
    values gives for keys of any size, plus half of t + 1.
    """
    groups = F.collect_list(F.struct("g", "c")).alias("groups")
    pooled = running_totals(counts.groupBy(*by, "value").agg(F.sum("c").alias("t"), groups), by, "value", ["t"])
    return pooled.select(*by, "value", "t", (F.col("before_t") + (F.col("t") + 1) / 2.0).alias("midrank"),
                         F.explode("groups").alias("of")).select("*", "of.g", "of.c").drop("of")


def _tie_sum() -> Column:
    """Σ (t³ − t) over tie groups, summed over (group, value) rows: c·(t² − 1) adds up to it per value."""
    t = F.col("t").cast("double")
    return F.sum(F.col("c") * (t * t - 1))


def _tie_factor(n: Column, tie_sum: Column, largest: Column) -> Column:
    """T = 1 − Σ (t³ − t) / (N³ − N); exactly 0 if all values are equal (``largest`` tie of N), null for fewer than two."""
    nd = n.cast("double")
    return F.when(n > 1, F.when(largest == n, F.lit(0.0)).otherwise(F.lit(1.0) - tie_sum / (nd * nd * nd - nd)))


def _two_sample_ranks(delays: DataFrame, by: Sequence[str], sample: str | None, value: str) -> DataFrame:
    """Per origin: n1, n2, R1 (rank sum of the weekday sample) and the tie factor T, in one aggregation."""
    ranked = _ranked(_value_counts(delays, by, _sample(sample), value), by)
    sums = ranked.groupBy(*by).agg(
        F.sum(F.when(F.col("g") == 1, F.col("c")).otherwise(0)).cast("bigint").alias("n1"),
        F.sum(F.when(F.col("g") == 2, F.col("c")).otherwise(0)).cast("bigint").alias("n2"),
        F.sum(F.when(F.col("g") == 1, F.col("c") * F.col("midrank")).otherwise(0.0)).alias("r1"),
        F.sum("c").alias("n"), _tie_sum().alias("tie_sum"), F.max("t").alias("largest"))
    return sums.withColumn("tie", _tie_factor(F.col("n"), F.col("tie_sum"), F.col("largest")))


def mann_whitney(delays: DataFrame, by: Sequence[str] = BY, sample: str | None = None, value: str = "delay") -> DataFrame:
    """Per origin, tie-corrected one-sided Mann–Whitney test of weekday against weekend delays."""
    r = _two_sample_ranks(delays, by, sample, value)
    n1, n2, nn = F.col("n1").cast("double"), F.col("n2").cast("double"), F.col("n").cast("double")
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    u2 = n1 * n2 - u1
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("tie") != 0)
    z = (F.greatest(u1, u2) - 0.5 - n1 * n2 / 2) / F.sqrt(F.col("tie") * n1 * n2 * (nn + 1) / 12)
    out = r.select(*by, "n1", "n2", F.when(ok, F.least(u1, u2)).alias("u"), F.when(ok, z).alias("z"))
    return out.select(*by, "n1", "n2", "u", normal_upper_tail(F.col("z")).alias("p_value"))


def rank_sum_test(delays: DataFrame, by: Sequence[str] = BY, sample: str | None = None, value: str = "delay") -> DataFrame:
    """Per origin, two-sided Wilcoxon rank-sum test of weekday against weekend delays, no tie correction."""
    r = _two_sample_ranks(delays, by, sample, value)
    n1, n2, nn = F.col("n1").cast("double"), F.col("n2").cast("double"), F.col("n").cast("double")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    z = F.when(ok, (F.col("r1") - n1 * (nn + 1) / 2) / F.sqrt(n1 * n2 * (nn + 1) / 12))
    out = r.select(*by, "n1", "n2", z.alias("z"))
    return out.withColumn("p_value", 2.0 * normal_upper_tail(F.abs(F.col("z"))))


def ks_two_sample(delays: DataFrame, by: Sequence[str] = BY, sample: str | None = None, value: str = "delay") -> DataFrame:
    """Per origin, two-sample Kolmogorov–Smirnov test of weekday against weekend delays."""
    counts = _value_counts(delays, by, _sample(sample), value)
    per_value = counts.groupBy(*by, "value").agg(
        F.sum(F.when(F.col("g") == 1, F.col("c")).otherwise(0)).alias("c1"),
        F.sum(F.when(F.col("g") == 2, F.col("c")).otherwise(0)).alias("c2"))
    upto = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    steps = per_value.select(
        *by, F.sum("c1").over(upto).alias("k1"), F.sum("c2").over(upto).alias("k2"),
        F.sum("c1").over(whole).alias("n1"), F.sum("c2").over(whole).alias("n2"))
    gap = F.when((F.col("n1") > 0) & (F.col("n2") > 0),
                 F.abs(F.col("k1") / F.col("n1") - F.col("k2") / F.col("n2")))
    per_origin = steps.groupBy(*by).agg(
        F.first("n1").cast("bigint").alias("n1"), F.first("n2").cast("bigint").alias("n2"),
        F.max(gap).alias("gap"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    m = F.sqrt(n1 * n2 / (n1 + n2))
    d = F.when(ok, F.col("gap"))
    lam = F.when(ok, (m + 0.12 + 0.11 / m) * F.col("gap"))
    return per_origin.select(*by, "n1", "n2", d.alias("d"), kolmogorov_upper_tail(lam).alias("p_value"))


def kruskal_wallis(delays: DataFrame, by: Sequence[str] = BY, sample: str = "airline", value: str = "delay") -> DataFrame:
    """Per origin, Kruskal–Wallis test of whether delays differ between airlines."""
    ranked = _ranked(_value_counts(delays, by, F.col(sample), value), by)
    per_group = ranked.groupBy(*by, "g").agg(
        F.sum("c").alias("ni"), F.sum(F.col("c") * F.col("midrank")).alias("ri"), _tie_sum().alias("ties"), F.max("t").alias("largest"))
    r = per_group.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("ri") * F.col("ri") / F.col("ni")).alias("s"),
        F.sum("ni").alias("n"), F.sum("ties").alias("tie_sum"), F.max("largest").alias("largest"))
    nn = F.col("n").cast("double")
    tie = _tie_factor(F.col("n"), F.col("tie_sum"), F.col("largest"))
    ok = (F.col("groups") >= 2) & (tie != 0)
    h = F.when(ok, (12.0 / (nn * (nn + 1)) * F.col("s") - 3 * (nn + 1)) / tie)
    out = r.select(*by, F.col("groups").cast("bigint"), F.col("n").cast("bigint"), h.alias("h"),
                   (F.col("groups") - 1).alias("dof"))
    return out.select(*by, "groups", "n", "h", chi2_upper_tail(F.col("h"), F.col("dof")).alias("p_value"))


def _block_ranks(values: list[Column]) -> list[Column]:
    """Mid-rank of each value within its block of values."""
    ranks = []
    for i, v in enumerate(values):
        below = sum((F.when(w < v, 1.0).otherwise(0.0) for j, w in enumerate(values) if j != i), F.lit(0.0))
        equal = sum((F.when(w == v, 1.0).otherwise(0.0) for j, w in enumerate(values) if j != i), F.lit(0.0))
        ranks.append(1.0 + below + equal / 2.0)
    return ranks


def friedman_test(delays: DataFrame) -> DataFrame:
    """Per origin, Friedman test of morning, afternoon and evening delays, blocking by date.

    A cell is the mean delay of a date's flights in one band; dates missing
    a band are no blocks. An origin without blocks has null statistics.
    """
    t = F.col("sched_dep_time")
    band = F.when(t < MORNING_END, 0).when(t < EVENING_START, 1).otherwise(2)
    dates = (delays.withColumn("band", band).groupBy("origin", "year", "month", "dom")
             .agg(*[F.avg(F.when(F.col("band") == b, F.col("delay"))).alias(f"v{b}") for b in range(3)]))
    vals = [F.col(f"v{b}") for b in range(3)]
    whole = vals[0].isNotNull() & vals[1].isNotNull() & vals[2].isNotNull()
    pairs_equal = sum((F.when(vals[i] == vals[j], 1).otherwise(0) for i in range(3) for j in range(i + 1, 3)),
                      F.lit(0))
    # Three equal values form one tie group of 3 (27 − 3 = 24); exactly one equal pair, a group of 2 (6).
    ties = F.when(pairs_equal == 3, 24.0).when(pairs_equal == 1, 6.0).otherwise(0.0)
    per_origin = dates.groupBy("origin").agg(
        F.count_if(whole).alias("blocks"), F.sum(F.when(whole, ties)).alias("tie_sum"),
        *[F.sum(F.when(whole, r)).alias(f"s{b}") for b, r in enumerate(_block_ranks(vals))])
    k, n = 3.0, F.nullif(F.col("blocks"), F.lit(0)).cast("double")
    c = F.lit(1.0) - F.col("tie_sum") / (k * n * (k * k - 1))
    sum_sq = sum((F.col(f"s{b}") * F.col(f"s{b}") for b in range(3)), F.lit(0.0))
    stat = F.when(c != 0, (12.0 / (k * n * (k + 1)) * sum_sq - 3 * n * (k + 1)) / c)
    out = per_origin.select("origin", F.col("blocks").cast("bigint"), stat.alias("statistic"))
    return out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.lit(2)))


def block_ranks(cells: DataFrame, block: Sequence[str], treatment: str, value: str, by: Sequence[str] = (),
                treatments: int | None = None) -> DataFrame:
    """Add ``midrank`` and tie size ``tied`` within each block, keeping only blocks that hold every treatment.

    ``cells`` has one row per block and treatment. A group's treatments are those that occur in it,
    unless ``treatments`` gives their number.
    """
    cells = cells.where(F.col(value).isNotNull())
    own = Window.partitionBy(*by, *block)
    equal = Window.partitionBy(*by, *block, value)
    ranked = cells.withColumns({"held": F.count(F.lit(1)).over(own), "tied": F.count(F.lit(1)).over(equal),
                                "midrank": F.rank().over(own.orderBy(value)) + (F.count(F.lit(1)).over(equal) - 1) / 2.0})
    if treatments is not None:
        return ranked.where(F.col("held") == treatments)
    wanted = cells.groupBy(*by).agg(F.count_distinct(treatment).alias("__wanted"))
    if not by:
        return ranked.where(F.col("held") == wanted.scalar())
    wanted = wanted.select(*[F.col(c).alias(f"__{c}") for c in by], "__wanted")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by])
    return ranked.join(wanted, same & (F.col("held") == F.col("__wanted")), "left_semi")


def friedman_statistic(ranked: DataFrame, treatment: str, by: Sequence[str] = ()) -> DataFrame:
    """(by, blocks, treatments, statistic, dof, p_value) of the ranks that ``block_ranks`` gives.

    Null for fewer than three treatments or where every block is one tie.
    """
    per = ranked.groupBy(*by, treatment).agg(F.count(F.lit(1)).alias("n"), F.sum("midrank").alias("r"),
                                             _tie_term_sum().alias("ties"))
    out = per.groupBy(*by).agg(F.max("n").alias("blocks"), F.count(F.lit(1)).alias("treatments"),
                               F.sum(F.col("r") * F.col("r")).alias("squares"), F.sum("ties").alias("ties"))
    k, n = F.col("treatments").cast("double"), F.col("blocks").cast("double")
    most = k * n * (k * k - 1)  # the sum of t³ − t if each block is one tie, a whole number as the sum is
    ok = (k >= 3) & (F.col("ties") != most)
    statistic = F.when(ok, (12.0 / (k * n * (k + 1)) * F.col("squares") - 3 * n * (k + 1)) / (1.0 - F.col("ties") / most))
    out = out.select(*by, "blocks", "treatments", statistic.alias("statistic"), (F.col("treatments") - 1).cast("int").alias("dof"))
    return out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.greatest("dof", F.lit(1))))


def _tie_term_sum() -> Column:
    """Σ (t³ − t) over tie groups, from one row per member: tied² − 1 each."""
    return F.sum((F.col("tied") * F.col("tied") - 1).cast("double"))


def multivariate_test(rows: DataFrame, sample: str, values: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by, n, samples, wilks_lambda, f, dof1, dof2, p_value): do the samples differ jointly in ``values``?

    Wilks' lambda is det W / det T of the sums of cross-products within samples and in total;
    f = (1/lambda − 1) · dof2 / dof1 with dof1 = d·(samples − 1) and dof2 = n − samples − d + 1, exact for two
    samples. Lambda is null for fewer than two samples or values that lie in a plane, f also without
    degrees of freedom or spread within samples. Rows with a missing value or sample take no part.
    """
    d = len(values)
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in (sample, *values)])
    rows = rows.where(known).select(*by, F.col(sample).alias("__sample"), *[F.col(v).cast("double").alias(f"__v{i}") for i, v in enumerate(values)])
    products = [F.col(f"__v{i}") for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(d)]
    # Co-moments of each sample, from numerically stable aggregates; those between samples are added to get the total.
    per = rows.groupBy(*by, "__sample").agg(
        F.count(F.lit(1)).alias("m"), F.array(*[F.avg(v) for v in products]).alias("mean"),
        F.array(*[F.count(F.lit(1)) * F.covar_pop(products[i], products[j]) for i, j in pairs]).alias("w"))
    weight = F.col("m").cast("double")
    at = lambda i: F.get("mean", F.lit(i))
    between = [F.sum(weight) * (F.sum(weight * at(i) * at(j)) / F.sum(weight) - F.sum(weight * at(i)) * F.sum(weight * at(j)) / F.sum(weight) ** 2)
               for i, j in pairs]
    out = per.groupBy(*by).agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("samples"),
                               F.array(*[F.sum(F.get("w", F.lit(p))) for p in range(d * d)]).alias("w"), F.array(*between).alias("b"))
    share = F.when(F.col("samples") > 1, determinant_ratio(F.col("w"), F.zip_with("w", "b", lambda w, b: w + b)))
    out = out.select(*by, "n", "samples", share.alias("wilks_lambda"), (d * (F.col("samples") - 1)).alias("dof1"),
                     (F.col("n") - F.col("samples") - d + 1).alias("dof2"))
    ok = (F.col("dof2") > 0) & (F.col("wilks_lambda") > 0)
    out = out.withColumn("f", F.when(ok, (1.0 / F.col("wilks_lambda") - 1.0) * F.col("dof2") / F.col("dof1")))
    return out.select(*by, "n", "samples", "wilks_lambda", "f", "dof1", "dof2").withColumn(
        "p_value", f_upper_tail(F.col("f"), F.greatest("dof1", F.lit(1)).cast("double"), F.greatest("dof2", F.lit(1)).cast("double")))


def pooled_t_test(delays: DataFrame, by: Sequence[str] = BY, sample: str | None = None, value: str = "delay") -> DataFrame:
    """Per origin, pooled-variance two-sample t-test of weekday against weekend delays."""
    g = _sample(sample)
    x = F.col(value).cast("double")
    rows = delays.select(*by, g.alias("g"), x.alias("x"))

    def part(i, agg):
        return agg(F.when(F.col("g") == i, F.col("x")))

    per_origin = rows.groupBy(*by).agg(
        part(1, F.count).alias("n1"), part(2, F.count).alias("n2"),
        part(1, F.avg).alias("m1"), part(2, F.avg).alias("m2"),
        part(1, F.var_pop).alias("v1"), part(2, F.var_pop).alias("v2"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    nn = n1 + n2
    sp2 = F.when(nn > 2, (n1 * F.coalesce(F.col("v1"), F.lit(0.0)) + n2 * F.coalesce(F.col("v2"), F.lit(0.0)))
                 / (nn - 2))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (nn >= 3) & (sp2 != 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    dof = (F.col("n1") + F.col("n2") - 2).cast("bigint")
    out = per_origin.select(*by, F.col("n1").cast("bigint"), F.col("n2").cast("bigint"), t.alias("t"),
                            dof.alias("dof"))
    return out.withColumn("p_value", t_two_sided_tail(F.col("t"), F.col("dof")))


def nested_f_test(delays: DataFrame, by: Sequence[str] = BY, sample: str = "airline", value: str = "delay") -> DataFrame:
    """Per origin, F-test of per-airline means against the origin mean.

    Residual sums of squares are n × population variance, which Spark
    aggregates with a numerically stable update.
    """
    x = F.col(value).cast("double")
    per_airline = delays.groupBy(*by, sample).agg(
        F.count(F.lit(1)).alias("na"), (F.count(F.lit(1)) * F.var_pop(x)).alias("ss"))
    within = per_airline.groupBy(*by).agg(F.count(F.lit(1)).alias("airlines"), F.sum("ss").alias("e_f"))
    total = delays.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) * F.var_pop(x)).alias(
        "e_r"))
    r = total.join(within, list(by))
    nn, k = F.col("n").cast("double"), F.col("airlines").cast("double")
    df_r, df_f = nn - 1, nn - k
    ok = (F.col("airlines") >= 2) & (df_f > 0) & (F.col("e_f") != 0)
    f = F.when(ok, ((F.col("e_r") - F.col("e_f")) / (df_r - df_f)) / (F.col("e_f") / df_f))
    out = r.select(*by, F.col("n").cast("bigint"), F.col("airlines").cast("bigint"), "e_r", "e_f",
                   f.alias("f"), (df_r - df_f).alias("d1"), df_f.alias("d2"))
    return out.select(*by, "n", "airlines", "e_r", "e_f", "f",
                      f_upper_tail(F.col("f"), F.col("d1"), F.col("d2")).alias("p_value"))


def wilks_lambda(delays: DataFrame, by: Sequence[str] = BY, sample: str = "airline") -> DataFrame:
    """Per origin, Wilks' lambda of airlines over (departure delay, taxi-in time): det W / det T."""
    rows = (delays.withColumn("y", digits_value("taxi_time_in").cast("double"))
            .where(F.col("y").isNotNull()).withColumn("x", F.col("delay").cast("double")))

    def scatter(prefix):
        n = F.count(F.lit(1))
        return [(n * F.var_pop("x")).alias(f"{prefix}xx"), (n * F.var_pop("y")).alias(f"{prefix}yy"),
                (n * F.covar_pop("x", "y")).alias(f"{prefix}xy")]

    per_airline = rows.groupBy(*by, sample).agg(*scatter("w"))
    within = per_airline.groupBy(*by).agg(
        F.count(F.lit(1)).alias("airlines"), F.sum("wxx").alias("wxx"), F.sum("wyy").alias("wyy"),
        F.sum("wxy").alias("wxy"))
    total = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *scatter("t"))
    r = total.join(within, list(by))
    det_t = F.col("txx") * F.col("tyy") - F.col("txy") * F.col("txy")
    det_w = F.col("wxx") * F.col("wyy") - F.col("wxy") * F.col("wxy")
    # Rounding leaves a tiny determinant where all points lie on a line.
    spread = det_t > 1e-12 * F.col("txx") * F.col("tyy")
    value = F.when(spread & (F.col("airlines") >= 2), det_w / det_t)
    return r.select(*by, F.col("n").cast("bigint"), F.col("airlines").cast("bigint"),
                    value.alias("wilks_lambda"))
