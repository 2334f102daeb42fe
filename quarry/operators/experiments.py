"""A/B experiment metrics over human traffic.

Every event carries its user's two arms. Counts per arm are conditional
counts in one aggregation pass; the fixed set of arm rows is produced by
unpivoting that single row, so empty arms report zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.arms import ALL_ARMS, FIRST_ARMS, SECOND_ARMS, arm_a, arm_b, has_arm
from quarry.functions.distributions import chi2_upper_tail
from quarry.functions.text import trimmed
from quarry.operators.bots import flag_bot_events, human_events

COUNTED = (("landings", "landed"), ("signups", "signup"), ("orders", "order"))


def _act():
    return trimmed("action")


def _stack(row: DataFrame, keys: list[str], key_values: list[tuple], measures: list[str], prefix) -> DataFrame:
    # One output row per key tuple; prefix(key_tuple) names that tuple's columns in ``row``.
    parts = []
    for kv in key_values:
        parts.extend(str(v) for v in kv)
        parts.extend(f"`{prefix(kv)}_{m}`" for m in measures)
    cols = ", ".join(keys + measures)
    return row.select(F.expr(f"stack({len(key_values)}, {', '.join(parts)}) as ({cols})"))


def experiment_cell_counts(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Human landings, signups and orders per (arm_a, arm_b) combination."""
    ev = human_events(events, bots).select(arm_a().alias("a"), arm_b().alias("b"), _act().alias("action"))
    cells = [(a, b) for a in FIRST_ARMS for b in SECOND_ARMS]
    row = ev.agg(*[F.count_if((F.col("a") == a) & (F.col("b") == b) & (F.col("action") == act))
                   .alias(f"c{a}{b}_{name}") for a, b in cells for name, act in COUNTED])
    return _stack(row, ["arm_a", "arm_b"], cells, [n for n, _ in COUNTED], lambda kv: f"c{kv[0]}{kv[1]}")


def experiment_arm_counts(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Human landings, signups and orders per single arm; each event counts for both its arms."""
    ev = human_events(events, bots).select("experiments", _act().alias("action"))
    row = ev.agg(*[F.count_if(has_arm(arm) & (F.col("action") == act)).alias(f"a{arm}_{name}")
                   for arm in ALL_ARMS for name, act in COUNTED])
    return _stack(row, ["arm"], [(a,) for a in ALL_ARMS], [n for n, _ in COUNTED], lambda kv: f"a{kv[0]}")


def traffic_totals(events: DataFrame, bots: DataFrame) -> DataFrame:
    """One row with users and visits of bots and humans, human ad clicks, and each arm's counts, from a single pass."""
    counts = {f"a{arm}_{name}": F.count_if(has_arm(arm) & (F.col("act") == act)) for arm in ALL_ARMS for name, act in COUNTED}
    counts["human_adclicks"] = F.count_if(F.col("act") == "adclick")
    kinds = flag_bot_events(events, bots).withColumn("act", _act()).groupBy("is_bot").agg(
        F.count_distinct("uid").alias("users"), F.count_distinct("visit_id").alias("visits"),
        *[c.alias(name) for name, c in counts.items()])
    of = lambda bot, name: F.coalesce(F.max(F.when(F.col("is_bot") == bot, F.col(name))), F.lit(0))
    return kinds.agg(*[of(bot, name).alias(f"{who}_{name}") for who, bot in (("bot", True), ("human", False))
                       for name in ("users", "visits")], *[of(False, name).alias(name) for name in counts])


def arms_of_totals(totals: DataFrame) -> DataFrame:
    """One row per arm with its counts and the human users and visits of the whole log."""
    shared = ["human_users", "human_visits"]
    row = totals.select("*", *[F.col(c).alias(f"a{arm}_{c}") for arm in ALL_ARMS for c in shared])
    return _stack(row, ["arm"], [(a,) for a in ALL_ARMS], [n for n, _ in COUNTED] + shared, lambda kv: f"a{kv[0]}")


def signup_rates(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Signups in each arm divided by all distinct human users."""
    ev = human_events(events, bots).select("uid", "experiments", _act().alias("action"))
    row = ev.agg(F.count_distinct("uid").alias("human_users"),
                 *[F.count_if(has_arm(arm) & (F.col("action") == "signup")).alias(f"a{arm}_signups")
                   for arm in ALL_ARMS])
    out = _stack(row.select("*", *[F.col("human_users").alias(f"a{arm}_human_users") for arm in ALL_ARMS]),
                 ["arm"], [(a,) for a in ALL_ARMS], ["signups", "human_users"], lambda kv: f"a{kv[0]}")
    return out.withColumn("rate", F.try_divide(F.col("signups").cast("double"), F.col("human_users")))


def revenue_per_visit(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Orders in each arm (one unit each) divided by all distinct human visits."""
    ev = human_events(events, bots).select("visit_id", "experiments", _act().alias("action"))
    row = ev.agg(F.count_distinct("visit_id").alias("human_visits"),
                 *[F.count_if(has_arm(arm) & (F.col("action") == "order")).alias(f"a{arm}_orders")
                   for arm in ALL_ARMS])
    out = _stack(row.select("*", *[F.col("human_visits").alias(f"a{arm}_human_visits") for arm in ALL_ARMS]),
                 ["arm"], [(a,) for a in ALL_ARMS], ["orders", "human_visits"], lambda kv: f"a{kv[0]}")
    return out.withColumn("revenue_per_visit",
                          F.try_divide(F.col("orders").cast("double"), F.col("human_visits")))


def arm_funnel_summary(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Per arm: distinct human users and visits, landings, signups, orders and two rates; arms nobody saw have zeros."""
    both = F.expr("shiftleft(1, arm_a) | shiftleft(1, arm_b)")
    ev = human_events(events, bots).select("uid", "visit_id", arm_a().cast("int").alias("arm_a"), arm_b().cast("int").alias("arm_b"))

    def seen(key: str, name: str) -> DataFrame:
        # One row per id with a bit per arm, so that no id is held once for every arm.
        ids = ev.where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or(both).alias("arms"))
        return ids.agg(*[F.count_if(F.getbit("arms", F.lit(arm)) == 1).alias(f"a{arm}_{name}") for arm in ALL_ARMS])

    ids = _stack(seen("uid", "users").crossJoin(seen("visit_id", "visits")), ["arm"], [(a,) for a in ALL_ARMS],
                 ["users", "visits"], lambda kv: f"a{kv[0]}")
    return (ids.join(experiment_arm_counts(events, bots), "arm")
            .withColumn("signups_per_landing", F.try_divide(F.col("signups").cast("double"), F.col("landings")))
            .withColumn("orders_per_visit", F.try_divide(F.col("orders").cast("double"), F.col("visits"))))


def _xlogy(o, e):
    # o·ln(o/e) with the convention 0·ln 0 = 0.
    return F.when(o == 0, F.lit(0.0)).otherwise(o * F.log(F.try_divide(o, e)))


def g_test_2x2(a1, a2, b1, b2) -> tuple:
    """Columns (g_stat, p_value) of a G-test with Yates' correction on [[a1, a2], [b1, b2]].

    Each observed count moves 0.5 towards its expected count; both results are
    null when a cell is negative or an expected count is zero.
    """
    cells = [F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in (a1, a2, b1, b2)]
    n = sum(cells[1:], cells[0])
    rows = [cells[0] + cells[1], cells[2] + cells[3]]
    cols = [cells[0] + cells[2], cells[1] + cells[3]]
    expected = [F.try_divide(r * c, n) for r in rows for c in cols]
    moved = [F.when(o > e, o - 0.5).when(o < e, o + 0.5).otherwise(o) for o, e in zip(cells, expected)]
    g = F.lit(2.0) * sum((_xlogy(o, e) for o, e in zip(moved[1:], expected[1:])), _xlogy(moved[0], expected[0]))
    bad = F.lit(False)
    for o in cells:
        bad = bad | (o < 0)
    for e in expected:
        bad = bad | (F.coalesce(e, F.lit(0.0)) == 0)
    g_stat = F.when(~bad, g)
    return g_stat, chi2_upper_tail(g_stat, F.lit(1))


def arm_share_gtests(arm_counts: DataFrame, metric: str, pairs=((1, 2), (3, 4))) -> DataFrame:
    """Corrected G-test of [metric, landings − metric] between the arms of each pair.

    The arm counts are pivoted into one row by conditional aggregation and
    stacked back into one row per pair, so no join is needed.
    """
    arms = sorted({a for pair in pairs for a in pair})
    row = arm_counts.agg(*[F.coalesce(F.max(F.when(F.col("arm") == a, F.col(m))), F.lit(0)).cast("bigint")
                           .alias(f"{m}_{a}") for a in arms for m in (metric, "landings")])
    parts = ", ".join(f"{a}, {b}, {metric}_{a}, landings_{a}, {metric}_{b}, landings_{b}" for a, b in pairs)
    pair_rows = row.select(F.expr(
        f"stack({len(pairs)}, {parts}) as (arm_a, arm_b, {metric}_a, landings_a, {metric}_b, landings_b)"))
    g, p = g_test_2x2(F.col(f"{metric}_a"), F.col("landings_a") - F.col(f"{metric}_a"),
                      F.col(f"{metric}_b"), F.col("landings_b") - F.col(f"{metric}_b"))
    return pair_rows.select(F.col("arm_a").cast("int"), F.col("arm_b").cast("int"), f"{metric}_a", "landings_a",
                            f"{metric}_b", "landings_b", g.alias("g_stat"), p.alias("p_value"))


def arm_signup_gtests(arm_counts: DataFrame, pairs=((1, 2), (3, 4))) -> DataFrame:
    """Corrected G-test of [signups, landings − signups] between the arms of each pair."""
    return arm_share_gtests(arm_counts, "signups", pairs)


def arm_order_gtests(arm_counts: DataFrame, pairs=((1, 2), (3, 4))) -> DataFrame:
    """Corrected G-test of [orders, landings − orders] between the arms of each pair."""
    return arm_share_gtests(arm_counts, "orders", pairs)


def days_for_confidence(arm_counts: DataFrame, z: float = 2.57, p: float = 0.5, e: float = 0.01,
                        days: int = 15) -> DataFrame:
    """Whole days needed for a finite-population sample of the given confidence and margin.

    n0 = z²p(1−p)/e²; sample = ceil(n0 / (1 + (n0 − 1)/N)); days = ceil(sample / (N / days)).
    N is signups of arms 1–2 for 'signups' and orders of arms 3–4 for 'orders'.
    """
    n0 = z * z * p * (1 - p) / (e * e)
    row = arm_counts.agg(
        F.sum(F.when(F.col("arm").isin(*FIRST_ARMS), F.col("signups")).otherwise(0)).cast("bigint").alias("s"),
        F.sum(F.when(F.col("arm").isin(*SECOND_ARMS), F.col("orders")).otherwise(0)).cast("bigint").alias("o"))
    out = row.select(F.expr("stack(2, 'signups', s, 'orders', o) as (metric, population)"))
    n = F.col("population").cast("double")
    sample = F.when(F.col("population") > 0, F.ceil(F.lit(n0) / (F.lit(1.0) + (F.lit(n0) - 1.0) / n)))
    return (out.withColumn("sample_size", sample.cast("bigint"))
            .withColumn("days", F.when(F.col("population") > 0,
                                       F.ceil(F.col("sample_size") / (n / F.lit(float(days))))).cast("bigint")))
