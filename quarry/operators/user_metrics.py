"""Whether users behave differently between experiment arms, from one row of measures per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.arms import ALL_ARMS, FIRST_ARMS, SECOND_ARMS, has_arm
from quarry.functions.text import trimmed
from quarry.operators.bots import human_events
from quarry.operators.significance import mann_whitney, pooled_t_test

# Counted measures and the action each counts; visits are counted besides.
ACTIONS = {"adclicks": "adclick", "signups": "signup", "orders": "order"}
MEASURES = ("visits", *ACTIONS)


def user_measures(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Per human user: distinct visits, ad clicks, signups and orders, and whether any row has each arm (``arm1`` …)."""
    action = trimmed("action")
    return human_events(events, bots).groupBy("uid").agg(
        F.count_distinct("visit_id").alias("visits"),
        *[F.count_if(action == wanted).alias(name) for name, wanted in ACTIONS.items()],
        *[F.bool_or(has_arm(arm)).alias(f"arm{arm}") for arm in ALL_ARMS])


def arm_metric_tests(users: DataFrame, pairs=(FIRST_ARMS, SECOND_ARMS)) -> DataFrame:
    """Per pair of arms and measure: users, means, a Mann–Whitney test by rank and a pooled t-test by mean.

    ``users`` is a written table of ``user_measures``. A user with both arms of a pair is left out
    of it. Every pair and measure has a row; figures are null where an arm has no users.
    """
    keys = ["arm_a", "arm_b", "measure"]
    sample = lambda a, b: F.when(F.col(f"arm{a}") & ~F.col(f"arm{b}"), 1).when(F.col(f"arm{b}") & ~F.col(f"arm{a}"), 2)
    cells = [F.struct(F.lit(a).alias("arm_a"), F.lit(b).alias("arm_b"), F.lit(m).alias("measure"),
                      sample(a, b).alias("sample"), F.col(m).alias("value")) for a, b in pairs for m in MEASURES]
    rows = users.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where(F.col("sample").isNotNull())
    means = rows.groupBy(*keys).agg(*[f(F.when(F.col("sample") == i, F.col("value"))).alias(f"{name}_{arm}")
                                      for name, f in (("n", F.count), ("mean", F.avg)) for i, arm in ((1, "a"), (2, "b"))])
    by_rank = mann_whitney(rows, keys, "sample", "value").select(*keys, "u", F.col("p_value").alias("u_p_value"))
    by_mean = pooled_t_test(rows, keys, "sample", "value").select(*keys, "t", F.col("p_value").alias("t_p_value"))
    every = users.sparkSession.createDataFrame([(a, b, m) for a, b in pairs for m in MEASURES],
                                               "arm_a int, arm_b int, measure string")
    joined = every.join(means, keys, "left").join(by_rank, keys, "left").join(by_mean, keys, "left")
    return joined.select(*keys, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_a", "n_b")],
                         "mean_a", "mean_b", "u", "u_p_value", "t", "t_p_value")


def experiment_users(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Human users with exactly one arm of each experiment: ``arm_a``, ``arm_b``, and how they came.

    ``weekday`` and ``hour`` are those of a user's first event, ``campaign`` that of the first event
    with one (of several at once the first by text), null without any.
    """
    first_campaign = F.min(F.when(F.col("campaign").isNotNull(), F.struct("tstamp", "campaign")))["campaign"]
    users = human_events(events, bots).groupBy("uid").agg(
        F.min("tstamp").alias("start"), first_campaign.alias("campaign"),
        *[F.bool_or(F.coalesce(has_arm(arm), F.lit(False))).alias(f"arm{arm}") for arm in ALL_ARMS])
    only = lambda pair: F.when(F.col(f"arm{pair[0]}") != F.col(f"arm{pair[1]}"), F.when(F.col(f"arm{pair[0]}"), pair[0]).otherwise(pair[1]))
    return users.select(only(FIRST_ARMS).alias("arm_a"), only(SECOND_ARMS).alias("arm_b"), F.weekday("start").alias("weekday"),
                        F.hour("start").alias("hour"), "campaign").where("arm_a IS NOT NULL AND arm_b IS NOT NULL")
