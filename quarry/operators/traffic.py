"""Traffic counts over the web log: visits, users, clicks and search phrases.

Each takes the raw events and the materialised bot set and answers in a
single aggregation pass; fixed sets of output rows are produced by
unpivoting one aggregated row rather than by joining to a grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.operators.bots import bot_events, flag_bot_events, human_events

FUNNEL_ACTIONS = ("landed", "adclick", "signup", "order")


def _action():
    return trimmed("action")


def bot_visit_count(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Bot users and the distinct visits they made (every bot has events, so
    counting distinct bot uids among events counts the bots)."""
    return bot_events(events, bots).agg(
        F.count_distinct("uid").alias("bot_users"),
        F.count_distinct("visit_id").alias("bot_visits"))


def human_visit_count(events: DataFrame, bots: DataFrame) -> DataFrame:
    return human_events(events, bots).agg(F.count_distinct("visit_id").alias("human_visits"))


def human_user_count(events: DataFrame, bots: DataFrame) -> DataFrame:
    return human_events(events, bots).agg(F.count_distinct("uid").alias("human_users"))


def human_action_counts(events: DataFrame, bots: DataFrame, actions=FUNNEL_ACTIONS) -> DataFrame:
    """Human events per funnel action, repeats included; zero for an absent action."""
    row = human_events(events, bots).agg(
        *[F.count_if(_action() == a).alias(f"n{i}") for i, a in enumerate(actions)])
    pairs = ", ".join(f"'{a}', n{i}" for i, a in enumerate(actions))
    return row.select(F.expr(f"stack({len(actions)}, {pairs}) as (action, events)"))


def click_through_rate(events: DataFrame, bots: DataFrame, action: str = "adclick") -> DataFrame:
    """Human ad clicks over distinct human visits, in one row."""
    return (human_events(events, bots)
            .agg(F.count_if(_action() == action).alias("human_adclicks"),
                 F.count_distinct("visit_id").alias("human_visits"))
            .withColumn("ctr", F.try_divide(F.col("human_adclicks").cast("double"), F.col("human_visits"))))


def daily_traffic_summary(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Per calendar day: all events, human visits, users and ad clicks, bot visits and click-through rate."""
    flagged = flag_bot_events(events, bots)
    human = ~F.col("is_bot")
    return (flagged.groupBy(F.to_date("tstamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(human, F.col("visit_id"))).alias("human_visits"),
                 F.count_distinct(F.when(human, F.col("uid"))).alias("human_users"),
                 F.count_if(human & (_action() == "adclick")).alias("human_adclicks"),
                 F.count_distinct(F.when(F.col("is_bot"), F.col("visit_id"))).alias("bot_visits"))
            .withColumn("ctr", F.try_divide(F.col("human_adclicks").cast("double"), F.col("human_visits"))))


def approx_daily_reach(events: DataFrame, bots: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day: exact human events and HyperLogLog estimates of distinct users and visits."""
    return (human_events(events, bots).groupBy(F.to_date("tstamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("uid", rsd).alias("users"),
                 F.approx_count_distinct("visit_id", rsd).alias("visits")))


def campaign_click_through_rates(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Per campaign: human visits that landed through it, their ad clicks, and the rate."""
    human = human_events(events, bots).select("visit_id", "campaign", _action().alias("action"))
    landed = (human.where((F.col("action") == "landed") & F.col("campaign").isNotNull())
              .select("campaign", "visit_id").distinct())
    clicks = (human.where(F.col("action") == "adclick")
              .groupBy("visit_id").agg(F.count(F.lit(1)).alias("clicks")))
    return (landed.join(clicks, "visit_id", "left")
            .groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("adclicks"))
            .withColumn("ctr", F.try_divide(F.col("adclicks").cast("double"), F.col("visits"))))


def search_query_counts(events: DataFrame) -> DataFrame:
    """Per trimmed search phrase: rows carrying it, distinct visits and distinct campaigns (bots included)."""
    return (events.select(trimmed("query").alias("query"), "visit_id", "campaign")
            .where(F.col("query").isNotNull())
            .groupBy("query")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("visit_id").alias("visits"),
                 F.count_distinct("campaign").alias("campaigns")))
