"""What becomes of users after the campaign that first brought them to the site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.operators.bots import human_events
from quarry.session import materialize

WEEK_SECONDS = 7 * 86_400


def user_starts(events: DataFrame) -> DataFrame:
    """(uid, start, campaign): a user's first event and the first campaign of their first visit, null without any.

    Of several at one second the first by text counts.
    """
    visits = events.groupBy("uid", "visit_id").agg(
        F.min("tstamp").alias("start"), F.min(F.when(F.col("campaign").isNotNull(), F.struct("tstamp", "campaign"))).alias("c"))
    first = F.min(F.struct("start", "visit_id", F.col("c.campaign").alias("campaign")))
    return visits.groupBy("uid").agg(first.alias("first")).select("uid", "first.start", "first.campaign")


def campaign_cohorts(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Per campaign and week since their first visit: human users, how many return, and their orders.

    A user enters a week only if all of it lies within the log. Orders of one visit in one second
    count once. Users without a campaign form a cohort of their own.
    """
    human = human_events(events, bots).select("uid", "visit_id", "tstamp", "campaign", (trimmed("action") == "order").alias("is_order"))
    users = materialize(user_starts(human), "user-starts")
    end = events.agg(F.max("tstamp").cast("string")).first()[0]
    weeks = F.expr(f"int(timestampdiff(SECOND, start, to_timestamp_ntz('{end}')) div {WEEK_SECONDS})")
    entered = users.withColumn("weeks", weeks).where("weeks > 0").select(
        "uid", "campaign", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
    week = F.expr(f"int(timestampdiff(SECOND, start, tstamp) div {WEEK_SECONDS})")
    active = human.drop("campaign").join(users.select("uid", "start"), "uid").groupBy("uid", week.alias("week")).agg(
        F.count_distinct(F.when(F.col("is_order"), F.struct("visit_id", "tstamp"))).alias("orders"))
    per = entered.join(active, ["uid", "week"], "left").groupBy("campaign", "week").agg(
        F.count("*").alias("users"), F.count("orders").alias("returned"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    return per.select("*", (F.col("returned") / F.col("users")).alias("return_rate"), (F.col("orders") / F.col("users")).alias("orders_per_user"))
