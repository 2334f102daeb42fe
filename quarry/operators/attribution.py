"""Credit of orders to the campaigns that brought a user to the site, across all of the user's visits.

An order is credited to the touches (events with a campaign) at or before it. Orders are
never joined with touches: a running count over a user's touches and orders gives every order
its number of touches, and a running sum from the end gives every touch the shares of all later
orders. A user holding a noticeable part of the log is cut into days, which many tasks share;
short totals of the other days are then added to each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.session import materialize

# Every user with more than this part of all touches and orders is cut into days.
BUSY_SHARE = 0.001


def _steps(events: DataFrame) -> DataFrame:
    """(uid, tstamp, campaign, visit_id) of every touch, without a visit, and every order, without a campaign."""
    order = F.coalesce(trimmed("action") == "order", F.lit(False))
    touch = F.struct("campaign", F.lit(None).cast("string").alias("visit_id"))
    placed = F.struct(F.lit(None).cast("string").alias("campaign"), "visit_id")
    kinds = F.when(~order, F.array(touch)).when(F.col("campaign").isNull(), F.array(placed)).otherwise(F.array(touch, placed))
    return (events.where((order | F.col("campaign").isNotNull()) & F.col("uid").isNotNull())
            .select("uid", "tstamp", F.inline(kinds)))


def _timed_campaign() -> Column:
    # A touch without a time counts as one before every order, but is neither the first nor the last.
    return F.when(F.col("tstamp").isNotNull(), F.col("campaign"))


def _with_shares(steps: DataFrame, days: DataFrame) -> DataFrame:
    """Adds the touches up to each step (``k``), the first and the last of them, and an order's share for each."""
    upto = (Window.partitionBy("uid", "day").orderBy("tstamp", F.asc_nulls_last("campaign"))
            .rowsBetween(Window.unboundedPreceding, 0))
    known = steps.withColumns({
        "k": F.count("campaign").over(upto), "first": F.first(_timed_campaign(), ignorenulls=True).over(upto),
        "last": F.last(_timed_campaign(), ignorenulls=True).over(upto)})
    known = known.join(days, ["uid", "day"], "left").select(
        "uid", "day", "tstamp", "campaign", (F.col("k") + F.coalesce("k_before", F.lit(0))).alias("k"),
        F.coalesce("first_before", "first").alias("first"), F.coalesce("last", "last_before").alias("last"))
    return known.withColumn("share", F.when(F.col("campaign").isNull() & (F.col("k") > 0), 1 / F.col("k")).otherwise(0.0))


def campaign_attribution(events: DataFrame, busy_share: float = BUSY_SHARE) -> DataFrame:
    """Per campaign, the orders it was the first or the last touch of, and its shares of all orders' touches.

    Orders are distinct (uid, visit, second); touches are distinct (uid, second, campaign), in the order of
    time and then campaign. Orders without touches are listed under a null campaign. Repeated rows change nothing.
    """
    steps = _steps(events)
    busy = steps.freqItems(["uid"], busy_share).first()[0] or []
    # Copies are merged before all steps of a user, or of a busy user's day, come together.
    steps = steps.distinct().select("uid", F.when(F.col("uid").isin(busy), F.to_date("tstamp")).alias("day"), "tstamp", "campaign")
    cut = materialize(steps.where(F.col("uid").isin(busy)), "busy-users")

    # Touches of a busy user's earlier days, and shares of the orders of later days.
    before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(_timed_campaign().isNotNull(), F.struct("tstamp", "campaign"))
    days = cut.groupBy("uid", "day").agg(F.count("campaign").alias("n"), F.min(place)["campaign"].alias("low"), F.max(place)["campaign"].alias("high"))
    days = days.select("uid", "day", F.sum("n").over(before).alias("k_before"), F.first("low", ignorenulls=True).over(before).alias("first_before"),
                       F.last("high", ignorenulls=True).over(before).alias("last_before"))
    later = Window.partitionBy("uid").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = _with_shares(cut, days).groupBy("uid", "day").agg(F.sum("share").alias("of_day")).select(
        "uid", "day", F.sum("of_day").over(later).alias("share_after"))

    onward = (Window.partitionBy("uid", "day").orderBy(F.desc("tstamp"), F.desc_nulls_first("campaign"))
              .rowsBetween(Window.unboundedPreceding, 0))
    shared = (_with_shares(steps.repartition("uid", "day"), days).withColumn("credit", F.sum("share").over(onward))
              .join(after, ["uid", "day"], "left").withColumn("credit", F.col("credit") + F.coalesce("share_after", F.lit(0.0))))

    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    credit = lambda campaign, first, last, share: F.struct(
        F.col(campaign).alias("campaign"), first.alias("first_touch"), last.alias("last_touch"), share.alias("shared"))
    credits = F.when(F.col("campaign").isNotNull(), F.array(credit("campaign", none, none, F.col("credit")))).otherwise(
        F.array(credit("first", one, none, F.lit(0.0)), credit("last", none, one, F.when(F.col("k") == 0, 1.0).otherwise(0.0))))
    return (shared.where("tstamp is not null and (campaign is null or credit > 0)").select(F.inline(credits)).groupBy("campaign")
            .agg(F.sum("first_touch").alias("first_touch"), F.sum("last_touch").alias("last_touch"),
                 F.sum("shared").alias("shared"))
            .where("shared > 0"))
