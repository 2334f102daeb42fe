"""The landing-to-order funnel and campaign attribution.

A visit converts when its first landing comes before its first order, in the
order (tstamp, campaign with nulls last, action). Both "first" events are
minima of a struct in that order, so a visit is summarised by ordinary
aggregates: repeated rows do not change a minimum, Spark combines partial
minima before the shuffle, and no visit is ever sorted or collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import trimmed


def visit_events(events: DataFrame, trim_query: bool = False) -> DataFrame:
    """(visit_id, tstamp, campaign, action, query) with actions trimmed and a
    query kept only when the row has a campaign."""
    query = trimmed("query") if trim_query else F.col("query")
    return events.select(
        "visit_id", "tstamp", "campaign",
        trimmed("action").alias("action"),
        F.when(F.col("campaign").isNotNull(), query).alias("query"))


def visit_event_dedup(events: DataFrame) -> DataFrame:
    """The distinct funnel events of each visit."""
    return visit_events(events).distinct()


def _position() -> F.Column:
    # Sort key of an event inside its visit: time, then campaign with nulls last.
    return F.struct(F.col("tstamp").alias("ts"),
                    F.col("campaign").isNull().alias("no_campaign"),
                    F.coalesce(F.col("campaign"), F.lit("")).alias("campaign"))


def visit_summary_columns(start: str = "landed", goal: str = "order") -> list:
    """Aggregates that summarise a visit for the funnel: its first ``start``,
    its first ``goal`` and its first event with a campaign.

    All are minima, so they combine across partitions and across stream batches.
    """
    return [
        F.min(F.when(F.col("action") == start, _position())).alias("first_start"),
        F.min(F.when(F.col("action") == goal, _position())).alias("first_goal"),
        F.min(F.when(F.col("campaign").isNotNull(), F.struct("tstamp", "campaign"))).alias("first_campaign"),
    ]


def converted_from_summary(per_visit: DataFrame, start: str = "landed", goal: str = "order") -> DataFrame:
    """Converted visits among per-visit summaries, with credited campaign and funnel times."""
    # Equal positions mean the same second and campaign; then the action decides,
    # and ``start`` sorts before ``goal`` exactly when start < goal as text.
    precedes = (F.col("first_start") < F.col("first_goal")) | (
        (F.col("first_start") == F.col("first_goal")) & F.lit(start < goal))
    return (per_visit.where(F.col("first_start").isNotNull() & F.col("first_goal").isNotNull() & precedes)
            .select("visit_id",
                    F.col("first_campaign.campaign").alias("campaign"),
                    F.col("first_start.ts").alias("first_landed"),
                    F.col("first_goal.ts").alias("first_order")))


def converted_visits(events: DataFrame, start: str = "landed", goal: str = "order") -> DataFrame:
    """One row per converted visit with its credited campaign and the first landing and order times."""
    per_visit = visit_events(events).groupBy("visit_id").agg(*visit_summary_columns(start, goal))
    return converted_from_summary(per_visit, start, goal)


def campaign_time_to_order(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per credited campaign: converted visits and the seconds from first landing to first order.

    The median is Spark's approximate percentile, a bounded sketch per
    campaign, so a campaign holding most visits never gathers them in one place.
    """
    converted = converted_visits(events).where(F.col("campaign").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("first_landed"), F.col("first_order"))
    return (converted.withColumn("seconds", seconds).groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("converted_visits"),
                 F.avg("seconds").alias("mean_seconds"),
                 F.percentile_approx("seconds", 0.5, accuracy).cast("bigint").alias("median_seconds"),
                 F.max("seconds").cast("bigint").alias("max_seconds")))


def campaign_conversions(events: DataFrame) -> DataFrame:
    """Converted visits per (campaign, query): a visit counts once for each
    distinct query it carries, under the campaign it is credited to."""
    converted = converted_visits(events).where(F.col("campaign").isNotNull())
    queries = (visit_events(events, trim_query=True).where(F.col("query").isNotNull())
               .select("visit_id", "query").distinct())
    return (queries.join(converted.select("visit_id", "campaign"), "visit_id")
            .groupBy("campaign", "query").agg(F.count(F.lit(1)).alias("conversions")))


def campaign_conversion_spread(conversions: DataFrame) -> DataFrame:
    """Population standard deviation of conversions across the campaigns sharing a query."""
    by_query = Window.partitionBy("query")
    return conversions.withColumn(
        "std_dev", F.coalesce(F.stddev_pop(F.col("conversions").cast("double")).over(by_query), F.lit(0.0)))


def best_campaign(conversions: DataFrame, human_visits: DataFrame) -> DataFrame:
    """The (campaign, query) pair with most conversions per human visit.

    ``human_visits`` is a one-row, one-column frame; it enters as a scalar subquery.
    """
    total = human_visits.select(F.col(human_visits.columns[0]).cast("bigint")).scalar()
    return (conversions.where(F.col("conversions") > 0)
            .select("campaign", "query", "conversions", total.alias("human_visits"))
            .withColumn("mean", F.try_divide(F.col("conversions").cast("double"), F.col("human_visits")))
            .orderBy(F.desc_nulls_last("mean"), F.desc("conversions"), "campaign", "query")
            .limit(1))


def campaign_query_map(conversions: DataFrame) -> DataFrame:
    """campaign → {query → conversions}, entries sorted by query."""
    return (conversions.groupBy("campaign")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("query", "conversions"))))
                 .alias("queries")))
