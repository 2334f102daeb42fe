"""Bot detection and the split of events into bot and human traffic.

A user is a bot when the first two distinct events of the whole log are a
landing followed by an ad click within a few seconds. Later events never
matter, so only the two earliest events per user are needed. Copies are
merged first by a distinct on (uid, tstamp, action), which Spark combines
before its shuffle and spreads by time, so a re-sent event never piles up in
one task; then a ranking window limited to rank 2 keeps at most two rows per
user in each partition before the shuffle by user, so a crawler holding a
large share of the log never lands whole in one task either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.operators.joins import BROADCAST_ROW_LIMIT, sized_broadcast
from quarry.session import materialize


def first_events(events: DataFrame) -> DataFrame:
    """The two earliest distinct (tstamp, trimmed action) events of every uid, with their ``position``."""
    ev = events.select("uid", "tstamp", trimmed("action").alias("action")).distinct()
    order = Window.partitionBy("uid").orderBy("tstamp", "action")
    return ev.withColumn("position", F.dense_rank().over(order)).where(F.col("position") <= 2)


def detect_bots(events: DataFrame, first: str = "landed", second: str = "adclick",
                max_gap: float = 11, wrap_days: bool = False) -> DataFrame:
    """One row per bot uid.

    Events are the distinct (tstamp, trimmed action) pairs of a user ordered by
    time, then by action bytes. ``wrap_days=True`` measures the gap modulo one
    day, as a time-of-day difference would.
    """
    firsts = first_events(events)
    pairs = firsts.groupBy("uid").agg(
        F.min(F.when(F.col("position") == 1, F.struct("tstamp", "action"))).alias("e1"),
        F.min(F.when(F.col("position") == 2, F.struct("tstamp", "action"))).alias("e2"),
    )
    gap_us = F.timestamp_diff("MICROSECOND", F.col("e1.tstamp"), F.col("e2.tstamp"))
    if wrap_days:
        gap_us = F.pmod(gap_us, F.lit(86_400_000_000))
    return (pairs.where(F.col("e2").isNotNull()
                        & (F.col("e1.action") == first)
                        & (F.col("e2.action") == second)
                        & (gap_us <= F.lit(int(max_gap * 1_000_000))))
            .select("uid"))


def bot_set(events: DataFrame, **options) -> DataFrame:
    """The bot uids written as a table in the shared folder, ready for repeated joins."""
    return materialize(detect_bots(events, **options), "bots")


def bot_events(events: DataFrame, bots: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every event of a bot user, repeats kept."""
    return events.join(sized_broadcast(bots.select("uid"), row_limit), "uid", "left_semi")


def human_events(events: DataFrame, bots: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every event of a non-bot user, repeats kept."""
    return events.join(sized_broadcast(bots.select("uid"), row_limit), "uid", "left_anti")


def flag_bot_events(events: DataFrame, bots: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every event with ``is_bot`` telling whether its user is a bot."""
    marks = bots.select("uid", F.lit(True).alias("is_bot"))
    return (events.join(sized_broadcast(marks, row_limit), "uid", "left")
            .select(*events.columns, F.coalesce("is_bot", F.lit(False)).alias("is_bot")))
