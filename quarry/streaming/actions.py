"""Hourly event counts per action from the event stream.

Exact copies of a row are dropped by streaming deduplication, whose state
remembers every distinct row seen, so a copy re-sent hours later is still
recognised; no watermark is used because no late row may be dropped. The
counts are a streaming aggregation updated as late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trimmed


def hour_of(col: str) -> F.Column:
    """The timestamp truncated to its hour, without a time zone."""
    t = F.col(col)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_action_counts(events: DataFrame) -> DataFrame:
    """(hour, action, events): distinct rows per hour and trimmed action."""
    return (events.dropDuplicates()
            .groupBy(hour_of("tstamp").alias("hour"), trimmed("action").alias("action"))
            .agg(F.count(F.lit(1)).alias("events")))
