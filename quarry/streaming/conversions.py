"""Campaign and query conversions kept current as visit events stream in.

The state per visit is its funnel summary (first landing, first order,
first campaign event, all minima) and the set of its search queries. A late
landing or order moves a minimum and so converts or unconverts the visit.
The conversion counts are read from the latest summary of every visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trimmed
from quarry.operators.funnel import converted_from_summary, visit_events, visit_summary_columns


def visit_summaries(events: DataFrame) -> DataFrame:
    """Stream of per-visit funnel summaries and query sets, updated per micro-batch."""
    ev = visit_events(events).withColumn("query_text", trimmed("query"))
    return ev.groupBy("visit_id").agg(*visit_summary_columns(),
                                      F.collect_set("query_text").alias("queries"))


def conversions_from_summaries(summaries: DataFrame) -> DataFrame:
    """(campaign, query, conversions) from the latest summary of each visit."""
    converted = converted_from_summary(summaries).where(F.col("campaign").isNotNull())
    credited = summaries.select("visit_id", F.explode("queries").alias("query")).join(
        converted.select("visit_id", "campaign"), "visit_id")
    return credited.groupBy("campaign", "query").agg(F.count(F.lit(1)).alias("conversions"))
