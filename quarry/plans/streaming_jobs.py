"""Streaming web-log jobs over the event files ``<folder>/weblog*.parquet``.

Each job streams every file present (new files are picked up as they
appear), keeps its state in the stream's checkpoint, publishes changes per
micro-batch and returns the published result once the stream has caught up;
the bot job also writes the current bot set as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.bots import bot_set
from quarry.sources.weblog import WEBLOG_SCHEMA
from quarry.streaming import actions, bots, conversions
from quarry.streaming.runner import event_stream, latest, publish_changes, run_to_end, stream_folders


def weblog_files(folder: str) -> str:
    return f"{folder.rstrip('/')}/weblog*.parquet"


def _run(spark: SparkSession, updates: DataFrame, name: str, keys: list[str], out: str | None,
         **options) -> DataFrame:
    out, checkpoint = stream_folders(spark, name, out)
    run_to_end(publish_changes(updates, out, checkpoint, name, **options))
    return latest(spark, out, keys)


def streaming_bot_detection(spark: SparkSession, folder: str, out: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    events = event_stream(spark, weblog_files(folder), WEBLOG_SCHEMA, files_per_trigger)
    return bot_set(_run(spark, events.select(*bots.EVENT), "first-events", bots.EVENT, out, reduce=bots.earliest))


def streaming_action_counts(spark: SparkSession, folder: str, out: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    events = event_stream(spark, weblog_files(folder), WEBLOG_SCHEMA, files_per_trigger)
    return _run(spark, actions.hourly_action_counts(events), "action-counts", ["hour", "action"], out)


def streaming_campaign_conversions(spark: SparkSession, folder: str, out: str | None = None,
                                   files_per_trigger: int | None = None) -> DataFrame:
    events = event_stream(spark, weblog_files(folder), WEBLOG_SCHEMA, files_per_trigger)
    summaries = _run(spark, conversions.visit_summaries(events), "visit-summaries", ["visit_id"], out)
    return conversions.conversions_from_summaries(summaries)
