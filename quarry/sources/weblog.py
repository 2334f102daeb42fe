"""The web log: JSON lines of site events, one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from quarry.functions.text import trimmed

WEBLOG_SCHEMA = StructType([
    StructField("uid", LongType()),
    StructField("visit_id", StringType()),
    StructField("tstamp", TimestampNTZType()),
    StructField("action", StringType()),
    StructField("campaign", StringType()),
    StructField("query", StringType()),
    StructField("experiments", ArrayType(IntegerType())),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON lines with the declared schema; a malformed line or a
    non-numeric uid stops the job instead of being dropped.

    Lines are parsed as a whole, since Spark's JSON source checks only the
    fields that a query uses.
    """
    parsed = F.from_json("value", WEBLOG_SCHEMA, {"mode": "FAILFAST", "timestampNTZFormat": TIMESTAMP_FORMAT})
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(parsed.alias("event")).select("event.*")


def clean_events(events: DataFrame) -> DataFrame:
    """Trim actions and keep a search query only on rows that carry a campaign."""
    return events.select(
        "uid", "visit_id", "tstamp",
        trimmed("action").alias("action"),
        "campaign",
        F.when(F.col("campaign").isNotNull(), F.col("query")).alias("query"),
        "experiments",
    )


def load_weblog(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed, cleaned events from JSON-lines files."""
    return clean_events(read_events(spark, path))


def write_events(events: DataFrame, path: str) -> None:
    """Write events as JSON lines that ``read_events`` reads back unchanged."""
    events.write.option("timestampNTZFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "true").json(path)
