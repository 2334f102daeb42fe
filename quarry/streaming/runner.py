"""Reading events as a stream and publishing each micro-batch's changes.

Every stream here runs in update mode: a micro-batch emits the rows
whose value changed. The sink writes those rows to a change log folder named
by the batch id and a fresh attempt id. A batch that runs again after a
restart starts from the same input and state, so every attempt holds the
same rows; the published table is the latest row per key across the log,
which no repeated attempt changes, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.session import checkpoint_root

BATCH = "batch"
ATTEMPT = "attempt"


def event_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """New files of ``source`` (a folder or a glob) as a stream with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(source)


def publish_changes(updates: DataFrame, out: str, checkpoint: str, name: str,
                    reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Start writing each micro-batch's updated rows, after ``reduce``, to ``<out>/changes/batch=<id>/attempt=<uuid>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.parquet(f"{out}/changes/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")

    return (updates.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start())


UPTO = "upto"


def _snapshot(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last batch it covers (None, -1 without one)."""
    try:
        snapshots = spark.read.parquet(f"{out}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col(UPTO) == upto).drop(UPTO, "id"), int(upto)


def latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest published row of each key.

    Reads the newest snapshot written by ``compact`` (if any) and only the
    batches after it, which partition pruning on the batch column skips to.
    """
    snapshot, upto = _snapshot(spark, out)
    changes = spark.read.parquet(f"{out}/changes").where(F.col(BATCH) > upto)
    values = [c for c in changes.columns if c not in keys and c not in (BATCH, ATTEMPT)]
    rows = changes.select(*keys, *values, BATCH)
    if snapshot is not None:
        rows = rows.unionByName(snapshot.select(*keys, *values, F.lit(upto).alias(BATCH)))
    if not values:
        return rows.select(*keys).distinct()
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str],
            reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
    """Write the latest row of every key as a snapshot covering all batches so far; returns that batch.

    ``reduce`` may drop rows that the published result no longer needs. Nothing is removed: later reads start from the snapshot and skip the
    batches it covers.
    """
    upto = spark.read.parquet(f"{out}/changes").agg(F.max(BATCH)).first()[0]
    if upto is None:
        return -1
    reduce(latest(spark, out, keys)).write.parquet(f"{out}/snapshots/{UPTO}={int(upto)}/id={uuid.uuid4().hex}")
    return int(upto)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has processed every file present when it started."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_folders(spark: SparkSession, name: str, out: str | None = None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a stream; fresh ones below the shared folder by default."""
    out = out or f"{checkpoint_root(spark)}/quarry-streams/{name}-{uuid.uuid4().hex}"
    return out, f"{out}/_checkpoint"
