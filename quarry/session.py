"""Session defaults and the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins, merges
# small shuffle partitions and splits skewed ones at run time;
# streaming state lives in RocksDB, off the JVM heap, because deduplication
# and per-user state grow with the data; timestamps stay zone-free.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables must live on storage every executor
    sees, so jobs refuse to run without it rather than fall back to a local disk.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/quarry-tables/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts lineage like a checkpoint, survives lost executors, and gives a
    table whose size is known before it is joined or broadcast.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, name: str, **counts) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate metrics gathered by the same write.

    ``counts`` maps names to aggregate columns (by default the row count as
    ``rows``); an iterative job learns whether to continue without a second
    pass over the data.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    metrics = counts or {"rows": F.count(F.lit(1))}
    obs = Observation(name)
    df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.parquet(path)
    return spark.read.parquet(path), dict(obs.get)


def persisted(df: DataFrame) -> DataFrame:
    """Keep ``df`` in executor memory (spilling to disk) for reuse within one job.

    Used for intermediates with short lineage, which Spark recomputes if an
    executor holding them is lost.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bucketed_table(df: DataFrame, name: str, *keys: str, buckets: int | None = None,
                   **counts) -> tuple[DataFrame, str, dict]:
    """Write ``df`` as a table in the shared folder, bucketed on ``keys``; return it, its name and metrics.

    A table joined on the same keys again and again is then shuffled once,
    when written; every later join on those keys moves only its other side.
    Like ``materialize`` it survives lost executors, and ``counts`` are
    gathered by the same write. ``buckets`` defaults to the shuffle
    partition count. Drop the catalog entry with ``drop_table`` once no new
    plan needs to look the table up; plans already built keep working.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"quarry_{name.replace('-', '_')}_{uuid.uuid4().hex}"
    metrics = {}
    if counts:
        obs = Observation(table)
        df = df.observe(obs, *[c.alias(k) for k, c in counts.items()])
    # One task per bucket, so each bucket is one file rather than one per task.
    df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", scratch_path(spark, name)).saveAsTable(table)
    if counts:
        metrics = dict(obs.get)
    return spark.table(table), table, metrics


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove a table's catalog entry; its files stay in the shared folder."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def bucketed(df: DataFrame, name: str, *keys: str, buckets: int | None = None) -> Iterator[DataFrame]:
    """Within the block, ``df`` as a table bucketed on ``keys`` (see ``bucketed_table``)."""
    table_df, table, _ = bucketed_table(df, name, *keys, buckets=buckets)
    try:
        yield table_df
    finally:
        drop_table(df.sparkSession, table)
