"""Nearest vectors by cosine: int8 tiles of a block matrix product bound every pair, survivors are computed exactly."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# Vectors in a block of queries or candidates.
BLOCK_ROWS = 2_048
# Queries whose nearest rows a task merges in memory before it passes them on.
OPEN_QUERIES = 100_000
_BLOCK = "width int, ids binary, vectors binary"


def _pack_blocks(group: pa.Table) -> pa.Table:
    """One row holding the usable vectors of a group: non-zero, every component finite."""
    width = group["width"][0].as_py()
    vectors = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return pa.table({"width": pa.array([width], pa.int32()),
                     "ids": [group["id"].to_numpy().astype(np.int64).tobytes()],
                     "vectors": [vectors.astype(np.float64).tobytes()]})


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``id`` and ``vector`` into blocks of about ``rows`` vectors of one width."""
    n = max(1, ceil(vectors.count() / rows))
    part = F.pmod(F.xxhash64("id", "vector"), F.lit(n))
    return (vectors.withColumn("width", F.size("vector")).withColumn("part", part)
            .groupBy("part", "width").applyInArrow(_pack_blocks, _BLOCK))


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 with their scales, and the length of what rounding lost."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale)
    return codes.astype(np.int8), scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query within one tile, without the query's own id.

    The int8 product is within the two rounding errors of the true cosine, so a
    candidate whose upper bound is below the k-th largest lower bound is out; all others
    get their cosine in double precision.
    """
    (a, scale_a, lost_a), (b, scale_b, lost_b) = _quantise(queries), _quantise(vectors)
    # Sums of int8 products are whole numbers that double precision holds exactly.
    kind = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None] * scale_b[None, :]
    error = lost_a[:, None] * (1 + lost_b[None, :]) + lost_b[None, :] + 1e-9
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    lower = near - error
    cut = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    length_a, length_b = _lengths(queries), _lengths(vectors)
    for i, query in enumerate(query_ids.tolist()):
        left = np.flatnonzero((near[i] + error[i] >= cut[i]) & (ids != query))
        score = (vectors[left] * queries[i]).sum(axis=1) / (length_a[i] * length_b[left])
        for minus, vec in heapq.nsmallest(k, zip((-score).tolist(), ids[left].tolist())):
            yield query, vec, -minus


def _search_tiles(k: int):
    """The nearest rows of each query over all tiles of a task."""
    def merged(best: dict[int, set]) -> pa.RecordBatch:
        rows = [(query, vec, -minus) for query, found in best.items() for minus, vec in found]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                               ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, set] = {}
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name: np.frombuffer(row[name]).reshape(-1, row["width"])
                ids = [np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids")]
                for query, found in groupby(nearest_in_tile(ids[0], read("queries"), ids[1], read("vectors"), k), key=itemgetter(0)):
                    own = best.get(query, set()) | {(-score, vec) for _, vec, score in found}
                    best[query] = own if len(own) <= k else set(heapq.nsmallest(k, own))
                if len(best) >= OPEN_QUERIES:
                    yield merged(best)
                    best = {}
        if best:
            yield merged(best)
    return run


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", block: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows nearest by cosine to every row where ``is_query`` holds.

    Candidates are all rows but those with the query's own id. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. Rows without id, and vectors that
    are null, empty, zero or hold null or non-finite components, take no part;
    vectors of different widths are never compared. Equal rows count once; an id
    with several vectors stands for each of them.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (table.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
              .select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"),
                      F.coalesce(is_query, F.lit(False)).alias("asks")).distinct())
    candidates = materialize(blocks(usable.select("id", "vector"), block), "vector-blocks")
    queries = blocks(usable.where("asks").select("id", "vector"), block)
    # Each block of queries visits every lane once, and each block of candidates lies in one lane.
    lanes = max(1, min(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), candidates.count()))
    queries = queries.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                             F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    candidates = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    # Spark's size estimate misses the copies for the lanes; without the hint it may broadcast them all through the driver.
    found = queries.hint("merge").join(candidates, ["lane", "width"]).select(
        "width", "query_ids", "queries", "ids", "vectors").mapInArrow(
        _search_tiles(k), "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
