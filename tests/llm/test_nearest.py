"""Nearest vectors against a plain double-precision search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows, k):
    good = {(i, tuple(v)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = []
    for q, a in good:
        if q % 5 == 0:
            a = np.array(a)
            scored = sorted((-(a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())), i)
                            for i, b in ((i, np.array(b)) for i, b in good) if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_plain_search(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=16).astype(np.float32).tolist(), "x") for i in range(120)]
    rows += [(i, rows[5][1], None) for i in range(120, 160)]  # many equal vectors: ties go to smaller ids
    rows += [(200, None, "x"), (205, [0.0] * 16, "x"), (210, [float("nan")] * 16, "x"), (215, [1.0, None] * 8, "x"),
             (220, [float("inf")] * 16, "x"), (225, [], "x"), (None, rows[1][1], "x"), (230, [1.0, 2.0], "x"),
             (231, [2.0, 1.0], "x"), rows[7]]
    table = spark.createDataFrame(rows, SCHEMA)
    for block in (2_048, 16):
        got = nearest_vectors(table, F.col("vec_id") % 5 == 0, 5, block=block).collect()
        want = plain_search(rows, 5)
        assert [tuple(r)[:3] for r in sorted(got)] == [w[:3] for w in want]
        assert np.allclose([r.score for r in sorted(got)], [w[3] for w in want], rtol=0, atol=1e-15)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_query_vectors_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(40)], SCHEMA)
    plan = nearest_vectors(table, F.col("vec_id") % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
