"""Connected components of a link table, by alternating star contractions in Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize_counted


def _contract(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one, then the smaller ones; edges run from ``u`` down to ``v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").select(F.explode(F.array(
        F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
    return small.select("e.*").where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of nodes. Every round is written to the shared
    checkpoint folder; the number of rounds grows with the logarithm of the
    longest chain. Nodes that are the smallest of their component, or that have
    no link but to themselves, are not returned.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    state, before = {"n": F.count("*"), "x": F.bit_xor(F.xxhash64("u", "v"))}, None
    edges, now = materialize_counted(edges, "links", **state)
    while now["n"] and now != before:
        before = now
        edges, now = materialize_counted(_contract(edges), "links", **state)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
