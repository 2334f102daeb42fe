"""Accounts within two follow hops of a source: how many there are, and which to follow next."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import WORD, source_bit, with_slots
from quarry.session import materialize, materialize_counted

# Paths of two edges, or edges, that one task lists.
PATHS = 2_000_000


def reach(edges: DataFrame, clicks: DataFrame, paths: int = PATHS) -> DataFrame:
    """Per click source, the number of other accounts that one or two follow edges lead to.

    64 sources share a row per account they reach, a bit each, so a hub's followees are listed once for them all.
    There are as many tasks as keep each near ``paths`` rows, and followees of a busy account are dealt to several.
    """
    least = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil(edges.count() / paths))
    follows = materialize(edges.select("src", "dst").where("src <> dst").repartition(tasks, "src", "dst").distinct(), "reach-follows")
    sources = materialize(clicks.select("src").distinct(), "reach-sources")
    slots = materialize(with_slots(sources, sources.count()), "reach-slots")
    first = materialize(follows.join(slots, "src").repartition(tasks, "block", "dst").groupBy("block", F.col("dst").alias("v"))
                        .agg(F.bit_or(source_bit()).alias("bits")), "reach-first")
    # Each account met is joined to its followees once per block of sources.
    met = first.groupBy(F.col("v").alias("src")).agg(F.count("*").alias("n"))
    busy, total = materialize_counted(
        follows.join(met, "src").groupBy("src").agg((F.count("*") * F.first("n")).alias("paths"))
        .withColumn("pieces", F.ceil(F.col("paths") / paths).cast("int")), "reach-crossings", paths=F.sum("paths"))
    tasks = max(tasks, math.ceil((total["paths"] or 0) / paths))
    piece = F.pmod(F.xxhash64("dst"), F.col("pieces")).cast("int")
    onward = follows.join(busy, "src").select("src", "dst", piece.alias("piece")).repartition(tasks, "src", "piece")
    steps = (first.withColumnRenamed("v", "src").join(busy, "src")
             .select("src", "block", "bits", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")).repartition(tasks, "src", "piece"))
    second = steps.join(onward, ["src", "piece"]).select("block", F.col("dst").alias("v"), "bits")
    own = slots.select("block", F.col("src").alias("v"), source_bit().alias("own"))
    reached = (first.unionByName(second).unionByName(own, allowMissingColumns=True).repartition(tasks, "block", "v").groupBy("block", "v")
               .agg(F.bit_or("bits").alias("bits"), F.coalesce(F.bit_or("own"), F.lit(0)).alias("own")))
    others = F.col("bits").bitwiseAND(F.bitwise_not("own"))
    counts = reached.groupBy("block").agg(F.array(*[F.count_if(F.getbit(others, F.lit(i)) == 1) for i in range(WORD)]).alias("counts"))
    reach = F.coalesce(F.get("counts", F.col("bit")), F.lit(0))
    return slots.join(counts, "block", "left").select("src", reach.alias("reach"))


def follow_suggestions(edges: DataFrame, clicks: DataFrame, k: int = 10, paths: int = PATHS) -> DataFrame:
    """Per click source, the ``k`` accounts most followed by those it follows and not yet followed itself.

    Ties go to the account with more followers overall, then to the smaller id. Paths of two edges over
    one account are its followers times its followees, so those over a busy account are dealt to
    several tasks, and there are as many tasks as keep each near ``paths`` of them.
    """
    follows = materialize(edges.select("src", "dst").where("src <> dst").distinct(), "follows")
    first = materialize(follows.join(clicks.select("src").distinct(), "src", "left_semi"), "first-steps")
    # Only the follows of accounts that a source follows are second steps, each on as many paths as the account has such sources.
    vias = materialize(first.groupBy(F.col("dst").alias("src")).agg(F.count("*").alias("n")), "vias")
    second, total = materialize_counted(follows.join(vias, "src").select(F.col("src").alias("via"), "dst", "n"), "second-steps", paths=F.sum("n"))
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((total["paths"] or 0) / paths))
    busy = materialize(second.groupBy("via").agg(F.ceil(F.sum("n") / paths).cast("int").alias("pieces")).where("pieces > 1"), "busy-accounts")
    pieces = F.coalesce("pieces", F.lit(1))
    followers = follows.groupBy("dst").agg(F.count("*").alias("followers"))
    onward = (second.join(followers, "dst").join(busy, "via", "left")
              .select("via", "dst", "followers", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece")))
    steps = (first.select("src", F.col("dst").alias("via")).join(busy, "via", "left")
             .select("src", "via", F.pmod(F.xxhash64("src"), pieces).cast("int").alias("piece")))
    # Both sides are dealt alike, so a task meets few busy accounts.
    met = (steps.repartition(tasks, "via", "piece").join(onward.repartition(tasks, "via", "piece"), ["via", "piece"])
           .where("src <> dst").select("src", "dst", "followers"))
    own = first.select("src", "dst", F.lit(None).cast("long").alias("followers"))
    new = (met.unionByName(own).repartition(tasks, "src").groupBy("src", "dst")
           .agg(F.count("followers").alias("common"), F.max("followers").alias("followers"), F.count("*").alias("rows"))
           .where("rows = common"))
    order = Window.partitionBy("src").orderBy(F.desc("common"), F.desc("followers"), "dst")
    return (new.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k).select("src", "position", "dst", "common", "followers"))
