"""Connected components of an undirected link table, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: every node points its greater neighbours to its least
    neighbour, then every node points itself and its lesser neighbours there.  Links shrink to stars in
    about log(n) rounds, whatever the length of a chain.  Each round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
