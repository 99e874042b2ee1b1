"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Long chains
    need few rounds, and a hub only adds rows in proportion to its links. Each
    round is written once, so a lost executor costs at most one round.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stage_table(links.where("a != b").select(larger.alias("u"), smaller.alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        down = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        up = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage_table(up.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.countDistinct("u")).first()
        if after == before and after[0] == after[2]:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
