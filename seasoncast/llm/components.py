"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Component of every vertex that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; nulls and loops are ignored, and repeated or
    reversed edges count once. Returns ``id`` and ``component``, the smallest id reachable.
    Each round joins materialised minima to the edges, so that Spark can split the edges of a
    vertex that has very many. The number of rounds grows with the logarithm of the longest path.
    """
    links = cut_lineage(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    while True:
        lowest = cut_lineage(links.groupBy("hi").agg(F.min("lo").alias("m"), F.count("*").alias("n"))
                             .select(F.col("hi").alias("id"), "m", "n"))
        upward = links.join(lowest, links["lo"] == lowest["id"], "left")
        if lowest.where("n > 1").isEmpty() and upward.where("m IS NOT NULL").isEmpty():
            break
        # Larger neighbours of a vertex move to its smallest neighbour, then so do its smaller ones.
        large = cut_lineage(upward.select("hi", F.coalesce("m", "lo").alias("lo")).union(lowest.select("id", "m")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = cut_lineage(small.union(lowest).distinct())
    centres = links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(centres)
