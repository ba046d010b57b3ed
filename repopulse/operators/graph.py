"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import shared_dir

#: A node with more than one in this many of all edges is hot; there are fewer than twice as many such nodes.
HOT_SHARE = 2000


def with_least(edges: DataFrame, count: int) -> DataFrame:
    """``edges`` (``u``, ``v``) with ``least``, the smallest ``v`` of each ``u``. Hot nodes' edges stay where they are."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"), F.count("*").alias("n"))
    hot = F.broadcast(least.where(F.col("n") > count / HOT_SHARE + 1000).select("u", F.col("least").alias("hot_least")))
    marked = edges.join(hot, "u", "left")
    return (marked.where(F.col("hot_least").isNotNull()).select("u", "v", F.col("hot_least").alias("least"))
            .unionByName(marked.where(F.col("hot_least").isNull()).select("u", "v").join(least.select("u", "least"), "u")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the component's smallest node, for every node of an edge between two nodes.

    Edges with a null end, and from a node to itself, link nothing. Each round ties a node's larger
    neighbours, and then its smaller ones, to the smallest of them, until every component is a
    star. The number of rounds grows with the logarithm of the longest path, and no round emits
    more edges than there are.
    """
    shared_dir(edges.sparkSession)
    now = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        tied = with_least(both, 2 * found[0]).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct().checkpoint()
        small = with_least(tied, found[0])
        now = (small.select(F.col("v").alias("u"), F.col("least").alias("v")).where(F.col("u") != F.col("v"))
               .unionByName(tied.groupBy("u").agg(F.min("v").alias("v"))).distinct().checkpoint())
