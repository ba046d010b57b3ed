"""Centrality in a network of two kinds of nodes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import shared_dir

CLOSE_ENOUGH = 1e-4


def rank_nodes(links: DataFrame, damping: float = 0.85) -> tuple[DataFrame, DataFrame]:
    """PageRank of both sides of weighted links (``a``, ``b``, ``weight`` > 0, one row per pair).

    Returns one row per ``a`` and per ``b``, each with ``links`` and ``score``; the scores of both add up to 1. The
    sides are updated in turn, each step going a little beyond the new value. In a network of two kinds
    this over-relaxation divides the error by three a round at least, so the rounds don't grow with the
    network. They end when no score changes by more than ``CLOSE_ENOUGH`` of itself.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b", F.col("weight").cast("double").alias("weight")).checkpoint()
    sides = {k: links.groupBy(k).agg(F.count("*").alias("links"), F.sum("weight").alias("total")).checkpoint() for k in ("a", "b")}
    nodes = sum(side.count() for side in sides.values())
    if not nodes:
        return tuple(side.select(k, "links", F.lit(0.0).alias("score")) for k, side in sides.items())
    # The share of a node's score that goes along a link, from either side.
    for k, side in sides.items():
        links = links.join(side.select(k, "total"), k).withColumn(f"from_{k}", F.col("weight") / F.col("total")).drop("total")
    links = links.checkpoint()
    beyond = 2 / (1 + math.sqrt(1 - damping ** 2))
    base = beyond * (1 - damping) / nodes
    scores = {k: side.select(k, F.lit(1 / nodes).alias("score"), F.lit(0.0).alias("change")) for k, side in sides.items()}
    while True:
        for k, other in (("a", "b"), ("b", "a")):
            arrived = links.join(scores[other].select(other, "score"), other).select(k, (beyond * damping * F.col("score") * F.col(f"from_{other}")).alias("score"))
            kept = scores[k].select(k, ((1 - beyond) * F.col("score") + base).alias("score"), F.col("score").alias("old"))
            scores[k] = (arrived.unionByName(kept, allowMissingColumns=True).groupBy(k).agg(F.sum("score").alias("score"), F.max("old").alias("old"))
                         .select(k, "score", F.abs(F.col("old") / F.col("score") - 1).alias("change")).checkpoint())
        if max(side.agg(F.max("change")).first()[0] for side in scores.values()) < CLOSE_ENOUGH:
            return tuple(sides[k].join(scores[k], k).select(k, "links", "score") for k in ("a", "b"))
