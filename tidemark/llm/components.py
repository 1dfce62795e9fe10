"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import settle


def components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it is connected to: ``node``, ``component``.

    ``edges`` has ``a`` and ``b``.  Each round hangs every node's larger neighbours, then
    its smaller ones, on the smallest node next to it, until every component is one star.
    The rounds needed grow with the logarithm of the longest path.  Only a minimum per node
    is aggregated, so no task holds a node's whole neighbourhood, and each round is written
    out, so a lost executor costs one round.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below")
    links = settle(edges.where("a <> b").select(larger, smaller).distinct(), "links")
    state = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first())) != state:
        state = now
        links = settle(_hang_smaller(_hang_larger(links)), "links")
    roots = links.select(F.col("below").alias("node"), F.col("below").alias("component")).distinct()
    return links.select("node", F.col("below").alias("component")).union(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = links.select("node", F.col("below").alias("other")).union(links.select("below", "node"))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("node"), F.col("lowest").alias("below"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("below").alias("lowest"))
    moved = links.join(lowest, "node").select(F.col("below").alias("node"), F.col("lowest").alias("below"))
    return moved.where("node <> below").union(lowest.select("node", "lowest")).distinct()
