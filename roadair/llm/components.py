"""Connected components of a graph given as edges, by alternating star operations.

Each pass points every node's neighbours at the smallest node it knows. The
number of edges never grows, a node with many neighbours costs one row per
neighbour, and a handful of passes suffice even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.llm.stored import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of two-column ``edges``.

    Edges may repeat, run either way or join a node to itself; a node without
    an edge to another is its own root and has no row.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, seen = stored(edges, "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        edges = stored(_small_star(_large_star(edges)), "component-edges")
