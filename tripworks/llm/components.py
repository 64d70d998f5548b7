"""Connected components of an edge table, by alternating star contractions.

Every round replaces each node's edges by edges to its smallest neighbour (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Only grouped minima and joins are used, so
neither a component nor a node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripworks.llm.tables import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _smallest_neighbour(down)
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a smaller node or none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("n"))
    return nodes.where("down > 1 or (down = 1 and n > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); component is the smallest node reachable.

    Nodes are integers. Edges may repeat, point either way and join a node to itself; a node that is only
    joined to itself isn't returned.
    """
    current = edges.select("u", "v").where("u != v")
    while True:
        current = stored(_small_star(_large_star(current)), "stars")
        if _only_stars(current):
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
