"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cinelake.llm.frames import stored


def _checksum(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edge table (a, b) with the smallest node it can reach.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest neighbour it has. The
    number of passes grows with the logarithm of the longest path, and a node
    with very many edges is only ever aggregated, never gathered. Returns
    (node, component) for nodes that have an edge; an empty table gives none.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(least.where("low < a")).distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = stored(small.union(lows).distinct(), "edges")
        if _checksum(after) == _checksum(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b").distinct()
            )
        edges = after
