"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invigil.llm.stored import stored


def _to_minimum(neighbours: DataFrame) -> DataFrame:
    """Rows (u, v) with ``low``, the smallest of u and its neighbours.

    The minima are aggregated before they are joined, so a node with very many neighbours is
    never gathered; as a stored table they let adaptive execution split its rows.
    """
    lowest = neighbours.groupBy("u").agg(F.min("v").alias("low"))
    lowest = stored(lowest.select("u", F.least("u", "low").alias("low")), "graph-minima")
    return neighbours.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node with an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has two columns of node ids, in any direction; loops and nulls are ignored.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = stored(edges, "graph-edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        # Large star: link each node's larger neighbours to the smallest one around it.
        both = edges.union(edges.select("v", "u"))
        large = stored(_to_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "graph-edges")
        # Small star: link each node and its smaller neighbours to the smallest of them.
        joined = _to_minimum(large)
        small = joined.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(joined.select("u", F.col("low").alias("v")))
        edges = stored(small.distinct(), "graph-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
