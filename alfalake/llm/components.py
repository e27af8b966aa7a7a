"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfalake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node) for every node of the edge table (a, b).

    Each step links every node's larger neighbours, then its smaller ones, to
    the smallest node around, until only stars remain.  Edges never outnumber
    the first ones, and minima are taken per task before they are shuffled.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "component-edges")
    mark = None
    while True:
        # Edges are (a, b) with a > b. Larger neighbours: each node sees the smallest one next to it.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct()
        # Smaller neighbours: they and the node itself go to the smallest.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
