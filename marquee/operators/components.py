"""Connected components of a graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of ``edges`` (``a``, ``b``) but those smallest ones.

    In each round every node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows. Rounds grow with the logarithm of the graph's size, and the edges never
    outnumber the first ones. Each round is stored, which cuts the plan.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct().checkpoint()
    before = None
    while True:
        known = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = known.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        handed = known.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = handed.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        handed = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = handed.where("a <> b").unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        state = tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
