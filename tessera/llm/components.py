"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both long); a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until the edges stay the same: they then are stars around the smallest nodes.
    Null ends and loops are ignored. Rounds grow with the logarithm of the longest path.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        # Neighbours of u: all of them in the first step, only the smaller ones in the second.
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            near = near.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        linked = near.join(least, "u")
        if larger:
            out = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.filter(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = stored(hang(hang(edges, True), False), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
