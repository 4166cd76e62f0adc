"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Edges (a > b) without loops and repeats."""
    return (pairs.where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b BIGINT); the component
    is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both are one aggregation and one join, so a node with very many edges is
    combined before the shuffle and split by the skew join. Long chains halve
    at every step. Each round is checkpointed.
    """
    edges = _ordered(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))).checkpoint()
    state = None
    while True:
        sym = _both_ways(edges)
        low = sym.groupBy("u").agg(F.min("v").alias("m"))
        low = low.select("u", F.least("u", "m").alias("m"))
        large = _ordered(sym.where("v > u").join(low, "u")
                         .select(F.col("v").alias("x"), F.col("m").alias("y")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        edges = _ordered(small.select(F.col("b").alias("x"), F.col("m").alias("y")).unionByName(
            small.select(F.col("a").alias("x"), F.col("m").alias("y")))).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
