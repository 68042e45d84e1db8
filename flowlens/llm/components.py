"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of every node on its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = both.join(lowest, "a")
    if larger:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges`` (``a``, ``b``).

    Each round roughly halves the distance to the smallest node and is written
    out before the next, so a lost executor costs one round at most.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = None
    while True:
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
