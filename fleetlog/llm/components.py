"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.store import store


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links(a, b)`` but the smallest of its component,
    one row ``node, root``, the root being the smallest.

    Alternates two steps: each node links its larger neighbours, then its
    smaller ones, to the least node it knows. The number of rounds grows with
    the logarithm of the longest chain. Each round is stored, so lost
    executors do not repeat earlier ones.
    """
    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        rest = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return rest.union(least.select("a", "least")).filter("a != b").distinct()

    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        edges = store(step(step(edges, True), False), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
