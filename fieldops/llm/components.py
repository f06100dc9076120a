"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.staging import stage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around the node."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.min("b").alias("m"))
    return (near.filter("b > a").join(least, "a")
            .select(F.least("a", "m").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b > m").select(F.col("m").alias("a"), "b")
    return least.select(F.col("m").alias("a"), F.col("a").alias("b")).unionAll(moved)


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two id columns; direction, repeats and self-links do not
    matter, and a node without a link to another one is not returned. Works by
    alternating star contraction, which needs a number of rounds that grows
    with the logarithm of the longest chain. Each round is a staged table; the
    driver only sees a count and a checksum of it.
    """
    a, b = links.columns[:2]
    edges = stage(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                  .filter("a < b").distinct(), "edges")
    seen = None
    while True:
        edges = stage(_small_star(_large_star(edges)).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen = state
