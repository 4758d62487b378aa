"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) can reach.

    Every round links the neighbours of a node to the smallest of them, first the
    larger and then the smaller ones, until each component is a star around its
    smallest node. All state is in written tables; the driver sees only checksums.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    current = written(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "edges")
    before = None
    while (state := _checksum(current)) != before:
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = written(larger, "edges")
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = written(smaller.union(root).distinct(), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(current.select("b", "b").distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())
