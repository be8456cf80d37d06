"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); the root is the least node.

    Each round hangs the neighbours of every node on the least of them, first the
    larger and then the smaller ones, until only stars are left.  A node's neighbours
    are never gathered: the least one is an aggregate, joined back.  Links of a node
    to itself are ignored.
    """
    edges = stored(links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a"))
        edges = larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a")
        hung = smaller.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(hung.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
