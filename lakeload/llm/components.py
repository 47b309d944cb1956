"""Connected components of a link table, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it reaches.

    ``links`` has ``a`` and ``b`` (long); direction, repeats and self links
    don't matter. Returns ``node`` and ``component``. Each round points every
    node at the least neighbour of itself (large and small star steps), which
    needs rounds in the order of the logarithm of the longest chain. Sums and
    joins only: a node with very many links is reduced before each shuffle, and
    both join sides are plain tables, so that its rows can be split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "links")
        # Large star: neighbours above a node move to the node's least neighbour.
        moved = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.where("a <> b").distinct()
        # Small star: a node and its smaller neighbours move to the least of them.
        low = stored(moved.groupBy("a").agg(F.min("b").alias("low")), "links")
        near = moved.join(low, "a")
        edges = stored(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low.select("a", F.col("low").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
