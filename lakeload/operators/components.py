"""Groups of linked keys, found without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.tables import write_counted
from lakeload.session import new_run_dir


def _kept(df: DataFrame) -> DataFrame:
    """Write a step's result and read it back, so that the next step's plan starts there."""
    path = new_run_dir(df.sparkSession, "links")
    write_counted(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hub_links(members: DataFrame, key: str, value: str) -> DataFrame:
    """Link the keys that share a value: each to the smallest of them, not pair by pair.

    A value of n keys gives n - 1 links ``a``, ``b``. Null values link nothing.
    """
    members = members.where(F.col(value).isNotNull()).select(F.col(key).alias("a"), value).distinct()
    hubs = members.groupBy(value).agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return members.join(hubs, value).where("a <> b").select("a", "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches: ``node`` and ``least``.

    ``links`` has ``a`` and ``b``; their direction doesn't matter. In each round
    every key hands its larger neighbours, and then its smaller ones, to the
    smallest key it knows. Long chains fold up in a few rounds, and a key with
    very many links is reduced inside the map tasks before each shuffle.
    """
    def fold(pairs: DataFrame) -> DataFrame:
        """Relink all ``other`` of a ``node`` to the least of both."""
        least = _kept(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
        return pairs.join(least, "node").select("node", "other", "least")

    edges, before = _kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                          .where("node <> other").distinct()), None
    while True:
        both = edges.union(edges.select("other", "node"))
        larger = fold(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = fold(_kept(larger.distinct()))
        edges = _kept(smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                      .where("node <> other").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("least")).union(edges.select("other", "other").distinct())
        before = state
