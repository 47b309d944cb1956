"""Previous and next row within a key, without one task per key.

A window partitioned by the key alone sends every row of a key to one task;
with one account holding a tenth of all rows that task would sort a tenth of
the data. Here rows are windowed per (key, time bucket) instead, and the first
and last row of each bucket are stitched to the neighbouring non-empty bucket
through a small per-bucket summary. A hot key is thereby spread over as many
tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str],
                    bucket: Column, prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``c`` in ``[order, *carry]``.

    Rows must be unique on ``(*keys, order)``, with keys and ``order`` non-null.
    ``bucket`` must be monotone in ``order`` (for example the hour of a
    timestamp); it only decides how the work is split, never the result.
    """
    keys = list(keys)
    fields = [order, *[c for c in carry if c != order]]
    packed = F.struct(*[F.col(c) for c in fields])
    b = df.withColumn("_bucket", bucket).withColumn("_row", packed)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    if prev:
        b = b.withColumn("_prev", F.lag("_row").over(w))
    if nxt:
        b = b.withColumn("_next", F.lead("_row").over(w))
    edges = b.groupBy(*keys, "_bucket").agg(F.min("_row").alias("_first"),
                                            F.max("_row").alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    cols = [*keys, "_bucket"]
    if prev:
        edges = edges.withColumn("_prev_edge", F.lag("_last").over(wb))
        cols.append("_prev_edge")
    if nxt:
        edges = edges.withColumn("_next_edge", F.lead("_first").over(wb))
        cols.append("_next_edge")
    edges = edges.select(*cols)
    out = b.join(edges, on=[*keys, "_bucket"], how="inner")
    if prev:
        p = F.coalesce(F.col("_prev"), F.col("_prev_edge"))
        out = out.select("*", *[p.getField(c).alias(f"prev_{c}") for c in fields])
    if nxt:
        n = F.coalesce(F.col("_next"), F.col("_next_edge"))
        out = out.select("*", *[n.getField(c).alias(f"next_{c}") for c in fields])
    return out.drop("_bucket", "_row", "_prev", "_next", "_prev_edge", "_next_edge")
