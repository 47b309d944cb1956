"""Joins against small dimensions, with the broadcast side's size checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we ship to every executor. The postal dimension
# tops out near 100k distinct rows; a few hundred thousand short rows stay
# well under the executors' broadcast budget.
BROADCAST_ROW_LIMIT = 500_000
# A side whose planned size, times a generous in-memory expansion of
# compressed files, stays under this many bytes is broadcast without a count.
BROADCAST_BYTE_LIMIT = 256 << 20
MEMORY_EXPANSION = 10
# Limits for a side that is shipped again with every load of a long series. Each
# time it also passes through the driver, so only small sides are worth it.
FREQUENT_ROW_LIMIT = 20_000
FREQUENT_BYTE_LIMIT = 1 << 20


def planned_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(str(size.toString()))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its size is proven small.

    The proof is the planned size (from file sizes, scaled for expansion in
    memory) when that is clearly small, otherwise a row count capped at
    ``max_rows + 1``. Beyond the limit the frame is returned unmarked and the
    join falls back to a shuffle join, where adaptive execution can still
    split skewed keys.
    """
    if planned_size_bytes(df) * MEMORY_EXPANSION <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df), True
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def frequent_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when it is small enough to ship with every
    load of a series, and for a shuffle join otherwise."""
    return F.broadcast(df) if planned_size_bytes(df) <= FREQUENT_BYTE_LIMIT else df.hint("merge")


def distinct_dimension(dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The dimension reduced to distinct (key, attrs...) rows, values as written.

    It does not make the key unique: a key listed with two different
    attribute sets stays twice, and enrichment fans out over both.
    """
    return dim.select(key, *attrs).dropDuplicates()


def enrich(facts: DataFrame, dim: DataFrame, key: str, attrs: list[str],
           max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach ``attrs`` of every matching dimension row; unmatched facts drop out.

    Matching is exact text equality on ``key``; a null key matches nothing.
    The small dimension is shipped to every worker instead of shuffling the
    facts, which also makes skewed fact keys harmless.
    """
    d = distinct_dimension(dim, key, attrs)
    d, _ = checked_broadcast(d, max_broadcast_rows)
    return facts.join(d, on=key, how="inner").select(*facts.columns, *attrs)


def key_presence(facts: DataFrame, dim_keys: DataFrame, key: str, flag: str,
                 max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add boolean ``flag``: does the fact's ``key`` occur among ``dim_keys``?

    Written as a left join against the distinct key list so facts are never
    duplicated; null keys get ``False``.
    """
    keys = dim_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    keys, _ = checked_broadcast(keys, max_broadcast_rows)
    joined = facts.join(keys, facts[key] == keys["_k"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")
