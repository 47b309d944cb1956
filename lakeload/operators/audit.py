"""Checks and counts kept beside the loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys (null parts equal) found on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def unique_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of ``df``, failing when ``keys`` repeat (one pass)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(F.max("_n").alias("worst"), F.sum("_n").alias("rows")).collect()[0]
    if row["worst"] is not None and row["worst"] > 1:
        dup = duplicate_keys(df, keys).limit(1).collect()
        raise AssertionError(f"key {dup[0].asDict() if dup else keys} occurs more than once")
    return int(row["rows"] or 0)


def observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    """Attach metrics gathered by whichever action next runs over ``df``.

    The counts come from that pass itself (no second scan); read them with
    ``observation.get`` after the action.
    """
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(n) for n, expr in metrics.items()]), obs
