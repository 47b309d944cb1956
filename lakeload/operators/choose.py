"""Keep one row per key: the greatest by an ordering with a complete tie rule.

The ordering is packed into a struct and reduced with ``max``. Struct
comparison is field by field, nulls lowest, text by code point, which is
exactly the tie rule of the loads. Because ``max`` is an ordinary aggregate,
Spark reduces each key inside every map task before the shuffle, so a hot key
(one account holding a tenth of all rows) arrives at its reducer as one row
per map task instead of as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACK = "_pick"


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group): the row whose
    ``order`` columns are greatest, compared left to right, nulls lowest.

    Columns not named in ``order`` are appended to it as the final tie rule,
    so the choice never depends on input order and exact repeats count once.
    Output columns keep ``df``'s order.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias(_PACK))
    return best.select(*[F.col(c) if c in keys else F.col(_PACK).getField(c).alias(c)
                         for c in df.columns])


def greater_or_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """``left >= right`` as tuples compared left to right, nulls lowest."""
    return F.struct(*left) >= F.struct(*right)


def greater(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """``left > right`` as tuples compared left to right, nulls lowest."""
    return F.struct(*left) > F.struct(*right)
