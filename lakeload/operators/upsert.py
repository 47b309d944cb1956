"""Upsert and merge of a batch into a keyed table, written as joins.

Both operators pass keys the batch does not touch straight through: they are
never re-ranked. When the (staged) batch is small enough to broadcast, the
target is not shuffled at all; otherwise one full outer join shuffles both
sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.choose import greater_or_equal, pick_greatest
from lakeload.operators.join import BROADCAST_ROW_LIMIT

_B = "_b__"
_T = "_t__"


class BatchKeyError(ValueError):
    """A batch breaks a key rule (null key, or a repeated key where not allowed)."""


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], lp: str, rp: str,
               null_safe: bool) -> Column:
    conds = []
    for k in keys:
        lc, rc = left[lp + k], right[rp + k]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key has no null part."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def assert_unique_keys(batch: DataFrame, keys: Sequence[str], skip_null_keys: bool = True) -> None:
    """Raise ``BatchKeyError`` when a (non-null) key occurs on more than one row."""
    b = reject_null_keys(batch, keys) if skip_null_keys else batch
    dup = b.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise BatchKeyError(f"batch repeats key {dup[0].asDict()}")


def _winner_select(columns: Sequence[str], take_batch: Column) -> list[Column]:
    return [F.when(take_batch, F.col(_B + c)).otherwise(F.col(_T + c)).alias(c) for c in columns]


def upsert_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str],
                  null_safe_keys: bool = False, batch_rows: int | None = None,
                  broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``.

    Rows with a null key part are rejected on both sides unless
    ``null_safe_keys``, in which case null parts equal each other. Repeated
    batch keys collapse to the row greatest by ``order`` (then by all other
    columns). For a key on both sides the batch row wins when its ``order``
    tuple is greater than or equal to the target's, nulls lowest, so the
    incoming row wins ties. ``target`` and ``batch`` must have the same
    columns; the result has ``target``'s column order.

    ``batch_rows`` is the staged batch's row count when known. A batch within
    ``broadcast_limit`` is shipped to every task and the target is only
    scanned, never shuffled; a larger batch goes through one full outer join.
    """
    keys, order = list(keys), list(order)
    columns = target.columns
    if not null_safe_keys:
        target = reject_null_keys(target, keys)
        batch = reject_null_keys(batch, keys)
    batch = pick_greatest(batch.select(*columns), keys, order)
    t = _prefixed(target, _T).withColumn(_T + "_here", F.lit(True))
    b = _prefixed(batch, _B).withColumn(_B + "_here", F.lit(True))
    on = _key_match(t, b, keys, _T, _B, null_safe_keys)
    b_wins = (greater_or_equal([F.col(_B + c) for c in order], [F.col(_T + c) for c in order])
              if order else F.lit(True))
    if batch_rows is not None and batch_rows <= broadcast_limit:
        # One full scan of the target: each row meets its batch row, if any,
        # and the winner is picked in place. New keys are the batch rows that
        # met no target row, found from a scan of the target's key columns.
        bb = F.broadcast(b)
        met = t.join(bb, on, "left")
        take = F.col(_B + "_here").isNotNull() & b_wins
        updated = met.select(*_winner_select(columns, take))
        tk = target.select(*[F.col(k).alias(_T + k) for k in keys])
        seen = tk.join(bb.select(*[_B + k for k in keys]),
                       _key_match(tk, b, keys, _T, _B, null_safe_keys), "left_semi")
        inserted = b.join(seen, _key_match(b, seen, keys, _B, _T, True), "left_anti")
        inserted = inserted.select(*[F.col(_B + c).alias(c) for c in columns])
        return updated.unionByName(inserted)
    joined = t.join(b, on, "full_outer")
    present_t = F.col(_T + "_here").isNotNull()
    present_b = F.col(_B + "_here").isNotNull()
    take_batch = present_b & (~present_t | b_wins)
    return joined.select(*_winner_select(columns, take_batch))


def merge_into(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               batch_rows: int | None = None,
               broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Merge ``batch`` into ``target``: a matched key takes the batch row
    unconditionally, a new key is inserted, nothing is deleted.

    A null key part never matches, so null-keyed rows of both sides are kept.
    The batch must not repeat a non-null key; check it with
    ``assert_unique_keys`` on the staged batch first. Result columns follow
    ``target``; batch columns it lacks are dropped, target columns the batch
    lacks are null for batch rows. A batch of known size within
    ``broadcast_limit`` rows is shipped to every task, so the target is only
    scanned.
    """
    keys = list(keys)
    batch_keys = reject_null_keys(batch.select(*keys), keys).distinct()
    if batch_rows is not None and batch_rows <= broadcast_limit:
        batch_keys = F.broadcast(batch_keys)
    kept = target.join(batch_keys, on=keys, how="left_anti")
    incoming = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
                              for c in target.columns])
    return kept.unionByName(incoming)
