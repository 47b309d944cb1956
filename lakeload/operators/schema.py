"""Schema alignment for batches whose columns drift from the target's.

Rules: a column one side lacks is added as a typed null; numeric types widen
only when no value can change (int -> bigint, float -> double, a decimal with
room for every digit); any other type change needs an explicit conversion,
otherwise the alignment fails before anything is written. Under ANSI mode a
silent union of bigint and text would only fail at run time, so the check is
done on the schemas up front.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaDriftError(TypeError):
    """A column changed type in a way that needs an explicit conversion."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def lossless_widening(src: T.DataType, dst: T.DataType) -> T.DataType | None:
    """The common type both sides convert to without loss, or None."""
    if src == dst:
        return dst
    s, d = type(src), type(dst)
    if s in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return src if _INTEGRAL_RANK[s] > _INTEGRAL_RANK[d] else dst
    if {s, d} == {T.FloatType, T.DoubleType}:
        return T.DoubleType()
    if s in _INTEGRAL_RANK and d is T.DoubleType and _INTEGRAL_RANK[s] <= 3:
        return dst
    if d in _INTEGRAL_RANK and s is T.DoubleType and _INTEGRAL_RANK[d] <= 3:
        return src
    if isinstance(src, T.DecimalType) or isinstance(dst, T.DecimalType):
        def as_decimal(t):
            if isinstance(t, T.DecimalType):
                return t.precision, t.scale
            if type(t) in _INTEGRAL_DIGITS:
                return _INTEGRAL_DIGITS[type(t)], 0
            return None
        a, b = as_decimal(src), as_decimal(dst)
        if a is None or b is None:
            return None
        scale = max(a[1], b[1])
        whole = max(a[0] - a[1], b[0] - b[1])
        if whole + scale > 38:
            return None
        return T.DecimalType(whole + scale, scale)
    if s is T.TimestampNTZType and d is T.TimestampNTZType:
        return dst
    return None


def aligned_schema(base: T.StructType, incoming: T.StructType,
                   converted: Mapping[str, T.DataType] | None = None) -> T.StructType:
    """Union of both schemas: ``base``'s columns in order, then new ones.

    ``converted`` gives the type an explicitly converted incoming column
    takes; it must then equal or widen losslessly to the base type.
    """
    converted = dict(converted or {})
    fields = []
    inc = {f.name: f for f in incoming.fields}
    for f in base.fields:
        if f.name not in inc:
            fields.append(T.StructField(f.name, f.dataType, True))
            continue
        other = converted.get(f.name, inc[f.name].dataType)
        common = lossless_widening(other, f.dataType)
        if common is None:
            raise SchemaDriftError(
                f"column {f.name!r} changes type {f.dataType.simpleString()} -> "
                f"{other.simpleString()}; give an explicit conversion")
        fields.append(T.StructField(f.name, common, True))
    names = {f.name for f in base.fields}
    for f in incoming.fields:
        if f.name not in names:
            fields.append(T.StructField(f.name, converted.get(f.name, f.dataType), True))
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType,
            conversions: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Shape ``df`` to ``schema``: convert, widen, null-fill and order columns.

    Columns of ``df`` outside ``schema`` are dropped. A present column whose
    type is neither equal nor losslessly widenable, and has no conversion,
    raises ``SchemaDriftError``.
    """
    conversions = dict(conversions or {})
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        src = have[f.name]
        if f.name in conversions:
            c = conversions[f.name](c)
            cols.append(c.cast(f.dataType).alias(f.name))
            continue
        if src == f.dataType:
            cols.append(c.alias(f.name))
            continue
        if lossless_widening(src, f.dataType) != f.dataType:
            raise SchemaDriftError(
                f"column {f.name!r} is {src.simpleString()}, target wants "
                f"{f.dataType.simpleString()}; give an explicit conversion")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_evolving(base: DataFrame, incoming: DataFrame,
                   conversions: Mapping[str, Callable[[Column], Column]] | None = None,
                   converted_types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """``base`` and ``incoming`` stacked under one widened schema (repeats kept)."""
    schema = aligned_schema(base.schema, incoming.schema, converted_types)
    return conform(base, schema).unionByName(conform(incoming, schema, conversions))
