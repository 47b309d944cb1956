"""Functions callable by name from SQL.

* ``reverse_text``   – code-point reversal, a SQL function over the built-in
                       ``reverse`` (stays inside generated code).
* ``split_website``  – a SQL table function for ``LATERAL`` use; it inlines to
                       a projection, so no Python worker is involved.
* ``split_website_rows`` – the whole-table form, ``split_website_rows(TABLE(t))``,
                       an Arrow table function that handles a record batch at a
                       time.
* lookup functions   – a typed dictionary lookup backed by a broadcast value;
                       registering again replaces the dictionary.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bound on the dictionary shipped to every worker by the lookup function.
LOOKUP_MAX_ENTRIES = 1_000_000


def register_reverse_text(spark: SparkSession, name: str = "reverse_text") -> str:
    """``name(s STRING) -> STRING``: code points in reverse order, null stays null."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              "RETURN reverse(s)")
    return name


# Shared by the table function and its Arrow form: protocol is the text before
# the first '://', url everything after it; null or empty input gives two
# empty strings and text without '://' gives ('', text).
_SPLIT_SQL = """
SELECT CASE WHEN s IS NULL OR s = '' OR instr(s, '://') = 0 THEN ''
            ELSE substring_index(s, '://', 1) END AS protocol,
       CASE WHEN s IS NULL OR s = '' THEN ''
            WHEN instr(s, '://') = 0 THEN s
            ELSE substr(s, instr(s, '://') + 3) END AS url
"""


def register_split_website(spark: SparkSession, name: str = "split_website") -> str:
    """``name(s STRING) -> TABLE(protocol STRING, url STRING)`` for LATERAL use."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS TABLE(protocol STRING, url STRING) RETURN {_SPLIT_SQL.strip()}")
    return name


def _split_website_arrow_class():
    import pyarrow as pa
    import pyarrow.compute as pc

    from pyspark.sql.functions import arrow_udtf

    @arrow_udtf(returnType="Index STRING, Website STRING, protocol STRING, url STRING")
    class SplitWebsiteRows:
        """Whole-table form: one output row per input row, a batch at a time."""

        def eval(self, batch: pa.RecordBatch):
            site = batch.column("Website")
            text = pc.fill_null(site, "")
            has = pc.greater(pc.count_substring(text, "://"), 0)
            # Appending the separator guarantees two pieces after one split.
            parts = pc.split_pattern(pc.binary_join_element_wise(text, "://", ""), "://",
                                     max_splits=1)
            head = pc.list_element(parts, 0)
            rest = pc.utf8_slice_codeunits(pc.list_element(parts, 1), 0, -3)
            yield pa.table({
                "Index": batch.column("Index"),
                "Website": site,
                "protocol": pc.if_else(has, head, ""),
                "url": pc.if_else(has, rest, text),
            })

    return SplitWebsiteRows


def register_split_website_rows(spark: SparkSession, name: str = "split_website_rows") -> str:
    """``name(TABLE(t))`` over a table with ``Index`` and ``Website`` columns."""
    spark.udtf.register(name, _split_website_arrow_class())
    return name


class LookupFunction:
    """A typed SQL function mapping text codes through a broadcast dictionary.

    The dictionary (at most ``LOOKUP_MAX_ENTRIES`` entries) is shipped once to
    every worker as a broadcast value. ``register`` can be called again with a
    new dictionary while the session runs; the old broadcast is released.
    """

    def __init__(self, spark: SparkSession, name: str, default: int = 0):
        self.spark, self.name, self.default = spark, name, default
        self._bc = None

    def register(self, codes: DataFrame, key: str = "code", value: str = "value") -> str:
        pairs = codes.select(F.col(key).cast("string"), F.col(value).cast("int"))
        rows = pairs.limit(LOOKUP_MAX_ENTRIES + 1).collect()
        if len(rows) > LOOKUP_MAX_ENTRIES:
            raise ValueError(f"dictionary over {LOOKUP_MAX_ENTRIES} entries; join it instead")
        mapping = {r[0]: r[1] for r in rows if r[0] is not None}
        old, self._bc = self._bc, self.spark.sparkContext.broadcast(mapping)
        bc, default = self._bc, self.default

        @F.pandas_udf(T.IntegerType())
        def lookup(codes_s: pd.Series) -> pd.Series:
            table = bc.value
            out = codes_s.map(table)
            return out.fillna(default).astype("int32")

        # Marked nondeterministic only so the optimizer does not copy the
        # call into a filter above it: each row is looked up once.
        self.spark.udf.register(self.name, lookup.asNondeterministic())
        if old is not None:
            old.unpersist()
        return self.name


def lookup_join(df: DataFrame, key: str, codes: DataFrame, out: str, default: int = 0,
                code_col: str = "code", value_col: str = "value") -> DataFrame:
    """Native form of the lookup: a broadcast left join against the dictionary,
    for dictionaries too large to hold as one broadcast value."""
    from lakeload.operators.join import checked_broadcast

    d = codes.select(F.col(code_col).alias("_code"), F.col(value_col).cast("int").alias("_value"))
    d, _ = checked_broadcast(d)
    j = df.join(d, df[key] == d["_code"], "left")
    return j.withColumn(out, F.coalesce(F.col("_value"), F.lit(default))).drop("_code", "_value")
