"""A profile of every column of the raw tables, to declare schemas and find keys and dirty text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.sources.files import TableFolder

RAW_TABLES = ["entity_records", "pincode_master", "entity_corrections", "task_log_lines", "organisations",
              "landing_files", "lookup_codes"]
WHITE_SPACE = " \t\n\r"


def leaf_fields(schema: T.StructType, above: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], T.DataType]]:
    """Path and type of each column, with structs replaced by their innermost fields."""
    for field in schema.fields:
        path = (*above, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType


def profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, also of an empty one; nested fields are named by their path.

    Has ``column_name``, ``n_rows``, ``n_null`` and ``n_distinct`` (exact). Text
    columns also have ``n_blank`` (empty or only white space), ``n_padded`` (other
    values with outer white space) and ``max_chars``. The table is read once.
    Equal values are counted before they are shuffled, so that a value on most
    rows costs no more than a rare one.
    """
    fields = [(".".join(path), isinstance(kind, T.StringType), path) for path, kind in leaf_fields(df.schema)]
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(".".join(f"`{x}`" for x in path)).cast("string").alias("value"))
                                 for i, (_, _, path) in enumerate(fields))))
    counted = df.select(values.alias("v")).groupBy("v.i", "v.value").agg(F.count("*").alias("n"))
    bare = F.btrim("value", F.lit(WHITE_SPACE))
    found = counted.groupBy("i").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum(F.when(bare == "", F.col("n"))).alias("n_blank"),
        F.sum(F.when((bare != "") & (bare != F.col("value")), F.col("n"))).alias("n_padded"),
        F.max(F.char_length("value")).cast("long").alias("max_chars"))
    columns = df.sparkSession.createDataFrame(
        [(i, name, text) for i, (name, text, _) in enumerate(fields)], "i int, column_name string, text boolean")
    counts = ["n_rows", "n_null", "n_distinct", "n_blank", "n_padded"]
    return columns.join(found, "i", "left").na.fill(0, counts).select(
        "column_name", *counts[:3], *(F.when(F.col("text"), F.col(c)).alias(c) for c in (*counts[3:], "max_chars")))


def profile_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles of all raw tables."""
    tables = TableFolder(spark, tables_dir)
    return reduce(DataFrame.unionByName, (
        profile(tables.read(name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES))
