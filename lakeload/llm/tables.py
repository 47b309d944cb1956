"""Intermediate tables and document columns shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Cuts the lineage at a table that survives lost executors, lets later steps
    read only the columns they need, and gives the optimizer a true size.
    """
    path = new_run_dir(df.sparkSession, f"llm-{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, whole ``text`` (null read as empty) and the named columns."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *others)


#: Rows of one or two numbers that are sent to every executor at most (about 50 MB).
BROADCAST_ROWS = 1_000_000


def if_small(ids: DataFrame) -> DataFrame:
    """Mark a stored table of a few numbers for broadcast, if it is small enough.

    Above the limit the join shuffles both sides, with the same result.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
