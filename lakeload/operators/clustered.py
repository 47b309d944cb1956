"""Tables stored in parts by key, which join on that key without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.tables import catalog_name
from lakeload.session import new_run_dir


def part_of(key: str, parts: int) -> Column:
    """The part that holds ``key`` in every table written by ``write_clustered``."""
    return F.pmod(F.hash(key), F.lit(parts))


def write_clustered(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Store ``df`` in ``parts`` sorted files by a hash of ``key`` and publish it as ``name``.

    Tables with the same key type and number of parts are joined, grouped and
    merged on ``key`` part by part. Each part is written and read by one task, so
    choose ``parts`` so that one fits a task. An earlier table of that name is
    replaced in the catalog; its files stay.
    """
    spark = df.sparkSession
    target = catalog_name(spark, name)
    (df.repartition(parts, key).write.bucketBy(parts, key).sortBy(key).format("parquet").mode("overwrite")
     .option("path", new_run_dir(spark, "clustered")).saveAsTable(target))
    return spark.table(target)
