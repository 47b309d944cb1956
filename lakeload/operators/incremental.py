"""New-file detection: which landed files have not reached the target yet.

The target's own ``source_file`` values are the record of loaded files, as in
the original jobs: a file none of whose rows survives in the target counts as
new again. Landed files are assumed immutable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.join import checked_broadcast
from lakeload.session import new_run_dir

# The UTC arrival day of a row's file, on rows that are stored by it.
ARRIVAL_DAY = "_arrival_day"


def new_files(rows: DataFrame, target: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Distinct ``file_col`` values of ``rows`` that no ``target`` row names.

    Both sides are reduced to distinct file names first, so the anti join
    moves one row per file, not per record; the target's list is broadcast
    when its size allows.
    """
    src = rows.select(file_col).distinct()
    named, _ = checked_broadcast(target.select(file_col).distinct())
    return src.join(named, on=file_col, how="left_anti")


def new_file_rows(rows: DataFrame, files: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of ``rows`` whose ``file_col`` is one of ``files`` (a semi join).

    The file list is broadcast when its size allows, so the rows are never
    shuffled for this filter.
    """
    f, _ = checked_broadcast(files.select(file_col).distinct())
    return rows.join(f, on=file_col, how="left_semi").select(*rows.columns)


def listed_files(landing: DataFrame, feed: str, through_day=None, before_day=None,
                 from_day=None, on_day=None) -> DataFrame:
    """File paths of ``feed`` in the landing listing, optionally limited by the
    UTC arrival day (``through_day`` inclusive, ``before_day`` exclusive,
    ``from_day`` inclusive lower bound, ``on_day`` exact)."""
    day = F.to_date("arrived_at")
    out = landing.where(F.col("feed") == feed)
    if through_day is not None:
        out = out.where(day <= F.lit(through_day).cast("date"))
    if before_day is not None:
        out = out.where(day < F.lit(before_day).cast("date"))
    if from_day is not None:
        out = out.where(day >= F.lit(from_day).cast("date"))
    if on_day is not None:
        out = out.where(day == F.lit(on_day).cast("date"))
    return out.select(F.col("file_path"), day.alias("arrival_day"))


def rows_of_files(rows: DataFrame, files: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows whose ``file_col`` is among ``files.file_path`` (semi join)."""
    f = files.select(F.col("file_path").alias(file_col)).distinct()
    f, _ = checked_broadcast(f)
    return rows.join(f, on=file_col, how="left_semi").select(*rows.columns)


def unread_files(listing: DataFrame, named: DataFrame) -> DataFrame:
    """``file_path`` of each listed file that ``named`` lacks, and its arrival day if the listing has it.

    Both lists meet in one aggregation, which moves a row per file and task.
    """
    day = F.col("arrival_day") if "arrival_day" in listing.columns else F.lit(None)
    both = listing.select("file_path", day.cast("date").alias(ARRIVAL_DAY), F.lit(0).alias("_named")).unionByName(
        named.select("file_path", F.lit(None).cast("date").alias(ARRIVAL_DAY), F.lit(1).alias("_named")))
    unread = both.groupBy("file_path").agg(F.min(ARRIVAL_DAY).alias(ARRIVAL_DAY), F.max("_named").alias("_named"))
    return unread.where(F.col("_named") == 0).drop("_named")


def rows_of_unread(rows: DataFrame, unread: DataFrame, listing: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of the files in ``unread``, which is broadcast when the size of its ``listing`` allows.
    Of rows stored by arrival day, only the days of these files are opened."""
    if checked_broadcast(listing.select("file_path"))[1]:
        unread = F.broadcast(unread)
    on = [file_col] + [c for c in (ARRIVAL_DAY,) if c in rows.columns]
    return rows.join(unread.withColumnRenamed("file_path", file_col), on, "left_semi").select(*rows.columns)


def stored_by_arrival(rows: DataFrame, landing: DataFrame, feed: str, file_col: str = "source_file") -> DataFrame:
    """Rows of the feed's listed files, stored by arrival day, so that each run of
    a long series opens only the days that it needs."""
    spark = rows.sparkSession
    days = listed_files(landing, feed).groupBy(F.col("file_path").alias(file_col)).agg(F.min("arrival_day").alias(ARRIVAL_DAY))
    landed = rows.join(checked_broadcast(days)[0], file_col).select(*rows.columns, ARRIVAL_DAY)
    path = new_run_dir(spark, f"arrived-{feed}")
    landed.hint("rebalance", F.col(ARRIVAL_DAY)).write.partitionBy(ARRIVAL_DAY).parquet(path)
    return spark.read.schema(landed.schema).parquet(path)
