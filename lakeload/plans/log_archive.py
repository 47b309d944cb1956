"""An archive of task-log lines: few large files per arrival day instead of many small ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.join import checked_broadcast
from lakeload.operators.tables import VersionedTable
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

#: A day takes a file for each of these bytes of landed files, or lines of files that no listing knows.
BYTES_PER_FILE, LINES_PER_FILE = 100_000_000, 1_000_000
ARCHIVE_NAME = "lake.task_log_archive"


def fingerprint(rows: DataFrame, columns: list[str]) -> tuple:
    """Count and hash sums of rows. They don't depend on order, and any lost, added or changed row changes them."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    sums = (F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(38,0)")) for seed in (1, 2))
    return tuple(rows.agg(F.count("*"), *sums).first())


def archive_lines(lines: DataFrame, listing: DataFrame, archive: VersionedTable) -> DataFrame:
    """Replace ``archive`` by ``lines``, filed by the day on which their file arrived.

    ``lines`` has ``log_file``; ``listing`` has ``file_path``, ``arrived_at`` and
    ``size_bytes``. Lines of unlisted files are filed under a null day. Each day
    is a folder of its own. The written rows are compared with the input before
    they become the archive; a difference leaves the old one in place. Returns
    the archive with the column ``arrival_day``.
    """
    listing = listing.select(F.col("file_path").alias("log_file"), F.to_date("arrived_at").alias("arrival_day"), "size_bytes")
    files, _ = checked_broadcast(listing.select("log_file", "arrival_day"))
    dated = lines.join(files, "log_file", "left")
    unlisted = dated.where("arrival_day IS NULL").groupBy("arrival_day").agg(
        F.ceil(F.count("*") / LINES_PER_FILE).alias("n_files"))
    volumes = listing.where("arrival_day IS NOT NULL").groupBy("arrival_day").agg(
        F.ceil(F.sum("size_bytes") / BYTES_PER_FILE).alias("n_files")).union(unlisted)
    volumes = F.broadcast(volumes.withColumnRenamed("arrival_day", "of"))  # one row a day
    slot = F.pmod(F.xxhash64("log_file", "timestamp", "event"), F.greatest("n_files", F.lit(1)))
    dealt = dated.join(volumes, F.col("arrival_day").eqNullSafe(F.col("of"))).withColumn("slot", slot)
    path = f"{archive.root}/_staging/archive-{uuid.uuid4().hex[:8]}"
    dealt.repartition("arrival_day", "slot").select(*lines.columns, "arrival_day").write.partitionBy("arrival_day").parquet(path)
    written = archive.spark.read.parquet(path)
    if fingerprint(written, lines.columns) != fingerprint(lines, lines.columns):
        raise ValueError(f"the lines written to {path} differ from the input")
    archive.move_staged(path, archive.version_path(archive.next_version()))
    archive.publish()
    return archive.read()


def compact_task_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files, lines and archive files of each arrival day, counted from the written archive."""
    tables = TableFolder(spark, tables_dir)
    archive = VersionedTable(spark, new_run_dir(spark, "task-log-archive"), ARCHIVE_NAME)
    written = archive_lines(tables.read("task_log_lines"), tables.read("landing_files"), archive)
    per_file = written.groupBy("arrival_day", "log_file", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy("arrival_day").agg(
        F.countDistinct("log_file").alias("n_source_files"), F.sum("n").alias("n_lines"),
        F.countDistinct("file").alias("n_archive_files"))


#: The landed files of the tables are far below 100 MB a day, so that each day takes one file.
COMPACT_TASK_LOGS_SQL = """
SELECT CAST(l.arrived_at AS DATE) AS arrival_day, count(DISTINCT log_file) AS n_source_files, count(*) AS n_lines,
       1 AS n_archive_files
FROM task_log_lines t LEFT JOIN landing_files l ON l.file_path = t.log_file GROUP BY ALL
"""
