"""Keyed tables kept as the changes that each load made.

A load writes only the rows that it inserts or replaces, as a folder of its own
(``_load_id=<n>``). Folders of earlier loads are never written again, so a load
costs as much as its batch, not as much as the table. The table itself is the
newest row of each key, and other systems can follow it load by load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.choose import pick_greatest
from lakeload.operators.incremental import rows_of_unread, unread_files
from lakeload.operators.tables import (
    LOAD_DATE, LOAD_ID, VersionedTable, list_names, parquet_folder, publish_query)

CHANGE = "change"
_LOAD = re.compile(rf"^{LOAD_ID}=(\d+)$")


class ChangeTable:
    """The changes of one table under ``root``. One writer at a time.

    ``schema`` lists the table's columns. Stored rows also have ``change``
    (``insert`` or ``update``), ``_load_id`` and ``_load_date``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), keys, schema
        self.stored = StructType(list(schema.fields)).add(CHANGE, "string").add(LOAD_DATE, "date").add(LOAD_ID, "long")

    def loads(self) -> list[int]:
        """Ids of the finished loads, oldest first."""
        return sorted(int(m[1]) for name in list_names(self.spark, self.root) if (m := _LOAD.match(name)))

    def changes(self, after: int = 0) -> DataFrame:
        """Every change, or those of loads after ``after``; folders of earlier loads aren't opened."""
        if not self.loads():
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(self.root).where(F.col(LOAD_ID) > after)

    def current(self, through_day=None, among: DataFrame | None = None) -> DataFrame:
        """The newest row of each key, optionally as of a day, or only for the keys in ``among``."""
        rows = self.changes()
        if through_day is not None:
            rows = rows.where(F.col(LOAD_DATE) <= F.lit(through_day).cast("date"))
        if among is not None:
            rows = rows.join(among.select(*self.keys), self.keys, "left_semi")
        return pick_greatest(rows, self.keys, [LOAD_ID]).select(*self.schema.names)

    def append(self, batch: DataFrame, run_date=None) -> int:
        """Add a load of changed rows (with ``change``) and return their number. No rows add no load."""
        table = VersionedTable(self.spark, self.root)
        load = max(self.loads(), default=0) + 1
        rows = batch.select(*self.schema.names, CHANGE, F.lit(run_date).cast("date").alias(LOAD_DATE))
        path, n = table.stage_version(rows, load)
        if n:
            table.move_staged(path, f"{self.root}/{LOAD_ID}={load}")
        return n

    def publish(self, name: str) -> str:
        """Show the newest row of each key as the view ``name``, which follows later loads."""
        columns, keys = (", ".join(f"`{c}`" for c in names) for names in (self.schema.names, self.keys))
        return publish_query(self.spark, name, f"SELECT newest.* FROM (SELECT max_by(struct({columns}), {LOAD_ID}) AS newest"
                                               f" FROM {parquet_folder(self.root)} GROUP BY {keys})")


def unread_rows(rows: DataFrame, listing: DataFrame, table: ChangeTable, file_col: str = "source_file") -> DataFrame:
    """Rows of the listed files that no change in ``table`` came from."""
    read = table.changes().select(F.col(file_col).alias("file_path"))
    return rows_of_unread(rows, unread_files(listing, read), listing, file_col)
