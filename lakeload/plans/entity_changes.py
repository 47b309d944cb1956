"""The entity table kept as a change feed, and the job that returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.changes import CHANGE, ChangeTable, unread_rows
from lakeload.operators.choose import greater
from lakeload.operators.incremental import listed_files, stored_by_arrival
from lakeload.operators.tables import LOAD_DATE
from lakeload.plans.entities import (
    ENRICHED_COLUMNS, ENRICHED_ORDER, ENTITY_FEED, arrival_days, choose_latest, enrich_records)
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder


def entity_change_table(spark: SparkSession, root: str) -> ChangeTable:
    """The entity table at ``root``, one row per id, ``amount`` as text."""
    types = {"id": T.LongType(), "updated_at": T.TimestampNTZType()}
    return ChangeTable(spark, root, ["id"], T.StructType(
        [T.StructField(c, types.get(c, T.StringType())) for c in ENRICHED_COLUMNS]))


def load_entity_changes(table: ChangeTable, records: DataFrame, postal: DataFrame, listing: DataFrame, run_date=None) -> int:
    """Add what the listed, not yet loaded files change, and return the number of changed ids.

    The table holds the best row seen so far for each id. So a run only chooses
    among its new files and compares the result with the rows of the same ids.
    """
    return keep_better_rows(table, enrich_records(unread_rows(records, listing, table), postal), run_date)


def keep_better_rows(table: ChangeTable, enriched: DataFrame, run_date=None) -> int:
    """Add the best row of each id in ``enriched`` where it beats the id's row in ``table``; returns their number."""
    path = new_run_dir(table.spark, "entity-candidates")
    choose_latest(enriched).write.parquet(path)
    found = table.spark.read.parquet(path)
    held = table.current(among=found).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    held = held.select("id", F.struct(*ENRICHED_ORDER).alias("held"))
    better = greater([F.col(c) for c in ENRICHED_ORDER], [F.col(f"held.{c}") for c in ENRICHED_ORDER])
    changed = found.join(held, "id", "left").withColumn(
        CHANGE, F.when(F.col("held").isNull(), "insert").when(better, "update")).where(F.col(CHANGE).isNotNull())
    return table.append(changed.withColumn("amount", F.col("amount").cast(table.schema["amount"].dataType)), run_date)


def entity_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that a daily run inserted into the entity table or replaced there."""
    tables = TableFolder(spark, tables_dir)
    records, postal, landing = map(tables.read, ("entity_records", "pincode_master", "landing_files"))
    records = stored_by_arrival(records, landing, ENTITY_FEED)
    table = entity_change_table(spark, new_run_dir(spark, "entity-changes"))
    for day in arrival_days(landing, ENTITY_FEED):
        load_entity_changes(table, records, postal, listed_files(landing, ENTITY_FEED, through_day=day), day)
    return table.changes().select(F.col(LOAD_DATE).alias("load_date"), CHANGE, *ENRICHED_COLUMNS)


#: An id changes on the days when a new file brings a row better than all earlier ones.
ENTITY_CHANGE_FEED_SQL = """
WITH ranked AS (
  SELECT r.*, d.district, d.statename, CAST(l.arrived_at AS DATE) AS load_date,
         row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_file DESC NULLS LAST,
           district DESC NULLS LAST, statename DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
           name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST,
           status DESC NULLS LAST) AS place
  FROM entity_records r JOIN landing_files l ON l.file_path = r.source_file AND l.feed = 'entities'
  JOIN (SELECT DISTINCT pincode, district, statename FROM pincode_master) d USING (pincode)
  WHERE r.id IS NOT NULL),
best AS (SELECT * FROM ranked QUALIFY place = min(place) OVER (PARTITION BY id, load_date)),
steps AS (SELECT *, min(place) OVER (PARTITION BY id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS earlier FROM best)
SELECT load_date, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS change, id, updated_at, pincode,
       CAST(amount AS VARCHAR) AS amount, name, email, phone, address, status, source_file, district, statename
FROM steps WHERE earlier IS NULL OR place < earlier
"""
