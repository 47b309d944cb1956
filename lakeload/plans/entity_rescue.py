"""Second chance for rejected entity records whose postal code only needs trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import strip_space
from lakeload.operators.changes import CHANGE, ChangeTable
from lakeload.operators.join import key_presence
from lakeload.operators.tables import VersionedTable
from lakeload.plans.entities import (
    ENRICHED_COLUMNS, INGEST_ENTITIES_MERGE_FULL_SQL, choose_latest, enrich_records, entity_rejects_frame)
from lakeload.plans.entity_changes import keep_better_rows
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

TARGET_NAME = "lake.entities_with_rescued"


def reprocess_rejects(table: ChangeTable, rejects: VersionedTable, postal: DataFrame, run_date=None) -> DataFrame:
    """Load the rejected records whose trimmed pincode is in ``postal``, and return the rows of ``table`` that change.

    A rescued record takes the trimmed pincode and replaces the row of its id only
    if it ranks higher. ``rejects`` then keeps the others. The table is written
    first: after a crash in between, the next run finds no better rows and only
    cleans ``rejects``. Without records to rescue, nothing is written.
    """
    before = max(table.loads(), default=0)
    rejected = rejects.read().withColumn("trimmed", strip_space(F.col("pincode")))
    flagged = key_presence(rejected, postal.select(F.col("pincode").alias("trimmed")), "trimmed", "known")
    rescued = (F.col("reason") == "unmatched_pincode") & F.col("known")
    records = flagged.where(rescued).withColumn("pincode", F.col("trimmed"))
    if not records.isEmpty():
        keep_better_rows(table, enrich_records(records, postal), run_date)
        rejects.write_version(flagged.where(~rescued).drop("trimmed", "known"))
    return table.changes(after=before).select(CHANGE, *ENRICHED_COLUMNS)


def reprocess_entity_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the entity table with its quarantine, then rescue what trimming repairs; returns the changed rows."""
    tables = TableFolder(spark, tables_dir)
    records, postal = tables.read("entity_records"), tables.read("pincode_master")
    latest = choose_latest(enrich_records(records, postal))
    root = new_run_dir(spark, "entities-rescued")
    table = ChangeTable(spark, root, ["id"], latest.schema)
    table.append(latest.withColumn(CHANGE, F.lit("insert")))
    rejects = VersionedTable(spark, root, TARGET_NAME).side_table("rejects")
    rejects.write_version(entity_rejects_frame(records, postal))
    changed = reprocess_rejects(table, rejects, postal)
    rejects.publish()
    if table.loads():
        table.publish(TARGET_NAME)
    return changed


#: The full load over repaired records, without the rows that the load over the records as they are gives too.
REPROCESS_ENTITY_REJECTS_SQL = r"""
WITH before AS (""" + INGEST_ENTITIES_MERGE_FULL_SQL + r"""),
repaired AS (
  SELECT * REPLACE (CASE WHEN pincode NOT IN (SELECT pincode FROM pincode_master)
                          AND regexp_replace(pincode, '^\s+|\s+$', '', 'g') IN (SELECT pincode FROM pincode_master)
                         THEN regexp_replace(pincode, '^\s+|\s+$', '', 'g') ELSE pincode END AS pincode)
  FROM entity_records),
after AS (""" + INGEST_ENTITIES_MERGE_FULL_SQL.replace("FROM entity_records r", "FROM repaired r") + r""")
SELECT CASE WHEN id IN (SELECT id FROM before) THEN 'update' ELSE 'insert' END AS change, *
FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
"""
