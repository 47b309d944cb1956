"""Rejected records that load after their postal code is trimmed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.operators.changes import CHANGE, ChangeTable
from lakeload.operators.tables import VersionedTable
from lakeload.plans.entities import choose_latest, enrich_records, entity_rejects_frame
from lakeload.plans.entity_rescue import (
    REPROCESS_ENTITY_REJECTS_SQL, TARGET_NAME, reprocess_entity_rejects, reprocess_rejects)
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rescued_rows_equal_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    changed = reprocess_entity_rejects(spark, tables)
    want = duckdb_result(tables, REPROCESS_ENTITY_REJECTS_SQL)
    assert len(want) > 0 or folder == "odd"
    assert_same_rows(changed, want)
    left = spark.table(f"{TARGET_NAME}_rejects").where("reason = 'unmatched_pincode'").select(F.trim("pincode").alias("pincode"))
    assert left.join(TableFolder(spark, tables).read("pincode_master"), "pincode").count() == 0


def test_a_second_run_changes_nothing(spark, odd):
    tables = TableFolder(spark, odd)
    records, postal = tables.read("entity_records"), tables.read("pincode_master")
    code = postal.first().pincode
    # a made-up record that only trimming can match, newer than all others of its id
    late = records.where("id IS NOT NULL").limit(1).withColumns(
        {"pincode": F.lit(f"\t{code} "), "updated_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    records = records.unionByName(late)
    root = new_run_dir(spark, "rescue-test")
    latest = choose_latest(enrich_records(records, postal))
    table, rejects = ChangeTable(spark, root, ["id"], latest.schema), VersionedTable(spark, f"{root}-rejects")
    table.append(latest.withColumn(CHANGE, F.lit("insert")))
    rejects.write_version(entity_rejects_frame(records, postal))
    changed = reprocess_rejects(table, rejects, postal).where("updated_at > '2029-01-01'").collect()
    assert [row.pincode for row in changed] == [code]
    state = table.loads(), rejects.current_version()
    assert reprocess_rejects(table, rejects, postal).count() == 0
    assert (table.loads(), rejects.current_version()) == state
