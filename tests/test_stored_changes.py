"""Tables whose loads store only what they changed: versions, views and upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators.tables import CHANGES_IN_A_ROW, VersionedTable, stamp_load
from lakeload.plans.entities import EntityTable
from lakeload.session import new_run_dir

RECORDS = ("id BIGINT, updated_at TIMESTAMP_NTZ, pincode STRING, amount DECIMAL(18,2), name STRING, "
           "email STRING, phone STRING, address STRING, status STRING, source_file STRING")


def test_a_small_load_stores_only_its_rows(spark):
    # Made-up records: a thousand ids on the first day, one of them again on the second.
    days = [dt.datetime(2024, 1, d) for d in (1, 2)]
    rows = [(i, days[0], "1", None, None, None, None, None, None, "f1") for i in range(1000)]
    records = spark.createDataFrame([*rows, (7, days[1], "1", None, None, None, None, None, None, "f2")], RECORDS)
    postal = spark.createDataFrame([("1", "A", "S")], "pincode STRING, district STRING, statename STRING")
    for variant in ("upsert", "merge"):
        table = EntityTable(spark, new_run_dir(spark, "t-changes"), variant, f"lake.changes_{variant}")
        for n, day in enumerate(days, 1):
            files = spark.createDataFrame([(f"f{i}",) for i in range(1, n + 1)], "file_path STRING")
            report = table.load_incremental(records, postal, files, day.date())
            assert report.target_rows == 1000 and report.new_files == 1
        assert spark.read.parquet(table.table.version_path(2)).count() == 1
        for current in (table.current(), spark.table(table.name)):
            assert current.count() == 1000 and current.where("source_file = 'f2'").select("id").collect() == [(7,)]
        assert table.table.read(version=1).where("source_file = 'f2'").count() == 0


def test_changes_have_equal_null_keys_and_end_in_a_full_version(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t-null-keys"), "lake.null_keys", ["k"])
    table.write_version(stamp_load(spark.createDataFrame([(None, 0), ("a", 0)], "k STRING, v INT"), 1))
    for version in range(2, CHANGES_IN_A_ROW + 2):
        assert table.takes_changes()
        rows = spark.createDataFrame([(None, version)], "k STRING, v INT")
        table.commit_changes(table.stage_rows(stamp_load(rows, version), "run")[0], version)
    assert not table.takes_changes()
    table.publish()
    for rows in (table.read(), spark.table("lake.null_keys").select("k", "v")):
        assert {tuple(r) for r in rows.collect()} == {(None, CHANGES_IN_A_ROW + 1), ("a", 0)}
    assert table.read(version=3).where(F.col("k").isNull()).collect() == [(None, 3)]


def test_upserted_rows_are_all_that_is_written(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t-upserts"), keys=["k"])
    assert table.upsert_rows(spark.range(100).selectExpr("id AS k", "0 AS v"), "run") == 100
    for n in range(1, CHANGES_IN_A_ROW + 2):
        assert table.upsert_rows(spark.createDataFrame([(7, n), (100, n)], "k BIGINT, v INT"), "run") == 2
    assert spark.read.parquet(table.version_path(2)).count() == 2
    assert table.takes_changes()  # a full version was written meanwhile
    changed = table.read().where("v > 0").collect()
    assert table.read().count() == 101 and {tuple(r) for r in changed} == {(k, CHANGES_IN_A_ROW + 1) for k in (7, 100)}
    assert table.upsert_rows(table.read().limit(0), "run") == 0
