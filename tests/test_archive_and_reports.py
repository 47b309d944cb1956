"""The log archive and the reports across feeds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators.tables import VersionedTable
from lakeload.plans import log_archive
from lakeload.plans.log_archive import COMPACT_TASK_LOGS_SQL, archive_lines, compact_task_logs, fingerprint
from lakeload.plans.reports import (
    KYC_COVERAGE_BY_STATE_SQL, LANDING_RECONCILIATION_SQL, kyc_coverage_by_state, landing_reconciliation)
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (compact_task_logs, COMPACT_TASK_LOGS_SQL), (landing_reconciliation, LANDING_RECONCILIATION_SQL),
    (kyc_coverage_by_state, KYC_COVERAGE_BY_STATE_SQL)])
def test_jobs_equal_the_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_result(tables, sql))


def test_a_lost_doubled_or_changed_line_shows(spark, odd):
    lines = TableFolder(spark, odd).read("task_log_lines").limit(200).cache()
    columns, whole = lines.columns, fingerprint(lines, lines.columns)
    assert fingerprint(lines.repartition(7), columns) == whole
    assert fingerprint(lines.union(lines.limit(1)), columns) != whole
    assert fingerprint(lines.limit(199), columns) != whole
    assert fingerprint(lines.withColumns({"chan": F.col("level"), "level": F.col("chan")}), columns) != whole


def test_archive_is_replaced_and_keeps_the_old_one_on_a_difference(spark, odd, monkeypatch):
    tables = TableFolder(spark, odd)
    lines, listing = tables.read("task_log_lines"), tables.read("landing_files")
    archive = VersionedTable(spark, new_run_dir(spark, "archive-test"), "lake.archive_test")
    monkeypatch.setattr(log_archive, "BYTES_PER_FILE", 2000)  # busy days take several files
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts would be written together
    try:
        first = archive_lines(lines, listing, archive)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert first.select("_metadata.file_path").distinct().count() > first.select("arrival_day").distinct().count()
    assert archive_lines(lines, listing, archive).count() == lines.count() == spark.table("lake.archive_test").count()
    day = next(name for name in sorted(os.listdir(archive.version_path(2).removeprefix("file:"))) if name.startswith("arrival_day=2"))
    assert spark.read.parquet(f"{archive.version_path(2)}/{day}").count() > 0  # one day alone

    calls = []
    monkeypatch.setattr(log_archive, "fingerprint", lambda rows, columns: calls.append(1) or len(calls))
    with pytest.raises(ValueError, match="differ"):
        archive_lines(lines, listing, archive)
    assert archive.current_version() == 2
