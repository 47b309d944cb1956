"""Corrections that meet newer changes of their entity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.plans.correction_conflicts import CORRECTION_CONFLICTS_SQL, conflicts, correction_conflicts
from lakeload.plans.entities import RECORD_COLUMNS
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conflicts_equal_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = duckdb_result(tables, CORRECTION_CONFLICTS_SQL)
    assert len(want) and (want["changed_at"] > want["corrected_at"]).all()
    assert_same_rows(correction_conflicts(spark, tables), want)


def test_what_counts_as_a_conflict(spark):
    def rows(data, amount):
        return spark.createDataFrame(data, f"id long, day int, pincode string, amount {amount}").withColumn(
            "updated_at", F.expr("cast(date_add('2024-01-01', day) as timestamp_ntz)")).drop("day")

    records = rows([(1, 1, "a", None), (1, 5, "b", None),  # changed since, to another code
                    (2, 1, "a", None), (2, 5, "c", None),  # changed since, to what the correction says
                    (3, 1, "a", None),  # not changed since
                    (4, 5, "b", None),  # all versions are later
                    (5, 1, "a", None), (5, 5, None, None),  # emptied since
                    (6, 5, "b", None), (7, None, "a", None), (None, 5, "b", None)], "decimal(18,2)")
    records = records.select(*(F.col(c) if c in records.columns else F.lit("").alias(c) for c in RECORD_COLUMNS))
    corrections = rows([(i, 3, "c", "n/a") for i in (1, 2, 3, 4, 5, 7, 8)] + [(6, None, "c", "1")], "string")
    found = conflicts(records, corrections).collect()
    assert {(row.id, row.field, row.base_value, row.current_value, row.new_value) for row in found} == {
        (1, "pincode", "a", "b", "c"), (4, "pincode", None, "b", "c"), (5, "pincode", "a", None, "c")}
    assert conflicts(records.limit(0), corrections).count() == conflicts(records, corrections.limit(0)).count() == 0
