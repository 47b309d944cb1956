"""Rows stored by arrival day, of which a daily run opens only the days of its unread files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.operators.incremental import listed_files, rows_of_unread, stored_by_arrival, unread_files


def test_a_run_opens_only_the_days_of_unread_files(spark):
    # Made-up listing: a file a day, and one that no listing names.
    landing = spark.createDataFrame([(f"f{d}", "x", dt.datetime(2024, 1, d, 5)) for d in range(1, 6)],
                                    "file_path STRING, feed STRING, arrived_at TIMESTAMP_NTZ")
    rows = spark.createDataFrame([(i, f"f{i % 6}") for i in range(60)], "id BIGINT, source_file STRING")
    stored = stored_by_arrival(rows, landing, "x")
    assert stored.count() == 50 and stored.where("source_file = 'f0'").count() == 0
    listing = listed_files(landing, "x", through_day=dt.date(2024, 1, 3))
    unread = unread_files(listing, spark.createDataFrame([("f1",), ("f1",), ("f2",), ("gone",)], "file_path STRING"))
    assert [r.file_path for r in unread.collect()] == ["f3"]
    found = rows_of_unread(stored, unread, listing)
    assert {r.id for r in found.select("id").collect()} == set(range(3, 60, 6))
    assert "dynamicpruning" in found._jdf.queryExecution().toString()
    # Rows that are not stored by day, and a listing without days, give the same.
    plain = rows_of_unread(rows, unread_files(listing.select("file_path"), rows.where("source_file < 'f3'").select(
        F.col("source_file").alias("file_path"))), listing)
    assert {r.id for r in plain.collect()} == set(range(3, 60, 6))
