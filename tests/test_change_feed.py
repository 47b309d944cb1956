"""The entity table as a change feed: laws, untouched folders and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeload.operators.incremental import listed_files
from lakeload.operators.tables import LOAD_ID
from lakeload.plans import entities
from lakeload.plans.entity_changes import (
    ENTITY_CHANGE_FEED_SQL, entity_change_feed, entity_change_table, load_entity_changes)
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_equals_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(entity_change_feed(spark, tables), duckdb_result(tables, ENTITY_CHANGE_FEED_SQL))


def test_runs_append_and_the_newest_rows_are_the_table(spark, sf001):
    tables = TableFolder(spark, sf001)
    records, postal, landing = map(tables.read, ("entity_records", "pincode_master", "landing_files"))
    table = entity_change_table(spark, new_run_dir(spark, "feed-test"))

    def files():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for folder, _, names in os.walk(table.root) for name in names if "_staging" not in folder}

    assert table.current().count() == 0
    early, late = (listed_files(landing, "entities", through_day=day) for day in (dt.date(2024, 2, 15), dt.date(2024, 4, 9)))
    assert load_entity_changes(table, records, postal, early, dt.date(2024, 2, 15)) > 0
    before = files()
    assert load_entity_changes(table, records, postal, late, dt.date(2024, 4, 9)) > 0
    after = files()
    assert before.items() < after.items()  # the first run's files are as they were
    assert load_entity_changes(table, records, postal, late, dt.date(2024, 4, 10)) == 0 and files() == after
    assert table.loads() == [1, 2]
    assert_same_rows(table.current(), duckdb_result(sf001, entities.INGEST_ENTITIES_INCREMENTAL_SQL))
    assert_same_rows(table.current(through_day=dt.date(2024, 2, 15)), duckdb_result(sf001, entities.ENTITY_TABLE_AS_OF_SQL))
    assert {row[0] for row in table.changes(after=1).select(LOAD_ID).distinct().collect()} == {2}
