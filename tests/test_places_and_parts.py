"""One place per postal code, and tables stored in parts by id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.operators.changes import CHANGE, ChangeTable
from lakeload.plans import entities, entity_parts, entity_places
from lakeload.plans.entity_places import postal_places, repair_places
from lakeload.session import new_run_dir
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_equal_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(entity_places.repair_entity_places(spark, tables),
                     duckdb_result(tables, entity_places.REPAIR_ENTITY_PLACES_SQL))
    assert spark.table(entity_places.PLACES_NAME).groupBy("pincode").count().where("count > 1").count() == 0
    # all that the repair does not return is as the full load wrote it
    whole = duckdb_result(tables, entities.INGEST_ENTITIES_MERGE_FULL_SQL).drop(columns=["district", "statename"])
    assert_same_rows(spark.table(entity_places.TARGET_NAME).drop("district", "statename"), whole)


def test_the_place_of_a_code(spark):
    rows = [("1", "a", "VELMO", "Ost"), ("1", "b", " Velmo ", "ost"), ("1", "c", "Arn", "Ost"),  # two spellings win
            ("2", "a", "Arn", "Ost"), ("2", "b", "Bel", "Ost"), ("2", "b", "Bel", "Ost"), ("2", "c", "Arn", "Ost"),  # a repeat
            ("3", "a", None, "Ost"), ("3", "b", " ", "Ost"), ("3", "c", "Arn", "West"),  # a complete row beats two others
            ("4", "a", None, "Ost"), ("4", "b", "", "Ost"), ("4", "c", "Arn", None),
            ("5", "a", "Arn", "Ost"), ("5", "b", "Bel", "Ost"),  # a tie
            ("6", "a", None, None), (None, "a", "Arn", "Ost")]
    postal = spark.createDataFrame(rows, "pincode string, officename string, district string, statename string")
    assert {row[0]: tuple(row[1:]) for row in postal_places(postal).collect()} == {
        "1": ("Velmo", "ost"), "2": ("Arn", "Ost"), "3": ("Arn", "West"), "4": (None, "Ost"), "5": ("Bel", "Ost"), "6": (None, None)}
    assert postal_places(postal.limit(0)).count() == 0


def test_a_repair_writes_the_changed_rows_once(spark):
    rows = spark.createDataFrame([(1, "1", "ARN", "Ost"), (2, "1", "Arn", "Ost"), (3, "9", "Bel", None), (4, None, None, None)],
                                 "id long, pincode string, district string, statename string")
    places = spark.createDataFrame([("1", "Arn", "Ost")], "pincode string, district string, statename string")
    table = ChangeTable(spark, new_run_dir(spark, "places-test"), ["id"], rows.schema)
    assert repair_places(table, places).count() == 0  # an empty table
    table.append(rows.withColumn(CHANGE, F.lit("insert")))
    assert [tuple(row) for row in repair_places(table, places).collect()] == [(1, "1", "ARN", "Ost", "Arn", "Ost")]
    assert table.changes(after=1).count() == 1
    assert repair_places(table, places).count() == 0 and table.loads() == [1, 2]
    table.publish("lake.places_test")
    assert sorted(row[2] or "" for row in spark.table("lake.places_test").collect()) == ["", "Arn", "Arn", "Bel"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_match_and_add_up(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = entity_parts.cluster_entities_by_id(spark, tables).orderBy("part").toPandas()
    assert list(counts["part"]) == list(range(10))
    whole = duckdb_result(tables, f"""
      WITH e AS ({entities.INGEST_ENTITIES_MERGE_FULL_SQL}), c AS (SELECT id FROM entity_corrections WHERE id IS NOT NULL)
      SELECT (SELECT count(*) FROM e), (SELECT count(*) FROM c), (SELECT count(*) FROM e WHERE id IN (SELECT id FROM c))""")
    assert list(counts.drop(columns="part").sum()) == list(whole.iloc[0])
    if counts["n_entities"].sum() >= 1000:
        assert counts["n_entities"].max() <= 2 * counts["n_entities"].mean()
    held = [spark.table(name) for name in (entity_parts.ENTITIES_NAME, entity_parts.CORRECTIONS_NAME)]
    assert_same_rows(held[0], duckdb_result(tables, entities.INGEST_ENTITIES_MERGE_FULL_SQL))
    plan = held[0].hint("merge").join(held[1], "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
