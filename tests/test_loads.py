"""Keyed-table loads: modes, reruns, empty batches, late batches, replays of
stream micro-batches, and the plans the loads compile to."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from lakeload.operators.tables import VersionedTable
from lakeload.plans import entities
from lakeload.plans.entities import EntityTable
from lakeload.session import new_run_dir
from lakeload.sources.files import ENTITY_SCHEMA, read_json_landing, with_schema_field, write_json_landing
from lakeload.streaming.file_loads import EntityStreamSink

D = decimal.Decimal
T1 = dt.datetime(2024, 1, 1, 10)
T2 = dt.datetime(2024, 1, 2, 10)
RECORD_DDL = ("id BIGINT, updated_at TIMESTAMP_NTZ, pincode STRING, amount DECIMAL(18,2), name STRING, "
              "email STRING, phone STRING, address STRING, status STRING, source_file STRING")
POSTAL_DDL = "pincode STRING, district STRING, statename STRING"


def _records(spark, data):
    return spark.createDataFrame(data, RECORD_DDL)


def _rec(i, t, pin, amount, f, status="active"):
    return (i, t, pin, D(amount) if amount is not None else None, "n", None, None, None, status, f)


def _postal(spark):
    # A made-up postal master: code 111 listed with two districts.
    return spark.createDataFrame([("111", "A", "S1"), ("111", "B", "S1"), ("222", "C", "S2"),
                                  ("222", "C", "S2")], POSTAL_DDL)


def _listing(spark, files):
    return spark.createDataFrame([(f,) for f in files], "file_path STRING")


def test_full_load_prefers_older_matched_version_and_is_stable(spark):
    recs = _records(spark, [_rec(1, T1, "111", "5.00", "f1"), _rec(1, T2, "999", "6.00", "f2"),
                            _rec(2, T1, "222", "-1.50", "f1"), _rec(2, T1, "222", "-1.50", "f1"),
                            _rec(None, T2, "222", "1.00", "f2")])
    table = EntityTable(spark, new_run_dir(spark, "t-full"))
    report = table.load_full(recs, _postal(spark))
    got = {r["id"]: r for r in table.current().collect()}
    assert report.target_rows == 2 and set(got) == {1, 2}
    # the unknown postal code of the newer version drops it before choosing
    assert got[1]["source_file"] == "f1" and got[1]["district"] == "B"
    assert got[2]["amount"] == "-1.50"
    again = EntityTable(spark, new_run_dir(spark, "t-full2"))
    again.load_full(recs, _postal(spark))
    assert sorted(map(tuple, again.current().collect())) == sorted(map(tuple, table.current().collect()))


def test_incremental_without_target_equals_full_and_reruns_change_nothing(spark):
    recs = _records(spark, [_rec(1, T1, "111", "5.00", "f1"), _rec(1, T2, "222", "7.00", "f2"),
                            _rec(3, T2, "222", "1.00", "f2")])
    postal = _postal(spark)
    inc = EntityTable(spark, new_run_dir(spark, "t-inc"))
    first = inc.load_incremental(recs, postal, _listing(spark, ["f1"]), run_date=dt.date(2024, 1, 1))
    assert first.wrote and first.target_rows == 1
    second = inc.load_incremental(recs, postal, _listing(spark, ["f1", "f2"]), run_date=dt.date(2024, 1, 2))
    version = inc.table.current_version()
    rerun = inc.load_incremental(recs, postal, _listing(spark, ["f1", "f2"]), run_date=dt.date(2024, 1, 3))
    assert second.pending_rows == 2 and not rerun.wrote and inc.table.current_version() == version
    full = EntityTable(spark, new_run_dir(spark, "t-inc-full"))
    full.load_full(recs, postal)
    assert sorted(map(tuple, inc.current().collect())) == sorted(map(tuple, full.current().collect()))


def test_late_older_version_never_replaces_newer(spark):
    recs = _records(spark, [_rec(1, T2, "222", "2.00", "f1"), _rec(1, T1, "222", "1.00", "f2")])
    postal = _postal(spark)
    for variant in ("upsert", "merge"):
        table = EntityTable(spark, new_run_dir(spark, f"t-late-{variant}"), variant)
        table.load_incremental(recs, postal, _listing(spark, ["f1"]), run_date=dt.date(2024, 1, 1))
        table.load_incremental(recs, postal, _listing(spark, ["f1", "f2"]), run_date=dt.date(2024, 1, 2))
        # the late, older version never becomes a chosen row, in either variant
        assert table.current().collect()[0]["updated_at"] == T2


def test_empty_batch_leaves_target_untouched(spark):
    postal = _postal(spark)
    table = EntityTable(spark, new_run_dir(spark, "t-empty"))
    table.load_full(_records(spark, [_rec(1, T1, "111", "5.00", "f1")]), postal)
    version = table.table.current_version()
    empty = _records(spark, [_rec(2, T1, "999", "5.00", "f9")])
    assert not table.load_full(empty, postal).wrote
    assert not table.load_incremental(empty, postal, _listing(spark, ["f9"])).wrote
    assert table.table.current_version() == version and table.current().count() == 1


def test_failed_write_leaves_previous_version_readable(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t-fail"), "lake.fail_check")
    table.write_version(spark.createDataFrame([(1,)], "id INT"))
    boom = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop")))
                                 .otherwise(F.col("id")).alias("id"))
    try:
        table.write_version(boom)
    except Exception:
        pass
    assert table.read().collect()[0]["id"] == 1


def test_landing_json_round_trip_with_lineage(spark):
    path = f"{new_run_dir(spark, 't-json')}/landing"
    rows = _records(spark, [_rec(1, dt.datetime(2024, 1, 1, 10, 0, 0, 123456), "111", "5.10", "x")])
    write_json_landing(rows.drop("source_file"), path)
    back = read_json_landing(spark, path, ENTITY_SCHEMA)
    got = back.collect()[0]
    assert got["updated_at"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got["amount"] == D("5.10") and got["source_file"].endswith(".json")
    carried = read_json_landing(spark, path, with_schema_field(ENTITY_SCHEMA, "source_file"), lineage=False)
    assert carried.collect()[0]["source_file"] is None


def test_replayed_micro_batch_changes_nothing(spark):
    postal = _postal(spark)
    table = EntityTable(spark, new_run_dir(spark, "t-replay"), name="lake.replay_check")
    sink = EntityStreamSink(table, postal)
    batch = _records(spark, [_rec(1, T1, "111", "5.00", "f1")])
    sink(batch, 0)
    version = table.table.current_version()
    sink(batch, 0)
    assert table.table.current_version() == version
    # even without the record of applied batches, re-applying changes nothing
    EntityStreamSink(table, postal).apply(batch, 0)
    assert table.table.current_version() == version


def test_enrichment_broadcasts_and_choice_needs_no_window(spark, sf001):
    t = entities._tables(spark, sf001)
    chosen = entities.choose_latest(entities.enrich_records(t.read("entity_records"), t.read("pincode_master")))
    text = chosen._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "Window" not in text and "Python" not in text
    scan = t.read("entity_records").select("id", "status").where(F.col("id") > 5)
    scan_plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,5)]" in scan_plan
    assert "ReadSchema: struct<id:bigint,status:string>" in scan_plan


def test_incremental_load_evolves_schema_for_new_record_columns(spark):
    postal = _postal(spark)
    table = EntityTable(spark, new_run_dir(spark, "t-evolve"))
    day1 = _records(spark, [_rec(1, T1, "111", "5.00", "f1")])
    table.load_incremental(day1, postal, _listing(spark, ["f1"]), run_date=dt.date(2024, 1, 1))
    # The feed starts sending a new field on the second day.
    day2 = _records(spark, [_rec(2, T2, "222", "6.00", "f2")]).withColumn("segment", F.lit("retail"))
    table.load_incremental(day2, postal, _listing(spark, ["f1", "f2"]), run_date=dt.date(2024, 1, 2))
    got = {r["id"]: r.asDict() for r in table.current().collect()}
    assert got[1]["segment"] is None and got[2]["segment"] == "retail"
    assert "segment" in spark.table(table.name).columns
