"""File-based job runs and the publishing surfaces."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakeload.functions.sql import LookupFunction
from lakeload.plans.entities import run_entity_job
from lakeload.plans.organisations import SegmentExport, conform_to_serving, publish_csv
from lakeload.plans.task_logs import run_task_log_job
from lakeload.session import new_run_dir
from lakeload.sources.files import write_csv_text


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_lines(folder: str, name: str, records: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def test_entity_job_reads_json_and_csv_in_both_modes(spark):
    root = _local(new_run_dir(spark, "job"))
    _write_lines(f"{root}/landing", "a.json", [
        {"id": 1, "updated_at": "2024-01-01T10:00:00.000001", "pincode": "111", "amount": 5.5},
        {"id": 1, "updated_at": "2024-01-02T10:00:00.000000", "pincode": "999", "amount": 7},
        {"id": 2, "pincode": "111", "status": " Active"}])
    postal = spark.createDataFrame([("111", "A", "S1", "PO 1")], "pincode STRING, district STRING, "
                                   "statename STRING, officename STRING")
    write_csv_text(postal, f"{root}/postal")
    report = run_entity_job(spark, f"{root}/landing", f"{root}/postal", f"{root}/target", mode="full")
    assert report.wrote and report.target_rows == 2
    rows = {r["id"]: r for r in spark.read.parquet(f"{root}/target/v00000001").collect()}
    assert rows[1]["updated_at"] == dt.datetime(2024, 1, 1, 10, 0, 0, 1)
    assert rows[1]["amount"] == "5.50" and rows[1]["source_file"].endswith("/landing/a.json")
    again = run_entity_job(spark, f"{root}/landing", f"{root}/postal", f"{root}/target", mode="incremental")
    assert not again.wrote


def test_task_log_job_declares_nested_schema(spark):
    root = _local(new_run_dir(spark, "logjob"))
    # Made-up worker log lines; no line carries the nested detail field. The
    # local file system cannot open names holding ':', so this run id has none.
    folder = f"{root}/landing/w-1"
    name = "dag_id=d1_____run_id=r+1_____task_id=t1_____attempt=1.log"
    _write_lines(folder, name, [{"event": "start", "level": "info", "timestamp": "2024-01-01T00:00:00Z"},
                                {"event": "boom", "error_detail": "[]", "level": "ERROR",
                                 "timestamp": "2024-01-01T00:00:01Z"}])
    report = run_task_log_job(spark, f"{root}/landing", f"{root}/target", mode="full")
    assert report.input_lines == 2 and report.target_lines == 2
    rows = spark.read.parquet(f"{root}/target/v00000001").collect()
    assert {r["current_state"] for r in rows} == {None}
    assert {(r["host_name"], r["dag_id"], r["run_id"], r["task_id"]) for r in rows} == {("w-1", "d1", "r+1", "t1")}


def test_segment_export_files_cover_disjoint_time_ranges(spark):
    rows = spark.range(0, 2000).select(F.col("id").cast("string").alias("Index"),
                                       (F.col("id") % 7).cast("string").alias("Name"))
    export = SegmentExport(spark, new_run_dir(spark, "segments"))
    stamped = conform_to_serving(rows, dt.datetime(2024, 4, 1, 6, 30, 15, 750000, tzinfo=dt.timezone.utc))
    assert stamped.select("event_time").distinct().collect()[0][0] == 1711953015000
    # several load instants, so the export has several time ranges to order
    varied = stamped.withColumn("event_time", F.col("event_time") + (F.col("Index").cast("int") % 5) * 1000)
    export.export(varied, segments=3)
    listing = sorted(export.listing().collect(), key=lambda r: r["min_time"])
    assert sum(r["n_rows"] for r in listing) == 2000
    for a, b in zip(listing, listing[1:]):
        assert a["max_time"] <= b["min_time"]
    export.export(varied.limit(10), segments=1)
    assert export.rows().count() == 10
    # one load, one instant: the rows still fill several files, and the listing is published
    export.export(stamped, segments=4)
    files = spark.table("serving.organisations_files").collect()
    assert len(files) == 4 and sum(r["n_rows"] for r in files) == 2000 and max(r["n_rows"] for r in files) < 1000
    assert {(r["min_time"], r["max_time"]) for r in files} == {(1711953015000, 1711953015000)}


def test_lookup_dictionary_can_be_replaced(spark):
    fn = LookupFunction(spark, "code_value")
    fn.register(spark.createDataFrame([("1", 1), ("2", 2)], "code STRING, value INT"))
    q = "SELECT code_value(c) AS v FROM VALUES ('1'), ('2'), ('3'), (NULL) AS t(c)"
    assert [r.v for r in spark.sql(q).collect()] == [1, 2, 0, 0]
    fn.register(spark.createDataFrame([("3", 30)], "code STRING, value INT"))
    assert [r.v for r in spark.sql(q).collect()] == [0, 0, 30, 0]


def test_publish_csv_replaces_table_and_lists_catalog(spark):
    root = new_run_dir(spark, "pubcsv")
    # Made-up organisation rows with a comma, quotes, a line break, empty text and null.
    df = spark.createDataFrame([("1", 'A, "B"\nC', ""), ("2", None, "x")], "Index STRING, Name STRING, Website STRING")
    write_csv_text(df, f"{root}/v1")
    table, n, listing = publish_csv(spark, f"{root}/v1", name="lake.orgs_check", view="orgs_check_input")
    assert n == 2 and sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert "orgs_check" in [r.tableName for r in listing.collect()]
    write_csv_text(df.limit(1), f"{root}/v2")
    table, n, _ = publish_csv(spark, f"{root}/v2", name="lake.orgs_check", view="orgs_check_input")
    assert n == 1 and table.count() == 1


def test_incremental_job_reads_only_unnamed_files(spark):
    root = _local(new_run_dir(spark, "job-inc"))
    postal = spark.createDataFrame([("111", "A", "S1")], "pincode STRING, district STRING, statename STRING")
    write_csv_text(postal, f"{root}/postal")
    _write_lines(f"{root}/landing/day1", "a.json", [{"id": 1, "updated_at": "2024-01-01T00:00:00.000000",
                                                     "pincode": "111", "amount": 1}])
    first = run_entity_job(spark, f"{root}/landing", f"{root}/postal", f"{root}/target")
    assert first.wrote and first.target_rows == 1
    _write_lines(f"{root}/landing/day2", "b.json", [{"id": 1, "updated_at": "2024-01-02T00:00:00.000000",
                                                     "pincode": "111", "amount": 2},
                                                    {"id": 2, "updated_at": "2024-01-02T00:00:00.000000",
                                                     "pincode": "111", "amount": 3}])
    second = run_entity_job(spark, f"{root}/landing", f"{root}/postal", f"{root}/target")
    assert second.wrote and second.pending_rows == 2 and second.target_rows == 2
    rerun = run_entity_job(spark, f"{root}/landing", f"{root}/postal", f"{root}/target")
    assert not rerun.wrote
    files = {r["id"]: r["source_file"] for r in spark.read.parquet(f"{root}/target/v00000002").collect()}
    assert files[1].endswith("/day2/b.json") and files[2].endswith("/day2/b.json")
