"""Streaming loads over landing folders built here: stop, restart, resume."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

from lakeload.plans.entities import EntityTable
from lakeload.session import new_run_dir
from lakeload.streaming.file_loads import start_entity_stream, start_level_count_stream

D = decimal.Decimal
POSTAL_DDL = "pincode STRING, district STRING, statename STRING"
RECORD_DDL = ("id BIGINT, updated_at TIMESTAMP_NTZ, pincode STRING, amount DECIMAL(18,2), name STRING, "
              "email STRING, phone STRING, address STRING, status STRING, source_file STRING")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _land(folder: str, name: str, records: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def _entity(i, t, pin, amount, f):
    return {"id": i, "updated_at": t, "pincode": pin, "amount": amount, "source_file": f}


def test_entity_stream_resumes_and_matches_a_full_load(spark):
    root = _local(new_run_dir(spark, "stream-entities"))
    landing, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/target"
    postal = spark.createDataFrame([("111", "A", "S"), ("222", "B", "S")], POSTAL_DDL)
    first = [_entity(1, "2024-01-01T00:00:00.000000", "111", 1.0, "f1"),
             _entity(2, "2024-01-01T00:00:00.000000", "222", 2.0, "f1")]
    second = [_entity(1, "2024-01-03T00:00:00.000000", "222", 3.0, "f2"),
              _entity(2, "2023-12-31T00:00:00.000000", "111", 9.0, "f2"),
              _entity(3, "2024-01-02T00:00:00.000000", "999", 4.0, "f2")]
    _land(landing, "f1.json", first)
    query, table = start_entity_stream(spark, landing, postal, target, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    assert table.current().count() == 2
    _land(landing, "f2.json", second)
    query, table = start_entity_stream(spark, landing, postal, target, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    version = table.table.current_version()
    # a restart with nothing new processes no file again
    query, table = start_entity_stream(spark, landing, postal, target, checkpoint)
    query.awaitTermination()
    assert table.table.current_version() == version
    got = sorted(map(tuple, table.current().collect()))
    rows = [(r["id"], r["updated_at"], r["pincode"], D(str(r["amount"])), None, None, None, None, None,
             r["source_file"]) for r in first + second]
    full = EntityTable(spark, new_run_dir(spark, "stream-full"))
    full.load_full(spark.createDataFrame(
        [(a, dt.datetime.fromisoformat(b), *rest) for a, b, *rest in rows], RECORD_DDL), postal)
    assert got == sorted(map(tuple, full.current().collect()))
    assert {r[0]: r[9] for r in got} == {1: "f2", 2: "f1"}


def test_level_counts_survive_a_restart(spark):
    root = _local(new_run_dir(spark, "stream-levels"))
    landing, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/target"
    # Made-up log lines: mixed level case, a late line for an earlier day, an unreadable time.
    _land(landing, "a.log", [{"level": "INFO", "timestamp": "2024-01-02T00:00:00Z", "log_file": "a"},
                             {"level": " info", "timestamp": "2024-01-02T05:00:00+00:00", "log_file": "a"},
                             {"level": "error", "timestamp": "not a time", "log_file": "a"}])
    query, table = start_level_count_stream(spark, landing, target, checkpoint)
    query.awaitTermination()
    _land(landing, "b.log", [{"level": "Info", "timestamp": "2024-01-02T09:00:00Z", "log_file": "b"},
                             {"level": None, "timestamp": "2024-01-01T09:00:00Z", "log_file": "b"}])
    query, table = start_level_count_stream(spark, landing, target, checkpoint)
    query.awaitTermination()
    got = sorted((str(r["day"]), r["level"] or "", r["n_lines"]) for r in table.read().collect())
    assert got == [("2024-01-01", "", 1), ("2024-01-02", "info", 3)]


def test_correction_stream_applies_the_highest_ranked_correction(spark):
    from decimal import Decimal

    from lakeload.streaming.file_loads import start_correction_stream

    root = _local(new_run_dir(spark, "stream-corrections"))
    landing, checkpoint, target = f"{root}/landing", f"{root}/checkpoint", f"{root}/target"
    records = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "111", D("1.00"), "n1", None, None, None, "active", "e1"),
         (2, dt.datetime(2024, 1, 1), "222", D("2.00"), "n2", None, None, None, "active", "e1")], RECORD_DDL)
    # Made-up correction feed: drifting amount text, a later file carrying an older correction.
    _land(landing, "c1.json", [{"id": 1, "updated_at": "2024-02-01T00:00:00.000000", "pincode": None,
                                "amount": " 1,234.5 ", "kyc_status": "verified", "source_file": "c1"},
                               {"id": 9, "updated_at": "2024-02-01T00:00:00.000000", "pincode": "333",
                                "amount": "n/a", "kyc_status": "pending", "source_file": "c1"}])
    query, table = start_correction_stream(spark, landing, records, target, checkpoint)
    query.awaitTermination()
    _land(landing, "c2.json", [{"id": 1, "updated_at": "2024-01-15T00:00:00.000000", "pincode": "444",
                                "amount": "5", "kyc_status": "rejected", "source_file": "c2"},
                               {"id": 2, "updated_at": "2024-03-01T00:00:00.000000", "pincode": "555",
                                "amount": "", "kyc_status": None, "source_file": "c2"}])
    query, table = start_correction_stream(spark, landing, records, target, checkpoint)
    query.awaitTermination()
    got = {r["id"]: r.asDict() for r in table.read().collect()}
    assert got[1]["amount"] == Decimal("1234.50") and got[1]["kyc_status"] == "verified"
    assert got[1]["pincode"] is None and got[1]["name"] == "n1" and got[1]["source_file"] == "c1"
    assert got[2]["pincode"] == "555" and got[2]["amount"] is None and got[2]["status"] == "active"
    assert got[9]["name"] is None and got[9]["amount"] is None and got[9]["kyc_status"] == "pending"
    assert len(got) == 3
