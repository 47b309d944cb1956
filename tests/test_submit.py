"""The submitted load job, from the command line and from tables."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from lakeload.session import new_run_dir
from lakeload.submit import SUBMIT_LANDING_LOADS_SQL, run_loads, submit_landing_loads
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_the_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(submit_landing_loads(spark, tables), duckdb_result(tables, SUBMIT_LANDING_LOADS_SQL))


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_repeated_run_and_files_with_brackets(spark, tmp_path):
    """Landed files made up for the test, one of them with brackets and a blank in its name."""
    entities, logs = tmp_path / "entities", tmp_path / "logs"
    entities.mkdir()
    host = logs / "host-1"
    host.mkdir(parents=True)
    (tmp_path / "postal.csv").write_text("pincode,district,statename\n111,A,S\n")
    (entities / "day[1] a.json").write_text('{"id": 1, "pincode": "111", "updated_at": "2024-01-01T10:00:00"}\n{"pincode": "111"}\n')
    log = "dag_id=d_____run_id=r_____task_id=t_____attempt={}.log"
    (host / log.format(1)).write_text('{"timestamp": "2024-01-01T00:00:00Z", "event": "a"}\n{"event": "no time"}\n')
    settings = {"entities": str(entities), "task_logs": str(logs), "postal": str(tmp_path / "postal.csv"),
                "target": str(tmp_path / "lake"), "mode": "incremental"}
    first = run_loads(spark, settings)
    assert [(r.n_files, r.n_input, r.n_rejected, r.n_target) for r in first] == [(1, 2, 1, 1), (1, 2, 1, 2)]
    before = _files(tmp_path / "lake")
    assert run_loads(spark, settings) == first and _files(tmp_path / "lake") == before

    (entities / "day[2].json").write_text('{"id": 2, "pincode": "111"}\n{"id": 3, "pincode": "999"}\n')
    (host / log.format(2)).write_text('{"timestamp": "2024-01-02T00:00:00Z"}\n')
    third = run_loads(spark, settings)
    assert [(r.n_files, r.n_input, r.n_rejected, r.n_target) for r in third] == [(2, 4, 2, 2), (2, 3, 1, 3)]
    rejects = spark.read.parquet(f"{settings['target']}/entities__rejects/v00000002").collect()
    assert [(r.id, r.reason) for r in rejects] == [(3, "unmatched_pincode")]
    assert spark.table("lake.entities").count() == 2


def test_starts_from_the_command_line_in_both_modes(data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    settings = {"entities": f"{tables}/entity_records.parquet", "postal": f"{tables}/pincode_master.parquet",
                "task_logs": f"{tables}/task_log_lines.parquet", "listing": f"{tables}/landing_files.parquet",
                "target": str(tmp_path / "lake")}
    reports = []
    for mode in ("full", "incremental"):
        done = subprocess.run([sys.executable, "-m", "lakeload.submit", json.dumps(settings | {"mode": mode})],
                              capture_output=True, text=True, check=True, cwd=tmp_path,
                              env={**os.environ, "PYTHONPATH": os.getcwd()})
        reports.append([json.loads(line) | {"mode": ""} for line in done.stdout.splitlines() if line.startswith("{")])
    assert reports[0] == reports[1] and [r["table_name"] for r in reports[0]] == ["entities", "task_logs"]
    assert all(r["n_target"] > 0 for r in reports[0])
