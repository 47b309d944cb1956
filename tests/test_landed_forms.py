"""Landed JSON files with unusual names and forms of time text. The records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from lakeload.plans.entities import run_entity_job
from lakeload.sources.files import ENTITY_SCHEMA, read_json_landing

TIMES = ["2024-01-01T00:00:00", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00", "2024-01-01T00:00:00.000000"]


def test_time_text_in_four_forms(spark, tmp_path):
    (tmp_path / "day 1+2.json").write_text("\n".join(json.dumps({"id": i, "updated_at": t}) for i, t in enumerate(TIMES)))
    rows = read_json_landing(spark, str(tmp_path), ENTITY_SCHEMA).collect()
    assert [row.updated_at for row in rows] == [dt.datetime(2024, 1, 1)] * 4
    assert {row.source_file.rsplit("/", 1)[1] for row in rows} == {"day 1+2.json"}


def test_file_names_with_blanks_load_in_both_modes(spark, tmp_path):
    landing, postal = tmp_path / "landing", tmp_path / "postal.csv"
    landing.mkdir()
    for i, name in enumerate(["plain.json", "day 2.json"]):
        (landing / name).write_text(json.dumps({"id": i, "updated_at": TIMES[3], "pincode": "110001"}))
    postal.write_text("pincode,officename,officetype,delivery,district,statename,latitude,longitude\n"
                      "110001,A,B,C,Delhi,Delhi,1,1\n")
    for mode in ("full", "incremental"):
        run_entity_job(spark, str(landing), str(postal), str(tmp_path / mode), mode=mode)
        assert run_entity_job(spark, str(landing), str(postal), str(tmp_path / mode), mode="incremental").target_rows == 2
