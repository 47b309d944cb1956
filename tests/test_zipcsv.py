"""The zipped-CSV data source: round trips, modes, odd archives."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from lakeload.plans.organisations import read_zip_csv, write_zip_csv
from lakeload.session import new_run_dir

DDL = "Index STRING, Name STRING, Description STRING"
# Made-up rows with commas, quotes, line breaks, padding, non-ASCII, nulls and empty text.
ROWS = [("1", "Åsa, \"AB\"", "line one\nline two"), ("2", None, ""), ("3", "  padded  ", None),
        ("3", "  padded  ", None), ("4", "日本", "x" * 200_000)]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_round_trip_keeps_every_value(spark):
    path = f"{new_run_dir(spark, 'zip')}/a"
    write_zip_csv(spark.createDataFrame(ROWS, DDL), path, "overwrite", archives=3)
    back = read_zip_csv(spark, path)
    assert back.columns == ["Index", "Name", "Description"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    assert back.rdd.getNumPartitions() == 3


def test_overwrite_replaces_and_append_adds(spark):
    path = f"{new_run_dir(spark, 'zip')}/b"
    df = spark.createDataFrame(ROWS[:2], DDL)
    write_zip_csv(df, path, "overwrite", archives=4)
    write_zip_csv(df, path, "overwrite", archives=2)
    assert read_zip_csv(spark, path).count() == 2
    assert read_zip_csv(spark, path).rdd.getNumPartitions() == 2
    write_zip_csv(df, path, "append", archives=2)
    assert read_zip_csv(spark, path).count() == 4
    assert read_zip_csv(spark, path).rdd.getNumPartitions() == 4
    _archive(f"{_local(path)}/added.zip", {"data.csv": "Index,Name,Description\n9,by hand,\n"})
    assert read_zip_csv(spark, path).count() == 5
    write_zip_csv(df, path, "overwrite", archives=1)
    assert read_zip_csv(spark, path).count() == 2
    # a new archive may take the name of a replaced one
    _archive(f"{_local(path)}/added.zip", {"data.csv": "Index,Name,Description\n9,by hand,\n10,again,\n"})
    assert read_zip_csv(spark, path).count() == 4


def test_null_rows_of_one_column_survive(spark):
    path = f"{new_run_dir(spark, 'zip')}/n"
    write_zip_csv(spark.createDataFrame([("a",), (None,), ("",)], "Index STRING"), path, "overwrite", archives=1)
    assert sorted((r[0] for r in read_zip_csv(spark, path).collect()), key=str) == ["", None, "a"]


def _archive(path: str, members: dict) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_plain_folder_with_odd_members(spark):
    folder = _local(f"{new_run_dir(spark, 'zip')}/c")
    os.makedirs(folder)
    _archive(f"{folder}/one.zip", {"a.csv": "Index,Name\n1,x\n", "b.csv": "Index,Name\n2,\"y\"\n",
                                   "empty.csv": "", "_SUCCESS": "", "dir/": ""})
    _archive(f"{folder}/two.zip", {"c.csv": "Index,Name\n3,z\n"})
    open(f"{folder}/_SUCCESS", "w").close()
    back = read_zip_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == [("1", "x"), ("2", "y"), ("3", "z")]


def test_differing_header_fails_naming_the_archive(spark):
    folder = _local(f"{new_run_dir(spark, 'zip')}/d")
    os.makedirs(folder)
    _archive(f"{folder}/a.zip", {"a.csv": "Index,Name\n1,x\n"})
    _archive(f"{folder}/b.zip", {"b.csv": "Index,Other\n2,y\n"})
    with pytest.raises(Exception, match="b.zip"):
        read_zip_csv(spark, folder).collect()


def test_member_is_deflated_csv_with_header(spark):
    path = f"{new_run_dir(spark, 'zip')}/e"
    write_zip_csv(spark.createDataFrame(ROWS[:1], DDL), path, "overwrite", archives=1)
    folder = _local(path)
    archive = [f for f in os.listdir(folder) if f.endswith(".zip")][0]
    with zipfile.ZipFile(f"{folder}/{archive}") as zf:
        info = zf.infolist()[0]
        assert info.filename == "data.csv" and info.compress_type == zipfile.ZIP_DEFLATED
        header = io.TextIOWrapper(zf.open(info), encoding="utf-8").readline().strip()
    assert header.replace('"', "") == "Index,Name,Description"
