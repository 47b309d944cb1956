"""Column profiles, compared with one plain query per column."""

from __future__ import annotations

import pandas as pd
import pytest

from lakeload.plans.table_profile import RAW_TABLES, leaf_fields, profile, profile_raw_tables
from lakeload.sources.files import TableFolder
from tests.compare import duckdb_result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_equal_a_query_per_column(spark, data_root, folder):
    tables, queries = f"{data_root}/{folder}", []
    for table in RAW_TABLES:
        for path, kind in leaf_fields(TableFolder(spark, tables).read(table).schema):
            column, bare = ".".join(f'"{x}"' for x in path), "trim(v, ' ' || chr(9) || chr(10) || chr(13))"
            text = (f"count(*) FILTER ({bare} = ''), count(*) FILTER ({bare} != '' AND {bare} != v), max(length(v))"
                    if kind.typeName() == "string" else "NULL, NULL, NULL")
            queries.append(f"SELECT '{table}', '{'.'.join(path)}', count(*), count(*) - count(v), count(DISTINCT v), {text}"
                           f" FROM (SELECT {table}.{column} AS v FROM {table})")
    want = duckdb_result(tables, " UNION ALL ".join(queries)).astype(object)
    want = {tuple(None if pd.isna(x) else x for x in row) for row in want.itertuples(index=False)}
    assert {tuple(row) for row in profile_raw_tables(spark, tables).collect()} == want


def test_odd_columns(spark):
    rows = spark.createDataFrame([(" ", 1, None), ("", 1, ("é\t",)), (None, None, (None,)), ("a b", 2, ("é\t",))],
                                 "`a.b` string, n int, s struct<t: string>")
    assert {tuple(row) for row in profile(rows).collect()} == {
        ("a.b", 4, 1, 3, 2, 0, 3), ("n", 4, 1, 2, None, None, None), ("s.t", 4, 2, 1, 0, 2, 2)}
    assert {tuple(row) for row in profile(rows.limit(0)).collect()} == {
        ("a.b", 0, 0, 0, 0, 0, None), ("n", 0, 0, 0, None, None, None), ("s.t", 0, 0, 0, 0, 0, None)}
