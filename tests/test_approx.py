"""Approximate reports against exact answers computed here."""

from __future__ import annotations

import pytest

from lakeload.plans import entities, task_logs
from tests.compare import duckdb_result

ENRICHED = """(SELECT r.*, d.district, d.statename FROM entity_records r
  JOIN (SELECT DISTINCT pincode, district, statename FROM pincode_master) d USING (pincode))"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_entities_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["statename"]: r for r in entities.approx_distinct_entities_by_state(spark, tables).collect()}
    exact = duckdb_result(tables, f"SELECT statename, count(DISTINCT id) AS n, count(*) AS rows "
                                  f"FROM {ENRICHED} GROUP BY statename")
    assert len(got) == len(exact)
    for state, n, n_rows in exact.itertuples(index=False):
        state = None if state != state else state
        row = got[state]
        assert row["n_rows"] == n_rows
        assert abs(row["n_ids_est"] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = entities.approx_amount_quantiles_by_state(spark, tables).collect()
    amounts = duckdb_result(tables, f"SELECT statename, amount FROM {ENRICHED} WHERE amount IS NOT NULL")
    groups = {}
    for state, amount in amounts.itertuples(index=False):
        groups.setdefault(None if state != state else state, []).append(amount)
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[row["statename"]])
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if float(x) == float(v)]
            assert ranks, (col, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_runs_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r["dag_id"], r["day"]): r for r in task_logs.approx_distinct_runs_per_dag(spark, tables).collect()}
    sql = (f"SELECT dag_id, CAST(ts AS DATE) AS day, count(DISTINCT run_id) AS n, count(*) AS lines "
           f"FROM (SELECT *, {task_logs.PATH_IDS_SQL}, {task_logs.TS_SQL} AS ts FROM task_log_lines) "
           "WHERE ts IS NOT NULL GROUP BY ALL")
    exact = duckdb_result(tables, sql)
    assert len(got) == len(exact)
    for dag, day, n, lines in exact.itertuples(index=False):
        row = got[(None if dag != dag else dag, day.date() if hasattr(day, "date") else day)]
        assert row["n_lines"] == lines
        assert abs(row["n_runs_est"] - n) <= 0.05 * n
