"""Physical plans of the operators that must stay shuffle-light at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeload.operators.join import checked_broadcast
from lakeload.operators.upsert import merge_into, upsert_latest
from lakeload.plans import entities, task_logs
from lakeload.plans.organisations import partition_sequence


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_upsert_and_merge_do_not_shuffle_the_target(spark, sf001):
    target = spark.read.parquet(f"{sf001}/entity_records.parquet").where("id IS NOT NULL")
    batch = target.limit(10)
    up = _plan(upsert_latest(target, batch, ["id"], ["updated_at"], batch_rows=10))
    assert "BroadcastHashJoin" in up and "SortMergeJoin" not in up
    merged = _plan(merge_into(target, batch, ["id"], batch_rows=10))
    assert "BroadcastHashJoin" in merged and "SortMergeJoin" not in merged


def test_large_batch_upsert_falls_back_to_one_shuffle_join(spark, sf001):
    target = spark.read.parquet(f"{sf001}/entity_records.parquet").where("id IS NOT NULL")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(upsert_latest(target, target, ["id"], ["updated_at"], batch_rows=10, broadcast_limit=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 1


def test_broadcast_check_uses_the_plan_size_for_small_sides(spark, sf001):
    dim = spark.read.parquet(f"{sf001}/pincode_master.parquet").select("pincode", "district")
    marked, small = checked_broadcast(dim)
    assert small
    joined = spark.read.parquet(f"{sf001}/entity_records.parquet").join(marked, "pincode")
    assert "BroadcastHashJoin" in _plan(joined)


def test_report_scans_are_pruned(spark, sf001):
    lines = task_logs.log_level_daily_counts(spark, sf001)
    plan = _plan(lines)
    assert "ReadSchema: struct<level:string,timestamp:string>" in plan
    versions = entities.entity_status_transitions(spark, sf001)
    assert "ReadSchema: struct<id:bigint,updated_at:timestamp_ntz,pincode:string,amount:decimal(18,2)" in _plan(versions)
    late = entities.late_arrivals_report(spark, sf001)
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,entities)" in _plan(late)


def test_partition_sequence_spreads_rows_evenly(spark, sf001):
    sizes = [row["count"] for row in partition_sequence(spark, sf001).groupBy("partition_id").count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= len(sizes)
