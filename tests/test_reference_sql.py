"""Each query against DuckDB SQL that states its result, on the sf0.01
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from lakeload.plans import corrections, entities, organisations, task_logs
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (entities.postal_dimension_distinct, entities.POSTAL_DIMENSION_DISTINCT_SQL),
    (entities.pincode_conflicts, entities.PINCODE_CONFLICTS_SQL),
    (entities.pincode_repeated_rows, entities.PINCODE_REPEATED_ROWS_SQL),
    (entities.latest_per_key, entities.LATEST_PER_KEY_SQL),
    (entities.enrich_entities_by_pincode, entities.ENRICH_ENTITIES_BY_PINCODE_SQL),
    (entities.entity_rejects, entities.ENTITY_REJECTS_SQL),
    (entities.unmatched_pincode_report, entities.UNMATCHED_PINCODE_REPORT_SQL),
    (entities.top_entities_by_versions, entities.TOP_ENTITIES_BY_VERSIONS_SQL),
    (entities.entity_version_history, entities.ENTITY_VERSION_HISTORY_SQL),
    (entities.entity_status_transitions, entities.ENTITY_STATUS_TRANSITIONS_SQL),
    (entities.late_arrivals_report, entities.LATE_ARRIVALS_REPORT_SQL),
    (entities.landing_daily_volume, entities.LANDING_DAILY_VOLUME_SQL),
    (entities.ingest_entities_full, entities.INGEST_ENTITIES_FULL_SQL),
    (entities.ingest_entities_merge_full, entities.INGEST_ENTITIES_MERGE_FULL_SQL),
    (entities.entity_counts_by_state, entities.ENTITY_COUNTS_BY_STATE_SQL),
    (entities.entity_target_key_check, entities.ENTITY_TARGET_KEY_CHECK_SQL),
    (entities.new_entity_files, entities.NEW_ENTITY_FILES_SQL),
    (entities.new_file_rows, entities.NEW_FILE_ROWS_SQL),
    (corrections.upsert_latest_query, corrections.UPSERT_LATEST_SQL),
    (corrections.merge_into_query, corrections.MERGE_INTO_SQL),
    (corrections.align_correction_schema, corrections.ALIGN_CORRECTION_SCHEMA_SQL),
    (corrections.apply_entity_corrections, corrections.APPLY_ENTITY_CORRECTIONS_SQL),
    (corrections.correction_effect_report, corrections.CORRECTION_EFFECT_REPORT_SQL),
    (task_logs.flatten_task_log_detail, task_logs.FLATTEN_TASK_LOG_DETAIL_SQL),
    (task_logs.task_log_path_ids, task_logs.TASK_LOG_PATH_IDS_SQL),
    (task_logs.task_log_rejects, task_logs.TASK_LOG_REJECTS_SQL),
    (task_logs.task_log_duplicate_keys, task_logs.TASK_LOG_DUPLICATE_KEYS_SQL),
    (task_logs.host_hourly_load, task_logs.HOST_HOURLY_LOAD_SQL),
    (task_logs.log_level_daily_counts, task_logs.LOG_LEVEL_DAILY_COUNTS_SQL),
    (task_logs.log_phrase_counts, task_logs.LOG_PHRASE_COUNTS_SQL),
    (task_logs.task_attempt_summary, task_logs.TASK_ATTEMPT_SUMMARY_SQL),
    (task_logs.dag_run_durations, task_logs.DAG_RUN_DURATIONS_SQL),
    (task_logs.dag_daily_error_rate, task_logs.DAG_DAILY_ERROR_RATE_SQL),
    (task_logs.task_retry_counts, task_logs.TASK_RETRY_COUNTS_SQL),
    (task_logs.task_failure_reasons, task_logs.TASK_FAILURE_REASONS_SQL),
    (task_logs.task_log_load_lag, task_logs.TASK_LOG_LOAD_LAG_SQL),
    (organisations.lookup_codes_report, organisations.LOOKUP_CODES_REPORT_SQL),
    (organisations.reverse_text, organisations.REVERSE_TEXT_SQL),
    (organisations.split_website_protocol, organisations.SPLIT_WEBSITE_PROTOCOL_SQL),
    (organisations.split_website_protocol_table_form, organisations.SPLIT_WEBSITE_PROTOCOL_SQL),
    (organisations.website_host_counts, organisations.WEBSITE_HOST_COUNTS_SQL),
    (organisations.organisation_profile_by_country, organisations.ORGANISATION_PROFILE_BY_COUNTRY_SQL),
    (organisations.organisation_repeated_rows, organisations.ORGANISATION_REPEATED_ROWS_SQL),
    (organisations.observed_index_count, organisations.OBSERVED_INDEX_COUNT_SQL),
    (organisations.zip_csv_roundtrip, organisations.ZIP_CSV_ROUNDTRIP_SQL),
    (organisations.export_organisation_segments, organisations.EXPORT_ORGANISATION_SEGMENTS_SQL),
]

# Daily replays run one load per arrival day; the smallest tables keep them quick.
REPLAY_CASES = [
    (entities.ingest_entities_incremental, entities.INGEST_ENTITIES_INCREMENTAL_SQL),
    (entities.ingest_entities_merge_incremental, entities.INGEST_ENTITIES_MERGE_INCREMENTAL_SQL),
    (entities.entity_table_as_of, entities.ENTITY_TABLE_AS_OF_SQL),
    (entities.changes_since, entities.CHANGES_SINCE_SQL),
    (entities.entity_load_audit, entities.ENTITY_LOAD_AUDIT_SQL),
    (entities.entity_daily_snapshot_diff, entities.ENTITY_DAILY_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duckdb_result(tables, sql))


@pytest.mark.parametrize("query,sql", REPLAY_CASES, ids=[f.__name__ for f, _ in REPLAY_CASES])
def test_daily_replay_matches_reference_sql(spark, data_root, query, sql):
    tables = f"{data_root}/sf0.001"
    assert_same_rows(query(spark, tables), duckdb_result(tables, sql))


def test_task_log_tables_hold_every_key_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    full = task_logs.ingest_task_logs_full(spark, tables)
    assert_same_rows(full.select(*task_logs.KEY),
                     duckdb_result(tables, task_logs.INGEST_TASK_LOGS_FULL_KEYS_SQL))
    incremental = task_logs.ingest_task_logs_incremental(spark, tables)
    assert_same_rows(incremental.select(*task_logs.KEY),
                     duckdb_result(tables, task_logs.INGEST_TASK_LOGS_INCREMENTAL_KEYS_SQL))


def test_load_audit_counts_add_up(spark, data_root):
    tables = f"{data_root}/sf0.001"
    audit = entities.entity_load_audit(spark, tables).orderBy("run_date").collect()
    final = entities.ingest_entities_incremental(spark, tables).count()
    assert audit[-1]["target_rows"] == final
    assert all(a["seen_rows"] <= b["seen_rows"] for a, b in zip(audit, audit[1:]))
    assert sum(r["new_files"] for r in audit) == duckdb_result(
        tables, "SELECT count(*) AS n FROM landing_files WHERE feed = 'entities'")["n"][0]
