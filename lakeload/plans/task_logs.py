"""Workflow task logs: flattening, identifiers from file paths, the keyed
log table (full and incremental loads) and operational reports.

Log lines are JSON records; ``detail.detail`` holds state changes. The table
key is ``(dag_id, run_id, task_id, timestamp)`` with null parts equal, the
timestamp kept as raw text. Reports read times as ISO-8601 UTC instants.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import log_path_ids
from lakeload.functions.text import normalised_label, strip_space
from lakeload.functions.times import hour_of, is_error_level, iso_utc_time, seconds_between
from lakeload.operators.audit import observed
from lakeload.operators.choose import pick_greatest
from lakeload.operators.incremental import listed_files, rows_of_unread, stored_by_arrival, unread_files
from lakeload.operators.join import FREQUENT_ROW_LIMIT, checked_broadcast
from lakeload.operators.tables import LOAD_DATE, VersionedTable, stamp_load
from lakeload.operators.upsert import upsert_latest
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

LOG_FEED = "task_logs"
TARGET_NAME = "lake.task_logs"
KEY = ["dag_id", "run_id", "task_id", "timestamp"]
DETAIL_FIELDS = ["current_state", "message", "reason"]
FLAT_COLUMNS = ["chan", "current_state", "message", "reason", "error_detail", "event", "level",
                "logger", "ti", "timestamp"]
TABLE_COLUMNS = FLAT_COLUMNS + ["host_name", "dag_id", "run_id", "task_id", "source_file"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("task_log_lines")


# --------------------------------------------------------------------------
# building blocks
# --------------------------------------------------------------------------
def flatten(lines: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Lift ``detail.detail`` fields to top-level columns (null when either
    level is null); other fields copied unchanged."""
    return lines.select(
        "chan", *[F.col(f"detail.detail.{f}").alias(f) for f in DETAIL_FIELDS],
        "error_detail", "event", "level", "logger", "ti", "timestamp", file_col)


def table_rows(lines: DataFrame, file_col: str = "log_file") -> DataFrame:
    """Flat rows with host, DAG, run and task ids derived from the file URI;
    the URI itself becomes ``source_file``."""
    flat = flatten(lines, file_col)
    ids = log_path_ids(F.col(file_col))
    return flat.select(*FLAT_COLUMNS, *[ids[c].alias(c) for c in ["host_name", "dag_id", "run_id", "task_id"]],
                       F.col(file_col).alias("source_file"))


def collapse_keys(rows: DataFrame) -> DataFrame:
    """One row per key (null parts equal). Which of several distinct lines
    survives is decided by comparing all columns, so reruns agree."""
    rest = [c for c in TABLE_COLUMNS if c not in KEY]
    return pick_greatest(rows, KEY, rest)


def with_times(lines: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC time read from the text, null when unreadable)."""
    return lines.withColumn("ts", iso_utc_time(F.col("timestamp")))


def with_ids(lines: DataFrame, file_col: str = "log_file") -> DataFrame:
    ids = log_path_ids(F.col(file_col))
    return lines.select("*", *[v.alias(k) for k, v in ids.items()])


# --------------------------------------------------------------------------
# line-level views
# --------------------------------------------------------------------------
def flatten_task_log_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with the nested detail lifted to top-level columns."""
    return flatten(_lines(spark, tables_dir))


FLATTEN_TASK_LOG_DETAIL_SQL = """
SELECT chan, detail.detail.current_state AS current_state, detail.detail.message AS message,
       detail.detail.reason AS reason, error_detail, event, level, logger, ti, timestamp, log_file
FROM task_log_lines
"""

# DuckDB forms of the path rules, shared by the reference SQL below.
_P = "replace(log_file, '_____', '/')"
PATH_IDS_SQL = f"""
  CASE WHEN regexp_matches({_P}, '[^/]*/dag_id=') THEN regexp_extract({_P}, '([^/]*)/dag_id=', 1) END AS host_name,
  CASE WHEN regexp_matches({_P}, '(^|/)dag_id=') THEN regexp_extract({_P}, '(^|/)dag_id=([^/]*)', 2) END AS dag_id,
  CASE WHEN regexp_matches({_P}, '(^|/)run_id=') THEN regexp_extract({_P}, '(^|/)run_id=([^/]*)', 2) END AS run_id,
  CASE WHEN regexp_matches({_P}, '(^|/)task_id=') THEN regexp_extract({_P}, '(^|/)task_id=([^/]*)', 2) END AS task_id,
  TRY_CAST(CASE WHEN regexp_matches({_P}, '(^|/)attempt=[^/]*\\.log')
           THEN regexp_extract({_P}, '(^|/)attempt=([^/]*?)\\.log', 2) END AS INTEGER) AS attempt"""
TS_SQL = ("CASE WHEN regexp_matches(timestamp, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|\\+00:00)$') "
           "THEN TRY_CAST(regexp_extract(timestamp, '^(.*?)(Z|\\+00:00)$', 1) AS TIMESTAMP) END")
_ERR_SQL = "coalesce(lower(trim(level, ' \t\n\r')) = 'error', false)"


def task_log_path_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, DAG, run, task and attempt of each distinct log file."""
    files = _lines(spark, tables_dir).select("log_file").distinct()
    return with_ids(files)


TASK_LOG_PATH_IDS_SQL = f"SELECT log_file, {PATH_IDS_SQL} FROM (SELECT DISTINCT log_file FROM task_log_lines)"


def task_log_rejects_frame(lines: DataFrame) -> DataFrame:
    ided = with_ids(lines.select("log_file", "timestamp", "level", "event"))
    reason = (F.when(F.col("dag_id").isNull(), F.lit("no_dag"))
              .when(F.col("run_id").isNull(), F.lit("no_run"))
              .when(F.col("task_id").isNull(), F.lit("no_task"))
              .when(F.coalesce(strip_space(F.col("timestamp")), F.lit("")) == "", F.lit("no_timestamp")))
    return (ided.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("log_file", "dag_id", "run_id", "task_id", "timestamp", "level", "event", "reason"))


def task_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose composite key has a gap, written to a table next to the
    log table and read back from there."""
    rejects = task_log_rejects_frame(_lines(spark, tables_dir))
    table = VersionedTable(spark, new_run_dir(spark, "task-logs"), TARGET_NAME).side_table("rejects")
    table.write_version(rejects)
    return table.read()


TASK_LOG_REJECTS_SQL = f"""
SELECT log_file, dag_id, run_id, task_id, timestamp, level, event,
  CASE WHEN dag_id IS NULL THEN 'no_dag' WHEN run_id IS NULL THEN 'no_run'
       WHEN task_id IS NULL THEN 'no_task' ELSE 'no_timestamp' END AS reason
FROM (SELECT *, {PATH_IDS_SQL} FROM task_log_lines)
WHERE dag_id IS NULL OR run_id IS NULL OR task_id IS NULL
   OR coalesce(trim(timestamp, ' \t\n\r'), '') = ''
"""


def task_log_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite keys found on two or more lines, with how many of those
    lines are distinct.

    Colliding keys are found first from the key columns alone (a narrow,
    pre-aggregated count); only the lines of those keys are then compared on
    all their columns, so long message and error texts of the other lines
    are never shuffled.
    """
    lines = _lines(spark, tables_dir)
    keyed = with_ids(lines).select("dag_id", "run_id", "task_id", *lines.columns)
    counts = (keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
              .select(*[F.col(k).alias("_k_" + k) for k in KEY], "n"))
    counts, _ = checked_broadcast(counts)
    cond = F.lit(True)
    for k in KEY:
        cond = cond & F.col(k).eqNullSafe(F.col("_k_" + k))
    colliding = keyed.join(counts, cond, "inner").select(*keyed.columns, "n")
    per_line = colliding.select(*KEY, "n", *[c for c in lines.columns if c != "timestamp"]).distinct()
    return per_line.groupBy(*KEY).agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"))


TASK_LOG_DUPLICATE_KEYS_SQL = f"""
SELECT dag_id, run_id, task_id, timestamp, sum(k)::BIGINT AS n, count(*) AS n_distinct
FROM (SELECT dag_id, run_id, task_id, timestamp, count(*) AS k
      FROM (SELECT *, {PATH_IDS_SQL} FROM task_log_lines)
      GROUP BY dag_id, run_id, task_id, timestamp, chan, detail, error_detail, event, level,
               logger, ti, log_file)
GROUP BY ALL HAVING sum(k) >= 2
"""


# --------------------------------------------------------------------------
# reports
# --------------------------------------------------------------------------
def host_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and error lines per worker host and UTC hour."""
    lines = with_times(_lines(spark, tables_dir)).where(F.col("ts").isNotNull())
    lines = lines.select(log_path_ids(F.col("log_file"))["host_name"].alias("host_name"),
                         hour_of(F.col("ts")).alias("hour"),
                         is_error_level(F.col("level")).alias("_err"))
    return lines.groupBy("host_name", "hour").agg(F.count(F.lit(1)).alias("n_lines"),
                                                  F.count_if("_err").alias("n_errors"))


HOST_HOURLY_LOAD_SQL = f"""
SELECT host_name, date_trunc('hour', ts) AS hour, count(*) AS n_lines,
       count(*) FILTER (WHERE {_ERR_SQL}) AS n_errors
FROM (SELECT *, {PATH_IDS_SQL}, {TS_SQL} AS ts FROM task_log_lines) WHERE ts IS NOT NULL
GROUP BY ALL
"""


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Line counts per UTC day and normalised level (lines without a
    readable time left out)."""
    timed = with_times(lines).where(F.col("ts").isNotNull())
    return (timed.groupBy(F.to_date("ts").alias("day"), normalised_label(F.col("level")).alias("level"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def log_level_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-log line counts per UTC day and normalised level."""
    return log_level_counts(_lines(spark, tables_dir))


LOG_LEVEL_DAILY_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, lower(trim(level, ' \t\n\r')) AS level, count(*) AS n_lines
FROM (SELECT *, {TS_SQL} AS ts FROM task_log_lines) WHERE ts IS NOT NULL GROUP BY ALL
"""


def casefold(c):
    """Unicode case folding close to Python's ``str.casefold``: lower-case,
    then the folds lower-casing misses (sharp s, long s, final sigma)."""
    return F.translate(F.replace(F.lower(c), F.lit("ß"), F.lit("ss")), "ſς", "sσ")


PHRASE = "exception"


def log_phrase_counts(spark: SparkSession, tables_dir: str, phrase: str = PHRASE) -> DataFrame:
    """Lines whose message or error detail contains ``phrase`` (case folded),
    counted per DAG."""
    needle = F.lit(phrase.casefold())
    lines = _lines(spark, tables_dir)
    hit = (F.coalesce(F.contains(casefold(F.col("event")), needle), F.lit(False))
           | F.coalesce(F.contains(casefold(F.col("error_detail")), needle), F.lit(False)))
    hits = lines.where(hit).select(log_path_ids(F.col("log_file"))["dag_id"].alias("dag_id"), "log_file")
    return hits.groupBy("dag_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                      F.countDistinct("log_file").alias("n_files"))


LOG_PHRASE_COUNTS_SQL = f"""
SELECT dag_id, count(*) AS n_lines, count(DISTINCT log_file) AS n_files
FROM (SELECT *, {PATH_IDS_SQL} FROM task_log_lines)
WHERE coalesce(contains(lower(event), 'exception'), false)
   OR coalesce(contains(lower(error_detail), 'exception'), false)
GROUP BY ALL
"""


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per log file: ids, time span, line and error counts and the
    final recorded state (state of the latest timed line that has one, ties
    to the greater state)."""
    timed = with_times(lines).select(
        "log_file", "ts", is_error_level(F.col("level")).alias("_err"),
        F.col("detail.detail.current_state").alias("_state"))
    final = F.max(F.when(F.col("_state").isNotNull(), F.struct(F.col("ts"), F.col("_state"))))
    per_file = timed.groupBy("log_file").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors"),
        final.getField("_state").alias("final_state"))
    return with_ids(per_file).select("log_file", "dag_id", "run_id", "task_id", "attempt",
                                     "first_ts", "last_ts", "n_lines", "n_errors", "final_state")


def task_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per task attempt log."""
    return file_summaries(_lines(spark, tables_dir))


TASK_ATTEMPT_SUMMARY_SQL = f"""
WITH l AS (SELECT log_file, {TS_SQL} AS ts, {_ERR_SQL} AS err,
                  detail.detail.current_state AS state FROM task_log_lines),
f AS (SELECT log_file, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_lines,
             count(*) FILTER (WHERE err) AS n_errors,
             max({{'h': ts IS NOT NULL, 't': ts, 's': state}}) FILTER (WHERE state IS NOT NULL).s
               AS final_state
      FROM l GROUP BY log_file)
SELECT log_file, dag_id, run_id, task_id, attempt, first_ts, last_ts, n_lines, n_errors, final_state
FROM (SELECT *, {PATH_IDS_SQL} FROM f)
"""


def run_summaries(lines: DataFrame) -> DataFrame:
    """One row per DAG run from its attempts' files: span, duration, task
    and file counts, and whether any line was an error."""
    files = file_summaries(lines)
    runs = files.groupBy("dag_id", "run_id").agg(
        F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"),
        F.countDistinct("task_id").alias("n_tasks"), F.count(F.lit(1)).alias("n_files"),
        (F.max("n_errors") > 0).alias("has_errors"))
    return runs.select("dag_id", "run_id", "start_ts", "end_ts",
                       seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"),
                       "n_tasks", "n_files", "has_errors")


def dag_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, duration, task counts and error presence per DAG run."""
    return run_summaries(_lines(spark, tables_dir))


DAG_RUN_DURATIONS_SQL = f"""
SELECT dag_id, run_id, min(ts) AS start_ts, max(ts) AS end_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       count(DISTINCT task_id) AS n_tasks, count(DISTINCT log_file) AS n_files,
       bool_or({_ERR_SQL}) AS has_errors
FROM (SELECT *, {PATH_IDS_SQL}, {TS_SQL} AS ts FROM task_log_lines)
GROUP BY ALL
"""


def dag_daily_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of DAG runs per UTC start day whose logs hold an error line."""
    runs = run_summaries(_lines(spark, tables_dir)).where(F.col("start_ts").isNotNull())
    per_day = runs.groupBy("dag_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("has_errors").alias("n_error_runs"))
    return per_day.withColumn("error_rate", F.col("n_error_runs") / F.col("n_runs"))


DAG_DAILY_ERROR_RATE_SQL = f"""
SELECT dag_id, CAST(start_ts AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE has_errors) AS n_error_runs,
       (count(*) FILTER (WHERE has_errors)) / count(*) AS error_rate
FROM ({DAG_RUN_DURATIONS_SQL}) WHERE start_ts IS NOT NULL GROUP BY ALL
"""


def approx_distinct_runs_per_dag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct runs per DAG and UTC day (HLL++, ~1% error)."""
    lines = with_times(_lines(spark, tables_dir)).where(F.col("ts").isNotNull())
    ids = log_path_ids(F.col("log_file"))
    return (lines.select(ids["dag_id"].alias("dag_id"), F.to_date("ts").alias("day"),
                         ids["run_id"].alias("run_id"))
            .groupBy("dag_id", "day")
            .agg(F.approx_count_distinct("run_id", rsd=0.01).alias("n_runs_est"),
                 F.count(F.lit(1)).alias("n_lines")))


def task_retry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, attempt files and retried runs per DAG task."""
    files = with_ids(_lines(spark, tables_dir).select("log_file").distinct())
    per_run = files.groupBy("dag_id", "task_id", "run_id").agg(F.count(F.lit(1)).alias("_files"),
                                                               F.max("attempt").alias("_max"))
    return per_run.groupBy("dag_id", "task_id").agg(
        F.count("run_id").alias("n_runs"),
        F.sum("_files").cast("bigint").alias("n_attempt_files"),
        F.count_if(F.col("run_id").isNotNull() & (F.col("_files") >= 2)).alias("n_retried_runs"),
        F.max("_max").alias("max_attempt"))


TASK_RETRY_COUNTS_SQL = f"""
SELECT dag_id, task_id, count(run_id) AS n_runs, sum(n)::BIGINT AS n_attempt_files,
       count(*) FILTER (WHERE run_id IS NOT NULL AND n >= 2) AS n_retried_runs, max(m) AS max_attempt
FROM (SELECT dag_id, task_id, run_id, count(*) AS n, max(attempt) AS m
      FROM (SELECT log_file, {PATH_IDS_SQL} FROM (SELECT DISTINCT log_file FROM task_log_lines))
      GROUP BY ALL)
GROUP BY ALL
"""


def exception_type(error_detail):
    """``exc_type`` of the first element when the text is a JSON array whose
    first element is an object with a string ``exc_type``; otherwise null."""
    v = F.try_parse_json(error_detail)
    raw = F.try_variant_get(v, "$[0].exc_type", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, "$[0].exc_type", "string"))


def task_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per DAG and exception type from the lines' error detail."""
    lines = _lines(spark, tables_dir).where(F.col("error_detail").isNotNull())
    typed = lines.select(log_path_ids(F.col("log_file"))["dag_id"].alias("dag_id"),
                         exception_type(F.col("error_detail")).alias("exc_type"), "log_file")
    typed = typed.where(F.col("exc_type").isNotNull())
    return typed.groupBy("dag_id", "exc_type").agg(F.count(F.lit(1)).alias("n_lines"),
                                                   F.countDistinct("log_file").alias("n_files"))


TASK_FAILURE_REASONS_SQL = f"""
SELECT dag_id, exc_type, count(*) AS n_lines, count(DISTINCT log_file) AS n_files
FROM (SELECT log_file, {PATH_IDS_SQL},
        CASE WHEN json_type(TRY_CAST(error_detail AS JSON)) = 'ARRAY'
              AND json_type(TRY_CAST(error_detail AS JSON), '$[0]') = 'OBJECT'
              AND json_type(TRY_CAST(error_detail AS JSON), '$[0].exc_type') = 'VARCHAR'
             THEN json_extract_string(TRY_CAST(error_detail AS JSON), '$[0].exc_type') END AS exc_type
      FROM task_log_lines WHERE error_detail IS NOT NULL)
WHERE exc_type IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# keyed log table
# --------------------------------------------------------------------------
@dataclass
class LogRunReport:
    run_date: dt.date | None
    mode: str
    input_lines: int
    pending_lines: int
    target_lines: int
    version: int | None
    wrote: bool


class TaskLogTable:
    """Flat, keyed table of task-log lines, one row per composite key.

    Full loads overwrite the table; incremental loads upsert the lines of
    files no target row names. Of lines that share a key, the one that is
    greatest over all columns stays, whichever run brings it, so that reading a
    file again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = TARGET_NAME):
        self.spark = spark
        self.table = VersionedTable(spark, root, name, KEY)
        self._size = None  # (version, lines) after this object's last run

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in TABLE_COLUMNS]
                            + [T.StructField("_load_id", T.LongType()),
                               T.StructField(LOAD_DATE, T.DateType())])

    def current(self, with_meta: bool = False) -> DataFrame:
        return self.table.read(self.schema(), with_meta=with_meta)

    def _write(self, batch: DataFrame, merged_with: DataFrame | None, pending: int, run_date):
        version = self.table.next_version()
        stamped = stamp_load(batch, version, run_date)
        out = stamped if merged_with is None else upsert_latest(
            merged_with, stamped, KEY, [], null_safe_keys=True, batch_rows=pending, broadcast_limit=FREQUENT_ROW_LIMIT)
        rows = self.table.write_version_counted(out, version)
        self.table.publish()
        return version, rows

    def load_full(self, lines: DataFrame, run_date=None) -> LogRunReport:
        """Overwrite the table with one row per key of ``lines``: the stamped
        rows are staged once and, when there are any, become the next version
        by a rename. The input line count is gathered by the same pass."""
        counted, obs = observed(lines, f"log-input-{uuid.uuid4().hex[:8]}", n=F.count(F.lit(1)))
        version = self.table.next_version()
        rows = stamp_load(collapse_keys(table_rows(counted)), version, run_date)
        path, pending = self.table.stage_version(rows, version)
        input_lines = int(obs.get["n"])
        if pending == 0:
            return LogRunReport(run_date, "full", input_lines, 0, self.current().count(),
                                self.table.current_version(), False)
        self.table.commit_staged(path, version)
        self.table.publish()
        return LogRunReport(run_date, "full", input_lines, pending, pending, version, True)

    def _held(self, stored: DataFrame, files: DataFrame, listing: DataFrame) -> DataFrame:
        """The greatest stored line (``_held``) of each key (``_key``) that lines of ``files`` can have.

        A key holds the DAG, run and task, which a file's path names. So only the
        stored lines of the same tasks' runs are moved and compared. Null parts are equal.
        """
        def task(ids) -> Column:
            return F.struct(*[ids[k] for k in KEY[:3]]).alias("_task")

        tasks = files.select(task(log_path_ids(F.col("file_path")))).distinct()
        if checked_broadcast(listing.select("file_path"))[1]:
            tasks = F.broadcast(tasks)
        near = stored.withColumn("_task", task({k: F.col(k) for k in KEY})).join(tasks, "_task", "left_semi")
        # Of lines with one key the greatest stays, so the greatest one stored is the table's line.
        return near.groupBy(F.struct(*KEY).alias("_key")).agg(
            F.max(F.struct(*[c for c in TABLE_COLUMNS if c not in KEY])).alias("_held")).hint("merge")

    def load_incremental(self, lines: DataFrame, listing: DataFrame, run_date=None) -> LogRunReport:
        """Upsert the lines of listed files that no target row names."""
        before = self.table.current_version()
        rest = [c for c in TABLE_COLUMNS if c not in KEY]
        stored = self.table.stored(self.schema(), before)
        # A file whose lines were all replaced by greater ones could not change anything if it were read again.
        fresh = unread_files(listing, stored.select(F.col("source_file").alias("file_path")))
        new_lines, seen = observed(rows_of_unread(lines, fresh, listing, "log_file"), f"log-input-{uuid.uuid4().hex[:8]}",
                                   n=F.count(F.lit(1)))
        found = collapse_keys(table_rows(new_lines)).withColumn("_key", F.struct(*KEY))
        better = found.join(self._held(stored, fresh, listing), "_key", "left").where(
            F.col("_held").isNull() | (F.struct(*rest) > F.col("_held")))
        better, keys = observed(better, f"new-keys-{uuid.uuid4().hex[:8]}", n=F.count_if(F.col("_held").isNull()))
        version = self.table.next_version()
        path, pending = self.table.stage_rows(stamp_load(better.select(*TABLE_COLUMNS), version, run_date), f"run-{run_date}")
        input_lines = int(seen.get.get("n") or 0)
        if pending == 0:
            return LogRunReport(run_date, "incremental", input_lines, 0, self._lines(before), before, False)
        if before is not None and self.table.takes_changes(before):
            rows = self._lines(before) + int(keys.get["n"])
            self.table.commit_changes(path, version)
            self.table.publish(version=version)
        else:
            target = None if before is None else self.current(with_meta=True)
            version, rows = self._write(self.spark.read.parquet(path), target, pending, run_date)
        self._size = (version, rows)
        return LogRunReport(run_date, "incremental", input_lines, pending, rows, version, True)

    def _lines(self, version: int | None) -> int:
        """The table's lines at ``version``, counted only when the last run did not leave that version."""
        if version is None:
            return 0
        if self._size is None or self._size[0] != version:
            self._size = (version, self.table.read(version=version, columns=[]).count())
        return self._size[1]


def ingest_task_logs_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the flat task-log table; returns the published table."""
    table = TaskLogTable(spark, new_run_dir(spark, "task-logs"))
    table.load_full(_lines(spark, tables_dir))
    return table.current()


INGEST_TASK_LOGS_FULL_KEYS_SQL = f"""
SELECT DISTINCT dag_id, run_id, task_id, timestamp
FROM (SELECT *, {PATH_IDS_SQL} FROM task_log_lines)
"""


def replay_daily_log_runs(spark: SparkSession, tables_dir: str):
    """One incremental task-log run per arrival day, from an empty table."""
    t = TableFolder(spark, tables_dir)
    lines, landing = t.read("task_log_lines"), t.read("landing_files")
    table = TaskLogTable(spark, new_run_dir(spark, "task-logs"))
    days = sorted(r.d for r in landing.where(F.col("feed") == LOG_FEED)
                  .select(F.to_date("arrived_at").alias("d")).distinct().collect())
    lines = stored_by_arrival(lines, landing, LOG_FEED, "log_file")
    reports = [table.load_incremental(lines, listed_files(landing, LOG_FEED, through_day=d), d)
               for d in days]
    return table, reports


def ingest_task_logs_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table after one incremental run per arrival day."""
    table, _ = replay_daily_log_runs(spark, tables_dir)
    return table.current()


INGEST_TASK_LOGS_INCREMENTAL_KEYS_SQL = f"""
SELECT DISTINCT dag_id, run_id, task_id, timestamp
FROM (SELECT t.*, {PATH_IDS_SQL} FROM task_log_lines t
      JOIN landing_files l ON l.file_path = t.log_file AND l.feed = 'task_logs')
"""

CHANGES_SINCE_DAY = dt.date(2024, 3, 1)


def task_log_changes_since(spark: SparkSession, tables_dir: str, day=CHANGES_SINCE_DAY) -> DataFrame:
    """Lines of the incremental log table written by loads after ``day``."""
    table, _ = replay_daily_log_runs(spark, tables_dir)
    current = table.current(with_meta=True)
    return (current.where(F.col(LOAD_DATE) > F.lit(day).cast("date"))
            .select("dag_id", "run_id", "task_id", "timestamp", "source_file", "event", "level",
                    F.col(LOAD_DATE).alias("load_date")))


def run_task_log_job(spark: SparkSession, landing: str, target_root: str, mode: str = "incremental",
                     file_in_data: bool = False, run_date=None) -> LogRunReport:
    """One run of the task-log load over a landing folder of JSON log lines
    (declared schema, so absent nested fields read as null; each line tagged
    with its file URI unless the lines carry ``log_file``)."""
    from lakeload.sources.files import TASK_LOG_SCHEMA, landed_files, read_json_landing, with_schema_field

    table = TaskLogTable(spark, target_root)
    schema = with_schema_field(TASK_LOG_SCHEMA, "log_file") if file_in_data else TASK_LOG_SCHEMA

    def read(since=None) -> DataFrame:
        return read_json_landing(spark, landing, schema, file_col="log_file", lineage=not file_in_data, since=since)

    if mode == "full":
        return table.load_full(read(), run_date)
    if mode == "incremental":
        if file_in_data:
            lines = read()
            return table.load_incremental(lines, lines.select(F.col("log_file").alias("file_path")).distinct(), run_date)
        listing = landed_files(spark, landing)
        named = table.current().select(F.col("source_file").alias("file_path")).distinct()
        oldest = listing.join(named, "file_path", "left_anti").agg(F.min("arrived_at")).first()[0]
        if oldest is None:
            return LogRunReport(run_date, "incremental", 0, 0, table.current().count(), table.table.current_version(), False)
        return table.load_incremental(read(oldest), listing, run_date)
    raise ValueError("mode is 'full' or 'incremental'")


def task_log_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed task-log file: its lines, the time of its last line and how
    many hours after that line the file arrived, to spot late retries.

    Lines are reduced per file before the (size-checked) broadcast join with
    the landing listing, so no line is shuffled."""
    t = TableFolder(spark, tables_dir)
    per_file = (with_times(t.read("task_log_lines").select("log_file", "timestamp"))
                .groupBy("log_file").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.max("ts").alias("last_line_at")))
    files = (t.read("landing_files").where(F.col("feed") == LOG_FEED)
             .select(F.col("file_path").alias("log_file"), "arrived_at"))
    files, _ = checked_broadcast(files)
    joined = per_file.join(files, "log_file", "inner")
    return joined.select("log_file", "arrived_at", "n_lines", "last_line_at",
                         (F.timestamp_diff("MICROSECOND", F.col("last_line_at"), F.col("arrived_at"))
                          / F.lit(3_600_000_000.0)).alias("lag_hours"))


TASK_LOG_LOAD_LAG_SQL = f"""
SELECT l.file_path AS log_file, l.arrived_at, count(*) AS n_lines, max(t.ts) AS last_line_at,
       (epoch_us(l.arrived_at) - epoch_us(max(t.ts))) / 3600000000.0 AS lag_hours
FROM landing_files l JOIN (SELECT log_file, {TS_SQL} AS ts FROM task_log_lines) t
  ON t.log_file = l.file_path
WHERE l.feed = 'task_logs'
GROUP BY l.file_path, l.arrived_at
"""
