"""Structured Streaming forms of the file loads.

Each stream reads a landing folder with Spark's file source, which remembers
in its checkpoint which files it has processed, so every file is loaded
exactly once across stops and restarts. ``trigger(availableNow=True)`` makes
a run process whatever has landed and stop by itself.

Keyed targets are maintained in ``foreachBatch`` sinks. Per micro-batch they
write the rows that it inserts or replaces (never into the folder being read),
so a batch costs little however large the table is. A sink
records the batch ids it has applied; Spark replays a batch after a failure,
and a replayed batch is skipped. The upserts are also idempotent by
construction (a row only replaces one it beats), so a crash between the write
and the record leaves the result unchanged.

Stateful reports (counts per day and level, per-attempt summaries) are
streaming aggregations: their state lives in the checkpoint's state store,
without a watermark, so late lines are never dropped. Each micro-batch's
updated groups are upserted into a published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.paths import log_path_ids
from lakeload.functions.times import is_error_level
from lakeload.operators.join import FREQUENT_ROW_LIMIT
from lakeload.operators.tables import VersionedTable, path_exists, write_text_file
from lakeload.operators.upsert import merge_into
from lakeload.plans import corrections as corr
from lakeload.plans import entities as ent
from lakeload.plans import task_logs as logs
from lakeload.sources.files import (
    CORRECTION_SCHEMA,
    ENTITY_SCHEMA,
    TASK_LOG_SCHEMA,
    TIMESTAMP_NTZ_FORMS,
    file_uri,
    with_schema_field,
)


def read_landing_stream(spark: SparkSession, path: str, schema: T.StructType, file_col: str,
                        file_in_data: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of JSON lines landing under ``path`` (sub-folders included).

    With ``file_in_data`` the records carry their file URI in ``file_col``;
    otherwise it is taken from the file each row was read from.
    """
    full = with_schema_field(schema, file_col) if file_in_data else schema
    reader = (spark.readStream.schema(full).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMS)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(path)
    if not file_in_data:
        df = df.withColumn(file_col, file_uri())
    return df


class _BatchSink:
    """Base for ``foreachBatch`` sinks that skip batches already applied.

    Batch numbers belong to a stream's checkpoint, so the markers lie there: a
    new checkpoint on an existing table starts with none.
    """

    def __init__(self, table: VersionedTable):
        self.table = table
        self.markers = f"{table.root}__batches"

    def _marker(self, batch_id: int) -> str:
        return f"{self.markers}/{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if path_exists(self.table.spark, self._marker(batch_id)):
            return
        self.apply(batch, batch_id)
        write_text_file(self.table.spark, self._marker(batch_id), "applied\n")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    sink.markers = f"{checkpoint.rstrip('/')}/applied_batches"
    return (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --------------------------------------------------------------------------
# entity files
# --------------------------------------------------------------------------
class EntityStreamSink(_BatchSink):
    """Enrich and choose within the micro-batch, then keep, per id, the row
    that is greatest by the entity tie rule across batches."""

    def __init__(self, target: ent.EntityTable, postal: DataFrame):
        super().__init__(target.table)
        self.target, self.postal = target, postal

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cands, n = self.table.stage(self.target._candidates(batch, self.postal), f"cand-{batch_id}")
        if n == 0:
            return
        # Few candidates are shipped to the table's rows; more of them meet in a shuffle.
        ids = F.broadcast(cands.select("id")) if n <= FREQUENT_ROW_LIMIT else cands.select("id").hint("merge")
        held = self.table.read_among(self.target.schema(), ids)
        winners = ent.as_text_amount(ent._beating(cands, held, n).select(*ent.ENRICHED_COLUMNS))
        if self.table.upsert_rows(winners, f"batch-{batch_id}"):
            self.table.publish()


def start_entity_stream(spark: SparkSession, landing: str, postal: DataFrame, target_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        file_in_data: bool = True) -> tuple[StreamingQuery, ent.EntityTable]:
    """Load entity files as they land into the keyed entity table."""
    table = ent.EntityTable(spark, target_root, "upsert", name="lake.entities_stream")
    stream = read_landing_stream(spark, landing, ENTITY_SCHEMA, "source_file", file_in_data,
                                 max_files_per_trigger)
    return _run(stream, EntityStreamSink(table, postal), checkpoint), table


# --------------------------------------------------------------------------
# correction files
# --------------------------------------------------------------------------
class CorrectionStreamSink(_BatchSink):
    """Merge each micro-batch of corrections into the corrected table; a
    correction replaces an id's columns only when it outranks the one
    already applied (kept in a side table)."""

    def __init__(self, table: VersionedTable, applied: VersionedTable):
        super().__init__(table)
        self.applied = applied

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        collapsed, n = self.table.stage(corr.collapse_corrections(batch), f"corr-{batch_id}")
        if n == 0:
            return
        applied_schema = T.StructType([T.StructField("id", T.LongType())]
                                      + [collapsed.schema[c] for c in corr.CORRECTION_COLUMNS])
        applied = self.applied.read(applied_schema)
        winners, w = self.table.stage(corr.newer_corrections(collapsed, applied), f"win-{batch_id}")
        if w == 0:
            return
        # The main table first: after a crash in between, the batch wins again and repeats the same change.
        self.table.write_version(corr.apply_corrections(self.table.read(), winners, w))
        self.applied.write_version(merge_into(applied, winners, ["id"], batch_rows=w))
        self.table.publish()


def start_correction_stream(spark: SparkSession, landing: str, records: DataFrame, target_root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            file_in_data: bool = True) -> tuple[StreamingQuery, VersionedTable]:
    """Merge correction files as they land into the latest entity table. The
    table starts as the latest raw version per id when it does not exist."""
    table = VersionedTable(spark, target_root, "lake.entities_corrected_stream")
    applied = table.side_table("applied_corrections")
    if not table.exists():
        table.write_version(corr.corrected_base(records))
        table.publish()
    stream = read_landing_stream(spark, landing, CORRECTION_SCHEMA, "source_file", file_in_data,
                                 max_files_per_trigger)
    return _run(stream, CorrectionStreamSink(table, applied), checkpoint), table


# --------------------------------------------------------------------------
# task-log files
# --------------------------------------------------------------------------
class TaskLogStreamSink(_BatchSink):
    """Upsert each micro-batch's lines on the composite key (null parts
    equal), the incoming line winning."""

    def __init__(self, target: logs.TaskLogTable):
        super().__init__(target.table)
        self.target = target

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.upsert_rows(logs.collapse_keys(logs.table_rows(batch)), f"batch-{batch_id}"):
            self.table.publish()


def start_task_log_stream(spark: SparkSession, landing: str, target_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          file_in_data: bool = True) -> tuple[StreamingQuery, logs.TaskLogTable]:
    """Load task-log files as they land into the keyed log table."""
    table = logs.TaskLogTable(spark, target_root, name="lake.task_logs_stream")
    stream = read_landing_stream(spark, landing, TASK_LOG_SCHEMA, "log_file", file_in_data,
                                 max_files_per_trigger)
    return _run(stream, TaskLogStreamSink(table), checkpoint), table


class GroupUpsertSink(_BatchSink):
    """Upsert a streaming aggregation's updated groups into a table with the same keys."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.upsert_rows(batch, f"groups-{batch_id}"):
            self.table.publish()


def start_level_count_stream(spark: SparkSession, landing: str, target_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             file_in_data: bool = True) -> tuple[StreamingQuery, VersionedTable]:
    """Line counts per UTC day and normalised level, kept up to date as
    log files land."""
    lines = read_landing_stream(spark, landing, TASK_LOG_SCHEMA, "log_file", file_in_data,
                                max_files_per_trigger)
    counts = logs.log_level_counts(lines)
    table = VersionedTable(spark, target_root, "lake.log_level_counts", ["day", "level"])
    return _run(counts, GroupUpsertSink(table), checkpoint, "update"), table


def attempt_aggregates(lines: DataFrame) -> DataFrame:
    """Per log file: time span, line and error counts and final state."""
    timed = logs.with_times(lines).select(
        "log_file", "ts", is_error_level(F.col("level")).alias("_err"),
        F.col("detail.detail.current_state").alias("_state"))
    final = F.max(F.when(F.col("_state").isNotNull(), F.struct(F.col("ts"), F.col("_state"))))
    return timed.groupBy("log_file").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors"),
        final.getField("_state").alias("final_state"))


def start_attempt_summary_stream(spark: SparkSession, landing: str, target_root: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 file_in_data: bool = True) -> tuple[StreamingQuery, VersionedTable]:
    """Per-attempt task status maintained as log files land."""
    lines = read_landing_stream(spark, landing, TASK_LOG_SCHEMA, "log_file", file_in_data,
                                max_files_per_trigger)
    table = VersionedTable(spark, target_root, "lake.task_attempts", ["log_file"])
    return _run(attempt_aggregates(lines), GroupUpsertSink(table), checkpoint, "update"), table


def attempt_summary_view(table: VersionedTable) -> DataFrame:
    """The maintained per-attempt rows with ids derived from the file URI."""
    rows = table.read()
    ids = log_path_ids(F.col("log_file"))
    return rows.select("log_file", *[ids[c].alias(c) for c in ["dag_id", "run_id", "task_id", "attempt"]],
                       "first_ts", "last_ts", "n_lines", "n_errors", "final_state")
