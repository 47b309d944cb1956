"""The submitted load job: bring the entity and task-log tables up to date.

    python -m lakeload.submit '{"mode": "incremental", "entities": "…/landing/entities",
        "postal": "…/dims/pincode_master", "task_logs": "…/landing/task_logs", "target": "…/lake"}'

``entities`` and ``task_logs`` are landing folders of JSON lines, or ``.parquet``
tables that name each row's file. ``listing`` may name a table of landed files
(``feed``, ``file_path``, ``arrived_at``); without one the folders are listed.
``arrived_from`` (inclusive) and ``arrived_before`` limit a run to files of a period.
"""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.changes import CHANGE, ChangeTable
from lakeload.operators.incremental import rows_of_files
from lakeload.operators.tables import LOAD_ID, VersionedTable
from lakeload.plans.entities import ENTITY_FEED, ENTITY_REJECTS_SQL, EntityTable, entity_rejects_frame
from lakeload.plans.task_logs import LOG_FEED, PATH_IDS_SQL, TASK_LOG_REJECTS_SQL, TaskLogTable, task_log_rejects_frame
from lakeload.session import build_session, new_run_dir
from lakeload.sources.files import ENTITY_SCHEMA, TASK_LOG_SCHEMA, landed_files, read_csv_text, read_json_landing


@dataclass
class LoadReport:
    """What one load did to one table."""

    table_name: str
    mode: str
    n_files: int
    n_input: int
    n_rejected: int
    n_target: int


class FileLedger:
    """The files that each load of a table has read, kept next to the table."""

    def __init__(self, table: VersionedTable):
        fields = "file_path string, n_rows long, n_rejected long, is_full boolean"
        self.files = ChangeTable(table.spark, f"{table.root}__files", ["file_path"], T.StructType.fromDDL(fields))

    def read(self) -> DataFrame:
        """Files whose rows the table has seen since its last full load."""
        changes = self.files.changes()
        last_full = changes.where("is_full").agg(F.max(LOAD_ID)).first()[0] or 0
        return changes.where(F.col(LOAD_ID) >= last_full).dropDuplicates(["file_path"])

    def add(self, files: DataFrame, rows: DataFrame, rejects: DataFrame, file_col: str, is_full: bool) -> None:
        """Note ``files``, also those without rows, as read."""
        def per_file(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy(F.col(file_col).alias("file_path")).agg(F.count("*").alias(name))

        counts = files.join(per_file(rows, "n_rows"), "file_path", "left").join(per_file(rejects, "n_rejected"), "file_path", "left")
        self.files.append(counts.na.fill(0, ["n_rows", "n_rejected"]).withColumns(
            {"is_full": F.lit(is_full), CHANGE: F.lit("insert")}))


def _load(mode: str, name: str, table: VersionedTable, listing: DataFrame, read, load, rejected, file_col: str) -> LoadReport:
    """Load the listed files that the table hasn't seen; ``read`` gets the time of the oldest of them."""
    if mode not in ("full", "incremental"):
        raise ValueError("mode is 'full' or 'incremental'")
    spark, ledger = table.spark, FileLedger(table)
    listing = listing.select("file_path", "arrived_at").dropDuplicates(["file_path"])
    fresh = listing if mode == "full" else listing.join(ledger.read(), "file_path", "left_anti")
    path = new_run_dir(spark, f"{name}-files")
    fresh.write.parquet(path)
    fresh = spark.read.parquet(path)
    oldest = fresh.agg(F.min("arrived_at")).first()[0]
    if oldest is not None:
        rows = rows_of_files(read(oldest), fresh, file_col)
        load(rows, fresh)
        rejects = table.side_table("rejects")
        version = rejects.write_version(rejected(rows))  # one version per load, with its rejects only
        # noted last: a load that fails before is repeated, and repeating it gives the same table
        ledger.add(fresh.select("file_path"), rows, rejects.read(version=version), file_col, mode == "full")
    seen = listing.join(ledger.read(), "file_path").agg(F.sum("n_rows"), F.sum("n_rejected")).first()
    n_target = table.read().count() if table.exists() else 0
    return LoadReport(name, mode, listing.count(), seen[0] or 0, seen[1] or 0, n_target)


def run_loads(spark: SparkSession, settings: dict) -> list[LoadReport]:
    """Bring both tables up to date with the files of the run's period.

    A full run replaces a table by what the files hold, an incremental one adds
    files that the table has not read yet. Rejected rows go to a table next to
    the target. A run without new files writes nothing.
    """
    mode, target = settings["mode"], settings["target"].rstrip("/")

    def listing(feed: str) -> DataFrame:
        if settings.get("listing"):
            files = spark.read.parquet(settings["listing"]).where(F.col("feed") == feed)
        else:
            files = landed_files(spark, settings[feed])
        if settings.get("arrived_from"):
            files = files.where(F.col("arrived_at") >= F.lit(settings["arrived_from"]).cast("timestamp_ntz"))
        if settings.get("arrived_before"):
            files = files.where(F.col("arrived_at") < F.lit(settings["arrived_before"]).cast("timestamp_ntz"))
        return files

    def reader(path: str, schema: T.StructType, file_col: str):
        if path.endswith(".parquet"):
            return lambda oldest: spark.read.parquet(path)
        return lambda oldest: read_json_landing(spark, path, schema, file_col, since=None if settings.get("listing") else oldest)

    postal = settings["postal"]
    postal = spark.read.parquet(postal) if postal.endswith(".parquet") else read_csv_text(spark, postal)
    entities, logs = EntityTable(spark, f"{target}/entities"), TaskLogTable(spark, f"{target}/task_logs")
    return [
        _load(mode, "entities", entities.table, listing(ENTITY_FEED), reader(settings[ENTITY_FEED], ENTITY_SCHEMA, "source_file"),
              lambda rows, files: entities.load(mode, rows, postal, files), lambda rows: entity_rejects_frame(rows, postal), "source_file"),
        _load(mode, "task_logs", logs.table, listing(LOG_FEED), reader(settings[LOG_FEED], TASK_LOG_SCHEMA, "log_file"),
              lambda rows, files: logs.load_full(rows) if mode == "full" else logs.load_incremental(rows, files),
              task_log_rejects_frame, "log_file"),
    ]


#: The first run is a full one over files that arrived before this day, the second adds the later ones.
SECOND_RUN_FROM = "2024-03-01"


def submit_landing_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full and then an incremental run report for each table."""
    settings = {"entities": f"{tables_dir}/entity_records.parquet", "postal": f"{tables_dir}/pincode_master.parquet",
                "task_logs": f"{tables_dir}/task_log_lines.parquet", "listing": f"{tables_dir}/landing_files.parquet",
                "target": new_run_dir(spark, "landing-loads")}
    first = run_loads(spark, settings | {"mode": "full", "arrived_before": SECOND_RUN_FROM})
    second = run_loads(spark, settings | {"mode": "incremental", "arrived_from": SECOND_RUN_FROM})
    return spark.createDataFrame(
        [(run, *asdict(report).values()) for run, reports in enumerate([first, second], 1) for report in reports],
        "run int, table_name string, mode string, n_files long, n_input long, n_rejected long, n_target long")


SUBMIT_LANDING_LOADS_SQL = f"""
WITH runs(run, mode) AS (VALUES (1, 'full'), (2, 'incremental')),
files AS (SELECT feed, file_path, CASE WHEN arrived_at < DATE '{SECOND_RUN_FROM}' THEN 1 ELSE 2 END AS run FROM landing_files),
usable AS (SELECT r.id, f.run FROM entity_records r JOIN files f ON f.file_path = r.source_file AND f.feed = 'entities'
           WHERE r.id IS NOT NULL AND r.pincode IN (SELECT pincode FROM pincode_master)),
lines AS (SELECT t.*, f.run FROM task_log_lines t JOIN files f ON f.file_path = t.log_file AND f.feed = 'task_logs'),
keys AS (SELECT dag_id, run_id, task_id, timestamp, min(run) AS run
         FROM (SELECT *, {PATH_IDS_SQL} FROM lines) GROUP BY ALL)
SELECT run, 'entities' AS table_name, mode,
  (SELECT count(*) FROM files f WHERE f.run = runs.run AND feed = 'entities') AS n_files,
  (SELECT count(*) FROM entity_records r JOIN files f ON f.file_path = r.source_file AND feed = 'entities' AND f.run = runs.run) AS n_input,
  (SELECT count(*) FROM ({ENTITY_REJECTS_SQL}) r JOIN files f ON f.file_path = r.source_file AND feed = 'entities' AND f.run = runs.run) AS n_rejected,
  (SELECT count(DISTINCT id) FROM usable u WHERE u.run <= runs.run) AS n_target
FROM runs
UNION ALL
SELECT run, 'task_logs', mode,
  (SELECT count(*) FROM files f WHERE f.run = runs.run AND feed = 'task_logs'),
  (SELECT count(*) FROM lines l WHERE l.run = runs.run),
  (SELECT count(*) FROM ({TASK_LOG_REJECTS_SQL}) r JOIN files f ON f.file_path = r.log_file AND feed = 'task_logs' AND f.run = runs.run),
  (SELECT count(*) FROM keys k WHERE k.run <= runs.run)
FROM runs
"""


def main(arguments: list[str]) -> None:
    if len(arguments) != 1:
        sys.exit(__doc__)
    spark = build_session(app_name="lakeload-landing-loads")
    for report in run_loads(spark, json.loads(arguments[0])):
        print(json.dumps(asdict(report)), flush=True)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
