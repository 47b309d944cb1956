"""Entity records: enrichment by postal code, latest version per id, keyed
entity tables maintained by full and incremental loads, and the reports and
checks kept beside them.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the raw
inputs as ``entity_records.parquet``, ``pincode_master.parquet``,
``landing_files.parquet`` and so on. Loads write under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.audit import duplicate_keys, observed, unique_key_rows
from lakeload.operators.choose import greater, pick_greatest
from lakeload.operators.incremental import (
    listed_files, new_files, rows_of_files, rows_of_unread, stored_by_arrival, unread_files)
from lakeload.operators.incremental import new_file_rows as rows_in_files
from lakeload.operators.join import (
    FREQUENT_ROW_LIMIT, checked_broadcast, distinct_dimension, enrich, frequent_side, key_presence)
from lakeload.operators.neighbours import with_neighbours
from lakeload.operators.schema import aligned_schema, conform
from lakeload.operators.tables import LOAD_DATE, LOAD_ID, VersionedTable, stamp_load
from lakeload.operators.upsert import assert_unique_keys, merge_into, upsert_latest
from lakeload.functions.text import decimal_text, normalised_label, strip_space
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

RECORD_COLUMNS = ["id", "updated_at", "pincode", "amount", "name", "email", "phone",
                  "address", "status", "source_file"]
DIMENSION_ATTRS = ["district", "statename"]
ENRICHED_COLUMNS = RECORD_COLUMNS + DIMENSION_ATTRS

# Tie rules, compared left to right, greatest wins, nulls lowest.
RAW_ORDER = ["updated_at", "source_file", "pincode", "amount", "name", "email", "phone",
             "address", "status"]
ENRICHED_ORDER = ["updated_at", "source_file", "district", "statename", "pincode", "amount",
                  "name", "email", "phone", "address", "status"]

ENTITY_FEED = "entities"
TARGET_NAME = "lake.entities"
MERGE_TARGET_NAME = "spark_catalog.lake.entities_merge"


# --------------------------------------------------------------------------
# building blocks
# --------------------------------------------------------------------------
def postal_dimension(postal: DataFrame) -> DataFrame:
    """Distinct (pincode, district, statename) rows, values as written."""
    return distinct_dimension(postal, "pincode", DIMENSION_ATTRS)


def enrich_records(records: DataFrame, postal: DataFrame) -> DataFrame:
    """Every record with district and state of each matching dimension row;
    records whose pincode matches no row (or is null) are dropped."""
    return enrich(records.select(*RECORD_COLUMNS), postal, "pincode", DIMENSION_ATTRS)


def choose_latest(enriched: DataFrame) -> DataFrame:
    """One candidate per non-null id, greatest by the enriched tie rule."""
    return pick_greatest(enriched.where(F.col("id").isNotNull()), ["id"], ENRICHED_ORDER)


def as_text_amount(df: DataFrame) -> DataFrame:
    """Pin ``amount`` to text, the stable type of the upsert target."""
    return df.withColumn("amount", decimal_text(F.col("amount")))


def latest_records(records: DataFrame) -> DataFrame:
    """Newest raw version per id (null ids form one group), raw tie rule."""
    return pick_greatest(records.select(*RECORD_COLUMNS), ["id"], RAW_ORDER)


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


# --------------------------------------------------------------------------
# dimension checks
# --------------------------------------------------------------------------
def postal_dimension_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postal dimension as the enrichment uses it."""
    return postal_dimension(_tables(spark, tables_dir).read("pincode_master"))


POSTAL_DIMENSION_DISTINCT_SQL = """
SELECT DISTINCT pincode, district, statename FROM pincode_master
"""


def pincode_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes listed with two or more distinct (district, state) pairs."""
    postal = _tables(spark, tables_dir).read("pincode_master")
    pairs = postal.groupBy("pincode", "district", "statename").agg(F.count(F.lit(1)).alias("rows"))
    per_code = pairs.groupBy("pincode").agg(F.count(F.lit(1)).alias("n_pairs"),
                                            F.sum("rows").cast("bigint").alias("n_rows"))
    return per_code.where(F.col("n_pairs") >= 2)


PINCODE_CONFLICTS_SQL = """
SELECT pincode, count(*) AS n_pairs, sum(n)::BIGINT AS n_rows
FROM (SELECT pincode, district, statename, count(*) AS n FROM pincode_master GROUP BY ALL)
GROUP BY pincode HAVING count(*) >= 2
"""


def pincode_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension triples found on more than one postal-master row."""
    postal = _tables(spark, tables_dir).read("pincode_master")
    return duplicate_keys(postal, ["pincode", "district", "statename"])


PINCODE_REPEATED_ROWS_SQL = """
SELECT pincode, district, statename, count(*) AS n FROM pincode_master
GROUP BY ALL HAVING count(*) > 1
"""


# --------------------------------------------------------------------------
# record-level views
# --------------------------------------------------------------------------
def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest raw version of each entity id, before any enrichment."""
    return latest_records(_tables(spark, tables_dir).read("entity_records"))


LATEST_PER_KEY_SQL = """
SELECT id, updated_at, pincode, amount, name, email, phone, address, status, source_file
FROM entity_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
  source_file DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
  name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
  address DESC NULLS LAST, status DESC NULLS LAST) = 1
"""


def enrich_entities_by_pincode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity record with district and state attached by postal code."""
    t = _tables(spark, tables_dir)
    return enrich_records(t.read("entity_records"), t.read("pincode_master"))


ENRICH_ENTITIES_BY_PINCODE_SQL = """
SELECT r.*, d.district, d.statename
FROM entity_records r
JOIN (SELECT DISTINCT pincode, district, statename FROM pincode_master) d USING (pincode)
"""


def entity_rejects_frame(records: DataFrame, postal: DataFrame) -> DataFrame:
    """Records the entity load cannot use, with the reason."""
    flagged = key_presence(records.select(*RECORD_COLUMNS), postal, "pincode", "_known")
    reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(~F.col("_known"), F.lit("unmatched_pincode")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .drop("_known"))


def entity_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of the entity load, written to its own table next to
    the target and read back from there."""
    t = _tables(spark, tables_dir)
    rejects = entity_rejects_frame(t.read("entity_records"), t.read("pincode_master"))
    table = VersionedTable(spark, new_run_dir(spark, "entities"), TARGET_NAME).side_table("rejects")
    table.write_version(rejects)
    return table.read()


ENTITY_REJECTS_SQL = """
SELECT r.*, CASE WHEN r.id IS NULL THEN 'null_id' ELSE 'unmatched_pincode' END AS reason
FROM entity_records r
WHERE r.id IS NULL OR r.pincode IS NULL
   OR r.pincode NOT IN (SELECT pincode FROM pincode_master)
"""


def unmatched_pincode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched postal codes of usable records, and whether trimming would
    rescue them."""
    t = _tables(spark, tables_dir)
    postal = t.read("pincode_master")
    recs = t.read("entity_records").where(F.col("id").isNotNull()).select("id", "pincode")
    flagged = key_presence(recs, postal, "pincode", "_known").where(~F.col("_known"))
    per_code = flagged.groupBy("pincode").agg(F.count(F.lit(1)).alias("n_records"),
                                              F.countDistinct("id").alias("n_ids"))
    trimmed = per_code.withColumn("_trimmed", strip_space(F.col("pincode")))
    rescued = key_presence(trimmed, postal.select("pincode").withColumnRenamed("pincode", "_trimmed"),
                           "_trimmed", "_rescued")
    return rescued.select("pincode", "n_records", "n_ids",
                          F.when(F.col("pincode").isNotNull(), F.col("_rescued")).alias("trim_match"))


UNMATCHED_PINCODE_REPORT_SQL = """
SELECT r.pincode, count(*) AS n_records, count(DISTINCT r.id) AS n_ids,
  CASE WHEN r.pincode IS NULL THEN NULL
       ELSE regexp_replace(r.pincode, '^\\s+|\\s+$', '', 'g') IN (SELECT pincode FROM pincode_master) END
    AS trim_match
FROM entity_records r
WHERE r.id IS NOT NULL AND (r.pincode IS NULL OR r.pincode NOT IN (SELECT pincode FROM pincode_master))
GROUP BY r.pincode
"""


def top_entities_by_versions(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ids with the most records: hot keys that skew per-key work."""
    recs = _tables(spark, tables_dir).read("entity_records").where(F.col("id").isNotNull())
    per_id = recs.groupBy("id").agg(F.count(F.lit(1)).alias("n_records"),
                                    F.min("updated_at").alias("first_update"),
                                    F.max("updated_at").alias("last_update"))
    best = per_id.orderBy(F.desc("n_records"), F.asc("id")).limit(top)
    # The window runs over the top rows only, after the limit.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_records"), F.asc("id"))))
    return ranked.select(F.col("rank").cast("int"), "id", "n_records", "first_update", "last_update")


TOP_ENTITIES_BY_VERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, id) AS INTEGER) AS rank, *
FROM (SELECT id, count(*) AS n_records, min(updated_at) AS first_update,
             max(updated_at) AS last_update
      FROM entity_records WHERE id IS NOT NULL GROUP BY id
      ORDER BY n_records DESC, id LIMIT 20)
"""


def entity_versions(records: DataFrame) -> DataFrame:
    """One row per distinct (id, updated_at), both non-null, taking the
    record the raw tie rule would choose among that id and time."""
    both = records.select(*RECORD_COLUMNS).where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    return pick_greatest(both, ["id", "updated_at"], RAW_ORDER)


def entity_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every entity version (valid_to = next version's
    time, null for the current one)."""
    versions = entity_versions(_tables(spark, tables_dir).read("entity_records"))
    linked = with_neighbours(versions, ["id"], "updated_at", [],
                             bucket=F.date_trunc("hour", F.col("updated_at")), prev=False)
    return linked.select("id", F.col("updated_at").alias("valid_from"),
                         F.col("next_updated_at").alias("valid_to"),
                         "pincode", "amount", "status", "source_file",
                         F.col("next_updated_at").isNull().alias("is_current"))


ENTITY_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM entity_records WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY
    source_file DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
    name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
  pincode, amount, status, source_file,
  lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""


def entity_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of an id."""
    versions = entity_versions(_tables(spark, tables_dir).read("entity_records"))
    versions = versions.select("id", "updated_at", normalised_label(F.col("status")).alias("status"))
    linked = with_neighbours(versions, ["id"], "updated_at", ["status"],
                             bucket=F.date_trunc("hour", F.col("updated_at")), nxt=False)
    moves = linked.where(F.col("prev_updated_at").isNotNull()
                         & ~F.col("prev_status").eqNullSafe(F.col("status")))
    return (moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("id").alias("n_ids")))


ENTITY_STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT id, updated_at, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status
  FROM entity_records WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY
    source_file DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
    name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, entity_records.status DESC NULLS LAST) = 1),
p AS (SELECT id, status, lag(status) OVER w AS prev_status, lag(updated_at) OVER w AS prev_at
      FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at))
SELECT prev_status AS from_status, status AS to_status, count(*) AS n_transitions,
       count(DISTINCT id) AS n_ids
FROM p WHERE prev_at IS NOT NULL AND prev_status IS DISTINCT FROM status
GROUP BY ALL
"""


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed entity file: records, records over a day old at arrival,
    and the worst lag in hours."""
    t = _tables(spark, tables_dir)
    files = (t.read("landing_files").where(F.col("feed") == ENTITY_FEED)
             .select(F.col("file_path").alias("source_file"), "arrived_at"))
    files, _ = checked_broadcast(files)
    recs = t.read("entity_records").select("source_file", "updated_at")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("arrived_at"))
    joined = recs.join(files, "source_file", "inner")
    agg = joined.groupBy("source_file").agg(
        F.first("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(lag_us > F.lit(24 * 3600 * 1_000_000)).alias("n_late"),
        (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours"))
    return agg.select(F.col("source_file").alias("file_path"), "arrived_at", "n_records",
                      "n_late", "max_lag_hours")


LATE_ARRIVALS_REPORT_SQL = """
SELECT l.file_path, l.arrived_at, count(*) AS n_records,
  count(*) FILTER (WHERE l.arrived_at - r.updated_at > INTERVAL 24 HOUR) AS n_late,
  max(epoch_us(l.arrived_at) - epoch_us(r.updated_at)) / 3600000000.0 AS max_lag_hours
FROM landing_files l JOIN entity_records r ON r.source_file = l.file_path
WHERE l.feed = 'entities'
GROUP BY l.file_path, l.arrived_at
"""


def landing_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes landed per feed and UTC day."""
    landing = _tables(spark, tables_dir).read("landing_files")
    return (landing.groupBy("feed", F.to_date("arrived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


LANDING_DAILY_VOLUME_SQL = """
SELECT feed, CAST(arrived_at AS DATE) AS day, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM landing_files GROUP BY ALL
"""


# --------------------------------------------------------------------------
# keyed entity tables
# --------------------------------------------------------------------------
@dataclass
class RunReport:
    """What one load did."""
    run_date: dt.date | None
    mode: str
    new_files: int
    seen_rows: int | None
    pending_rows: int
    target_rows: int
    version: int | None
    wrote: bool


class EntityTable:
    """The keyed entity table, one row per id, maintained by full or
    incremental loads.

    ``variant="upsert"`` keeps ``amount`` as text and, for a known id, keeps
    the row with the greater ``updated_at`` (the incoming row on ties).
    ``variant="merge"`` keeps ``amount`` as a decimal and stages each batch
    before merging it, batch values always winning.

    Incremental runs read only files no target row names. Because the target
    always holds the best candidate seen so far for each id, a run compares
    the best candidate of those files with the target row of the same id. Most
    runs then store only the rows that they insert or replace.
    """

    def __init__(self, spark: SparkSession, root: str, variant: str = "upsert",
                 name: str | None = None):
        if variant not in ("upsert", "merge"):
            raise ValueError("variant is 'upsert' or 'merge'")
        self.spark = spark
        self.variant = variant
        self.name = name or (TARGET_NAME if variant == "upsert" else MERGE_TARGET_NAME)
        self.table = VersionedTable(spark, root, self.name, ["id"])
        self._dim = None
        self._size = None  # (version, rows) after this object's last run
        # Incremental runs keep ids unique by construction; set this to also
        # re-check every written version (one extra aggregation per run).
        self.validate_runs = False

    # schema of the stored rows
    def schema(self) -> T.StructType:
        amount = T.StringType() if self.variant == "upsert" else T.DecimalType(18, 2)
        fields = [T.StructField("id", T.LongType()), T.StructField("updated_at", T.TimestampNTZType()),
                  T.StructField("pincode", T.StringType()), T.StructField("amount", amount)]
        fields += [T.StructField(c, T.StringType()) for c in
                   ["name", "email", "phone", "address", "status", "source_file", "district", "statename"]]
        fields += [T.StructField("_load_id", T.LongType()), T.StructField(LOAD_DATE, T.DateType())]
        return T.StructType(fields)

    def current(self, with_meta: bool = False) -> DataFrame:
        return self.table.read(self.schema(), with_meta=with_meta)

    def _shape(self, chosen: DataFrame) -> DataFrame:
        return as_text_amount(chosen) if self.variant == "upsert" else chosen

    def dimension(self, postal: DataFrame, frequent: bool = True) -> DataFrame:
        """The distinct postal dimension, size-checked and marked for its join
        once per table object and postal frame. ``frequent`` loads share one
        stored copy and ship it to the executors only when it is quite small."""
        if self._dim is None or self._dim[0] is not postal or self._dim[1] != frequent:
            dim = postal_dimension(postal)
            dim = frequent_side(self.table.stage(dim, "postal")[0]) if frequent else checked_broadcast(dim)[0]
            self._dim = (postal, frequent, dim)
        return self._dim[2]

    def _candidates(self, records: DataFrame, postal: DataFrame, frequent: bool = True) -> DataFrame:
        """Chosen row per id. Record columns beyond the standard ones are
        carried along (they join the final tie rule), so a feed that starts
        sending a new field evolves the table."""
        dim = self.dimension(postal, frequent)
        extra = [c for c in records.columns if c not in RECORD_COLUMNS and not c.startswith("_")
                 and c not in DIMENSION_ATTRS]
        enriched = records.select(*RECORD_COLUMNS, *extra).join(dim, "pincode", "inner") \
            .select(*ENRICHED_COLUMNS, *extra)
        return choose_latest(enriched)

    def _commit(self, batch: DataFrame, merged_with: DataFrame | None, pending: int,
                run_date, validate: bool = True) -> tuple[int, int]:
        """Write the next version (the batch alone, or merged into the current
        rows), optionally validate that ids are unique, and publish it."""
        version = self.table.next_version()
        stamped = stamp_load(batch, version, run_date)
        if merged_with is not None and merged_with.columns != stamped.columns:
            # Schema evolution: columns either side lacks are null-filled,
            # numeric types widen losslessly, anything else fails here.
            schema = aligned_schema(merged_with.schema, stamped.schema)
            merged_with, stamped = conform(merged_with, schema), conform(stamped, schema)
        if merged_with is None:
            out = stamped
        elif self.variant == "upsert":
            out = upsert_latest(merged_with, stamped, ["id"], ["updated_at"], batch_rows=pending,
                                broadcast_limit=FREQUENT_ROW_LIMIT)
        else:
            assert_unique_keys(stamped, ["id"])
            out = merge_into(merged_with, stamped, ["id"], batch_rows=pending, broadcast_limit=FREQUENT_ROW_LIMIT)
        target_rows = self.table.write_version_counted(out, version)
        if validate:
            target_rows = unique_key_rows(self.table.read(version=version), ["id"])
        self.table.publish()
        return version, target_rows

    def load_full(self, records: DataFrame, postal: DataFrame, run_date=None) -> RunReport:
        """Replace the whole table with the latest matched version per id.

        The stamped batch is staged once; when it has rows it becomes the
        next version by a rename, is checked for unique ids and published.
        An empty batch leaves the table untouched."""
        version = self.table.next_version()
        chosen = stamp_load(self._shape(self._candidates(records, postal, frequent=False)), version, run_date)
        path, pending = self.table.stage_version(chosen, version)
        if pending == 0:
            return RunReport(run_date, "full", 0, None, 0, self.current().count(),
                             self.table.current_version(), False)
        self.table.commit_staged(path, version)
        target_rows = unique_key_rows(self.table.read(version=version), ["id"])
        self.table.publish()
        return RunReport(run_date, "full", 0, None, pending, target_rows, version, True)

    def load_incremental(self, records: DataFrame, postal: DataFrame, listing: DataFrame,
                         run_date=None) -> RunReport:
        """Upsert (or merge) the chosen rows of files no target row names.

        ``listing`` has one ``file_path`` per landed file the run may see;
        ``records`` carries ``source_file``. A missing target reads as empty;
        a run without new rows leaves the table untouched.
        """
        before = self.table.current_version()
        stored = self.table.stored(self.schema(), before).where(F.col("id").isNotNull())
        # The row of the latest load is the table's row of an id.
        held = stored.groupBy("id").agg(F.max(F.struct(LOAD_ID, F.struct("updated_at", "source_file").alias("rank"))).alias("_last"))
        held = held.select("id", F.col("_last.rank").alias("_held"))
        fresh = unread_files(listing, held.select(F.col("_held.source_file").alias("file_path")))
        fresh, files = observed(fresh, f"new-files-{uuid.uuid4().hex[:8]}", n=F.count(F.lit(1)))
        chosen = self._shape(self._candidates(rows_of_unread(records, fresh, listing), postal))
        # No target row names a file of this run, so time and file decide between the two rows of an id.
        better = chosen.join(held.hint("merge"), "id", "left").where(
            F.col("_held").isNull() | (F.struct("updated_at", "source_file") > F.col("_held")))
        better, ids = observed(better, f"new-ids-{uuid.uuid4().hex[:8]}", n=F.count_if(F.col("_held").isNull()))
        version = self.table.next_version()
        batch = stamp_load(better.select(*chosen.columns), version, run_date)
        path, pending = self.table.stage_rows(batch, f"run-{run_date or 'adhoc'}")
        n_new = int(files.get.get("n") or 0)
        if pending == 0:
            return RunReport(run_date, "incremental", n_new, None, 0, self._rows(before), before, False)
        if before is not None and self.table.takes_changes(before) and batch.columns == stored.columns:
            target_rows = self._rows(before) + int(ids.get["n"])
            self.table.commit_changes(path, version)
            if self.validate_runs:
                target_rows = unique_key_rows(self.table.read(version=version), ["id"])
            self.table.publish(version=version)
        else:
            version, target_rows = self._commit(
                self.spark.read.parquet(path), None if before is None else self.current(with_meta=True), pending, run_date,
                validate=self.validate_runs)
        self._size = (version, target_rows)
        return RunReport(run_date, "incremental", n_new, None, pending, target_rows, version, True)

    def _rows(self, version: int | None) -> int:
        """The table's rows at ``version``, counted only when the last run did not leave that version."""
        if version is None:
            return 0
        if self._size is None or self._size[0] != version:
            self._size = (version, self.table.read(version=version, columns=[]).count())
        return self._size[1]

    def load(self, mode: str, records: DataFrame, postal: DataFrame,
             listing: DataFrame | None = None, run_date=None) -> RunReport:
        """Run in ``mode`` 'full' or 'incremental'."""
        if mode == "full":
            return self.load_full(records, postal, run_date)
        if mode == "incremental":
            if listing is None:
                listing = records.select(F.col("source_file").alias("file_path")).distinct()
            return self.load_incremental(records, postal, listing, run_date)
        raise ValueError("mode is 'full' or 'incremental'")


def _beating(candidates: DataFrame, target: DataFrame, n_candidates: int) -> DataFrame:
    """Candidates greater, by the enriched tie rule, than the target row of
    their id, or whose id the target lacks.

    The target holds the best candidate seen so far per id, so this is
    exactly the set of chosen rows whose file no target row names. The
    candidates of a run are usually few: they are broadcast and the target is
    only scanned.
    """
    t = target.select("id", *[F.col(c).alias("_t_" + c) for c in ENRICHED_ORDER])
    t = t.withColumn("_t_amount", F.col("_t_amount").cast("decimal(18,2)"))
    beats = greater([F.col(c) for c in ENRICHED_ORDER], [F.col("_t_" + c) for c in ENRICHED_ORDER])
    if n_candidates > FREQUENT_ROW_LIMIT:
        paired = candidates.join(t.withColumn("_t_here", F.lit(True)), "id", "left")
        return paired.where(F.col("_t_here").isNull() | beats).select(*candidates.columns)
    matched = t.join(F.broadcast(candidates), "id", "inner")
    winners = matched.where(beats).select(*candidates.columns)
    unseen = candidates.join(matched.select("id"), "id", "left_anti")
    return winners.unionByName(unseen)


def arrival_days(landing: DataFrame, feed: str) -> list[dt.date]:
    """The UTC days with at least one arrival of ``feed`` (one per daily run;
    a calendar's worth of dates, not data)."""
    days = landing.where(F.col("feed") == feed).select(F.to_date("arrived_at").alias("d")).distinct()
    return sorted(r.d for r in days.collect())


def replay_daily_runs(spark: SparkSession, tables_dir: str, variant: str = "upsert") -> tuple[EntityTable, list[RunReport]]:
    """Run the incremental load once per arrival day, in day order, from an
    empty target, each run seeing the files landed by its day.

    The table keeps every run's version, so one replay answers "the table
    after all runs", "as of a day" and "changed since a day".
    """
    t = _tables(spark, tables_dir)
    records, postal, landing = t.read("entity_records"), t.read("pincode_master"), t.read("landing_files")
    records = stored_by_arrival(records, landing, ENTITY_FEED)
    table = EntityTable(spark, new_run_dir(spark, f"entities-{variant}"), variant)
    reports = []
    for day in arrival_days(landing, ENTITY_FEED):
        listing = listed_files(landing, ENTITY_FEED, through_day=day)
        reports.append(table.load_incremental(records, postal, listing, run_date=day))
    return table, reports


def version_as_of(reports: list[RunReport], day) -> int | None:
    """The table version current after the last run on or before ``day``."""
    done = [r.version for r in reports
            if r.run_date is not None and r.run_date <= day and r.version is not None]
    return max(done) if done else None


def _full_table(spark: SparkSession, tables_dir: str, variant: str) -> EntityTable:
    t = _tables(spark, tables_dir)
    table = EntityTable(spark, new_run_dir(spark, f"entities-{variant}"), variant)
    table.load_full(t.read("entity_records"), t.read("pincode_master"))
    return table


def ingest_entities_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the keyed entity table; returns the published table."""
    return _full_table(spark, tables_dir, "upsert").current()


INGEST_ENTITIES_FULL_SQL = """
SELECT id, updated_at, pincode, CAST(amount AS VARCHAR) AS amount, name, email, phone,
       address, status, source_file, district, statename
FROM (SELECT r.*, d.district, d.statename FROM entity_records r
      JOIN (SELECT DISTINCT pincode, district, statename FROM pincode_master) d USING (pincode)
      WHERE r.id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
  source_file DESC NULLS LAST, district DESC NULLS LAST, statename DESC NULLS LAST,
  pincode DESC NULLS LAST, amount DESC NULLS LAST, name DESC NULLS LAST,
  email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST,
  status DESC NULLS LAST) = 1
"""


def ingest_entities_merge_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the merge variant (amount stays a decimal)."""
    return _full_table(spark, tables_dir, "merge").current()


INGEST_ENTITIES_MERGE_FULL_SQL = INGEST_ENTITIES_FULL_SQL.replace(
    "CAST(amount AS VARCHAR) AS amount", "amount")


def _listed_records_sql(extra_where: str = "") -> str:
    return ("(SELECT r.* FROM entity_records r JOIN landing_files l ON r.source_file = l.file_path "
            f"WHERE l.feed = 'entities' {extra_where})")


INGEST_ENTITIES_INCREMENTAL_SQL = INGEST_ENTITIES_FULL_SQL.replace(
    "FROM entity_records r\n", "FROM " + _listed_records_sql() + " r\n")
INGEST_ENTITIES_MERGE_INCREMENTAL_SQL = INGEST_ENTITIES_MERGE_FULL_SQL.replace(
    "FROM entity_records r\n", "FROM " + _listed_records_sql() + " r\n")


def ingest_entities_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert table after one incremental run per arrival day."""
    table, _ = replay_daily_runs(spark, tables_dir, "upsert")
    return table.current()


def ingest_entities_merge_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge table after one staged merge per arrival day."""
    table, _ = replay_daily_runs(spark, tables_dir, "merge")
    return table.current()


AS_OF_DAY = dt.date(2024, 2, 15)
CHANGES_SINCE_DAY = dt.date(2024, 3, 1)
NEW_FILES_TARGET_DAY = dt.date(2024, 2, 15)
NEW_FILES_SOURCE_DAY = dt.date(2024, 3, 15)


def entity_table_as_of(spark: SparkSession, tables_dir: str, day=AS_OF_DAY) -> DataFrame:
    """The incremental table as it stood after the last run on or before
    ``day``: a read of the version that run left current."""
    table, reports = replay_daily_runs(spark, tables_dir, "upsert")
    version = version_as_of(reports, day)
    if version is None:
        return spark.createDataFrame([], table.schema()).drop("_load_id", LOAD_DATE)
    return table.table.read(version=version)


ENTITY_TABLE_AS_OF_SQL = INGEST_ENTITIES_FULL_SQL.replace(
    "FROM entity_records r\n",
    "FROM " + _listed_records_sql("AND CAST(l.arrived_at AS DATE) <= DATE '2024-02-15'") + " r\n")


def changes_since(spark: SparkSession, tables_dir: str, day=CHANGES_SINCE_DAY) -> DataFrame:
    """Rows of the incremental table written by loads after ``day``, with the
    date of that load."""
    table, _ = replay_daily_runs(spark, tables_dir, "upsert")
    current = table.current(with_meta=True)
    return (current.where(F.col(LOAD_DATE) > F.lit(day).cast("date"))
            .select(*ENRICHED_COLUMNS, F.col(LOAD_DATE).alias("load_date")))


CHANGES_SINCE_SQL = """
SELECT f.*, CAST(l.arrived_at AS DATE) AS load_date
FROM (""" + INGEST_ENTITIES_INCREMENTAL_SQL + """) f
JOIN landing_files l ON l.file_path = f.source_file
WHERE CAST(l.arrived_at AS DATE) > DATE '2024-03-01'
"""


def _chosen_through(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    t = _tables(spark, tables_dir)
    listing = listed_files(t.read("landing_files"), ENTITY_FEED, through_day=day)
    recs = rows_of_files(t.read("entity_records"), listing)
    return choose_latest(enrich_records(recs, t.read("pincode_master")))


def _target_as_of_by_law(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return as_text_amount(_chosen_through(spark, tables_dir, day))


def new_entity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose chosen rows are not yet in the target (the anti join that
    drives incremental loads)."""
    target = _target_as_of_by_law(spark, tables_dir, NEW_FILES_TARGET_DAY)
    source = _chosen_through(spark, tables_dir, NEW_FILES_SOURCE_DAY)
    return new_files(source, target)


def new_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending batch: chosen rows belonging to the new files. The chosen
    rows are staged once, since both the file anti join and the row semi
    join read them."""
    target = _target_as_of_by_law(spark, tables_dir, NEW_FILES_TARGET_DAY)
    staging = VersionedTable(spark, new_run_dir(spark, "new-file-rows"))
    source, _ = staging.stage(_chosen_through(spark, tables_dir, NEW_FILES_SOURCE_DAY), "chosen")
    return rows_in_files(source, new_files(source, target))


def _chosen_sql(day: str) -> str:
    return INGEST_ENTITIES_MERGE_FULL_SQL.replace(
        "FROM entity_records r\n",
        "FROM " + _listed_records_sql(f"AND CAST(l.arrived_at AS DATE) <= DATE '{day}'") + " r\n")


NEW_ENTITY_FILES_SQL = (
    "SELECT DISTINCT s.source_file FROM (" + _chosen_sql("2024-03-15") + ") s "
    "WHERE s.source_file NOT IN (SELECT source_file FROM (" + _chosen_sql("2024-02-15") + "))")

NEW_FILE_ROWS_SQL = (
    "SELECT s.* FROM (" + _chosen_sql("2024-03-15") + ") s "
    "WHERE s.source_file NOT IN (SELECT source_file FROM (" + _chosen_sql("2024-02-15") + "))")


def entity_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per daily run of the incremental load."""
    _, reports = replay_daily_runs(spark, tables_dir, "upsert")
    t = _tables(spark, tables_dir)
    landing = t.read("landing_files")
    files = listed_files(landing, ENTITY_FEED)
    per_day_files = files.groupBy(F.col("arrival_day").alias("run_date")).agg(
        F.count(F.lit(1)).alias("new_files"))
    per_day_rows = (t.read("entity_records").join(
        checked_broadcast(files.withColumnRenamed("file_path", "source_file"))[0], "source_file")
        .groupBy(F.col("arrival_day").alias("run_date")).agg(F.count(F.lit(1)).alias("day_rows")))
    runs = spark.createDataFrame(
        [(r.run_date, r.pending_rows, r.target_rows) for r in reports],
        "run_date DATE, pending_rows BIGINT, target_rows BIGINT")
    # seen_rows: records of every file arrived by the run's day (a running
    # total over the few run days, computed from per-day counts).
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (runs.join(per_day_files, "run_date", "left").join(per_day_rows, "run_date", "left")
           .withColumn("seen_rows", F.sum(F.coalesce("day_rows", F.lit(0))).over(w).cast("bigint")))
    return out.select("run_date", F.coalesce("new_files", F.lit(0)).cast("bigint").alias("new_files"),
                      "seen_rows", "pending_rows", "target_rows")


# Per run day: the chosen row of every id over everything landed by that day.
# A run upserts exactly the chosen rows whose file landed that day (older
# files' chosen rows are already in the target), and the target then holds
# one row per chosen id.
ENTITY_LOAD_AUDIT_SQL = """
WITH files AS (SELECT file_path, CAST(arrived_at AS DATE) AS fd FROM landing_files
               WHERE feed = 'entities'),
days AS (SELECT DISTINCT fd AS d FROM files),
cand AS (SELECT r.*, dm.district, dm.statename, f.fd
         FROM entity_records r JOIN files f ON r.source_file = f.file_path
         JOIN (SELECT DISTINCT pincode, district, statename FROM pincode_master) dm USING (pincode)
         WHERE r.id IS NOT NULL),
chosen AS (SELECT days.d, c.fd FROM days JOIN cand c ON c.fd <= days.d
           QUALIFY row_number() OVER (PARTITION BY days.d, c.id ORDER BY c.updated_at DESC NULLS LAST,
             c.source_file DESC NULLS LAST, c.district DESC NULLS LAST, c.statename DESC NULLS LAST,
             c.pincode DESC NULLS LAST, c.amount DESC NULLS LAST, c.name DESC NULLS LAST,
             c.email DESC NULLS LAST, c.phone DESC NULLS LAST, c.address DESC NULLS LAST,
             c.status DESC NULLS LAST) = 1),
seen AS (SELECT days.d, count(*) AS seen_rows FROM days JOIN files ON files.fd <= days.d
         JOIN entity_records r ON r.source_file = files.file_path GROUP BY days.d),
arrived AS (SELECT fd AS d, count(*) AS new_files FROM files GROUP BY fd)
SELECT days.d AS run_date, arrived.new_files, coalesce(seen.seen_rows, 0) AS seen_rows,
       (SELECT count(*) FROM chosen WHERE chosen.d = days.d AND chosen.fd = days.d) AS pending_rows,
       (SELECT count(*) FROM chosen WHERE chosen.d = days.d) AS target_rows
FROM days JOIN arrived USING (d) LEFT JOIN seen USING (d)
"""


def entity_daily_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run of the incremental load: ids inserted, ids whose row was
    replaced, and ids left as they were.

    The target only grows by inserts and a run writes exactly its pending
    rows, so the counts follow from the runs' reports (one row per run)."""
    _, reports = replay_daily_runs(spark, tables_dir, "upsert")
    rows, before = [], 0
    for r in sorted(reports, key=lambda r: r.run_date):
        inserted = r.target_rows - before
        changed = r.pending_rows - inserted
        rows.append((r.run_date, inserted, changed, before - changed))
        before = r.target_rows
    return spark.createDataFrame(rows, "run_date DATE, inserted_ids BIGINT, changed_ids BIGINT, "
                                       "unchanged_ids BIGINT")


ENTITY_DAILY_SNAPSHOT_DIFF_SQL = ENTITY_LOAD_AUDIT_SQL.split("seen AS (")[0].replace(
    "chosen AS (SELECT days.d, c.fd FROM", "chosen AS (SELECT days.d, c.id, c.fd FROM") + """
runs AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM days)
SELECT r.d AS run_date,
  count(c.id) FILTER (WHERE p.id IS NULL) AS inserted_ids,
  count(c.id) FILTER (WHERE p.id IS NOT NULL AND c.fd = r.d) AS changed_ids,
  count(c.id) FILTER (WHERE p.id IS NOT NULL AND c.fd <> r.d) AS unchanged_ids
FROM runs r LEFT JOIN chosen c ON c.d = r.d LEFT JOIN chosen p ON p.d = r.prev AND p.id = c.id
GROUP BY r.d
"""


# --------------------------------------------------------------------------
# reports over the loaded tables
# --------------------------------------------------------------------------
def entity_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities and their total amount per state and district, from the
    merge table after a full load."""
    current = ingest_entities_merge_full(spark, tables_dir)
    return (current.groupBy("statename", "district")
            .agg(F.count(F.lit(1)).alias("n_entities"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                 F.count_if(F.col("amount").isNull()).alias("n_null_amount")))


ENTITY_COUNTS_BY_STATE_SQL = (
    "SELECT statename, district, count(*) AS n_entities, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, "
    "count(*) FILTER (WHERE amount IS NULL) AS n_null_amount FROM ("
    + INGEST_ENTITIES_MERGE_FULL_SQL + ") GROUP BY ALL")


def entity_target_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring more than once in the written full-load table (none for
    a correct load)."""
    return duplicate_keys(ingest_entities_full(spark, tables_dir), ["id"])


ENTITY_TARGET_KEY_CHECK_SQL = (
    "SELECT id, count(*) AS n FROM (" + INGEST_ENTITIES_FULL_SQL + ") GROUP BY id HAVING count(*) > 1")


def approx_distinct_entities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per state over all enriched records (HLL++,
    about 1% relative standard error)."""
    enriched = enrich_entities_by_pincode(spark, tables_dir)
    return enriched.groupBy("statename").agg(
        F.approx_count_distinct("id", rsd=0.01).alias("n_ids_est"),
        F.count(F.lit(1)).alias("n_rows"))


# Quantiles are read off a grid of so many equal steps of one summary per group.
QUANTILE_STEPS = 1000
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles_by_state(spark: SparkSession, tables_dir: str,
                                     quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of amount per state: a value of the
    group whose rank is within 1% of the group size of q times that size."""
    enriched = (enrich_entities_by_pincode(spark, tables_dir)
                .where(F.col("amount").isNotNull()).select("statename", "amount"))
    grid = [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)]
    agg = enriched.groupBy("statename").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", grid, QUANTILE_ACCURACY).alias("_grid"))
    cols = []
    for q, name in zip(quantiles, ["p50", "p90", "p99"]):
        rank = F.greatest(F.lit(1), F.least(F.col("n"), F.round(F.col("n") * F.lit(q))))
        step = F.floor(F.lit(QUANTILE_STEPS) * rank / F.col("n")).cast("int") + 1
        cols.append(F.element_at("_grid", step).cast("decimal(18,2)").alias(name))
    return agg.select("statename", *cols, "n")


# --------------------------------------------------------------------------
# file-based job entry
# --------------------------------------------------------------------------
def run_entity_job(spark: SparkSession, landing: str, postal_csv: str, target_root: str,
                   mode: str = "incremental", variant: str = "upsert",
                   file_in_data: bool = False, run_date=None) -> RunReport:
    """One run of the entity load over files: the landing folder of JSON
    records (declared schema) and the postal master CSV (header, all text).
    ``mode`` is 'full' or 'incremental'.

    Records are tagged with the URI of their file. An incremental run lists
    the landing folder and opens only files as new as the oldest one that no
    target row names. With ``file_in_data`` the records carry
    ``source_file`` themselves; then every file is read and the new ones are
    picked by that field.
    """
    from lakeload.sources.files import ENTITY_SCHEMA, landed_files, read_csv_text, read_json_landing, with_schema_field

    table = EntityTable(spark, target_root, variant)
    postal = read_csv_text(spark, postal_csv)
    if file_in_data:
        records = read_json_landing(spark, landing, with_schema_field(ENTITY_SCHEMA, "source_file"),
                                    lineage=False)
        return table.load(mode, records, postal, run_date=run_date)
    if mode == "full":
        return table.load("full", read_json_landing(spark, landing, ENTITY_SCHEMA), postal, run_date=run_date)
    listing = landed_files(spark, landing)
    named = table.current().select(F.col("source_file").alias("file_path")).distinct()
    oldest = listing.join(named, "file_path", "left_anti").agg(F.min("arrived_at")).first()[0]
    if oldest is None:
        return RunReport(run_date, "incremental", 0, None, 0, table.current().count(),
                         table.table.current_version(), False)
    records = read_json_landing(spark, landing, ENTITY_SCHEMA, since=oldest)
    return table.load_incremental(records, postal, listing, run_date=run_date)
