"""Keyed-table maintenance over raw entity versions: upsert and merge of a
later batch, schema alignment with the correction feed, and merging the
correction feed into the latest entity table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.text import parse_amount
from lakeload.operators.choose import greater, pick_greatest
from lakeload.operators.incremental import listed_files, rows_of_files
from lakeload.operators.join import BROADCAST_ROW_LIMIT, checked_broadcast
from lakeload.operators.schema import conform, union_evolving
from lakeload.operators.tables import VersionedTable
from lakeload.operators.upsert import assert_unique_keys, merge_into, reject_null_keys, upsert_latest
from lakeload.plans.entities import ENTITY_FEED, RECORD_COLUMNS, latest_records
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

SPLIT_DAY = dt.date(2024, 2, 1)
CORRECTION_FEED = "corrections"
CORRECTED_TABLE = "lake.entities_corrected"
# Columns a correction carries, and the order that decides between two
# corrections of one id (greatest wins, nulls lowest).
CORRECTION_COLUMNS = ["updated_at", "pincode", "amount", "kyc_status", "source_file"]
CORRECTION_ORDER = ["updated_at", "source_file", "pincode", "amount", "kyc_status"]
CORRECTED_COLUMNS = RECORD_COLUMNS + ["kyc_status"]


def _split_batches(spark: SparkSession, tables_dir: str, day=SPLIT_DAY) -> tuple[DataFrame, DataFrame]:
    """Latest raw version per id of records landed before ``day`` (target)
    and on or after it (batch); records of unlisted files are ignored."""
    t = TableFolder(spark, tables_dir)
    records, landing = t.read("entity_records"), t.read("landing_files")
    before = rows_of_files(records, listed_files(landing, ENTITY_FEED, before_day=day))
    after = rows_of_files(records, listed_files(landing, ENTITY_FEED, from_day=day))
    return latest_records(before), latest_records(after)


def upsert_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A later batch upserted into an earlier table: for a known id the row
    with the greater (or equal) ``updated_at`` wins; null ids rejected."""
    target_rows, batch = _split_batches(spark, tables_dir)
    table = VersionedTable(spark, new_run_dir(spark, "entities-upsert"), "lake.entities_upserted")
    table.write_version(reject_null_keys(target_rows, ["id"]))
    staged, rows = table.stage(batch, "batch")
    table.write_version(upsert_latest(table.read(), staged, ["id"], ["updated_at"], batch_rows=rows))
    table.publish()
    return table.read()


def _listed_latest_sql(cond: str) -> str:
    return f"""
(SELECT r.* FROM entity_records r JOIN landing_files l ON r.source_file = l.file_path
 WHERE l.feed = 'entities' AND {cond}
 QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.updated_at DESC NULLS LAST,
   r.source_file DESC NULLS LAST, r.pincode DESC NULLS LAST, r.amount DESC NULLS LAST,
   r.name DESC NULLS LAST, r.email DESC NULLS LAST, r.phone DESC NULLS LAST,
   r.address DESC NULLS LAST, r.status DESC NULLS LAST) = 1)"""


_TARGET_SQL = _listed_latest_sql("CAST(l.arrived_at AS DATE) < DATE '2024-02-01'")
_BATCH_SQL = _listed_latest_sql("CAST(l.arrived_at AS DATE) >= DATE '2024-02-01'")

_BATCH_WINS = "(t.updated_at IS NULL OR coalesce(b.updated_at >= t.updated_at, false))"

UPSERT_LATEST_SQL = f"""
WITH t AS {_TARGET_SQL}, b AS {_BATCH_SQL}
SELECT * FROM b WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
UNION ALL
SELECT * FROM t WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
UNION ALL
SELECT b.* FROM b JOIN t USING (id) WHERE {_BATCH_WINS}
UNION ALL
SELECT t.* FROM t JOIN b USING (id) WHERE NOT {_BATCH_WINS}
"""


def merge_into_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A later batch merged into an earlier table: matched ids take the batch
    row unconditionally, new ids are inserted, nothing is deleted."""
    target_rows, batch = _split_batches(spark, tables_dir)
    table = VersionedTable(spark, new_run_dir(spark, "entities-merge"), "lake.entities_merged")
    table.write_version(target_rows)
    staged, rows = table.stage(batch, "batch")
    assert_unique_keys(staged, ["id"])
    table.write_version(merge_into(table.read(), staged, ["id"], batch_rows=rows))
    table.publish()
    return table.read()


MERGE_INTO_SQL = f"""
WITH t AS {_TARGET_SQL}, b AS {_BATCH_SQL}
SELECT * FROM b
UNION ALL
SELECT t.* FROM t WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
"""


# --------------------------------------------------------------------------
# correction feed
# --------------------------------------------------------------------------
AMOUNT_TYPE = T.DecimalType(18, 2)


def align_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Records and corrections stacked under one widened schema: missing
    columns null-filled, the correction amount text converted explicitly."""
    return union_evolving(records.select(*RECORD_COLUMNS), corrections,
                          conversions={"amount": parse_amount},
                          converted_types={"amount": AMOUNT_TYPE})


def align_correction_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity records and the correction feed under one widened schema."""
    t = TableFolder(spark, tables_dir)
    return align_corrections(t.read("entity_records"), t.read("entity_corrections"))


_AMOUNT_SQL = ("TRY_CAST(round(TRY_CAST(replace(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), ',', '') "
               "AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))")

ALIGN_CORRECTION_SCHEMA_SQL = f"""
SELECT id, updated_at, pincode, amount, name, email, phone, address, status, source_file,
       CAST(NULL AS VARCHAR) AS kyc_status FROM entity_records
UNION ALL
SELECT id, updated_at, pincode, {_AMOUNT_SQL} AS amount, NULL, NULL, NULL, NULL, NULL,
       source_file, kyc_status FROM entity_corrections
"""


def collapse_corrections(corrections: DataFrame) -> DataFrame:
    """One correction per non-null id: greatest ``updated_at``, then
    ``source_file``, then (pincode, amount text, kyc_status), nulls lowest."""
    c = corrections.where(F.col("id").isNotNull()).select("id", *CORRECTION_COLUMNS)
    return pick_greatest(c, ["id"], CORRECTION_ORDER)


def corrected_base(records: DataFrame) -> DataFrame:
    """The table corrections apply to: latest raw version per non-null id,
    with the new ``kyc_status`` column added as null."""
    latest = latest_records(records).where(F.col("id").isNotNull())
    return latest.withColumn("kyc_status", F.lit(None).cast("string"))


def apply_corrections(target: DataFrame, winners: DataFrame, winners_rows: int | None = None) -> DataFrame:
    """Merge collapsed corrections into ``target`` on id.

    A matched id takes the correction's updated_at, pincode, amount (text
    converted to DECIMAL(18,2)), kyc_status and source_file, nulls included,
    and keeps its other columns; an unmatched correction is inserted with
    those other columns null; unmatched target rows are kept.
    """
    target = conform(target, _corrected_schema(target))
    w = winners.select("id", *[F.col(c).alias("_c_" + c) for c in CORRECTION_COLUMNS])
    w = w.withColumn("_c_amount", parse_amount(F.col("_c_amount")))
    small = winners_rows is not None and winners_rows <= BROADCAST_ROW_LIMIT
    wb = F.broadcast(w) if small else w
    keep = target.join(wb.select("id"), "id", "left_anti")
    matched = target.join(wb, "id", "inner")
    updated = matched.select(*[F.col("_c_" + c).alias(c) if c in CORRECTION_COLUMNS else F.col(c)
                               for c in CORRECTED_COLUMNS])
    inserted = w.join(matched.select("id"), "id", "left_anti").select(
        *[F.col("_c_" + c).alias(c) if c in CORRECTION_COLUMNS
          else (F.col("id") if c == "id" else F.lit(None).cast("string").alias(c))
          for c in CORRECTED_COLUMNS])
    return keep.select(*CORRECTED_COLUMNS).unionByName(updated).unionByName(inserted)


def _corrected_schema(target: DataFrame) -> T.StructType:
    fields = {f.name: f for f in target.schema.fields}
    out = []
    for c in CORRECTED_COLUMNS:
        if c in fields:
            out.append(fields[c])
        else:
            out.append(T.StructField(c, T.StringType()))
    return T.StructType(out)


def apply_entity_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed merged into the latest entity table; the merged
    table is written as a new version and published."""
    t = TableFolder(spark, tables_dir)
    table = VersionedTable(spark, new_run_dir(spark, "entities-corrected"), CORRECTED_TABLE)
    table.write_version(corrected_base(t.read("entity_records")))
    staged, rows = table.stage(collapse_corrections(t.read("entity_corrections")), "corrections")
    assert_unique_keys(staged, ["id"], skip_null_keys=False)
    table.write_version(apply_corrections(table.read(), staged, rows))
    table.publish()
    return table.read()


#: The one correction of each id that counts, with its amount as a number.
CORRECTION_BATCH_SQL = f"""SELECT id, updated_at, pincode, {_AMOUNT_SQL} AS amount, kyc_status, source_file
      FROM entity_corrections WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        source_file DESC NULLS LAST, pincode DESC NULLS LAST, entity_corrections.amount DESC NULLS LAST,
        kyc_status DESC NULLS LAST) = 1"""

APPLY_ENTITY_CORRECTIONS_SQL = f"""
WITH t AS (SELECT * FROM entity_records WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
             source_file DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
             name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
             address DESC NULLS LAST, status DESC NULLS LAST) = 1),
c AS ({CORRECTION_BATCH_SQL})
SELECT t.id, c.updated_at, c.pincode, c.amount, t.name, t.email, t.phone, t.address, t.status,
       c.source_file, c.kyc_status FROM t JOIN c USING (id)
UNION ALL
SELECT t.*, NULL AS kyc_status FROM t WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT c.id, c.updated_at, c.pincode, c.amount, NULL, NULL, NULL, NULL, NULL, c.source_file, c.kyc_status
FROM c WHERE id NOT IN (SELECT id FROM t)
"""


def applied_correction_order(df: DataFrame, prefix: str = "") -> list:
    return [F.col(prefix + c) for c in CORRECTION_ORDER]


def newer_corrections(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """Collapsed corrections of ``batch`` that outrank the correction already
    applied to their id (or whose id has none). ``applied`` holds one raw
    correction per id."""
    a = applied.select("id", *[F.col(c).alias("_a_" + c) for c in CORRECTION_ORDER])
    a = a.withColumn("_a_here", F.lit(True))
    paired = batch.join(a, "id", "left")
    wins = F.col("_a_here").isNull() | greater(applied_correction_order(paired),
                                               applied_correction_order(paired, "_a_"))
    return paired.where(wins).select(*batch.columns)


def correction_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correction file: its records, the ids whose applied correction
    came from it, how many of those matched an existing id or were inserted,
    and how many changed the id's amount (null counts as a value).

    Computed from the corrected table against the latest entity table; the
    file list is broadcast when its size allows."""
    t = TableFolder(spark, tables_dir)
    corrections = t.read("entity_corrections")
    base = corrected_base(t.read("entity_records")).select(
        "id", F.col("amount").alias("_base_amount"), F.lit(True).alias("_known"))
    corrected = apply_entity_corrections(spark, tables_dir)
    per_file = corrections.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_records"))
    files, _ = checked_broadcast(per_file.select("source_file"))
    applied = corrected.join(files, "source_file", "left_semi").join(base, "id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    effect = applied.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_applied"),
        F.count_if(known).alias("n_matched"),
        F.count_if(~known).alias("n_inserted"),
        F.count_if(known & ~F.col("amount").eqNullSafe(F.col("_base_amount"))).alias("n_amount_changed"))
    zero = F.lit(0).cast("bigint")
    return (per_file.join(effect, "source_file", "left")
            .select("source_file", "n_records",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ["n_applied", "n_matched", "n_inserted", "n_amount_changed"]]))


CORRECTION_EFFECT_REPORT_SQL = f"""
WITH base AS (SELECT id, amount FROM entity_records WHERE id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                source_file DESC NULLS LAST, pincode DESC NULLS LAST, amount DESC NULLS LAST,
                name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
                address DESC NULLS LAST, status DESC NULLS LAST) = 1),
corrected AS ({APPLY_ENTITY_CORRECTIONS_SQL}),
files AS (SELECT source_file, count(*) AS n_records FROM entity_corrections GROUP BY source_file),
applied AS (SELECT c.source_file, c.amount, b.id AS base_id, b.amount AS base_amount
            FROM corrected c LEFT JOIN base b ON b.id = c.id
            WHERE c.source_file IN (SELECT source_file FROM files))
SELECT f.source_file, f.n_records,
  (SELECT count(*) FROM applied a WHERE a.source_file = f.source_file) AS n_applied,
  (SELECT count(*) FROM applied a WHERE a.source_file = f.source_file AND a.base_id IS NOT NULL) AS n_matched,
  (SELECT count(*) FROM applied a WHERE a.source_file = f.source_file AND a.base_id IS NULL) AS n_inserted,
  (SELECT count(*) FROM applied a WHERE a.source_file = f.source_file AND a.base_id IS NOT NULL
     AND a.amount IS DISTINCT FROM a.base_amount) AS n_amount_changed
FROM files f
"""
