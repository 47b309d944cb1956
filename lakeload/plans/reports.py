"""Reports across feeds: what became of every landed file, and how far identity checks have come."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalised_label
from lakeload.operators.join import checked_broadcast
from lakeload.plans.corrections import APPLY_ENTITY_CORRECTIONS_SQL, apply_entity_corrections
from lakeload.plans.entities import ENTITY_REJECTS_SQL, entity_rejects_frame
from lakeload.plans.task_logs import TASK_LOG_REJECTS_SQL, task_log_rejects_frame
from lakeload.sources.files import TableFolder


def reconcile(listing: DataFrame, feeds: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Compare a listing of landed files with the rows that name them.

    ``feeds`` gives each feed's rows, the rejected ones among them and the column
    that names the file. Each part is counted per file first; a single grouping
    then brings them together, so that no rows are joined. Returns ``feed``,
    ``file_path``, ``arrived_at``, ``n_rows``, ``n_rejected`` and ``outcome``.
    """
    def counted(rows: DataFrame, feed: str, file_col: str, name: str) -> DataFrame:
        return rows.groupBy(F.lit(feed).alias("feed"), F.col(file_col).alias("file_path")).agg(F.count("*").alias(name))

    parts = [listing.select("feed", "file_path", "arrived_at", F.lit(True).alias("listed"))]
    for feed, (rows, rejects, file_col) in feeds.items():
        parts += [counted(rows, feed, file_col, "n_rows"), counted(rejects, feed, file_col, "n_rejected")]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    files = together.groupBy("feed", "file_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("n_rejected"), F.lit(0)).alias("n_rejected"), F.max("listed").alias("listed"))
    outcome = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("n_rows") == 0, "no_rows")
               .when(F.col("n_rejected") == F.col("n_rows"), "all_rejected").otherwise("ok"))
    return files.select("feed", "file_path", "arrived_at", "n_rows", "n_rejected", outcome.alias("outcome"))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file that the listing or the rows of a feed name, with its rows and rejects."""
    tables = TableFolder(spark, tables_dir)
    records, corrections, lines = map(tables.read, ("entity_records", "entity_corrections", "task_log_lines"))
    return reconcile(tables.read("landing_files"), {
        "entities": (records, entity_rejects_frame(records, tables.read("pincode_master")), "source_file"),
        "corrections": (corrections, corrections.where(F.col("id").isNull()), "source_file"),
        "task_logs": (lines, task_log_rejects_frame(lines), "log_file"),
    })


LANDING_RECONCILIATION_SQL = f"""
WITH n AS (
  SELECT 'entities' AS feed, source_file AS file_path, count(*) AS n_rows FROM entity_records GROUP BY ALL
  UNION ALL SELECT 'corrections', source_file, count(*) FROM entity_corrections GROUP BY ALL
  UNION ALL SELECT 'task_logs', log_file, count(*) FROM task_log_lines GROUP BY ALL),
r AS (
  SELECT 'entities' AS feed, source_file AS file_path, count(*) AS n_rejected FROM ({ENTITY_REJECTS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'corrections', source_file, count(*) FROM entity_corrections WHERE id IS NULL GROUP BY ALL
  UNION ALL SELECT 'task_logs', log_file, count(*) FROM ({TASK_LOG_REJECTS_SQL}) GROUP BY ALL)
SELECT feed, file_path, arrived_at, coalesce(n_rows, 0) AS n_rows, coalesce(n_rejected, 0) AS n_rejected,
  CASE WHEN arrived_at IS NULL THEN 'unlisted' WHEN n_rows IS NULL THEN 'no_rows'
       WHEN n_rejected = n_rows THEN 'all_rejected' ELSE 'ok' END AS outcome
FROM (SELECT feed, file_path, arrived_at FROM landing_files) FULL JOIN n USING (feed, file_path) LEFT JOIN r USING (feed, file_path)
"""


def kyc_coverage(entities: DataFrame, postal: DataFrame) -> DataFrame:
    """Entities per state by the outcome of their identity check.

    A postal code that is listed with several states counts for the greatest
    name, so that no entity counts twice.
    """
    states, _ = checked_broadcast(postal.groupBy("pincode").agg(F.max("statename").alias("statename")))
    status = normalised_label(F.col("kyc_status"))
    return entities.join(states, "pincode", "left").groupBy("statename").agg(
        F.count("*").alias("n_entities"),
        *(F.count_if(status == name).alias(f"n_{name}") for name in ("verified", "pending", "rejected")),
        F.count_if(F.col("kyc_status").isNull()).alias("n_unchecked"),
        (F.count_if(status == "verified") / F.count("*")).alias("verified_share"))


def kyc_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity checks per state after the correction feed is merged."""
    return kyc_coverage(apply_entity_corrections(spark, tables_dir), TableFolder(spark, tables_dir).read("pincode_master"))


KYC_COVERAGE_BY_STATE_SQL = f"""
WITH e AS (SELECT lower(regexp_replace(kyc_status, '^\\s+|\\s+$', '', 'g')) AS status, kyc_status, statename
           FROM ({APPLY_ENTITY_CORRECTIONS_SQL}) LEFT JOIN (
             SELECT pincode, max(statename) AS statename FROM pincode_master GROUP BY pincode) USING (pincode))
SELECT statename, count(*) AS n_entities, count(*) FILTER (WHERE status = 'verified') AS n_verified,
       count(*) FILTER (WHERE status = 'pending') AS n_pending, count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE kyc_status IS NULL) AS n_unchecked,
       count(*) FILTER (WHERE status = 'verified') / count(*) AS verified_share
FROM e GROUP BY statename
"""
