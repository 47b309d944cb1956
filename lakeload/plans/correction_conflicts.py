"""Corrections that would undo a newer change of their entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import decimal_text, parse_amount
from lakeload.operators.join import checked_broadcast
from lakeload.plans.corrections import CORRECTION_BATCH_SQL, collapse_corrections
from lakeload.plans.entities import ENTITY_VERSION_HISTORY_SQL, RAW_ORDER
from lakeload.sources.files import TableFolder

FIELDS = ("pincode", "amount")


def conflicts(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """The fields of each correction whose entity has changed them since, and to another value.

    A correction was made against the version that was valid at its
    ``updated_at`` (the base). A field is in conflict when its current value
    differs from the base's and from the correction's, nulls being equal. Before
    the first version, the base values are null. ``corrections`` has one row per
    id with ``amount`` as text; those without a time are left out. Both versions
    come out of one aggregation, so an id with very many versions needs no sort.
    """
    new = corrections.where("updated_at IS NOT NULL").select(
        "id", F.col("updated_at").alias("corrected_at"),
        F.struct("pincode", parse_amount(F.col("amount")).alias("amount")).alias("new"))
    new, _ = checked_broadcast(new)
    version = F.struct(*RAW_ORDER)
    versions = records.where("updated_at IS NOT NULL").join(new, "id").groupBy("id", "corrected_at", "new").agg(
        F.max(version).alias("current"), F.max(F.when(F.col("updated_at") <= F.col("corrected_at"), version)).alias("base"))

    def text(version: str, field: str):
        value = F.col(f"{version}.{field}")
        return decimal_text(value) if field == "amount" else value

    values = F.explode(F.array(*(F.struct(
        F.lit(field).alias("field"), *(text(v, field).alias(f"{v}_value") for v in ("base", "current", "new")))
        for field in FIELDS)))
    changed = ~F.col("current_value").eqNullSafe(F.col("base_value")) & ~F.col("current_value").eqNullSafe(F.col("new_value"))
    return versions.select("id", "corrected_at", F.col("current.updated_at").alias("changed_at"), values.alias("value")).select(
        "id", "value.*", "corrected_at", "changed_at").where(changed)


def correction_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicts of the whole correction feed, to be reviewed before it is merged."""
    tables = TableFolder(spark, tables_dir)
    return conflicts(tables.read("entity_records"), collapse_corrections(tables.read("entity_corrections")))


CORRECTION_CONFLICTS_SQL = f"""
WITH c AS ({CORRECTION_BATCH_SQL}),
h AS ({ENTITY_VERSION_HISTORY_SQL}),
v AS (
  SELECT c.id, c.updated_at AS corrected_at, n.valid_from AS changed_at,
         unnest(['pincode', 'amount']) AS field,
         unnest([b.pincode, CAST(b.amount AS VARCHAR)]) AS base_value,
         unnest([n.pincode, CAST(n.amount AS VARCHAR)]) AS current_value,
         unnest([c.pincode, CAST(c.amount AS VARCHAR)]) AS new_value
  FROM c JOIN h n ON n.id = c.id AND n.is_current
  LEFT JOIN h b ON b.id = c.id AND b.valid_from <= c.updated_at AND (b.valid_to > c.updated_at OR b.valid_to IS NULL)
  WHERE c.updated_at IS NOT NULL)
SELECT id, field, base_value, current_value, new_value, corrected_at, changed_at
FROM v WHERE current_value IS DISTINCT FROM base_value AND current_value IS DISTINCT FROM new_value
"""
