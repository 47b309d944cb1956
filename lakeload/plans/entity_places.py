"""One place per postal code, and the correction of entity rows that name another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import strip_space
from lakeload.operators.changes import CHANGE, ChangeTable
from lakeload.operators.join import checked_broadcast
from lakeload.operators.tables import VersionedTable
from lakeload.plans.entities import DIMENSION_ATTRS, INGEST_ENTITIES_MERGE_FULL_SQL, choose_latest, enrich_records
from lakeload.session import new_run_dir
from lakeload.sources.files import TableFolder

PLACES_NAME = "lake.postal_places"
TARGET_NAME = "lake.entities_by_place"


def postal_places(postal: DataFrame) -> DataFrame:
    """The place (``district``, ``statename``) that most offices of a pincode name.

    Spellings that differ in case or outer white space count together, and exact
    repeats of a row count once. Offices without a district or state only count
    where no office of the code has both. Ties go to the greater place. Of the
    spellings of a place, the greatest is kept, which prefers 'Velmo' to 'VELMO'.
    """
    place = {c: F.nullif(strip_space(F.col(c)), F.lit("")) for c in DIMENSION_ATTRS}
    compared = [F.lower(spelling).alias(f"{c}_compared") for c, spelling in place.items()]
    votes = postal.where("pincode IS NOT NULL").distinct().groupBy("pincode", *compared).agg(
        F.count("*").alias("n"), *(F.max(spelling).alias(c) for c, spelling in place.items()))
    complete = F.col("district").isNotNull() & F.col("statename").isNotNull()
    best = F.max(F.struct(complete, "n", *(f"{c}_compared" for c in place), *place))
    return votes.groupBy("pincode").agg(best.alias("best")).select("pincode", *(f"best.{c}" for c in place))


def repair_places(table: ChangeTable, places: DataFrame, run_date=None) -> DataFrame:
    """Give the rows of ``table`` the place of their pincode, and return the changed ones.

    Only these rows are written, as a load of their own, so that a second run
    finds and writes nothing. Rows whose pincode has no place stay as they are.
    The result has the key, ``pincode``, and both places (``old_district`` ...).
    """
    place, _ = checked_broadcast(places.select("pincode", *(F.col(c).alias(f"new_{c}") for c in DIMENSION_ATTRS)))
    same = F.lit(True)
    for c in DIMENSION_ATTRS:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    path = new_run_dir(table.spark, "misplaced-entities")
    table.current().join(place, "pincode").where(~same).write.parquet(path)
    wrong = table.spark.read.parquet(path)
    table.append(wrong.withColumns({c: F.col(f"new_{c}") for c in DIMENSION_ATTRS} | {CHANGE: F.lit("update")}), run_date)
    return wrong.select(*table.keys, "pincode", *(F.col(c).alias(f"old_{c}") for c in DIMENSION_ATTRS),
                        *(F.col(f"new_{c}").alias(c) for c in DIMENSION_ATTRS))


def repair_entity_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the entity table, reduce the postal master to one place per code, and return the rows that this corrects."""
    tables = TableFolder(spark, tables_dir)
    postal = tables.read("pincode_master")
    latest = choose_latest(enrich_records(tables.read("entity_records"), postal))
    table = ChangeTable(spark, new_run_dir(spark, "entities-by-place"), ["id"], latest.schema)
    table.append(latest.withColumn(CHANGE, F.lit("insert")))
    places = VersionedTable(spark, new_run_dir(spark, "postal-places"), PLACES_NAME)
    places.write_version(postal_places(postal))
    places.publish()
    repaired = repair_places(table, places.read())
    if table.loads():
        table.publish(TARGET_NAME)
    return repaired


REPAIR_ENTITY_PLACES_SQL = r"""
WITH offices AS (
  SELECT pincode, nullif(regexp_replace(district, '^\s+|\s+$', '', 'g'), '') AS district,
         nullif(regexp_replace(statename, '^\s+|\s+$', '', 'g'), '') AS statename
  FROM (SELECT DISTINCT * FROM pincode_master)),
votes AS (
  SELECT pincode, lower(district) AS d, lower(statename) AS s, count(*) AS n,
         max(district) AS district, max(statename) AS statename
  FROM offices GROUP BY pincode, lower(district), lower(statename)),
places AS (
  SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY pincode
    ORDER BY d IS NOT NULL AND s IS NOT NULL DESC, n DESC, d DESC NULLS LAST, s DESC NULLS LAST) = 1)
SELECT e.id, pincode, e.district AS old_district, e.statename AS old_statename, p.district, p.statename
FROM (""" + INGEST_ENTITIES_MERGE_FULL_SQL + r""") e JOIN places p USING (pincode)
WHERE e.district IS DISTINCT FROM p.district OR e.statename IS DISTINCT FROM p.statename
"""
