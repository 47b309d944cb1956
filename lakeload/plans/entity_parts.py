"""The entity table and its correction feed, stored in matching parts by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.clustered import part_of, write_clustered
from lakeload.plans.entities import choose_latest, enrich_records
from lakeload.sources.files import TableFolder

PARTS = 10
ENTITIES_NAME, CORRECTIONS_NAME = "lake.entities_in_parts", "lake.corrections_in_parts"


def part_counts(entities: DataFrame, corrections: DataFrame, parts: int) -> DataFrame:
    """Rows of both clustered tables in each part, and the entities that have a correction."""
    per_id = corrections.groupBy("id").agg(F.count("*").alias("n"))
    both = entities.select("id", F.lit(1).alias("entity")).join(per_id, "id", "full")
    counted = both.groupBy(part_of("id", parts).alias("part")).agg(
        F.count("entity").alias("n_entities"), F.sum("n").alias("n_corrections"),
        F.count_if(F.col("entity").isNotNull() & F.col("n").isNotNull()).alias("n_corrected"))
    every = entities.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(counted, "part", "left").na.fill(0)


def cluster_entities_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both tables in ten parts by id and count what each part holds."""
    tables = TableFolder(spark, tables_dir)
    latest = choose_latest(enrich_records(tables.read("entity_records"), tables.read("pincode_master")))
    entities = write_clustered(latest, "id", PARTS, ENTITIES_NAME)
    corrections = write_clustered(tables.read("entity_corrections").where("id IS NOT NULL"), "id", PARTS, CORRECTIONS_NAME)
    return part_counts(entities, corrections, PARTS)
