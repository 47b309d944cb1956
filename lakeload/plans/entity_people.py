"""Ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalised_label
from lakeload.operators.components import connected_groups, hub_links
from lakeload.sources.files import TableFolder


def person_groups(records: DataFrame) -> DataFrame:
    """Group ids whose records share an email or a phone number, directly or through others.

    Emails are compared without outer white space and case, phone numbers by
    their digits. Null and empty values link nothing, and records without an id
    are left out. Returns ``id``, ``group_id`` (the smallest of the group) and
    ``group_size`` for each id.
    """
    email = F.concat(F.lit("email "), F.nullif(normalised_label(F.col("email")), F.lit("")))
    phone = F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")))
    records = records.where(F.col("id").isNotNull())
    contacts = records.select("id", F.explode(F.array(email, phone)).alias("contact"))
    groups = connected_groups(hub_links(contacts, "id", "contact"))
    grouped = records.select("id").distinct().join(groups, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("least", "id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "id", "group_id", "group_size")


def entity_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of all entity ids, old versions of their records included."""
    return person_groups(TableFolder(spark, tables_dir).read("entity_records").select("id", "email", "phone"))
