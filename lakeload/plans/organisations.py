"""Organisations file: text-preserving reads, publishing as a catalog table,
SQL-callable functions over it, zipped-CSV round trips, profiling reports and
the export to time-ordered serving files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.sql import (
    LookupFunction,
    register_reverse_text,
    register_split_website,
    register_split_website_rows,
)
from lakeload.functions.text import strip_space, website_host
from lakeload.functions.times import epoch_millis_of_second
from lakeload.operators.audit import duplicate_keys, observed
from lakeload.operators.tables import VersionedTable, ensure_database, save_as_managed_table
from lakeload.session import new_run_dir, work_dir
from lakeload.sources import zipcsv
from lakeload.sources.files import ORGANISATION_COLUMNS, TableFolder, read_csv_inferred, read_csv_text

# The serving schema: nine text dimensions in declared order, then the
# epoch-millisecond time column.
SERVING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORGANISATION_COLUMNS]
    + [T.StructField("event_time", T.LongType())])

# Default load instant of the export job (UTC); pass as_of=None for now.
EXPORT_AS_OF = dt.datetime(2024, 4, 1, 6, 30, 15, 750000, tzinfo=dt.timezone.utc)

PUBLISHED_TABLE = "lake.organisations"


def _orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("organisations")


# --------------------------------------------------------------------------
# SQL-callable functions
# --------------------------------------------------------------------------
def lookup_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation Index mapped through the code dictionary by a typed SQL
    function (missing or null codes map to 0); rows mapping to 0 dropped."""
    t = TableFolder(spark, tables_dir)
    fn = LookupFunction(spark, "lookup_code", default=0).register(t.read("lookup_codes"))
    return spark.sql(
        f"SELECT Index, mapped FROM (SELECT Index, {fn}(Index) AS mapped FROM {{orgs}}) "
        "WHERE mapped <> 0",
        orgs=t.read("organisations").select("Index"))


LOOKUP_CODES_REPORT_SQL = """
SELECT o.Index, CAST(l.value AS INTEGER) AS mapped
FROM organisations o JOIN lookup_codes l ON o.Index = l.code WHERE l.value <> 0
"""


def reverse_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions reversed by code point through a SQL function."""
    fn = register_reverse_text(spark)
    return spark.sql(f"SELECT Index, {fn}(Description) AS reversed FROM {{orgs}}",
                     orgs=_orgs(spark, tables_dir).select("Index", "Description"))


REVERSE_TEXT_SQL = "SELECT Index, reverse(Description) AS reversed FROM organisations"


def split_website_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each website split into protocol and the rest by a table function
    applied per row (LATERAL)."""
    fn = register_split_website(spark)
    return spark.sql(
        f"SELECT o.Index, o.Website, s.protocol, s.url FROM {{orgs}} o, LATERAL {fn}(o.Website) s",
        orgs=_orgs(spark, tables_dir).select("Index", "Website"))


def split_website_protocol_table_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same split with the whole table passed to an Arrow table function."""
    fn = register_split_website_rows(spark)
    return spark.sql(f"SELECT Index, Website, protocol, url FROM {fn}(TABLE({{orgs}}))",
                     orgs=_orgs(spark, tables_dir).select("Index", "Website"))


SPLIT_WEBSITE_PROTOCOL_SQL = """
SELECT Index, Website,
  CASE WHEN Website IS NULL OR Website = '' OR strpos(Website, '://') = 0 THEN ''
       ELSE substr(Website, 1, strpos(Website, '://') - 1) END AS protocol,
  CASE WHEN Website IS NULL OR Website = '' THEN ''
       WHEN strpos(Website, '://') = 0 THEN Website
       ELSE substr(Website, strpos(Website, '://') + 3) END AS url
FROM organisations
"""


# --------------------------------------------------------------------------
# profiling reports
# --------------------------------------------------------------------------
def website_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations per normalised website host."""
    orgs = _orgs(spark, tables_dir).where(F.col("Website").isNotNull())
    hosts = orgs.select(website_host(F.col("Website")).alias("host"), "Index").where(F.col("host") != "")
    return hosts.groupBy("host").agg(F.countDistinct("Index").alias("n_orgs"))


WEBSITE_HOST_COUNTS_SQL = """
SELECT host, count(DISTINCT Index) AS n_orgs FROM (
  SELECT Index, regexp_replace(lower(regexp_extract(
           CASE WHEN strpos(t, '://') > 0 THEN substr(t, strpos(t, '://') + 3) ELSE t END,
           '^([^/?#]*)', 1)), '^www\\.', '') AS host
  FROM (SELECT Index, regexp_replace(Website, '^\\s+|\\s+$', '', 'g') AS t
        FROM organisations WHERE Website IS NOT NULL))
WHERE host <> '' GROUP BY host
"""


def organisation_profile_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: organisations, industries, employees and earliest
    founding year, from the raw text fields over distinct rows."""
    # Rows sharing an Index are copies, so distinct rows are distinct
    # combinations of the columns used here; only those are shuffled.
    rows = _orgs(spark, tables_dir).select(
        "Country", "Index", "Industry", "Numberofemployees", "Founded").dropDuplicates()
    employees = F.regexp_replace(strip_space(F.col("Numberofemployees")), ",", "")
    founded = strip_space(F.col("Founded"))
    prepared = rows.select(
        "Country", "Index", "Industry",
        F.when(employees.rlike(r"^[0-9]+$"), employees.try_cast("bigint")).alias("_emp"),
        F.when(founded.rlike(r"^[0-9]{4}$"), founded.cast("int")).alias("_founded"))
    return prepared.groupBy("Country").agg(
        F.countDistinct("Index").alias("n_orgs"),
        F.countDistinct("Industry").alias("n_industries"),
        F.sum("_emp").cast("bigint").alias("employees_total"),
        F.min("_founded").alias("first_founded"))


ORGANISATION_PROFILE_BY_COUNTRY_SQL = """
SELECT Country, count(DISTINCT Index) AS n_orgs, count(DISTINCT Industry) AS n_industries,
  sum(CASE WHEN regexp_matches(e, '^[0-9]+$') THEN TRY_CAST(e AS BIGINT) END)::BIGINT AS employees_total,
  min(CASE WHEN regexp_matches(f, '^[0-9]{4}$') THEN CAST(f AS INTEGER) END) AS first_founded
FROM (SELECT DISTINCT *, replace(regexp_replace(Numberofemployees, '^\\s+|\\s+$', '', 'g'), ',', '') AS e,
             regexp_replace(Founded, '^\\s+|\\s+$', '', 'g') AS f
      FROM organisations)
GROUP BY Country
"""


def organisation_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation Index values found on more than one row."""
    return duplicate_keys(_orgs(spark, tables_dir).select("Index"), ["Index"])


ORGANISATION_REPEATED_ROWS_SQL = """
SELECT Index, count(*) AS n FROM organisations GROUP BY Index HAVING count(*) > 1
"""


# --------------------------------------------------------------------------
# writes
# --------------------------------------------------------------------------
def write_with_counts(df: DataFrame, path: str) -> dict:
    """Write ``df`` as Parquet at ``path`` and return the row and non-null
    Index counts gathered by that same writing pass."""
    tagged, obs = observed(df, f"org-counts-{uuid.uuid4().hex[:8]}",
                           n_rows=F.count(F.lit(1)), n_index=F.count("Index"))
    tagged.write.mode("errorifexists").parquet(path)
    return obs.get


def observed_index_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and non-null Index values counted while the rows are written."""
    counts = write_with_counts(_orgs(spark, tables_dir), f"{new_run_dir(spark, 'organisations')}/rows")
    return spark.createDataFrame([(int(counts["n_rows"]), int(counts["n_index"]))],
                                 "n_rows BIGINT, n_index BIGINT")


OBSERVED_INDEX_COUNT_SQL = "SELECT count(*) AS n_rows, count(Index) AS n_index FROM organisations"


def write_zip_csv(df: DataFrame, path: str, mode: str = "overwrite", archives: int | None = None) -> None:
    """Write ``df`` as zipped CSV archives, one per write partition."""
    zipcsv.register(df.sparkSession)
    out = df.repartition(archives) if archives else df
    out.write.format(zipcsv.FORMAT_NAME).mode(mode).save(path)


def read_zip_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of zipped CSV archives as text columns."""
    zipcsv.register(spark)
    reader = spark.read.format(zipcsv.FORMAT_NAME)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def zip_csv_roundtrip(spark: SparkSession, tables_dir: str, archives: int | None = None) -> DataFrame:
    """Organisations written as zipped CSV archives (one per write partition;
    ``archives`` re-spreads the rows first) and read back."""
    path = f"{new_run_dir(spark, 'organisations-zip')}/archives"
    write_zip_csv(_orgs(spark, tables_dir), path, "overwrite", archives)
    return read_zip_csv(spark, path)


ZIP_CSV_ROUNDTRIP_SQL = "SELECT * FROM organisations"


def conform_to_serving(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Shape rows to the serving schema: declared dimensions as text in
    declared order (absent ones null) plus ``event_time``, the load instant
    in epoch milliseconds truncated to whole seconds."""
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in SERVING_SCHEMA.fields if f.name != "event_time"]
    return df.select(*cols, epoch_millis_of_second(as_of).alias("event_time"))


class SegmentExport:
    """Time-ordered Parquet export of a serving table.

    Each export is a new version: rows are range-partitioned on the time
    column and then on ``spread_col``, and sorted within files. Files of one load,
    whose rows all carry one instant, so share that instant and nothing more.
    The previous export stays readable until the new one commits.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "serving.organisations"):
        self.table = VersionedTable(spark, root, name)

    def export(self, df: DataFrame, time_col: str = "event_time", segments: int | None = None,
               spread_col: str = "Index") -> int:
        """Write and publish the next version and, as ``<name>_files``, its file listing."""
        by = [time_col, spread_col]
        ordered = df.repartitionByRange(segments, *by) if segments else df.repartitionByRange(*by)
        version = self.table.write_version(ordered.sortWithinPartitions(*by))
        self.table.publish()
        files = self.table.side_table("files")
        files.write_version(self.listing(time_col))
        files.publish()
        return version

    def rows(self) -> DataFrame:
        return self.table.read()

    def listing(self, time_col: str = "event_time") -> DataFrame:
        """One row per file of the current export: rows and time range."""
        df = self.table.read()
        return (df.select(F.col("_metadata.file_name").alias("file_name"), time_col)
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.min(time_col).alias("min_time"),
                                          F.max(time_col).alias("max_time")))


def export_organisation_segments(spark: SparkSession, tables_dir: str,
                                 as_of: dt.datetime | None = EXPORT_AS_OF) -> DataFrame:
    """Organisations shaped to the serving schema and exported as
    time-ordered Parquet files that replace the last export; returns the exported rows."""
    export = SegmentExport(spark, work_dir(spark, "serving-organisations"))
    export.export(conform_to_serving(_orgs(spark, tables_dir), as_of))
    return export.rows()


EXPORT_ORGANISATION_SEGMENTS_SQL = (
    "SELECT Index, OrganizationId, Name, Website, Country, Description, Founded, Industry, "
    "Numberofemployees, CAST(1711953015000 AS BIGINT) AS event_time FROM organisations")


def partition_sequence(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Rows tagged with the partition that processed them and a sequence
    number 1..n within that partition.

    The sequence comes from ``monotonically_increasing_id``, whose low 33 bits
    count records within a partition. The rows are first spread evenly over
    ``partitions``, by default as many as the cluster has cores. The
    per-partition counts are ``groupBy("partition_id").count()`` over it.
    """
    rows = _orgs(spark, tables_dir).select("Index").repartition(partitions or spark.sparkContext.defaultParallelism)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select(F.spark_partition_id().alias("partition_id"),
                       (within + F.lit(1)).alias("seq"), "Index")


# --------------------------------------------------------------------------
# CSV input (the file itself is written by the caller)
# --------------------------------------------------------------------------
def publish_csv(spark: SparkSession, csv_path: str, name: str = PUBLISHED_TABLE,
                view: str = "organisations_csv") -> tuple[DataFrame, int, DataFrame]:
    """Read a headered CSV as text, expose it as a temporary view, replace
    the managed table ``name`` with it and list the catalog.

    Returns the published table, the input row count and the table listing.
    When the table's database does not exist yet it is created under the
    shared work folder, in a location owned by this application, so a
    catalog that ends with the session never meets an orphaned folder.
    """
    rows = read_csv_text(spark, csv_path)
    rows.createOrReplaceTempView(view)
    n_input = spark.table(view).count()
    if "." in name:
        ensure_database(spark, name.rsplit(".", 1)[0])
    save_as_managed_table(spark, spark.table(view), name)
    db = name.rsplit(".", 1)[0] if "." in name else None
    listing = spark.sql(f"SHOW TABLES IN {db}" if db else "SHOW TABLES")
    return spark.table(name), n_input, listing


def scan_csv_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """A headered CSV with a type inferred for each column."""
    return read_csv_inferred(spark, csv_path)


PUBLISH_CSV_TABLE_SQL = "SELECT * FROM organisations"
