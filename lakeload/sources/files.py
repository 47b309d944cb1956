"""File readers with declared schemas and file lineage, and the table folder.

Pipelines declare their schemas: inference scans every file on each run, and
a field no record carries would otherwise make a nested reference fail.
Every landed row is tagged with the URI of the file it came from, taken from
the hidden ``_metadata.file_path`` column right after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("status", T.StringType()),
])

CORRECTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("kyc_status", T.StringType()),
])

TASK_LOG_SCHEMA = T.StructType([
    T.StructField("chan", T.StringType()),
    T.StructField("detail", T.StructType([
        T.StructField("detail", T.StructType([
            T.StructField("current_state", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("reason", T.StringType()),
        ])),
    ])),
    T.StructField("error_detail", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("ti", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Header names of the organisations file, in file order.
ORGANISATION_COLUMNS = ["Index", "OrganizationId", "Name", "Website", "Country",
                        "Description", "Founded", "Industry", "Numberofemployees"]

# Microsecond precision survives a JSON round trip only with an explicit format.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Landed files also hold times with a shorter fraction or none, with a blank for the 'T', or with 'Z'.
TIMESTAMP_NTZ_FORMS = "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSSSSS]['Z']"


def file_uri() -> Column:
    """The URI of the file a row was read from, with its characters as they are.

    Spark escapes blanks and the like in its URIs; a plus sign stands for itself.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def with_schema_field(schema: T.StructType, name: str) -> T.StructType:
    """``schema`` plus a text column ``name`` (when landed rows carry their
    file URI as a field)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType())])


def read_json_landing(spark: SparkSession, path: str | list[str], schema: T.StructType,
                      file_col: str = "source_file", lineage: bool = True, since=None) -> DataFrame:
    """JSON lines anywhere under ``path`` (host sub-folders included) with a
    declared schema.

    With ``lineage`` each row gets ``file_col`` = the URI of its file. Without
    it the rows must carry ``file_col`` themselves (declare it in ``schema``).
    Folder names such as ``dag_id=...`` are not read as partition columns.
    Files last modified before ``since`` are left out when the scan is planned,
    so they are never opened.
    """
    reader = (spark.read.schema(schema)
              .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMS)
              .option("recursiveFileLookup", "true")
              .option("mode", "PERMISSIVE"))
    df = reader.json(path)
    if since is not None:
        df = df.where(F.col("_metadata.file_modification_time") >= F.lit(since).cast("timestamp"))
    if lineage:
        df = df.withColumn(file_col, file_uri())
    return df


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files anywhere under ``root``: ``file_path``, ``arrived_at`` (last modified) and ``size_bytes``.

    Spark lists large folders on the executors. The files aren't opened, and
    their names aren't read as patterns.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
                        F.col("length").alias("size_bytes"))


def write_json_landing(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines the landing readers read back exactly."""
    (df.write.mode("errorifexists")
     .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
     .option("ignoreNullFields", "false")
     .json(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """CSV with a header, every column as text, values exactly as written.

    Quoted fields may hold commas, quotes and line breaks; an unquoted empty
    field is null and a quoted empty field is empty text. With ``columns``
    the schema is declared instead of taken from the header.
    """
    # The null marker is a field holding only NUL, so an unquoted empty field
    # stays null while a quoted empty one ("") reads as empty text.
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("nullValue", "\u0000")
              .option("escape", '"').option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", False))
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, letting the reader infer a type for each column
    (one extra pass over the data; for exploration, not pipelines)."""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').option("inferSchema", True).csv(path))


def write_csv_text(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write CSV with a header so that ``read_csv_text`` returns every value
    exactly: no trimming, null as an empty field, empty text as ``""``.
    ``files`` collapses the output to that many files."""
    out = df.coalesce(files) if files else df
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
