"""Versioned Parquet tables, staging and catalog publishing.

Plain Parquet cannot be updated in place, and Spark refuses to overwrite a
table while reading it. A keyed table is therefore a folder of immutable
versions (``v00000001``, ``v00000002``, ...). A load writes the next version
beside the current one; Spark's ``_SUCCESS`` marker is the commit, so a
failed or half-written load never becomes visible and the previous version
stays readable. Publishing repoints a catalog view at the newest committed
version, which also carries the newest schema.

A load into a table with ``keys`` may store only the rows that it changed; a
``_CHANGES`` marker in the version's folder says so. The table is then the newest row of each key over the last
full version and the changes after it, so small loads cost little however
large the table is. Now and then a load writes a full version again, which
keeps reads short.

One writer per table at a time; there is no transaction log.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.choose import pick_greatest

_VERSION = re.compile(r"^v(\d{8})$")
_CHANGES = "_CHANGES"
# Loads in a row that may store only their changes before one writes a full version.
CHANGES_IN_A_ROW = 12

# Bookkeeping columns a load stamps on every row it writes.
LOAD_ID = "_load_id"
LOAD_DATE = "_load_date"
META_COLUMNS = (LOAD_ID, LOAD_DATE)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (file metadata only)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


class VersionedTable:
    """A keyed table stored as immutable Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None, keys: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.keys = list(keys)
        # Committed versions never change, so what was found out about one is kept.
        self._chains: dict[int, list[int]] = {}
        self._schemas: dict[int, StructType] = {}

    # -- versions ---------------------------------------------------------
    def _versions(self) -> list[int]:
        """Every version with a folder, committed or not, newest first."""
        return sorted((int(m[1]) for name in list_names(self.spark, self.root) if (m := _VERSION.match(name))), reverse=True)

    def _has(self, version: int, marker: str) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/{marker}")

    def current_version(self) -> int | None:
        return next((v for v in self._versions() if self._has(v, "_SUCCESS")), None)

    def _parts(self, version: int) -> list[int]:
        """The versions whose folders make up ``version``, newest first: changes back to the last full version."""
        if version in self._chains:
            return self._chains[version]
        parts = [version]
        for v in self._versions():
            if not self._has(parts[-1], _CHANGES):
                break
            if v < version and self._has(v, "_SUCCESS"):
                parts.append(v)
        self._chains[version] = parts
        return parts

    def _rows_of(self, version: int) -> DataFrame:
        """Every row in the folders that make up ``version``. Files are opened for their schema only once."""
        known = self._schemas.get(version)
        reader = self.spark.read if known is None else self.spark.read.schema(known)
        rows = reader.parquet(*map(self.version_path, self._parts(version)))
        self._schemas[version] = rows.schema
        return rows

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    # -- reading ----------------------------------------------------------
    def read(self, schema: StructType | None = None, version: int | None = None,
             with_meta: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
        """The table at ``version`` (default: current). A missing table reads as
        empty with ``schema``. ``columns`` reads only the keys and these."""
        if version is None:
            version = self.current_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            df = self.spark.createDataFrame([], schema)
        else:
            df = self._rows_of(version)
            if len(self._parts(version)) > 1:
                if columns is not None:
                    df = df.select(*self.keys, *columns, LOAD_ID)
                df = pick_greatest(df, self.keys, [LOAD_ID])
        if columns is not None:
            return df.select(*self.keys, *columns)
        if not with_meta:
            df = df.drop(*[c for c in META_COLUMNS if c in df.columns])
        return df

    def stored(self, schema: StructType, version: int | None = None) -> DataFrame:
        """Every row of the last full version and of the changes after it, so
        also rows that a later change replaced."""
        version = version or self.current_version()
        return self.spark.createDataFrame([], schema) if version is None else self._rows_of(version)

    # -- writing ----------------------------------------------------------
    def next_version(self) -> int:
        """The number the next write will take (past any abandoned folder)."""
        return max(self._versions(), default=0) + 1

    def takes_changes(self, version: int | None = None) -> bool:
        """Whether the load after ``version`` (default: current) may store only its changes."""
        version = version or self.current_version()
        return bool(self.keys) and version is not None and len(self._parts(version)) <= CHANGES_IN_A_ROW

    def commit_changes(self, path: str, version: int) -> int:
        """Make a staged batch the table's ``version``. It holds one stamped row
        for each key that it inserts or replaces, with the table's columns."""
        before = self.current_version()
        write_text_file(self.spark, f"{path}/{_CHANGES}", "")
        self.move_staged(path, self.version_path(version))
        if before in self._schemas:
            self._schemas[version] = self._schemas[before]
        return version

    def upsert_rows(self, df: DataFrame, run_name: str, run_date=None) -> int:
        """Insert the rows of ``df``, or let them replace those with equal keys
        (null parts equal), and return their number. Keys must not repeat.

        Only these rows are written, except that every ``CHANGES_IN_A_ROW`` loads
        the table is also stored as a full version."""
        before, version = self.current_version(), self.next_version()
        path, rows = self.stage_rows(stamp_load(df, version, run_date), run_name)
        if rows == 0:
            return 0
        if before is None:
            self.commit_staged(path, version)
            return rows
        full = not self.takes_changes(before)
        self.commit_changes(path, version)
        if full:
            self.write_version(self.read(version=version, with_meta=True), version + 1)
        return rows

    def read_among(self, schema: StructType, keys: DataFrame) -> DataFrame:
        """The table's rows whose key is in ``keys`` (no null parts). The others are neither grouped nor sorted."""
        version = self.current_version()
        if version is None:
            return self.read(schema)
        rows = self._rows_of(version).join(keys.select(*self.keys), self.keys, "left_semi")
        newest = pick_greatest(rows, self.keys, [LOAD_ID]) if len(self._parts(version)) > 1 else rows
        return newest.drop(*META_COLUMNS)

    def write_version(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        The folder is new, so nothing earlier is touched; readers keep seeing
        the previous version until ``_SUCCESS`` lands.
        """
        version = version or self.next_version()
        write_counted(df, self.version_path(version))
        return version

    def write_version_counted(self, df: DataFrame, version: int) -> int:
        """Write ``df`` as ``version`` and return the rows written."""
        return write_counted(df, self.version_path(version))

    def stage(self, df: DataFrame, run_name: str) -> tuple[DataFrame, int]:
        """Materialise a pending batch under a per-run name and read it back,
        so that checks and the merge read fixed input and lineage is cut.
        Returns the staged frame and its row count (gathered while writing)."""
        path, rows = self.stage_rows(df, run_name)
        return self.spark.read.parquet(path), rows

    def stage_rows(self, df: DataFrame, run_name: str) -> tuple[str, int]:
        """Like ``stage``, but returns the folder, for a batch that is only moved."""
        path = f"{self.root}/_staging/{run_name}-{uuid.uuid4().hex[:8]}"
        return path, write_counted(df, path)

    def stage_version(self, df: DataFrame, version: int) -> tuple[str, int]:
        """Write ``df`` beside the table as a candidate for ``version``;
        returns its folder and row count. Nothing is visible until
        ``commit_staged``."""
        path = f"{self.root}/_staging/candidate-v{version:08d}-{uuid.uuid4().hex[:8]}"
        return path, write_counted(df, path)

    def commit_staged(self, path: str, version: int) -> int:
        """Make a staged candidate the table's ``version`` by renaming its
        folder into place (one metadata operation; the data is not copied)."""
        self.move_staged(path, self.version_path(version))
        return version

    def move_staged(self, path: str, to: str) -> None:
        """Rename a staged folder to ``to``, which must not exist yet."""
        fs, src = _fs(self.spark, path)
        dst = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
        if fs.exists(dst) or not fs.rename(src, dst):
            raise RuntimeError(f"could not commit {path} as {to}")

    def side_table(self, suffix: str) -> "VersionedTable":
        """A table stored next to this one (for example its rejects)."""
        name = f"{self.name}_{suffix}" if self.name else None
        return VersionedTable(self.spark, f"{self.root}__{suffix}", name)

    # -- catalog ------------------------------------------------------------
    def publish(self, name: str | None = None, version: int | None = None) -> str:
        """Point a catalog view at ``version`` (default: current) and return its name."""
        name = name or self.name
        version = version or self.current_version()
        if name is None or version is None:
            raise ValueError("nothing to publish")
        parts = self._parts(version)
        if len(parts) == 1:
            return publish_path(self.spark, name, self.version_path(version))
        rows = parquet_folder(f"{self.root}/v{{{','.join(f'{v:08d}' for v in parts)}}}")
        keys = ", ".join(f"`{k}`" for k in self.keys)
        return publish_query(self.spark, name, f"SELECT newest.* FROM (SELECT max_by(struct(*), {LOAD_ID}) AS newest"
                                               f" FROM {rows} GROUP BY {keys})")


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet into the new folder ``path`` and return the
    number of rows written, counted by the writing pass itself."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def ensure_database(spark: SparkSession, db: str) -> None:
    """Create database ``db`` when missing, located under the shared work
    folder in a place owned by this application (a catalog that ends with the
    session then never meets an orphaned managed-table folder)."""
    from lakeload.session import work_dir

    app = spark.sparkContext.applicationId
    location = work_dir(spark, f"warehouse-{app}", f"{db.replace('`', '')}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def publish_path(spark: SparkSession, name: str, path: str) -> str:
    """Expose the Parquet folder at ``path`` as the view ``name``.

    The view re-reads the folder's schema, so a load that added a column
    publishes it too.
    """
    return publish_query(spark, name, f"SELECT * FROM {parquet_folder(path)}")


def parquet_folder(path: str) -> str:
    """The Parquet folder at ``path`` as a table in SQL text."""
    return "parquet.`{}`".format(path.replace("`", "``"))


def publish_query(spark: SparkSession, name: str, query: str) -> str:
    """Expose a query as the view ``name``, which may have one, two or three
    parts; the database is created when missing."""
    spark.sql(f"CREATE OR REPLACE VIEW {catalog_name(spark, name)} AS {query}")
    return name


def catalog_name(spark: SparkSession, name: str) -> str:
    """``name`` with quoted parts, after creating its database when missing."""
    parts = [f"`{part}`" for part in name.split(".")]
    if len(parts) >= 2:
        ensure_database(spark, ".".join(parts[:-1]))
    return ".".join(parts)


def stamp_load(df: DataFrame, load_id: int, load_date=None) -> DataFrame:
    """Stamp the rows a load writes with its id and, optionally, its date."""
    out = df.withColumn(LOAD_ID, F.lit(load_id).cast("bigint"))
    date_col = F.lit(load_date).cast("date") if load_date is not None else F.lit(None).cast("date")
    return out.withColumn(LOAD_DATE, date_col)


def save_as_managed_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace a managed catalog table: drop it when present, then create it
    from the frame (CREATE TABLE ... AS SELECT)."""
    view = f"_ctas_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
