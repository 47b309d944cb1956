"""Zipped CSV as a named Spark data source (``format("zipped_csv")``).

Write: every write task produces one deflated archive holding one CSV member
(``data.csv``) with a header line, under a name that readers skip. On commit
the archives get their final names. Overwrite first notes which archives it
replaces; readers skip those, but the files stay, since this library removes
nothing that another run wrote.

Read: one task per archive. Every member of every other archive in the folder,
whoever put it there, is read once, skipping its header; empty members and marker files (names starting
with ``_`` or ``.``) are skipped. The schema is the header, all text, unless
one is given; an archive whose header differs fails with its name.

CSV text is encoded and parsed by Arrow a batch at a time. Null is written as
an empty unquoted field and empty text as ``""``, so both survive the round
trip, as do commas, quotes, line breaks and non-ASCII text.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StringType, StructField, StructType

FORMAT_NAME = "zipped_csv"
MEMBER_NAME = "data.csv"
# Files that list the archives an overwrite has replaced, one a line. An archive
# is known by name, size and time, so that a new one may take a replaced name.
REPLACED_PREFIX = "_replaced-"
# Largest CSV row Arrow must hold in one block (long descriptions, documents).
BLOCK_SIZE = 64 << 20


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if "://" in path or path.startswith("file:"):
        fs, root = pafs.FileSystem.from_uri(path)
    else:
        fs, root = pafs.LocalFileSystem(), path
    return fs, root.rstrip("/")


def _is_marker(name: str) -> bool:
    base = name.rsplit("/", 1)[-1]
    return base.startswith("_") or base.startswith(".")


def _current_archives(path: str) -> dict[str, str]:
    """Names of the archives that make up the table at ``path``, with what tells each from others of its name."""
    import pyarrow.fs as pafs

    fs, root = _filesystem(path)
    files = [e for e in fs.get_file_info(pafs.FileSelector(root)) if e.type == pafs.FileType.File]
    replaced = set()
    for e in files:
        if e.base_name.startswith(REPLACED_PREFIX):
            with fs.open_input_stream(f"{root}/{e.base_name}") as f:
                replaced.update(f.read().decode("utf-8").split("\n"))
    known = {e.base_name: f"{e.base_name}\t{e.size}\t{e.mtime_ns}" for e in files}
    return {name: mark for name, mark in sorted(known.items())
            if name.endswith(".zip") and not _is_marker(name) and mark not in replaced}


def list_archives(path: str) -> list[str]:
    """Archive names that make up the table at ``path``, in name order: all
    archives in the folder but those that an overwrite has replaced."""
    return list(_current_archives(path))


def _members(zf):
    for info in zf.infolist():
        if info.is_dir() or _is_marker(info.filename) or info.file_size == 0:
            continue
        yield info


def _read_header(zf, info) -> list[str] | None:
    import pyarrow.csv as pacsv

    with zf.open(info) as raw:
        reader = pacsv.open_csv(raw, read_options=pacsv.ReadOptions(block_size=BLOCK_SIZE),
                                parse_options=pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False))
        return list(reader.schema.names)


def archive_header(path: str, archive: str) -> list[str] | None:
    """Header names of the first non-empty member of ``archive``."""
    import zipfile

    fs, root = _filesystem(path)
    with fs.open_input_file(f"{root}/{archive}") as f, zipfile.ZipFile(f) as zf:
        for info in _members(zf):
            return _read_header(zf, info)
    return None


@dataclass
class ArchiveWritten(WriterCommitMessage):
    """What one write task produced."""
    archives: list = field(default_factory=list)


@dataclass
class ArchivePartition(InputPartition):
    archive: str


class ZippedCsvDataSource(DataSource):
    """``spark.read.format("zipped_csv").load(dir)`` and
    ``df.write.format("zipped_csv").mode(m).save(dir)``."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        path = self.options["path"]
        for archive in list_archives(path):
            header = archive_header(path, archive)
            if header:
                return StructType([StructField(c, StringType()) for c in header])
        raise ValueError(f"no archive with a CSV member under {path}")

    def reader(self, schema):
        return ZippedCsvReader(self.options["path"], schema)

    def writer(self, schema, overwrite):
        return ZippedCsvWriter(self.options["path"], schema, overwrite)


class ZippedCsvReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        return [ArchivePartition(a) for a in list_archives(self.path)]

    def read(self, partition):
        import zipfile

        import pyarrow as pa
        import pyarrow.csv as pacsv

        fs, root = _filesystem(self.path)
        string_types = {n: pa.string() for n in self.names}
        with fs.open_input_file(f"{root}/{partition.archive}") as f, zipfile.ZipFile(f) as zf:
            for info in _members(zf):
                with zf.open(info) as raw:
                    reader = pacsv.open_csv(
                        raw,
                        read_options=pacsv.ReadOptions(block_size=BLOCK_SIZE),
                        parse_options=pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                        convert_options=pacsv.ConvertOptions(
                            column_types=string_types, strings_can_be_null=True,
                            quoted_strings_can_be_null=False, null_values=[""]))
                    header = list(reader.schema.names)
                    if header != self.names:
                        raise ValueError(
                            f"archive {partition.archive} member {info.filename} has header "
                            f"{header}, expected {self.names}")
                    for batch in reader:
                        cols = [batch.column(i).cast(pa.string()) for i in range(len(self.names))]
                        yield pa.RecordBatch.from_arrays(cols, names=self.names)


class ZippedCsvWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType, overwrite: bool):
        self.path = path
        self.names = [f.name for f in schema.fields]
        self.overwrite = overwrite
        self.job = uuid.uuid4().hex[:12]

    def write(self, iterator):
        import zipfile

        import pyarrow as pa
        import pyarrow.csv as pacsv
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        name = f"part-{self.job}-{part:05d}-{attempt}.zip"
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        options = pacsv.WriteOptions(include_header=True, quoting_style="needed")
        with fs.open_output_stream(f"{root}/_{name}") as out, \
                zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as zf, \
                zf.open(MEMBER_NAME, "w", force_zip64=True) as member:
            writer = None
            for batch in iterator:
                cols = [batch.column(i).cast(pa.string()) for i in range(batch.num_columns)]
                text_batch = pa.RecordBatch.from_arrays(cols, names=self.names)
                if writer is None:
                    writer = pacsv.CSVWriter(member, text_batch.schema, write_options=options)
                writer.write_batch(text_batch)
            if writer is None:
                schema = pa.schema([(n, pa.string()) for n in self.names])
                writer = pacsv.CSVWriter(member, schema, write_options=options)
            writer.close()
        return ArchiveWritten([name])

    def commit(self, messages):
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        if self.overwrite and (old := _current_archives(self.path).values()):
            with fs.open_output_stream(f"{root}/{REPLACED_PREFIX}{self.job}") as out:
                out.write("\n".join(old).encode("utf-8"))
        for m in messages:
            for a in (m.archives if m is not None else []):
                fs.move(f"{root}/_{a}", f"{root}/{a}")

    def abort(self, messages):
        # Only archives this job wrote are removed; nothing else is touched.
        fs, root = _filesystem(self.path)
        for m in messages:
            for a in (m.archives if m is not None else []):
                try:
                    fs.delete_file(f"{root}/_{a}")
                except OSError:
                    pass


def register(spark: SparkSession) -> str:
    """Register the format with the session and return its name.

    The module is shipped to Python workers by value, so executors need no
    installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ZippedCsvDataSource)
    return FORMAT_NAME
