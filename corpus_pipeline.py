"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. Its result is written and read back, so that the
next stage starts from a table. All stages but the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.exact_copies import without_exact_copies
from lakeload.llm.near_copies import without_near_copies
from lakeload.llm.packing import packed
from lakeload.llm.quality import accepted_documents, trusted_documents
from lakeload.llm.queries import tokenizer_path
from lakeload.llm.source_mix import mixed
from lakeload.llm.tables import read_table, stored


def keep_well_written(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    return accepted_documents(docs, trusted_documents(read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and place it in sequences of equal length."""
    return packed(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_well_written),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
