"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.boilerplate_lines import without_boilerplate
from lakeload.llm.collocations import collocations
from lakeload.llm.exact_copies import EXACT_COPIES_SQL as EXACT_COPIES_SQL
from lakeload.llm.exact_copies import exact_copies
from lakeload.llm.hard_negatives import hard_negatives
from lakeload.llm.language_id import fit_languages
from lakeload.llm.near_copies import near_copies
from lakeload.llm.packing import packed
from lakeload.llm.personal_data import personal_data
from lakeload.llm.quality import quality, trusted_documents
from lakeload.llm.repeated_passages import without_repeats
from lakeload.llm.source_mix import repeats
from lakeload.llm.tables import read_table
from lakeload.llm.token_counts import token_counts
from lakeload.llm.vector_groups import vector_groups


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return packed(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def source_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes from each document."""
    return repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return without_boilerplate(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = fit_languages(docs.where(~held_out)).predict(docs)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("nearest", F.lit("und")).alias("lang_pred"),
                        "score", "accepted")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and the verdict."""
    return quality(read_table(spark, tables_dir, "documents"), trusted_documents(read_table(spark, tables_dir, "labels")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four main kinds, their digest and all spans as text."""
    main = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *map(count, main),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(*main))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Every seventh takes the next label, as wrongly labelled rows would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings").withColumn("label", label), "vec_id % 100 = 0")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
