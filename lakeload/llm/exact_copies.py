"""Exact deduplication of documents, with very frequent texts handled apart.

A Misra-Gries summary names the few digests that may make up a large share of
all rows. Their winners are found by partial sums and broadcast, so that their
rows never meet in one task. All other digests are grouped by a plain shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.tables import if_small, stored, texts

#: A digest on more than this share of all rows counts as frequent; at most 1/share are broadcast.
FREQUENT_SHARE = 0.001

#: The same result in DuckDB SQL over the view ``documents``.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def exact_copies(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``keep_id`` (of the group's longest original
    text, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of
    the compared text. Null, empty and blank texts are one group. Rows that
    repeat a ``doc_id`` count as rows of their own and get the same answer. A
    null ``doc_id`` loses every tie. No documents give no rows.
    """
    text = F.col("text")
    digests = stored(texts(docs).select(
        "doc_id", F.char_length(text).alias("n"),
        F.sha2(F.translate(text, " \t\n\x0b\x0c\r", "").cast("binary"), 256).alias("text_sha256")), "digests")
    rank = F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    frequent = digests.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
               .agg(F.min(rank)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")))
    marked = digests.join(F.broadcast(stored(winners, "winners")), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rare = (marked.where("group_size IS NULL")
            .withColumn("keep_id", F.min(rank).over(same)["doc_id"])
            .withColumn("group_size", F.count("*").over(same)))
    return marked.where("group_size IS NOT NULL").unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that ``exact_copies`` keeps, with all their columns."""
    dropped = exact_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(if_small(stored(dropped, "dropped")), "doc_id", "left_anti").select(docs.columns)
