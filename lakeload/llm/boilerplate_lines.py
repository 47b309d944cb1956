"""Remove boilerplate: lines that occur on many different sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import stored, texts

#: A line on at least this many sites is boilerplate.
LEAST_SITES = 10
#: Log2 of the number of registers of each line's sketch.
SKETCH_BITS = 10


def boilerplate(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The ``line`` hashes found on at least ``least_sites`` distinct sites.

    ``lines`` has ``line`` and ``site``. Lines seen often enough get a
    HyperLogLog sketch of their sites; sketches merge before and after the
    shuffle, so that a line on a third of all pages stays small. Where the
    estimate lies within four standard errors of the limit, the sites are
    counted exactly.
    """
    often = lines.groupBy("line").count().where(F.col("count") >= least_sites).select("line")
    seen = lines.join(stored(often, "often"), "line", "left_semi")
    spread = stored(seen.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "spread")
    margin = max(1.0, 4 * 1.04 / 2 ** (SKETCH_BITS / 2) * least_sites)
    close = spread.where(F.abs(F.col("sites") - least_sites) <= margin).select("line")
    exact = (lines.join(stored(close, "close"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= least_sites))
    return spread.where(F.col("sites") > least_sites + margin).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Each document's text without its boilerplate lines.

    Lines end at a line feed and are compared without blanks around them; blank
    lines always stay. ``docs`` has ``doc_id`` (unique), ``text`` and the site
    column, in which null is one site of its own. Returns ``doc_id``,
    ``n_lines``, ``n_removed`` and the remaining ``text``; a null text counts as
    empty, and a text of boilerplate alone becomes empty.
    """
    docs = texts(docs, F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"))
    split = F.split("text", "\n", -1)
    lines = stored(docs.select("doc_id", "site", F.posexplode(split).alias("at", "line"))
                   .where("trim(line) <> ''")
                   .select("doc_id", "site", "at", F.xxhash64(F.trim("line")).alias("line")), "lines")
    common = stored(boilerplate(lines.select("line", "site"), least_sites), "boilerplate")
    removed = stored(lines.join(common, "line").groupBy("doc_id").agg(F.collect_list("at").alias("gone")), "removed")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.filter(split, lambda line, at: ~F.array_contains(gone, at))
    return docs.join(removed, "doc_id", "left").select(
        "doc_id", F.size(split).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_removed"),
        F.array_join(kept, "\n").alias("text"))
