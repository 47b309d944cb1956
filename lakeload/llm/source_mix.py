"""Mix sources to target shares by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.tables import stored

#: Weights dealt to the sources in code-point order, again and again.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MOST_REPEATS = 3
#: Seeds that are tried for each source. A source takes the one that brings it nearest to its target.
SEEDS = 64


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``, from 0, in code-point order of the source; null comes last."""
    parts = stored(sources.repartitionByRange(F.col("source").isNull(), F.col("source"))
                   .sortWithinPartitions(F.col("source").isNull(), "source")
                   .withColumn("row", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("row", 33)
    before = parts.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return parts.join(F.broadcast(before), part == F.col("part")).select(
        "source", "source_size", (F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Share out all words among the sources by weight.

    ``sizes`` has ``source`` and ``source_size``. No target exceeds ``most``
    times its source's size: what is above goes to the others by weight, until
    none is above. Returns ``source``, ``source_size`` and ``target`` (double).
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    table = stored(_numbered(sizes).select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    cap = F.col("source_size") * float(most)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight; rises as full sources pass their excess on
    while True:
        full = cap <= F.col("weight") * level
        taken, rest = table.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        now = (total - (taken or 0.0)) / rest if rest else level
        if now <= level:
            break
        level = now
    return table.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def repeats(docs: DataFrame, weights: tuple = WEIGHTS, most: float = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """How often each document goes into the mix.

    A source's rate is its target over its size. Each document is taken
    floor(rate) times, and once more if a number drawn from a hash of its id and
    the source's seed is below the fraction; the draw is the same in every run.
    One pass sums up what each of ``seeds`` seeds would take, since a single draw
    misses the target of a source with few or very unequal documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``. Null
    and blank texts have size 0; null is a source of its own. Equal ids draw
    alike. A mix without words takes nothing.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    counted = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole")), "rates")

    def drawn(seed: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / float(1 << 52) < F.col("part")

    def with_source(others: DataFrame) -> DataFrame:
        return counted.join(others.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    sums = with_source(targets).groupBy("source").agg(
        F.array(*(F.sum(F.when(drawn(F.lit(seed)), F.col("size")).otherwise(0)) for seed in range(seeds))).alias("extra"))
    off = F.transform("extra", lambda extra, seed: F.struct(
        F.abs(F.col("whole") * F.col("source_size") + extra - F.col("target")).alias("off"), seed.alias("seed")))
    chosen = stored(targets.join(sums.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                    .select("source", "source_size", "target", "whole", "part", F.array_min(off)["seed"].alias("seed")), "seeds")
    return with_source(chosen).select("doc_id", "source", "size", "source_size", "target",
                                      (F.col("whole") + drawn(F.col("seed")).cast("long")).alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as ``repeats`` says, all columns."""
    plan = repeats(docs, **settings).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    name = "copies"
    while name in docs.columns:
        name += "_"
    joined = docs.join(plan.withColumnRenamed("copies", name), "doc_id")
    return joined.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name)))).select(docs.columns)
