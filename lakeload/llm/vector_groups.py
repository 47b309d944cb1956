"""Group near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.components import components
from lakeload.llm.tables import stored

LEAST_COSINE = 0.98
#: Nearest pivots that describe a vector, and how many of them two vectors must share.
NEAREST, LEAST_SHARED = 10, 1
#: Pivots are two per square root of the vectors, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 8192
#: Pivots are at least this far apart, else a dense group would take many of them.
PIVOT_COSINE = 0.7
#: Vectors of an inverted list that are compared in one task, from each side.
BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep vectors with a direction, and give equal directions an equal key."""
    for batch in batches:
        rows = []
        for vec_id, label, vector in batch[["vec_id", "label", "embedding"]].itertuples(index=False):
            vector = np.asarray(vector, np.float64)
            if len(vector) and np.isfinite(vector).all() and vector.any():
                key = blake2b((_unit(vector[None])[0] + 0.0).tobytes(), digest_size=16).digest()
                rows.append((vec_id, label, key, vector))
        yield pd.DataFrame(rows, columns=["vec_id", "label", "key", "vector"])


def choose_pivots(classes: DataFrame, n_vectors: int) -> tuple[np.ndarray, np.ndarray]:
    """Reference points: a bounded sample by hash order, thinned to distant ones.

    Embeddings often share a main direction, which would make all of them close.
    So points are directions from the sample's mean, which is returned as well.
    """
    wanted = min(MOST_PIVOTS, max(FEWEST_PIVOTS, 2 * isqrt(n_vectors)))
    rows = classes.select("vector").orderBy(F.xxhash64("rep"), "rep").limit(2 * wanted).collect()
    widths = [len(row[0]) for row in rows]
    sample = _unit(np.array([row[0] for row in rows if len(row[0]) == max(widths, key=widths.count)]))
    mean = sample.mean(axis=0)
    apart = sample - mean
    apart = apart[np.linalg.norm(apart, axis=1) > 1e-6]
    chosen = np.zeros((0, sample.shape[1]))
    for vector in _unit(apart) if len(apart) else sample[:1]:
        if len(chosen) < wanted and (not len(chosen) or (chosen @ vector).max() < PIVOT_COSINE):
            chosen = np.vstack([chosen, vector])
    return chosen, mean


def _links(key: tuple, block: pd.DataFrame, least: float, least_shared: int) -> pd.DataFrame:
    """Links between the vectors of one inverted list, each owned by the first shared pivot."""
    _, pivot, one, other = key
    vectors = _unit(np.stack(block["vector"]).astype(np.float64))
    names, place = np.unique(np.stack(block["near"]), return_inverse=True)
    member = np.zeros((len(block), len(names)), np.float32)
    member[np.arange(len(block))[:, None], place.reshape(len(block), -1)] = 1
    earlier = member[:, names < pivot]
    link = (member @ member.T >= least_shared) & (earlier @ earlier.T == 0) & (vectors @ vectors.T >= least)
    np.fill_diagonal(link, False)
    if one != other:
        part = block["part"].to_numpy()
        link &= part[:, None] != part[None]
    rep = block["rep"].to_numpy()
    low, last = rep.copy(), None
    a, b = np.nonzero(link)
    while last is None or (low != last).any():  # least vector reached within the block
        last = low.copy()
        np.minimum.at(low, a, last[b])
    found = link.any(axis=1)
    return pd.DataFrame({"rep": rep, "links": link @ block["n"].to_numpy(), "low": low})[found]


def vector_groups(embeddings: DataFrame, least_cosine: float = LEAST_COSINE, nearest: int = NEAREST,
                  least_shared: int = LEAST_SHARED) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Every vector is described by its nearest pivots in order. An inverted list
    per label and pivot brings together vectors that share one; vectors that
    share enough are verified in double precision. Long lists are compared block
    by block. Vectors of one direction count as one until the end.

    ``embeddings`` has ``vec_id`` (unique), ``embedding`` and ``label``. Null,
    empty and zero vectors, vectors with null or non-finite numbers, and those
    without a label link with nothing; vectors of different width never link.
    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = stored(rows.where("label IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)")
                    .mapInPandas(_usable, f"vec_id long, label {rows.schema['label'].dataType.simpleString()},"
                                          " key binary, vector array<double>"), "vectors")
    classes = stored(usable.groupBy("label", "key").agg(
        F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("n"))
        .select("label", "key", F.col("first.vec_id").alias("rep"), "n", F.col("first.vector").alias("vector")), "directions")
    ids = embeddings.select("vec_id")
    n_classes = classes.count()
    if not n_classes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    pivots, mean = choose_pivots(classes, n_classes)
    nearest = min(nearest, len(pivots))

    @F.pandas_udf("array<int>")
    def near(batch: pd.Series) -> pd.Series:
        out = [[-len(vector)] for vector in batch]  # vectors of a rare width are one list
        fit = np.flatnonzero(batch.map(len) == pivots.shape[1])
        if len(fit):
            close = (_unit(np.stack(batch.iloc[fit])) - mean) @ pivots.T
            for i, order in zip(fit, np.argsort(-close, axis=1, kind="stable")[:, :nearest], strict=True):
                out[i] = order.tolist()
        return pd.Series(out, dtype=object)

    lists = stored(classes.select("label", "rep", "n", "vector", near("vector").alias("near")), "described")
    sizes = stored(lists.select("label", F.explode("near").alias("pivot")).groupBy("label", "pivot").agg(
        F.ceil(F.count("*") / BLOCK).alias("parts")), "lists")
    blocks = (lists.withColumn("pivot", F.explode("near")).join(sizes, ["label", "pivot"])
              .withColumn("part", F.pmod(F.xxhash64("rep"), "parts"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")}))
    found = stored(blocks.groupBy("label", "pivot", "one", "other").applyInPandas(
        lambda key, block: _links(key, block, least_cosine, least_shared), "rep long, links long, low long"), "found")
    groups = components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    linked = found.groupBy("rep").agg(F.sum("links").alias("links")).join(
        groups, F.col("rep") == F.col("node")).select("rep", "links", "component")
    members = (usable.select("vec_id", "label", "key").join(classes.select("label", "key", "rep", "n"), ["label", "key"])
               .join(stored(linked, "linked"), "rep", "left")
               .select("vec_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    out = ids.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
