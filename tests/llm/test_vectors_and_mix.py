"""Embeddings that are hard to tell apart, and how near a mix comes to its targets. The vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakeload.llm.source_mix import repeats
from lakeload.llm.vector_groups import vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def _unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _recall(spark, offset: float) -> float:
    """Share of planted pairs of cosine 0.981 that are found among vectors with a common direction."""
    draw, n = np.random.default_rng(5), 3000
    base = _unit(_unit(draw.normal(size=(n, 64))) + offset * _unit(np.ones((1, 64))))
    away = draw.normal(size=(300, 64))
    away = _unit(away - (away * base[:300]).sum(axis=1, keepdims=True) * base[:300])
    vectors = np.vstack([base, 0.981 * base[:300] + np.sqrt(1 - 0.981 ** 2) * away])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: r.component_id for r in vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))
    assert len(links) >= 300
    return float(np.mean([found[a] == found[b] for a, b in links]))


def test_recall_on_spread_and_on_similar_vectors(spark):
    assert _recall(spark, 0.0) >= 0.9
    assert _recall(spark, 2.0) >= 0.9  # mean cosine of 0.8


def test_one_vector_one_direction_and_several_widths(spark):
    def groups(vectors):
        rows = [(i, v, 1) for i, v in enumerate(vectors)]
        return sorted(map(tuple, vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()))

    assert groups([[1.0, 2.0]]) == [(0, 0, 0, True)]
    assert groups([[1.0, 2.0], [2.0, 4.0], [1.0, 2.01]]) == [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]
    mixed = [[1.0, 0.0], [0.0, 1.0], [0.01, 1.0], [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0, 0.0]]
    assert groups(mixed) == [(0, 0, 0, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]


def test_each_source_comes_near_its_target(spark, sf001):
    plan = repeats(spark.read.parquet(f"{sf001}/documents.parquet"))
    taken = plan.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    rows = taken.collect()
    assert rows and all(abs(row.taken - row.target) <= 0.03 * row.target for row in rows)
