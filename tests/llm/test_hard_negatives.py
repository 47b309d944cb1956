"""Hard negatives against all scores, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lakeload.llm import hard_negatives as module
from lakeload.llm.hard_negatives import _score_bounds, hard_negatives
from lakeload.llm.queries import embedding_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def _brute(rows, is_anchor, n=5):
    rows = [(i, [math.floor(float(np.float32(x)) * 256) for x in v], label) for i, v, label, *_ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [x for x in scores if x[2] == label][:n]:
            fits = [(i, -s) for s, i, other in scores if other != label and -80 * p <= -100 * s <= -100 * p][:n]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    centres = [[draw.gauss(0, 0.2) for _ in range(12)] for _ in range(6)]
    made = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(500)]
    made += [made[0]] * 60 + [[0.0] * 12, [0.0] * 12, [], [0.1] * 5, None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    made += [[3e6] * 12, [2e6] * 12]  # their scores need more than 53 bits
    draw.shuffle(made)
    return [(i, vector, None if i == 17 else draw.randrange(4), 0) for i, vector in enumerate(made)]


def test_equals_all_scores_in_several_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "PART_ROWS", 150)
    monkeypatch.setattr(module, "PART_QUERIES", 40)
    want = [(*row[:4], *(min(s, 2 ** 53) for s in row[4:])) for row in _brute(rows, lambda i: i % 9 == 0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # parts meet in tasks of their own
    try:
        got = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 9 = 0").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == want and len(want) > 500


def test_query_gives_every_seventh_row_the_next_label(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    turned = [(i, v, label if label is None or i % 7 else (label + 1) % 10) for i, v, label, _ in rows]
    got = embedding_hard_negatives(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == _brute(turned, lambda i: i % 100 == 0)


def test_no_rows_and_no_anchors(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(docs.limit(0), "true").count() == 0
    assert hard_negatives(docs, "false").count() == 0
    assert hard_negatives(docs.where("vec_id = 5"), "true").count() == 0


def test_bounds_hold_every_score():
    draw = np.random.default_rng(1)
    rows, queries, references = (np.floor(draw.normal(0, 40, (n, 8))) for n in (200, 50, 7))
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    norms, q_norms = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    angles, q_angles = np.arccos(rows @ references.T / norms[:, None]), np.arccos(queries @ references.T / q_norms[:, None])
    for run in (slice(0, 1), slice(3, 5), slice(0, 200)):
        low, high = _score_bounds(q_angles, q_norms, angles[run], norms[run])
        scores = queries @ rows[run].T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
