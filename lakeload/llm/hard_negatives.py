"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Vectors are compared in blocks of queries and rows. Each row keeps its angles to
a few reference directions. By the triangle inequality these bound the angle
between a query and a run of similar rows, and with the norms their scores. Only
runs whose bounds reach a query's window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.tables import stored

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Reference directions, taken from the rows first in hash order.
REFERENCES = 16
#: Rows and queries that are compared in one task, and rows that share one set of bounds.
PART_ROWS, PART_QUERIES, RUN_ROWS = 16_384, 8_192, 256
#: Above this, sums of doubles would round. Longer vectors are multiplied as Python integers.
_EXACT = 2.0 ** 53
#: Covers the rounding of angles, which is below a millionth.
_SLACK = 2e-6

_ROW = "vec_id long, label string, vector binary, norm double, angles binary"
_FOUND = "anchor_id long, owner long, vec_id long, score long"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column)).reshape(len(column), -1)


def _whole(embeddings: DataFrame, width: int, references: list) -> DataFrame:
    """Whole-number vectors of equal width, with norms and angles to the references."""
    def padded(vectors) -> np.ndarray:
        out = np.zeros((len(vectors), width))
        for row, vector in zip(out, vectors, strict=True):
            row[: len(vector)] = vector
        return np.floor(out * SCALE)

    def angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.nan_to_num(np.arccos(np.clip((vectors / norms[:, None]) @ directions.T, -1, 1)))

    directions = padded(references)
    norms = np.linalg.norm(directions, axis=1)
    directions = directions[norms > 0] / norms[norms > 0, None]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = padded(batch["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "label": batch["label"], "vector": [x.tobytes() for x in vectors],
                "norm": norms, "angles": [x.tobytes() for x in angles(vectors, norms, directions)]})

    return embeddings.mapInPandas(convert, _ROW)


def _scores(queries: np.ndarray, rows: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products, cut off at 2**53 on either side."""
    if longest < _EXACT:
        return queries @ rows.T
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in rows], object).T
    return np.clip(exact, -int(_EXACT), int(_EXACT)).astype(np.float64)


def _score_bounds(angles: np.ndarray, norms: np.ndarray, run_angles: np.ndarray, run_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each query can have with the rows of a run."""
    low, high = run_angles.min(axis=0, initial=np.pi), run_angles.max(axis=0, initial=0)
    near = np.maximum(low - angles, angles - high).max(axis=1, initial=0)
    far = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi)
    near, far = np.cos(near), np.cos(far)
    short, long = norms * run_norms.min(), norms * run_norms.max()
    slack = _SLACK * long + 1
    return np.where(far > 0, far * short, far * long) - slack, np.where(near > 0, near * long, near * short) + slack


def _best(rows: pd.DataFrame, queries: pd.DataFrame, same_label: bool, most: int) -> pd.DataFrame:
    """Each query's first rows within its window, by score and then by id."""
    if rows.empty or queries.empty:
        return pd.DataFrame(columns=["anchor_id", "owner", "vec_id", "score"])
    angles = _matrix(rows["angles"]) if len(rows["angles"].iat[0]) else np.zeros((len(rows), 0))
    if angles.shape[1]:  # runs of similar rows: by nearest reference, then by the angle to it
        order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
        rows, angles = rows.iloc[order], angles[order]
    label, _ = pd.factorize(pd.concat([rows["label"], queries["label"]]))
    label, of = label[: len(rows)], label[len(rows):]
    ids, norms, vectors = rows["vec_id"].to_numpy(np.int64), rows["norm"].to_numpy(), _matrix(rows["vector"])
    q_id, q_norms, q_vectors = queries["vec_id"].to_numpy(np.int64), queries["norm"].to_numpy(), _matrix(queries["vector"])
    q_angles = _matrix(queries["angles"]) if angles.shape[1] else np.zeros((len(queries), 0))
    least, limit = queries["least"].to_numpy(np.float64), queries["limit"].to_numpy(np.float64)

    runs = [slice(i, i + RUN_ROWS) for i in range(0, len(rows), RUN_ROWS)]
    bounds = [_score_bounds(q_angles, q_norms, angles[run], norms[run]) for run in runs]
    # the last of the rows found so far; another must come before it
    last, last_id = np.full(len(queries), -np.inf), np.full(len(queries), np.iinfo(np.int64).max)
    found = pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    for i in np.argsort([-high.mean() for _, high in bounds], kind="stable"):
        run, (low, high) = runs[i], bounds[i]
        asked = np.flatnonzero((high >= np.maximum(last, least)) & (low <= limit))
        if not len(asked):
            continue
        score = _scores(q_vectors[asked], vectors[run], q_norms[asked].max() * norms[run].max())
        fits = (label[run] == of[asked, None]) == same_label
        fits &= (ids[run] != q_id[asked, None]) & (score >= least[asked, None]) & (score <= limit[asked, None])
        fits &= (score > last[asked, None]) | (score == last[asked, None]) & (ids[run] < last_id[asked, None])
        if score.shape[1] > most:
            fits &= score >= np.partition(np.where(fits, score, -np.inf), -most, axis=1)[:, -most, None]
        query, row = np.nonzero(fits)
        if not len(query):
            continue
        found = pd.concat([found, pd.DataFrame({"query": asked[query], "vec_id": ids[run][row], "score": score[query, row]})])
        found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True], kind="stable")
        place = found.groupby("query").cumcount()
        full = found[place == most - 1]
        last[full["query"]], last_id[full["query"]] = full["score"], full["vec_id"]
        found = found[place < most]
    at = found["query"].to_numpy()
    return pd.DataFrame({"anchor_id": q_id[at], "owner": queries["owner"].to_numpy(np.int64)[at],
                         "vec_id": found["vec_id"], "score": found["score"].astype(np.int64)})


def _first(rows: DataFrame, queries: DataFrame, n_rows: int, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows of every query, with their ``rank``: blocks of queries meet parts of the rows."""
    parts, blocks = -(-n_rows // PART_ROWS), max(1, -(-queries.count() // PART_QUERIES))
    # both sides need keys of one type, or equal keys would go to different tasks
    dealt = (rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = dealt.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInPandas(
        lambda rows, queries: _best(rows, queries, same_label, most), _FOUND)
    order = Window.partitionBy("anchor_id", "owner").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchors: str, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Find hard negatives for each anchor and each of its nearest positives.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on its columns. A score is the inner product of two vectors whose
    components were multiplied by 256 and rounded down. An anchor's positives are
    its ``n_positives`` best other rows of its label. The negatives of a positive
    are the ``n_negatives`` best rows of other labels that score at most as high
    as it and at least ``least_percent`` of that. Ties go to smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector,
    or with null or non-finite components, take no part. A shorter vector counts
    as ending in zeros, and rows that repeat an anchor's id are the anchor itself.
    Scores beyond 2**53 count as 2**53. No anchors or no positives give no rows.
    """
    usable = embeddings.where(f"""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(CAST(x AS double)) < double('infinity'))""").select(
        "vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"),
        F.expr(anchors).alias("anchor"))
    n_rows, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = usable.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    rows = stored(_whole(usable, width or 1, [row["vector"] for row in sample]), "whole-vectors")
    wanted = usable.where("anchor").select("vec_id").distinct()
    asked = stored(rows.join(wanted, "vec_id", "left_semi").dropDuplicates(["vec_id"]), "anchors")
    free = {"owner": F.col("vec_id"), "least": F.lit(float("-inf")), "limit": F.lit(float("inf"))}
    n_rows = max(1, n_rows)
    positives = stored(_first(rows, asked.withColumns(free), n_rows, True, n_positives)
                       .select("anchor_id", F.col("vec_id").alias("owner"), F.col("score").alias("limit")), "positives")
    windows = stored(asked.join(positives, asked["vec_id"] == positives["anchor_id"]).drop("anchor_id")
                     .withColumn("least", F.expr(f"(limit * {least_percent} + 99) DIV 100")), "windows")
    negatives = _first(rows, windows, n_rows, False, n_negatives)
    return negatives.join(positives, ["anchor_id", "owner"]).select(
        "anchor_id", F.col("owner").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
