"""Identify the language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.bytesets import runs
from lakeload.llm.tables import stored, texts

#: Hashed three-byte sequences.
FEATURES = 4096
#: Texts per language that the centroids are fitted on, about.
FIT_TEXTS = 2000
CENTROIDS = 4
#: Below this cosine a text is too far from every centroid.
LEAST_COSINE = 0.25
_TEXTS_AT_A_TIME = 256


def frequencies(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte sequences, a row per text, in small blocks."""
    for first in range(0, len(column), _TEXTS_AT_A_TIME):
        for start, end, data, offsets in runs(column.slice(first, _TEXTS_AT_A_TIME)):
            data = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(np.uint32)
            data, second, third = data[:-2], data[1:-1].copy(), data[2:].copy()
            last = offsets[1:][np.diff(offsets) > 0] - 1
            second[last] = third[last] = third[last - 1] = 32  # blanks follow a text, not the next one
            grams = data | second << np.uint32(8) | third << np.uint32(16)
            grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
            row = np.repeat(np.arange(end - start, dtype=np.int64) * FEATURES, np.diff(offsets))
            yield np.bincount(row + grams, minlength=(end - start) * FEATURES).reshape(end - start, FEATURES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without sequences stays zero."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced first centres."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class LanguageModel:
    """Centroids of each learned language, and the weights of the sequences."""

    def __init__(self, languages: list[str], centroids: np.ndarray, idf: np.ndarray):
        self.languages, self.centroids, self.idf = languages, centroids, idf

    def predict(self, docs: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
        """The nearest language of each whole text.

        Returns ``doc_id``, ``nearest`` (a learned language), ``score`` (the
        cosine, 0 to 1) and ``accepted``: whether a centroid is near enough. A
        text that is null or has no letter has no nearest language and score 0.
        """
        languages, centroids, idf = np.array(self.languages, object), self.centroids, self.idf

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, scores = [np.zeros(0, object)], [np.zeros(0)]
                for counts in frequencies(batch.column("text")):
                    close = weighted(counts, idf) @ centroids.T
                    names.append(languages[close.argmax(axis=1)])
                    scores.append(np.clip(close.max(axis=1), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(names), pa.string()),
                     pa.array(np.concatenate(scores).astype(np.float64)), batch.column("letters")],
                    ["doc_id", "nearest", "score", "letters"])

        rows = texts(docs).select("doc_id", F.lower("text").alias("text"), F.expr(r"text RLIKE r'\p{L}'").alias("letters"))
        found = rows.mapInArrow(nearest, "doc_id long, nearest string, score double, letters boolean")
        score = F.when(F.col("letters"), F.col("score")).otherwise(0.0)
        return found.select("doc_id", F.when(F.col("letters"), F.col("nearest")).alias("nearest"), score.alias("score"),
                            (F.col("letters") & (score >= least_cosine)).alias("accepted"))


def fit_languages(docs: DataFrame, fit_texts: int = FIT_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn languages from ``docs`` with ``doc_id``, ``text`` and ``lang``.

    A sample by hash of about ``fit_texts`` texts per language bounds the fit;
    rows without a text or language are passed over. Each language's texts are
    clustered on their own, and only the centroids reach the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").alias("lang"))
    shares = stored(labelled.groupBy("lang").agg((F.lit(float(fit_texts)) / F.count("*")).alias("share")), "languages")
    draw = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = stored(labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
                    .select("lang", F.lower("text").alias("text")), "language-sample")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for counts in frequencies(batch.column("text")):
                seen += (counts > 0).sum(axis=0)
                total += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[total, seen])], ["gram", "n"])

    seen = dict(sample.mapInArrow(spread, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect())
    if not seen.get(-1):
        raise ValueError("no labelled texts to learn languages from")
    idf = np.log((1 + seen[-1]) / (1 + np.array([seen[i] for i in range(FEATURES)]))) + 0.1

    def centres(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([weighted(x, idf).astype(np.float32) for x in frequencies(pa.array(group["text"]))])
        return pd.DataFrame({"lang": key[0], "centre": list(cluster(vectors, centroids).astype(np.float64))})

    found = sorted(tuple(row) for row in
                   sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<double>").collect())
    return LanguageModel([lang for lang, _ in found], np.array([centre for _, centre in found]), idf)
