"""The model of trusted text behind the quality verdicts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeload.llm import quality as module
from lakeload.llm.quality import PairModel, encoded, quality


def made_texts(n: int) -> list[str]:
    """Made-up texts of frequent and rare words, none right after itself."""
    draw, out = random.Random(7), []
    for _ in range(n):
        words = [f"w{int(draw.paretovariate(0.6)) % 200}" for _ in range(40)]
        out.append(" ".join(b for a, b in zip(["", *words], words) if a != b))
    return out


def discounts(counts: Counter) -> list[float]:
    n1, n2, n3, n4 = (sum(n == i for n in counts.values()) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [0, *(min(max(x, 0.05), i + 0.95) for i, x in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)))]


def test_perplexity_equals_a_plain_count_of_all_pairs(spark):
    texts = made_texts(60)
    pairs = [Counter(zip(["", *text.split()], text.split())) for text in texts]
    trained = sum(pairs[:40], Counter())
    by, spread = discounts(trained), Counter(w for _, w in trained)
    spread_by = discounts(spread)
    unseen = sum(spread_by[min(n, 3)] for n in spread.values()) / len(trained) / (len(spread) + 2)
    expected = []
    for i, own in enumerate(pairs):
        known = trained - own if i < 40 else trained
        total, cut, before = Counter(), Counter(), Counter(w for _, w in known)
        for (v, _), n in known.items():
            total[v] += n
            cut[v] += by[min(n, 3)]
        cost = 0.0
        for (v, w), times in own.items():
            low = max(before[w] - spread_by[min(before[w], 3)], 0) / len(trained) + unseen
            n = known[v, w]
            cost -= times * math.log((n - by[min(n, 3)] + cut[v] * low) / total[v] if total[v] else low)
        expected.append(cost / own.total())
    docs = encoded(spark.createDataFrame([(i, text, "en", i < 40) for i, text in enumerate(texts)],
                                         "doc_id long, text string, lang string, trusted boolean"))
    found = PairModel(docs.where("trusted")).perplexity(docs).orderBy("doc_id").collect()
    assert [row.log_perplexity for row in found] == pytest.approx(expected, rel=1e-5)


def test_texts_without_words_have_no_limit(spark):
    rows = [(i, text, "en") for i, text in enumerate([*made_texts(10), None, "", " "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality(docs, docs.where("doc_id < 10").select("doc_id")).collect()
    assert len(found) == 13
    assert {row.doc_id for row in found if row.most is None and row.perplexity is None and not row.accepted} == {10, 11, 12}


def test_documents_are_scored_where_they_are_read(spark):
    docs = encoded(spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                          F.lit("en").alias("lang"), F.lit(True).alias("trusted")))
    plan = PairModel(docs).perplexity(docs)._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_texts_are_encoded_by_the_pass_that_scores_them(spark):
    docs = spark.createDataFrame([(i, text, "en", i < 20) for i, text in enumerate(made_texts(30))],
                                 "doc_id long, text string, lang string, trusted boolean")
    found = PairModel(docs.where("trusted")).perplexity(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    words = encoded(docs)
    assert sorted(found.collect()) == sorted(PairModel(words.where("trusted")).perplexity(words).collect())


def test_blocks_hold_every_document_once(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_WORDS", 10)
    sizes = [3, 0, 9, 25, 1, 1, 8, 2, 0]
    rows = pa.RecordBatch.from_pydict({"n_words": sizes, "words": [np.full(n, i).tobytes() for i, n in enumerate(sizes)]})
    blocks = list(module._blocks(iter([rows.slice(0, 5), rows.slice(5)])))
    assert [n for _, size, _ in blocks for n in size] == sizes
    assert np.concatenate([words for _, _, words in blocks]).tolist() == np.repeat(np.arange(9), sizes).tolist()
    assert all(size.sum() <= 10 or (size > 0).sum() == 1 or size[:-1].sum() < 10 for _, size, _ in blocks)
