"""Phrases against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeload.llm import collocations as module
from lakeload.llm.collocations import collocations, double_array, follow

SCHEMA = "doc_id long, text string, lang string, rank int, phrase string"


def _brute(rows, least, longest, most):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, covered = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        rows = []
        for p, a in found.items():
            if covered[p] and 100 * covered[p] >= 50 * a:
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["the", "of", "New", "York", "City", "é", "\U0001f600", "a-b", "x", *(f"w{i}" for i in range(30))]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?!", "\x0b"]
    made = []
    for _ in range(400):
        made.append("".join(draw.choice(words[: draw.choice([5, 9, 39])]) + draw.choice(ends) for _ in range(draw.randint(0, 80))))
    made += [None, "", " \t\n", "New York", "new york" * 3, "the of " * 5000, made[3], made[3]]
    return [(i, text, draw.choice(["en", "en", "de", None, "und"]), 0, "p") for i, text in enumerate(made)]


@pytest.mark.parametrize("longest, trie", [(3, 1_000_000), (4, 300)])
def test_equals_plain_counting(spark, rows, monkeypatch, longest, trie):
    monkeypatch.setattr(module, "TRIE_PHRASES", trie)  # the small one takes many tries
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations(docs, longest=longest, most=300)
    want = _brute(rows, 10, longest, 300)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 150


def test_no_texts_and_no_phrases(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("doc_id < 2"), least=1000).count() == 0


@pytest.mark.parametrize("n_symbols, n", [(40, 3000), (700, 20000), (70000, 3000)])
def test_double_array_finds_its_phrases_and_no_others(n_symbols, n):
    draw = np.random.default_rng(2)
    made = (draw.random((2 * n, 3)) ** 3 * n_symbols).astype(np.int64)
    made[0] = n_symbols - 1
    phrases = np.unique(np.where(np.arange(3) < draw.integers(2, 4, n)[:, None], made[:n], -1), axis=0)
    base, check, last = double_array(phrases)
    ends = {tuple(row[row >= 0]): end for row, end in zip(phrases.tolist(), last.tolist(), strict=True) for row in [np.array(row)]}
    assert len(set(last)) == len(phrases)
    two = follow(base, check, n_symbols, made[:, 0] + 1, made[:, 1])
    three = follow(base, check, n_symbols, two, made[:, 2])
    prefixes = {phrase[:2] for phrase in ends}
    for row, a, b in zip(made.tolist(), two.tolist(), three.tolist(), strict=True):
        assert (a > 0) == (tuple(row[:2]) in prefixes) and ends.get(tuple(row[:2]), a) == a
        assert b == ends.get(tuple(row), 0)


def test_places_of_counters_take_three_bytes():
    places = np.array([0, 1, 255, 65_535, 65_536, (1 << module.SLICE_BITS) - 1], np.uint32)
    packed = module.pack_places(places)
    assert len(packed) == 3 * len(places) and module.unpack_places(packed).tolist() == places.tolist()
