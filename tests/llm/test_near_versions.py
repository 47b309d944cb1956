"""Near copies among many versions of one text, most of them just too different."""

from __future__ import annotations

import random

import numpy as np

from lakeload.llm.near_copies import near_copies, parity_sketch


def test_sketches_never_differ_in_more_bits_than_sets_in_members():
    draw = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        shared, one, other = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, size // 9, 7))
        bits = parity_sketch(np.concatenate([shared, one])) ^ parity_sketch(np.concatenate([shared, other]))
        assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= len(one) + len(other)


def _brute_force(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.split()
        sets[i] = {tuple(words[k: k + 3]) for k in range(len(words) - 2)}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_versions_with_words_of_their_own_match_brute_force(spark):
    # Made-up texts: versions of one text, each with some words of its own.
    draw = random.Random(3)
    base, texts = [f"w{k}" for k in range(120)], {}
    for i in range(150):
        words = list(base)
        for k in draw.sample(range(120), draw.choice((1, 3, 5, 7))):
            words[k] = f"own{i}x{k}"
        texts[i] = " ".join(words)
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 0.85).collect()
    expected = _brute_force(texts)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert 1 < len(set(expected.values())) < 150
