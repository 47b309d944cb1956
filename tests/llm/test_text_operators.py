"""Each operator against a brute-force version, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeload.llm import repeated_passages
from lakeload.llm.boilerplate_lines import without_boilerplate
from lakeload.llm.exact_copies import EXACT_COPIES_SQL, exact_copies, without_exact_copies
from lakeload.llm.language_id import fit_languages, frequencies
from lakeload.llm.near_copies import near_copies, without_near_copies
from lakeload.llm.packing import packed
from lakeload.llm.quality import accepted_documents, encoded, quality
from lakeload.llm.repeated_passages import without_repeats
from lakeload.llm.source_mix import mixed, repeats
from lakeload.llm.token_counts import token_counts
from lakeload.llm.vector_groups import vector_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, block string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared lines, odd white space, nulls and one long text."""
    draw = random.Random(3)
    words = ["the", "of", "and", *("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(400))]
    made = [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(40)]
    made += [made[0], made[0] + "  ", made[1].replace(" ", "\n", 3), made[2] + " end", "x " + made[2]]
    made += [" ".join(draw.choices(words, k=9000)), None, "", " \t\n", "one", "é 漢字 \U0001f600 <|endoftext|>  a\n  b", "12 34"]
    shared = "This line stands on every site of the test."
    made += [f"{text}\n{shared}" for text in made[3:18]]
    return [(i, text, "en", f"s{i % 14}" if i % 15 else None, 1, 2, "b") for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def least(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_exact_copies_equal_the_sql(docs, rows, none):
    documents = docs.toPandas()
    want = duckdb.connect().register("documents", documents).sql(EXACT_COPIES_SQL).fetchall()
    got = exact_copies(docs).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({row[-1] for row in want})
    assert exact_copies(none).count() == 0


def test_near_copies_equal_all_pairs(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k: k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = least(sets, links)
    got = near_copies(docs, shingle_words=3, similarity=0.85).collect()
    assert {tuple(row) for row in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert without_near_copies(none).columns == none.columns


@pytest.mark.parametrize("block_bytes", [repeated_passages.BLOCK_BYTES, 10_000])  # one block and several
def test_repeated_passages_equal_a_scan(docs, rows, none, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    seen, want = set(), {}
    for i, text, *_ in rows:
        data, own = (text or "").encode(), set()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            own.add(data[k: k + 50])
            if data[k: k + 50] in seen:
                gone[k: k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(x for x, cut in zip(data, gone, strict=True) if not cut)
        want[i] = (len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest(), kept)
    assert {row[0]: tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, row[1:]))
            for row in without_repeats(docs).collect()} == want
    assert without_repeats(none).count() == 0


def test_token_counts_equal_the_library(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows}
    got = token_counts(docs, path, limit=100).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == want
    assert all(row.over_limit == (row.n_tokens > 100) for row in got)
    assert token_counts(none, path).count() == 0


def test_packing_holds_every_token_once(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, found, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in packed(docs, path).collect():
        found[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    for i, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, row in enumerate(sorted(found[i], key=lambda x: x.piece)):
            assert (row.piece, row.start) == (number, at) and (number == 0 or row.length == 2048)
            assert row.ids_crc32 == crc32(ids[at: at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    total = 0
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        total += end
    assert len(places) <= total // 2048 + 2
    assert packed(none, path).count() == 0


def test_source_mix_meets_its_targets(docs, rows, none):
    got = repeats(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights, target, free, rest = dict(zip(names, [5, 2, 1] * 9)), {}, set(names), sum(sizes.values())
    while over := [x for x in free if weights[x] * rest / sum(weights[y] for y in free) > 3 * sizes[x]]:
        for x in over:
            target[x] = 3 * sizes[x]
            free.discard(x)
        rest = sum(sizes.values()) - sum(target.values())
    for x in free:
        target[x] = weights[x] * rest / sum(weights[y] for y in free)
    assert {row.source: round(row.target, 6) for row in got} == {x: round(float(t), 6) for x, t in target.items()}
    assert all(row.copies in (int(row.target / row.source_size), int(row.target / row.source_size) + 1) for row in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, repeats(docs.repartition(5)).collect()))
    out = mixed(docs)
    assert out.columns == docs.columns and out.count() == sum(row.copies for row in got)
    assert repeats(none).count() == 0


def test_boilerplate_lines(docs, rows, none):
    sites = defaultdict(set)
    for _, text, _, source, *_ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(source)
    common = {line for line, on in sites.items() if line and len(on) >= 10}
    want = {i: "\n".join(x for x in (text or "").split("\n") if x.strip(" ") not in common) for i, text, *_ in rows}
    assert common and {row.doc_id: row.text for row in without_boilerplate(docs).collect()} == want
    assert without_boilerplate(none).count() == 0


def test_vector_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.08, np.repeat(base[:1], 15, 0), base[3:5] * 2])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)],
                                  "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    group, degree = least(range(len(rows)), links), Counter(x for pair in links for x in pair)
    got = {row[0]: tuple(row[1:]) for row in vector_groups(table).collect()}
    assert got == {**{i: (degree[i], group[i], group[i] == i) for i in group},
                   **{i: (0, i, True) for i in [*range(1000, 1006), 2000]}}
    assert vector_groups(table.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    draw, rows = random.Random(2), []
    parts = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ver", "heit", "ung"], "cc": ["ção", "lh", "nho", "que"]}
    for i in range(240):
        lang = draw.choice(list(parts))
        rows.append((i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang))
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in fit_languages(table.where("doc_id % 3 <> 1")).predict(table).collect()}
    assert all(got[i].nearest == lang for i, _, lang in rows) and len(got) == len(rows) + 3
    assert all(got[i].nearest is None and got[i].score == 0 and not got[i].accepted for i in (900, 901, 902))


def test_texts_do_not_depend_on_their_neighbours(spark):
    made = ["a", "", "bc", "c", "def", None, "é", "gh ij"]
    together = np.concatenate(list(frequencies(pa.array(made))))
    alone = np.concatenate([next(frequencies(pa.array([text], pa.string()))) for text in made])
    assert (together == alone).all()
    texts = spark.createDataFrame([(1, "a b", "en", True), (2, "b c", "en", True), (3, "b c", "en", True)],
                                  "doc_id long, text string, lang string, trusted boolean").coalesce(1)
    words = {row.doc_id: row.words for row in encoded(texts).collect()}
    assert words[2] == words[3] and words[1][8:] == words[2][:8]


def test_quality_keeps_sentences_and_drops_noise(spark):
    """The texts are invented: sentences of common words, and noise made for the test."""
    draw = random.Random(4)
    common = ["the", "of", "and", "to", "in", "a", "is", "that", "was", "for"]
    sentence = lambda: " ".join(draw.choice(common) if draw.random() < 0.6 else "".join(draw.choices("aeiourst", k=6)) for _ in range(80))
    noise = lambda: " ".join("".join(draw.choices("XYZ#!", k=7)) for _ in range(80))
    rows = [(i, sentence(), "en") for i in range(200)] + [(i, noise(), "en") for i in range(200, 220)]
    rows += [(300, "the the the " * 40, "en"), (301, None, "en"), (302, "", None), (303, sentence(), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = table.where("doc_id < 100").select("doc_id")
    kept = {row.doc_id for row in quality(table, trusted).where("accepted").collect()}
    assert kept == {*range(200), 303}
    assert accepted_documents(table, trusted).columns == table.columns
    assert quality(table.limit(0), trusted.limit(0)).count() == 0


def test_quality_knows_the_words_of_a_language_with_a_small_share(spark):
    """The texts are invented: two vocabularies, and noise made for the test."""
    draw = random.Random(5)
    large, small = [["".join(draw.choices(letters, k=6)) for _ in range(n)] for letters, n in (("abcdef", 50), ("mnopqr", 300))]
    text = lambda words, n: " ".join(draw.choices(words, k=n))
    noise = lambda: " ".join("".join(draw.choices("XYZ#!", k=7)) for _ in range(60))
    rows = [(i, text(large, 1000), "en") for i in range(150)] + [(i, text(small, 60), "es") for i in range(200, 240)]
    rows += [(i, noise(), "es") for i in range(300, 320)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality(table, table.where("doc_id < 230").select("doc_id")).where("lang = 'es'").collect()
    assert not any(row.accepted for row in found if row.doc_id >= 300)
    assert max(row.perplexity for row in found if row.doc_id < 300) < min(row.perplexity for row in found if row.doc_id >= 300)
