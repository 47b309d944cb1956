"""Near-duplicate documents by MinHash, with sequential Bayesian verification."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.bytesets import mix, runs, shingle_hashes, word_hashes
from lakeload.llm.components import components
from lakeload.llm.tables import if_small, stored, texts

#: Minima of a signature, and how many more of them each step of the verification looks at.
HASHES, STEP = 256, 32
#: Chance to miss a similar pair: by the bands, and by the pruning of candidates.
BAND_MISS, PRUNE_MISS = 1e-5, 1e-6
#: Bits of the sketch that bounds how much two sets differ.
SKETCH_BITS = 512
#: Members of each bucket that meet all others in the rounds before the last.
LEADS = (2, 8)

_DRAW = np.random.default_rng(11)
_FLIP = _DRAW.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_FACTOR = _DRAW.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(similarity: float) -> int:
    """The longest bands that still miss a pair of this similarity with at most ``BAND_MISS``."""
    return max(r for r in range(1, 33) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= BAND_MISS)


def least_matches(similarity: float) -> list[tuple[int, int]]:
    """For each number of minima compared, the least matches with which a pair stays.

    With a uniform prior, the similarity after m matches in n has a Beta(m + 1,
    n - m + 1) distribution. A pair goes once the posterior chance that it is
    similar enough falls below ``PRUNE_MISS``.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if chance >= PRUNE_MISS:
                out.append((n, m))
                break
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    values, low = (shingles >> np.uint64(32)).astype(np.uint32), None
    for first in range(0, len(values), 512):
        part = ((values[None, first: first + 512] ^ _FLIP) * _FACTOR).min(axis=1)
        low = part if low is None else np.minimum(low, part)
    return low


def _bands(minima: np.ndarray, rows: int) -> np.ndarray:
    bands = minima[:, : HASHES // rows * rows].reshape(len(minima), -1, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        out = mix(out ^ bands[:, :, k])
    return out.view(np.int64)


def shingled(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes; only A-Z are lower-cased."""
    for _, _, data, offsets in runs(column):
        words, first = word_hashes(data, offsets, lower=True)
        for start, end in zip(first[:-1], first[1:], strict=True):
            yield shingle_hashes(words[start:end], size)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Each bit tells whether an odd number of shingles falls on it.

    Each shingle that only one of two sets has flips one bit, so the sets differ in
    at least as many shingles as their sketches differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def described(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id``, number of shingles, a digest of their set, its sketch, minima and band hashes.

    Of each minimum, one byte is kept: unequal minima then match once in 256 times, which can only
    keep a pair that would have been pruned.
    """
    rows = band_rows(similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, minima, sketches = [], [], [], []
            for shingles in shingled(batch.column("text"), size):
                counts.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(parity_sketch(shingles))
                minima.append(signature(shingles) if len(shingles) else np.zeros(HASHES, np.uint32))
            table = np.array(minima, np.uint32).reshape(-1, HASHES)
            bands = _bands(table, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in table.astype(np.uint8)], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1], pa.array(bands.ravel()))],
                ["doc_id", "n_shingles", "key", "sketch", "minima", "bands"])

    return texts(docs).mapInArrow(
        describe, "doc_id long, n_shingles long, key binary, sketch array<long>, minima binary, bands array<long>")


def _similar(batch: pd.DataFrame, steps: list[tuple[int, int]]) -> np.ndarray:
    """Rows whose signatures stay likely enough to be similar, step by step."""
    same = (np.frombuffer(b"".join(batch["minima_a"]), np.uint8)
            == np.frombuffer(b"".join(batch["minima_b"]), np.uint8)).reshape(len(batch), -1)
    alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
    for n, least in steps:
        matches[alive] += same[alive, n - STEP: n].sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def may_be_similar(similarity: float) -> Column:
    """Whether a member and a lead of a bucket can be similar enough, by their sizes and sketches.

    At a Jaccard similarity of s, sets differ in (1 - s) / (1 + s) of their sizes' sum at most.
    """
    percent = round(similarity * 100)
    bits = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("lead_sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return ((100 + percent) * F.greatest(bits, F.abs(F.col("size") - F.col("lead_size")))
            <= (100 - percent) * (F.col("size") + F.col("lead_size")))


_PAIR = ["a", "b", "own_a", "own_b"]


def _confirmed(pairs: DataFrame, minima: DataFrame, whole: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs that are linked: pruned on their minima, then compared on full sets."""
    percent, steps = round(similarity * 100), least_matches(similarity)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.iloc[_similar(batch, steps)][_PAIR]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for one, other in zip(shingled(pa.array(batch["text_a"], pa.large_string()), size),
                                  shingled(pa.array(batch["text_b"], pa.large_string()), size), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[np.array(linked, bool), _PAIR]

    def joined(pairs: DataFrame, table: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(table.select(*(F.col(c).alias(x if c == "doc_id" else f"{c}_{x}") for c in table.columns)), x)
        return pairs

    schema = "a long, b long, own_a long, own_b long"
    likely = stored(joined(pairs, minima).mapInPandas(prune, schema), "likely")
    return stored(joined(likely, whole).mapInPandas(confirm, schema), "confirmed")


def near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents that are linked by near-equal sets of word shingles.

    Two documents are linked if the Jaccard similarity of their sets, a whole
    percentage, is reached. Documents of one set count as one until the end.
    Documents that share a band of MinHash minima are candidates. A large bucket
    isn't compared pair by pair: first a few of its members meet all others, and
    the links found merge groups. In the last round, the members that are still
    outside the bucket's largest group meet those of other groups, so that no link
    between groups is lost. A bucket with few members outside skips to that. Sets
    whose sizes or sketches rule out the similarity don't meet. A candidate pair is
    pruned as soon as its posterior similarity is too low, and else compared on
    full sets.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``. Texts that are null,
    empty or blank have no shingles and no links; fewer words than a shingle
    make one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id reached) and ``kept``.
    """
    known = stored(described(docs, shingle_words, similarity), "signatures")
    classes = stored(known.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("rep")), "sets")
    bands = known.where("n_shingles > 0").select("doc_id", F.explode("bands").alias("band")).join(
        if_small(classes.select(F.col("rep").alias("doc_id"))), "doc_id", "left_semi")
    shared = stored(bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("band"), "buckets")
    members = stored(bands.join(shared, "band").select("band", "doc_id"), "members")
    ids = stored(members.select("doc_id").distinct(), "candidates")
    minima = known.select("doc_id", "minima").join(if_small(ids), "doc_id", "left_semi")
    whole = stored(texts(docs).join(if_small(ids), "doc_id", "left_semi"), "candidate-texts")

    groups = ids.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    own = members.withColumn("own", F.col("doc_id"))
    sketches = stored(known.select("doc_id", F.col("n_shingles").alias("size"), "sketch").join(
        if_small(ids), "doc_id", "left_semi"), "sketches")
    for leads in (*LEADS, None):
        sizes = own.groupBy("band", "own").agg(F.count("*").alias("n")).groupBy("band").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "own")).alias("largest"))
        sizes = stored(sizes.where("n > largest.n").select(
            "band", "n", F.col("largest.own").alias("largest"), (F.col("n") - F.col("largest.n")).alias("outside")), "buckets")
        if sizes.isEmpty():
            break
        last, outside = F.lit(leads is None), F.col("own") != F.col("largest")
        if leads:
            last = F.col("outside") <= leads
            drawn = F.pmod(F.xxhash64("doc_id", F.lit(leads)), F.lit(1 << 30)) * F.col("n") < leads * (1 << 30)
            outside = F.when(last, outside).otherwise(drawn)
        own = stored(own.join(sizes, "band").select(*own.columns, last.alias("last"), outside.alias("leads")), "members")
        one, other = F.struct("doc_id", "own"), F.struct(F.col("lead").alias("doc_id"), F.col("lead_own").alias("own"))
        sketched = own.join(sketches, "doc_id")
        met = sketched.where("leads").select("band", F.col("doc_id").alias("lead"), F.col("own").alias("lead_own"),
                                        F.col("size").alias("lead_size"), F.col("sketch").alias("lead_sketch"))
        pairs = (sketched.join(met, "band").where("own <> lead_own").where(may_be_similar(similarity))
                 .select(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).distinct()
                 .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                         F.col("x.own").alias("own_a"), F.col("y.own").alias("own_b")))
        links = _confirmed(stored(pairs, "pairs"), minima, whole, shingle_words, similarity)
        own = own.where("NOT last AND NOT leads").drop("last", "leads")
        if not links.isEmpty():
            merged = stored(components(links.select(F.col("own_a").alias("a"), F.col("own_b").alias("b")))
                            .toDF("own", "merged"), "merged")
            own = own.join(merged, "own", "left").select("band", "doc_id", F.coalesce("merged", "own").alias("own"))
            groups = stored(groups.join(merged, F.col("component") == F.col("own"), "left").select(
                "node", F.coalesce("merged", "component").alias("component")), "groups")
    least = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "key", F.coalesce("component", "rep").alias("component"))
    return known.select("doc_id", "n_shingles", "key").join(stored(least, "groups"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def without_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group, with all columns."""
    dropped = stored(near_copies(docs, **settings).where("NOT kept").select("doc_id"), "dropped")
    return docs.join(if_small(dropped), "doc_id", "left_anti").select(docs.columns)
