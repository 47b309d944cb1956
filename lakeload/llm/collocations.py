"""Mine phrases whose words occur together more often than apart.

Phrases are counted by double-array tries that every task gets as a broadcast.
A trie holds only phrases that can be frequent: all their parts must be, judged
by hashed counters that never count too low. A task walks all positions of its
texts through the trie at once, one word further at each level, and the counts
of all tasks are summed. The size of a trie is bounded; more phrases take more
tries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.bytesets import mix, runs, word_hashes
from lakeload.llm.tables import stored

#: Bytes of text that are encoded at a time.
RUN_BYTES = (4 << 20) - 1
#: There are 2**BITS hashed counters, summed in slices of 2**SLICE_BITS. Tasks get one bit of each, 8 MB for each phrase length.
BITS, SLICE_BITS = 26, 20
#: Phrases in one trie, at about 40 bytes each.
TRIE_PHRASES = 500_000

_SPLIT = np.arange(256, dtype=np.uint8)  # to lower case, with a line feed for all that ends a piece
_SPLIT[65:91] += 32
_SPLIT[list(b".,;:!?\x0b\x0c\r")] = 10
_SPLIT[9] = 32


def _keys(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Keys of words, different in each language."""
    return mix(hashes ^ np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")))


def encoded(docs: DataFrame) -> DataFrame:
    """Texts as numbered words, in blocks of one language with a vocabulary of their own.

    A code is twice a word's place in ``words``, plus one where a piece of text begins.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_of = batch.column("lang").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in runs(batch.column("text"), RUN_BYTES):
                data = _SPLIT[data]
                hashes, first_word = word_hashes(data, offsets)
                inside = np.concatenate([[False], (data != 32) & (data != 10), [False]])
                starts, ends = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
                opens = np.diff(np.cumsum(data == 10)[starts], prepend=-1) > 0
                langs = np.repeat(lang_of[first:end], np.diff(first_word))
                raw = data.tobytes()
                for lang in pd.unique(langs):
                    at = np.flatnonzero(langs == lang)
                    keys, place, code, n = np.unique(
                        _keys(hashes[at], lang), return_index=True, return_inverse=True, return_counts=True)
                    words = [raw[a:b] for a, b in zip(starts[at[place]], ends[at[place]], strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang], "codes": [(2 * code + opens[at]).astype(np.int32).tobytes()], "keys": [keys.tobytes()],
                        "words": pa.ListArray.from_arrays([0, len(words)], pa.array(words, pa.binary()).cast(pa.string())),
                        "counts": pa.ListArray.from_arrays([0, len(words)], pa.array(n, pa.int64()))})

    # each text ends with a line feed, so that no piece goes on in the next one
    return docs.select(F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).mapInArrow(
        encode, "lang string, codes binary, keys binary, words array<string>, counts array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each block's row, word numbers, beginnings of pieces and keys of its vocabulary."""
    for batch in batches:
        for i in range(batch.num_rows):
            codes = np.frombuffer(batch.column("codes")[i].as_buffer(), np.int32)
            yield batch.slice(i, 1), codes >> 1, codes & 1 > 0, np.frombuffer(batch.column("keys")[i].as_buffer(), np.uint64)


def _possible(code: np.ndarray, opens: np.ndarray, keys: np.ndarray, filters: list[Broadcast], longest: int) -> Iterator[tuple]:
    """For each phrase length, where the phrases begin that can be frequent, and their keys."""
    words = phrases = keys[code]
    fits = np.ones(len(code), bool)
    for size in range(1, longest + 1):
        if size > 1:
            fits = fits[:-1] & fits[1:] & ~opens[size - 1:]
            phrases = phrases[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1:]
        at = np.flatnonzero(fits)
        found = mix(phrases[at])
        if size <= len(filters):
            counter = found >> np.uint64(64 - BITS)
            kept = filters[size - 1].value[counter >> np.uint64(3)] >> (counter & np.uint64(7)).astype(np.uint8) & 1 > 0
            fits[at[~kept]] = False
            at, found = at[kept], found[kept]
        yield size, at, found


def pack_places(places: np.ndarray) -> bytes:
    """Sorted numbers below 2**24 in three bytes each. The high bytes come last, in long runs that compress to almost nothing."""
    return places.astype("<u2").tobytes() + (places >> 16).astype(np.uint8).tobytes()


def unpack_places(data: bytes) -> np.ndarray:
    n = len(data) // 3
    return np.frombuffer(data, np.uint8, n, 2 * n).astype(np.uint32) << 16 | np.frombuffer(data, "<u2", n)


def _filter(blocks: DataFrame, filters: list[Broadcast], least: int) -> Broadcast:
    """One bit for each hashed counter of the next longer phrases: whether it reaches ``least``.

    Only phrases are counted whose parts pass the earlier filters. Phrases that
    share a counter can only raise it, so that no frequent phrase is lost.
    """
    small = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code, opens, keys in _blocks(batches):
            *_, (_, _, found) = _possible(code, opens, keys, filters, len(filters) + 1)
            if not len(found):
                continue
            counter, n = np.unique(found >> np.uint64(64 - BITS), return_counts=True)
            slices, first = np.unique(counter >> np.uint64(SLICE_BITS), return_index=True)
            spans = [slice(a, b) for a, b in zip(first, [*first[1:], len(counter)], strict=True)]
            inner, n = (counter & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32), np.minimum(n, least).astype(small)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices, pa.int64()), pa.array([pack_places(inner[x]) for x in spans], pa.binary()),
                 pa.array([n[x].tobytes() for x in spans], pa.binary())], ["slice", "counters", "n"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, total = None, np.zeros(1 << SLICE_BITS, np.int64)
        for batch in batches:
            for part, counters, n in batch.itertuples(index=False):
                if part != now:
                    if now is not None:
                        yield pd.DataFrame({"slice": [now], "bits": [np.packbits(total >= least, bitorder="little").tobytes()]})
                    now, total[:] = part, 0
                total[unpack_places(counters)] += np.frombuffer(n, small)
        if now is not None:
            yield pd.DataFrame({"slice": [now], "bits": [np.packbits(total >= least, bitorder="little").tobytes()]})

    sums = (blocks.select("codes", "keys").mapInArrow(count, "slice long, counters binary, n binary")
            .repartition("slice").sortWithinPartitions("slice").mapInPandas(add, "slice long, bits binary"))
    bits = np.zeros((1 << BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
    for row in sums.collect():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return blocks.sparkSession.sparkContext.broadcast(bits.ravel())


def candidates(blocks: DataFrame, least: int, longest: int) -> DataFrame:
    """All phrases of two to ``longest`` words that may occur ``least`` times, and some that don't."""
    filters: list[Broadcast] = []
    for _ in range(longest):
        filters = [*filters, _filter(blocks, filters, least)]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, code, opens, keys in _blocks(batches):
            words = row.column("words").flatten()
            for size, at, found in _possible(code, opens, keys, filters, longest):
                if size > 1 and len(at):
                    at = at[np.unique(found, return_index=True)[1]]
                    phrases = pc.binary_join_element_wise(*(words.take(pa.array(code[at + i])) for i in range(size)), " ")
                    yield pa.RecordBatch.from_arrays([pa.repeat(row.column("lang")[0], len(at)), phrases], ["lang", "phrase"])

    found = stored(blocks.mapInArrow(spell, "lang string, phrase string").distinct(), "candidates")
    for bits in filters:
        bits.destroy()
    return found


def _digits(n_symbols: int) -> list[int]:
    """Shifts that yield a symbol's base-256 digits, the highest first."""
    return list(range(8 * ((n_symbols.bit_length() + 7) // 8 - 1), -1, -8))


def _places(children: np.ndarray, free: np.ndarray, first: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Find room for the children of nodes that have equally many, trying all nodes at once."""
    out, left, tries = np.zeros(children.shape, np.int64), np.arange(len(children)), 0
    while len(left):
        tries += 1
        if tries % 64 == 0:
            free = np.append(free, np.ones(256 * len(left), bool))
        slots = draw.integers(first, len(free) - 255, len(left))[:, None] + children[left]
        fits = np.flatnonzero(free[slots].all(axis=1))
        slots = slots[fits]
        taken, claim = np.unique(slots[::-1], return_index=True)  # of nodes that want one place, the last has it
        held = np.bincount(len(slots) - 1 - claim // children.shape[1], minlength=len(slots)) == children.shape[1]
        out[left[fits[held]]] = slots[held]
        free[slots[held]] = False
        left = np.delete(left, fits[held])
    return out, free


def double_array(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie over rows of symbols, padded at the end with -1.

    The first symbol leads to the state of its number plus one, further ones go
    digit by digit: from state s, digit d leads to ``base[s] + d`` if ``check``
    names s there. Returns ``base``, ``check`` and the state where each row ends.
    """
    n_symbols, draw = int(phrases.max(initial=-1)) + 1, np.random.default_rng(1)
    first, state, edges = n_symbols + 1, phrases[:, 0] + 1, []
    free = np.ones(first + 4 * len(phrases) + 4096, bool)
    free[:first] = False
    for column in phrases.T[1:]:
        longer = np.flatnonzero(column >= 0)
        for shift in _digits(n_symbols):
            pairs, edge = np.unique(state[longer] << 8 | column[longer] >> shift & 255, return_inverse=True)
            parent, digit, to = pairs >> 8, pairs & 255, np.zeros(len(pairs), np.int64)
            _, start, n = np.unique(parent, return_index=True, return_counts=True)
            for size in np.unique(n)[::-1]:  # nodes with many children need the emptiest array
                at = start[n == size][:, None] + np.arange(size)
                to[at], free = _places(digit[at], free, first, draw)
            edges.append((parent, digit, to))
            state[longer] = to[edge]
    base, check = np.zeros(len(free), np.int32), np.full(len(free) + 256, -1, np.int32)
    for parent, digit, to in edges:
        base[parent], check[to] = to - digit, parent
    return base, check, state


def follow(base: np.ndarray, check: np.ndarray, n_symbols: int, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Take each state one symbol further; 0 where the trie has no such phrase."""
    for shift in _digits(n_symbols):
        to = base[state] + (symbol >> shift & 255)
        state = np.where(check[to] == state, to, 0)
    return state


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """A trie of the phrases: a row for each with its last state, and one with the arrays."""
    parts = [word_hashes(data, offsets) for _, _, data, offsets in runs(pa.array(group["phrase"], pa.string()))]
    hashes, size = np.concatenate([x for x, _ in parts]), np.concatenate([np.diff(x) for _, x in parts])
    langs = np.repeat(group["lang"].to_numpy(), size)
    for lang in group["lang"].unique():
        hashes[langs == lang] = _keys(hashes[langs == lang], lang)
    symbols, symbol = np.unique(hashes, return_inverse=True)
    phrases = np.full((len(size), size.max()), -1)
    phrases[np.arange(size.max()) < size[:, None]] = symbol
    base, check, state = double_array(phrases)
    out = pd.DataFrame({"trie": group["trie"], "state": state, "lang": group["lang"], "phrase": group["phrase"],
                        "arrays": None})
    arrays = [symbols.tobytes(), base.tobytes(), check.tobytes()]
    return pd.concat([out, pd.DataFrame({"trie": group["trie"].iloc[:1], "state": -1, "arrays": [arrays]})])


def _walk(blocks: DataFrame, arrays: list[bytes], longest: int) -> DataFrame:
    """How often the texts reach each state of a trie."""
    trie = blocks.sparkSession.sparkContext.broadcast(arrays)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, base, check = (np.frombuffer(x, t) for x, t in zip(trie.value, (np.uint64, np.int32, np.int32), strict=True))
        total = np.zeros(len(base), np.int64)
        for _, code, opens, keys in _blocks(batches):
            place = np.minimum(np.searchsorted(symbols, keys), len(symbols) - 1)
            symbol = np.where(symbols[place] == keys, place, -1)[code]
            state = symbol + 1
            for size in range(2, longest + 1):
                at = np.flatnonzero((state[:-1] > 0) & (symbol[size - 1:] >= 0) & ~opens[size - 1:])
                to = follow(base, check, len(symbols), state[at], symbol[at + size - 1])
                state = np.zeros_like(state[:-1])
                state[at] = to
                np.add.at(total, to, 1)
        total[0] = 0
        reached = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(total[reached])], ["state", "n"])

    counts = stored(blocks.select("codes", "keys").mapInArrow(walk, "state long, n long")
                    .groupBy("state").agg(F.sum("n").alias("a")), "states")
    trie.destroy()
    return counts


def phrase_counts(blocks: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``a`` of all phrases of two words or more that occur ``least`` times."""
    found = candidates(blocks, least, longest)
    n_tries = -(-found.count() // TRIE_PHRASES)
    tries = stored(found.withColumn("trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(max(1, n_tries))))
                   .groupBy("trie").applyInPandas(
        _build, "trie long, state long, lang string, phrase string, arrays array<binary>"), "tries")
    counts = [_walk(blocks, row["arrays"], longest).withColumn("trie", F.lit(trie).cast("long"))
              for trie in range(n_tries)
              for row in tries.where(f"trie = {trie} AND state = -1").select("arrays").collect()]
    phrases = tries.where("state >= 0").select("trie", "state", "lang", "phrase")
    if not counts:
        return phrases.select("lang", "phrase", F.col("state").alias("a"))
    return phrases.join(reduce(DataFrame.union, counts), ["trie", "state"]).where(F.col("a") >= least).select("lang", "phrase", "a")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). Texts are lower-cased (A
    to Z) and cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words
    at blanks and tabs. Phrases have two to ``longest`` words of one piece and
    occur at least ``least`` times. A phrase that occurs ``a`` times is cut in
    two where its score, ``1000000 * a * a / (l * r)`` rounded down, is lowest;
    ``l`` and ``r`` are the counts of the two parts. Phrases within a longer one
    that has at least ``covered_percent`` of their count are dropped.

    Returns for each language the first ``most`` by score, count and phrase:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Counts are exact unless two of a language's words
    share a 64-bit hash. Null and empty texts add nothing; no texts give no rows.
    """
    blocks = stored(encoded(docs), "words")
    words = stored(blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
                   .groupBy("lang", F.col("x.words").alias("phrase")).agg(F.sum("x.counts").alias("a")), "word-counts")
    phrases = stored(phrase_counts(blocks, least, longest).withColumn("parts", F.split("phrase", " ")), "phrases")
    counted = phrases.select("lang", "phrase", "a").union(words.where(F.col("a") >= least))
    size = F.size("parts")

    def part(first, length):
        return F.concat_ws(" ", F.slice("parts", first, length))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(counted.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(counted.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.expr("(1000000 * CAST(a AS DECIMAL(20, 0)) * a) DIV (CAST(l AS DECIMAL(20, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1))).withColumn(
        "first", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    covered = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))  # over the first ones of 64 shares only
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return (kept.withColumn("share", share).where(F.col("share") <= most)
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).join(F.broadcast(total), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
