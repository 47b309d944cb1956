"""Keep well-written documents, judged by a language model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.bytesets import mix, runs, word_hashes
from lakeload.llm.tables import if_small, stored, texts

#: Words of a block of documents that is scored at a time. Each block reads the model once, shard by shard.
BLOCK_WORDS = 2_000_000
#: Documents of a language are kept up to this quantile of its trusted documents' perplexity.
QUANTILE = 0.99
#: Short texts vary more. They are judged as if so many words of the usual perplexity followed.
USUAL_WORDS = 20
#: Trusted words for each shard of the model, and the fewest bits that name a shard.
SHARD_WORDS, SHARD_BITS = 2_000_000, 9
#: Words are known by hashes of so many bits, which take six bytes where they are stored.
WORD_BITS = 48
#: Stand for the start of a text, and for the same word again, which makes no sentence and is never trained.
_EDGE, _AGAIN = (int(x) for x in mix(np.array([1, 2], np.uint64)) >> np.uint64(64 - WORD_BITS))
_PAIRS = "shard long, contexts binary, sizes binary, words binary, n binary"
_PACKED = pa.schema([("shard", pa.int64()), *((x, pa.binary()) for x in ("contexts", "sizes", "words", "n"))])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their words as hashes instead of texts; those that have them already pass through."""
    for batch in batches:
        if "words" in batch.schema.names:
            yield batch
            continue
        for start, end, data, offsets in runs(batch.column("text")):
            found, first = word_hashes(data, offsets)
            again = np.append(False, found[1:] == found[:-1])[: len(found)]
            again[first[:-1][first[:-1] < first[1:]]] = False  # the word before belongs to another text
            found = np.where(again, _AGAIN, (found >> np.uint64(64 - WORD_BITS)).view(np.int64))
            rows = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("lang"), rows.column("trusted"), pa.array(np.diff(first), pa.int64()),
                 pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                ["doc_id", "lang", "trusted", "n_words", "words"])


def encoded(docs: DataFrame) -> DataFrame:
    """Each document's words as hashes."""
    return docs.select("doc_id", "text", "lang", "trusted").mapInArrow(
        _encode, "doc_id long, lang string, trusted boolean, n_words long, words binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Encoded documents in blocks of about ``BLOCK_WORDS`` words, with each one's number of words and all words."""
    def block() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows)
        return table, table["n_words"].to_numpy(), np.frombuffer(b"".join(table["words"].to_pylist()), np.int64)

    rows, room = [], BLOCK_WORDS
    for batch in batches:
        ends, start = np.append(0, np.cumsum(batch.column("n_words").to_numpy())), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + room, "right")) - 1)
            rows.append(batch.slice(start, end - start))
            room, start = room - (ends[end] - ends[start]), end
            if room <= 0 or start < batch.num_rows:
                yield block()
                rows, room = [], BLOCK_WORDS
    if rows:
        yield block()


def _before(word: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The word before each word of texts with ``size`` words."""
    before = np.append(_EDGE, word[:-1])[: len(word)]
    before[(np.cumsum(size) - size)[size > 0]] = _EDGE
    return before


def _packed(words: np.ndarray) -> bytes:
    return words.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : WORD_BITS // 8].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) * 8 // WORD_BITS, 8), np.uint8)
    out[:, : WORD_BITS // 8] = np.frombuffer(data, np.uint8).reshape(len(out), -1)
    return out.reshape(-1).view("<i8")


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray, shift: int) -> pd.DataFrame:
    """Add up ``n`` by pair and pack the pairs by shard, each context once with the words after it."""
    if not len(word):
        return pd.DataFrame(columns=["shard", "contexts", "sizes", "words", "n"])
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])))
    context, word, n = context[first], word[first], np.add.reduceat(n[order], first)
    start = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    context, size = context[start], np.diff(np.append(start, len(word)))
    shard, at = np.unique(context >> shift, return_index=True)
    ends = np.append(at[1:], len(context))
    bounds = np.append(start, len(word))
    return pd.DataFrame([
        (s, _packed(context[a:b]), size[a:b].astype(np.uint32).tobytes(), _packed(word[bounds[a]:bounds[b]]),
         n[bounds[a]:bounds[b]].astype(np.uint32).tobytes()) for s, a, b in zip(shard, at, ends, strict=True)],
        columns=["shard", "contexts", "sizes", "words", "n"])


def _unpacked_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, word and count of all pairs in packed rows."""
    size = np.frombuffer(b"".join(rows["sizes"]), np.uint32)
    return (np.repeat(_unpacked(b"".join(rows["contexts"])), size), _unpacked(b"".join(rows["words"])),
            np.frombuffer(b"".join(rows["n"]), np.uint32).astype(np.int64))


def _gathered(pairs: DataFrame, shift: int, name: str) -> DataFrame:
    """One stored row for each shard, with the sums over all packed rows.

    Also tells how many pairs there are, their total, how many occur once to four
    times, and how many contexts are no words.
    """
    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        out = _summed(*_unpacked_pairs(rows), shift)
        n = np.frombuffer(out["n"][0], np.uint32)
        return out.assign(pairs=len(n), total=n.sum(dtype=np.int64), **{f"n{i}": int((n == i).sum()) for i in range(1, 5)},
                          no_words=int(np.isin(_unpacked(out["contexts"][0]), [_EDGE, _AGAIN]).sum()))

    return stored(pairs.groupBy("shard").applyInPandas(
        gather, _PAIRS + ", pairs long, total long, n1 long, n2 long, n3 long, n4 long, no_words long"), name)


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """The modified Kneser-Ney discounts for counts of none, one, two, and three or more."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    cuts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0, *(min(max(x, 0.05), i + 0.95) for i, x in enumerate(cuts))])


def _cut(n: np.ndarray, by: np.ndarray) -> np.ndarray:
    return by[np.clip(n, 0, 3).astype(np.int64)]


def _group_sums(docs: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``values`` over the rows of its document and key."""
    _, group = np.unique(mix(docs.astype(np.uint64)) ^ keys.view(np.uint64), return_inverse=True)
    return np.bincount(group, values)[group] if len(group) else values


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for two words."""
    return before * 0x1E3779B97F4A7C15 ^ word


def _shards(files: list[str]) -> Iterator[tuple]:
    """The packed rows of a stored table, one at a time, read from the shared folder."""
    for uri in files:
        where, path = FileSystem.from_uri(uri)
        with where.open_input_file(path) as file:
            for batch in ParquetFile(file).iter_batches(16, columns=_PACKED.names):
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _facts(files: list[str], shift: int, context: np.ndarray, word: np.ndarray | None = None,
           by: np.ndarray | None = None) -> list[np.ndarray]:
    """The total of each context and, if words are given, what discounts take from it and the count of each pair."""
    out = [np.zeros(len(context), np.float32) for _ in range(1 if word is None else 3)]
    order = np.argsort(context >> shift, kind="stable")
    shards = (context >> shift)[order]
    for shard, contexts, sizes, words, counts in _shards(files):
        a, b = np.searchsorted(shards, [shard, shard + 1])
        if a == b:
            continue
        at = order[a:b]
        known, size = _unpacked(contexts), np.frombuffer(sizes, np.uint32).astype(np.int64)
        n, start = np.frombuffer(counts, np.uint32), np.cumsum(size) - size
        place = np.minimum(np.searchsorted(known, context[at]), len(known) - 1)
        hit = known[place] == context[at]
        at, place = at[hit], place[hit]
        out[0][at] = np.add.reduceat(n, start, dtype=np.int64)[place]
        if word is not None:
            out[1][at] = np.add.reduceat(_cut(n, by), start)[place]
            # contexts and the words after them are sorted, so the context's place and the word make a sorted key
            pairs = np.repeat(np.arange(len(known)) << WORD_BITS, size) | _unpacked(words)
            asked = place << WORD_BITS | word[at]
            place = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            out[2][at] = np.where(pairs[place] == asked, n[place], 0)
    return out


class PairModel:
    """Interpolated modified Kneser-Ney probabilities of word pairs.

    Two stored tables hold the model in shards: ``pairs`` has every pair of the
    trusted text with its count, and ``spread`` every word with the number of
    distinct words before it. Only totals are kept outside tables.

    Documents come as texts or ``encoded``. Texts are encoded by the pass that
    counts or scores them, so that a task needs one Python worker, not two.
    """

    def __init__(self, trusted: DataFrame):
        n_words = (trusted if "words" in trusted.columns else encoded(trusted)).agg(F.sum("n_words")).first()[0] or 0
        self.shift = shift = WORD_BITS - max(SHARD_BITS, (n_words // SHARD_WORDS).bit_length())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, size, word in _blocks(_encode(batches)):
                before, word = _before(word, size)[word != _AGAIN], word[word != _AGAIN]
                yield pa.RecordBatch.from_pandas(_summed(before, word, np.ones(len(word), np.int64), shift), _PACKED)

        def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                word, n = np.unique(_unpacked(b"".join(batch["words"])), return_counts=True)
                yield _summed(word, np.zeros_like(word), n, shift)

        pairs = _gathered(trusted.mapInArrow(count, _PAIRS), shift, "pairs")
        words = _gathered(pairs.select("words").mapInPandas(spread, _PAIRS), shift, "spread")
        totals = [[x or 0 for x in table.agg(*map(F.sum, ("pairs", "total", "n1", "n2", "n3", "n4", "no_words"))).first()]
                  for table in (pairs, words)]
        (_, _, *ns, no_words), (distinct, total, *spreads, _) = totals
        self.by, self.spread_by = _discounts(*ns), _discounts(*spreads)
        self.spread = total or 1
        cut = self.spread_by @ [0, *spreads[:2], distinct - sum(spreads[:2])]
        self.unseen = (cut / total if total else 1.0) / (distinct + no_words + 1)  # what any word gets, also one never seen
        self.pairs, self.words = pairs.inputFiles(), words.inputFiles()

    def perplexity(self, docs: DataFrame) -> DataFrame:
        """Log-perplexity per word of each document; null for those without words.

        Documents stay where they are read. Each block of them looks its words up in
        one shard of the model after the other. A trusted document is judged as if
        all others had trained the model: its own words are taken off the counts first.
        """
        pairs, words, shift, by, spread_by, spread, unseen = (
            self.pairs, self.words, self.shift, self.by, self.spread_by, self.spread, self.unseen)

        def means(word: np.ndarray, size: np.ndarray, trusted: np.ndarray) -> np.ndarray:
            before = _before(word, size)
            total, cut, n = _facts(pairs, shift, before, word, by)
            before_it, = _facts(words, shift, word)
            own = np.flatnonzero(np.repeat(trusted, size) & (word != _AGAIN))
            doc, w, b = np.repeat(np.arange(len(size)), size)[own], word[own], before[own]
            times = _group_sums(doc, _pair(b, w), np.ones(len(own)))
            left = n[own] - times
            total[own] -= _group_sums(doc, b, np.ones(len(own)))
            cut[own] -= _group_sums(doc, b, (_cut(n[own], by) - _cut(left, by)) / times)
            before_it[own] -= np.rint(_group_sums(doc, w, (left <= 0) / times))
            n[own] = left

            some = total > 0.5
            total = np.where(some, total, 1.0)
            seen = np.where(some, np.maximum(n - _cut(n, by), 0) / total, 0.0)
            free = np.where(some, np.clip(cut / total, 1e-9, 1), 1.0)
            chance = seen + free * (np.maximum(before_it - _cut(before_it, spread_by), 0) / spread + unseen)
            cost, end = np.append(0.0, np.cumsum(-np.log(chance))), np.cumsum(size)
            with np.errstate(invalid="ignore", divide="ignore"):
                return (cost[end] - cost[end - size]) / size

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, size, word in _blocks(_encode(batches)):
                mean = means(word, size, table["trusted"].to_numpy())
                yield from table.drop_columns("words").append_column("log_perplexity", pa.array(mean)).combine_chunks().to_batches()

        found = docs.mapInArrow(score, "doc_id long, lang string, trusted boolean, n_words long, log_perplexity double")
        return found.withColumn("log_perplexity", F.when(F.col("n_words") > 0, F.col("log_perplexity")))


def quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Judge documents by their perplexity under a model of the trusted ones.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` has the
    ``doc_id`` of trusted documents. All of their text trains the model, and
    each of them is judged by the text of the others. The limit of a language is
    a quantile of its trusted documents' perplexity, and higher for short texts. A word right after itself counts as one never seen. A language without trusted documents, or null, takes the highest
    limit. Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity`` (per word),
    ``most`` (the limit) and ``accepted``. Null, empty and blank texts have no
    perplexity and no limit, and are rejected. Without trusted text, all others are accepted.
    """
    trusted_ids = stored(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True)), "trusted")
    docs = texts(docs, F.col("lang").cast("string").alias("lang")).join(if_small(trusted_ids), "doc_id", "left")
    docs = docs.withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    scored = stored(PairModel(docs.where("trusted")).perplexity(docs), "perplexity")
    limits = stored(scored.where("trusted AND log_perplexity IS NOT NULL")
                    .groupBy("lang").agg(F.percentile_approx("log_perplexity", quantile, 10_000).alias("limit"),
                                         F.percentile_approx("log_perplexity", 0.5, 10_000).alias("usual"),
                                         F.count("*").alias("n"))
                    # the quantile of few documents is uncertain; the margin for that vanishes as they become many
                    .selectExpr("lang", "limit + 2 * (limit - usual) / sqrt(n) AS limit", "usual"), "limits")
    highest, usual = limits.agg(F.max("limit"), F.max("usual")).first()
    limit = F.coalesce("limit", F.lit(float("inf") if highest is None else highest))
    most = limit + (limit - F.coalesce("usual", F.lit(usual or 0.0))) * USUAL_WORDS / F.nullif("n_words", F.lit(0))
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", "n_words", F.exp("log_perplexity").alias("perplexity"), F.exp(most).alias("most"),
        F.coalesce(F.col("log_perplexity") <= most, F.lit(False)).alias("accepted"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that people have labelled good and not toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def accepted_documents(docs: DataFrame, trusted_ids: DataFrame, **settings) -> DataFrame:
    """The documents that ``quality`` accepts, with all their columns."""
    rejected = stored(quality(docs, trusted_ids, **settings).where("NOT accepted").select("doc_id"), "rejected")
    return docs.join(if_small(rejected), "doc_id", "left_anti").select(docs.columns)
