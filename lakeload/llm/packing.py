"""Pack tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm.tables import stored, texts

#: Tokens of a sequence.
SEQUENCE = 2048
#: Sequences that a task keeps open at a time.
OPEN = 4096
#: Token ids that end a document.
END = 0
#: Part-filled sequences that one task of the second pass packs at most, on average.
SECOND_PASS = 50_000
#: Words kept per Python worker (about 200 bytes each); then the memory starts afresh.
REMEMBERED_WORDS = 1_500_000
_TEXTS_AT_A_TIME, _WORDS_AT_A_TIME = 500, 1000
#: A blank after white space and before white space or the end: words can't be cut there.
_LOOSE_BLANK = re.compile(r"\s (?!\S)")


class OpenSequences:
    """Bounded-space best fit: a fixed number of open sequences, keyed by free space.

    Bit ``f`` of ``free`` is set while a sequence with ``f`` free places is
    open, so that the best fit is the lowest set bit from the wanted length on.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.free = size, most, 0, 0
        self.by_free: list[list] = [[] for _ in range(size + 1)]

    def _take(self, free: int):
        bins = self.by_free[free]
        name = bins.pop()
        if not bins:
            self.free ^= 1 << free
        self.open -= 1
        return name

    def place(self, length: int, new_name):
        """Return the sequence that takes ``length`` places, and the offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            name = self._take(free)
        else:
            if self.open == self.most:  # the fullest closes first
                self._take((self.free & -self.free).bit_length() - 1)
            free, name = self.size, new_name
        if left := free - length:
            self.by_free[left].append(name)
            self.free |= 1 << left
            self.open += 1
        return name, self.size - free

    def rest(self) -> Iterator[tuple]:
        """The sequences still open, with the places used."""
        for free, names in enumerate(self.by_free):
            for name in names:
                yield name, self.size - free


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes; words are looked up once per worker."""

    def __init__(self, tokenizer: str):
        self.known: dict[str, bytes] = {}  # by the word after a blank
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        #: Bytes of each token. Byte-level tokens have a character for each byte.
        self.sizes = np.array([len(self.library.id_to_token(i) or "") for i in range(self.library.get_vocab_size())])
        rules = json.loads(tokenizer)
        cut = rules.get("pre_tokenizer") or {}
        #: Byte-level rules cut texts before a blank, so that words can be looked up one by one.
        self.by_word = (cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
                        and cut.get("use_regex", True) and not rules.get("normalizer")
                        and not any(x["lstrip"] or x["rstrip"] or " " in x["content"]
                                    for x in rules.get("added_tokens", [])))

    def _ids(self, some: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(some, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words after a blank, tokenized together and taken apart by their bytes."""
        for first in range(0, len(words), _WORDS_AT_A_TIME):
            some = [" " + word for word in words[first: first + _WORDS_AT_A_TIME]]
            text = "".join(some)
            if _LOOSE_BLANK.search(text):
                yield from self._ids(some)
                continue
            ids = self._ids([text])[0]
            end = np.cumsum([len(word.encode()) for word in some])
            cuts = 4 * np.searchsorted(np.cumsum(self.sizes[np.frombuffer(ids, np.uint32)]), end, "right")
            start = 0
            for cut in cuts.tolist():
                yield ids[start:cut]
                start = cut

    def encode(self, some: list[str]) -> list[bytes]:
        words = [text.split(" ") if self.by_word and not _LOOSE_BLANK.search(text) else [text] for text in some]
        heads = self._ids([parts.pop(0) for parts in words])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        missing = list(set().union(*words).difference(self.known))
        self.known.update(zip(missing, self._word_ids(missing), strict=True))
        known = self.known.__getitem__
        return [head + b"".join(map(known, parts)) for head, parts in zip(heads, words, strict=True)]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def pieces(doc_id, ids: bytes, size: int) -> Iterator[tuple]:
    """Cut a document's ids into pieces of ``size``; the first takes the odd rest."""
    total = len(ids) // 4
    start, end, piece = 0, (total - 1) % size + 1, 0
    while start < total:
        yield doc_id, piece, start, end - start, crc32(ids[4 * start: 4 * end])
        start, end, piece = end, end + size, piece + 1


def packed(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE, most_open: int = OPEN) -> DataFrame:
    """Tokenize whole documents and place their pieces in sequences of ``size`` tokens.

    Each task packs what it reads by bounded-space best fit, taking the longest
    pieces of a batch first. The sequences it leaves open are packed again, as
    wholes, by far fewer tasks. ``docs`` has ``doc_id`` and ``text``; a null text
    is empty and gives the end mark alone. Repeated documents are packed each.
    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([END], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, space = word_ids(tokenizer), OpenSequences(size, most_open)
        name = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = []
            for at in range(0, len(batch), _TEXTS_AT_A_TIME):
                part = batch.iloc[at: at + _TEXTS_AT_A_TIME]
                for doc_id, ids in zip(part["doc_id"].tolist(), known.encode(part["text"].tolist()), strict=True):
                    found += pieces(None if doc_id != doc_id else doc_id, ids + end, size)
            found.sort(key=lambda x: -x[3])
            rows = []
            for row in found:
                rows.append((*row, *space.place(row[3], name)))
                name += 1
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        # What is left open goes to the second pass; such rows have no piece number.
        yield pd.DataFrame([(None, None, 0, used, 0, name, 0) for name, used in space.rest()],
                           columns=columns).astype({"doc_id": "Int64", "piece": "Int64"})

    first = stored(texts(docs).mapInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"), "packed")
    left = first.where("piece IS NULL").select("sequence_id", "length")

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space = OpenSequences(size, most_open)
        for batch in batches:
            batch = batch.sort_values("length", ascending=False)
            rows = [(name, *space.place(used, name)) for name, used in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["sequence_id", "moved_to", "moved_by"])

    tasks = left.count() // SECOND_PASS + 1
    moves = stored(left.repartition(tasks).mapInPandas(again, "sequence_id long, moved_to long, moved_by long"), "moves")
    return first.where("piece IS NOT NULL").join(moves, "sequence_id", "left").select(
        *columns[:5], F.coalesce("moved_to", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("moved_by", F.lit(0))).alias("offset"))
