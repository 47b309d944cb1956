"""Count the tokens of whole texts without making the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import texts

#: Counts kept per Python worker; then the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
_BLANK = "▁"  # stands for a space in the vocabulary
_WORDS = re.compile(f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+")


class WordCounts(dict):
    """Tokens per word of a byte-pair vocabulary, counted when first asked for.

    A key is a word that follows one space; other words carry their spaces.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.ranks = {self.library.id_to_piece(i): -self.library.get_score(i)
                      for i in ids if not any(kind(i) for kind in special)}
        #: No piece has a space after a letter, so that no merge crosses words.
        self.by_word = not any(re.search(f"[^{_BLANK}]{_BLANK}", piece) for piece in self.ranks)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merged(word if word[:1] == _BLANK else _BLANK + word)
        return count

    def merged(self, text: str) -> int:
        """Join the adjacent pair of lowest rank, leftmost first, until none is left.

        The symbols form a linked list, the possible joins a heap. A heap entry
        whose symbols have since changed is passed over. Characters that the
        vocabulary lacks count one token for each of their bytes.
        """
        ranks, symbols = self.ranks, list(text)
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(ranks[pair], i, pair) for i in range(count - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks]
        heapify(heap)
        for symbol in symbols:
            if symbol not in ranks:
                count += len(symbol.encode("utf-8", "replace")) - 1
        end = len(symbols)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            count -= 1
            after[left] = follower = after[right]
            if follower < end:
                before[follower] = left
                if (joined := pair + symbols[follower]) in ranks:
                    heappush(heap, (ranks[joined], left, joined))
            if (leader := before[left]) >= 0 and (joined := symbols[leader] + pair) in ranks:
                heappush(heap, (ranks[joined], leader, joined))
        return count

    def total(self, text: str) -> int:
        text = self.library.normalize(text)
        if not self.by_word:
            return self.merged(text)
        if text[:1] == _BLANK and _BLANK * 2 not in text:
            return sum(map(self.__getitem__, text[1:].split(_BLANK)))
        return sum(self[word[1:] if len(word) > 1 and word[0] == _BLANK != word[1] else word]
                   if word[0] == _BLANK else self.merged(word) for word in _WORDS.findall(text))


@lru_cache(maxsize=1)
def word_counts(model: bytes) -> WordCounts:
    """One memory of words per Python worker, used by all of its tasks."""
    return WordCounts(model)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of each whole text, as the byte-pair model at ``model_path`` cuts it.

    Heap-and-linked-list merging: a word's count is its characters less the
    merges. The count equals the model library's without begin or end marks.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A
    null text is empty and has no tokens; repeated rows are counted each.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = word_counts(model)
        for batch in batches:
            yield pd.Series([known.total(text) for text in batch], dtype="int64")

    return (texts(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                               count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
