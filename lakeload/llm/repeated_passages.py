"""Remove passages that repeat across documents, by sorting suffixes in buckets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.bytesets import mix, runs
from lakeload.llm.tables import texts

#: Bytes of a passage that counts as repeated.
PASSAGE = 50
#: Bytes of text that one task handles at a time.
BLOCK_BYTES = 4 << 20
#: Bytes of an anchor. The least anchor of a passage decides where the passage is compared.
_ANCHOR = 16
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number in text order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_FACTORS[0])
    up, down = np.full(length, base, np.uint64), np.full(length, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Stretches:
    """A run of texts cut into stretches: passages that follow each other and share their least anchor.

    ``anchor``, ``start`` (of the first passage), ``count`` (passages), ``text``
    (index of the text) and ``name`` (a hash of the stretch's bytes) are arrays.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.length = length
        n = len(data) - length + 1
        empty = np.zeros(0, np.int64)
        self.anchor, self.start, self.count, self.text, self.name = empty.view(np.uint64), empty, empty, empty, empty
        if n <= 0:
            return
        eight = _words(data)
        low = mix(eight[:-8] * _FACTORS[0] ^ (eight[8:] + _FACTORS[1]))[: len(data) - _ANCHOR + 1]
        wide, width = length - _ANCHOR + 1, 1
        while width * 2 <= wide:  # least of 2, 4, 8 ... neighbours
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: n], low[wide - width: wide - width + n])
        first, last = offsets[:-1], offsets[1:] - length  # of each text's passages
        begins = np.ones(n, bool)
        begins[1:] = low[1:] != low[:-1]
        begins[first[first < n]] = True
        inside = np.zeros(n + 1, np.int32)
        has = last >= first
        np.add.at(inside, first[has], 1)
        np.add.at(inside, last[has] + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        begins[1:] |= inside[1:] != inside[:-1]
        start = np.flatnonzero(begins)
        count = np.diff(np.append(start, n))
        keep = inside[start]
        self.start, self.count = start[keep], count[keep]
        self.anchor = low[self.start]
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        up, down = _powers(1 << max(22, int(len(data)).bit_length()))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(data.astype(np.uint64) + _FACTORS[1]) * up[: len(data)], dtype=np.uint64, out=total[1:])
        end = self.start + self.count + length - 1
        self.name = mix((total[end] - total[self.start]) * down[self.start] + self.count.astype(np.uint64)).view(np.int64)


def _stretches(group: pd.DataFrame, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Stretches]]:
    """The rows, bytes, offsets and stretches of each run of a block's texts."""
    rows = np.arange(len(group))
    for first, end, data, offsets in runs(pa.array(group["text"], pa.large_string())):
        yield rows[first:end], data, offsets, Stretches(data, offsets, length)


def _dealt(place: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, bytes]]]:
    """Sort columns by place and give out each place's part as bytes."""
    order = np.argsort(place, kind="stable")
    place = place[order]
    cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else []
    for first, end in zip(cuts, np.append(cuts[1:], len(place)), strict=True) if len(place) else []:
        yield int(place[first]), {name: column[order[first:end]].tobytes() for name, column in columns.items()}


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return _joined(column.map(zstandard.ZstdDecompressor().decompress), kind)


def refined_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket pointers of all suffixes, sorted by their first ``length`` bytes.

    Suffixes start in buckets of their first eight bytes. A bucket of several
    suffixes is refined by sorting them on the pointers found at a later offset;
    each pass uses the pointers that the pass before has updated, so that the
    sorted depth doubles. Equal pointers mean equal bytes. ``data`` ends with at
    least ``length`` bytes that start no wanted suffix.
    """
    _, pointer, size = np.unique(_words(data), return_inverse=True, return_counts=True)
    pointer = (np.cumsum(size) - size)[pointer]
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        count = np.bincount(pointer, minlength=len(data))
        several = np.flatnonzero(count[pointer] > 1)
        several = several[several + step < len(data)]
        later = pointer[several + step]
        order = np.argsort(pointer[several] * len(data) + later)
        own, later = pointer[several][order], later[order]
        new_bucket = np.append(True, own[1:] != own[:-1])
        new_part = new_bucket | np.append(True, later[1:] != later[:-1])
        at = np.arange(len(order))
        inside = np.maximum.accumulate(np.where(new_part, at, 0)) - np.maximum.accumulate(np.where(new_bucket, at, 0))
        pointer = pointer.copy()
        pointer[several[order]] = own + inside
        depth += step
    return pointer


def without_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Remove every byte of a passage that also starts in a document of smaller id.

    A passage is any ``length`` UTF-8 bytes within one document. Passages are
    compared where their least anchor (a hash of sixteen bytes) sends them:

    1. each block of documents names its anchors, and learns which of them occur
       in other documents too;
    2. it sends the stretches of text around those, once each; their suffixes
       are sorted by refining buckets, which gives the least document of every
       passage;
    3. the answers return to the blocks, which cut their texts.

    What is sent is distinct within a block, so that a passage on a third of all
    documents costs a place in each block, not in one task. ``docs`` has
    ``doc_id`` (unique, not null) and ``text``; null counts as empty. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept_text`` (binary; a cut may fall within a character).
    """
    rows = texts(docs)
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def place(anchors: np.ndarray) -> np.ndarray:
        return (mix(anchors + _FACTORS[1]) % np.uint64(blocks)).astype(np.int64)

    def name_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for texts_at, _, _, cut in _stretches(group, length):
            order = np.argsort(cut.anchor, kind="stable")
            anchors, text = cut.anchor[order], cut.text[order]
            new = np.append(True, anchors[1:] != anchors[:-1])[: len(order)]
            other = np.append(False, ~new[1:] & (text[1:] != text[:-1]))[: len(order)]
            found += [anchors[new], np.unique(anchors[other])]
        anchors, times = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        anchors = np.concatenate([anchors, anchors[times > 1]])  # twice: in several documents of the block
        return pd.DataFrame([(key[0], at, part["anchors"]) for at, part in _dealt(place(anchors), {"anchors": anchors})],
                            columns=["block", "place", "anchors"])

    def shared_anchors(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(x, np.uint64) for x in group["anchors"]]
        _, own, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split(times[own] > 1, np.cumsum([len(part) for part in parts])[:-1])
        found = [part[use] for part, use in zip(parts, shared, strict=True)]
        return pd.DataFrame({"block": group["block"], "anchors": [x.tobytes() for x in found]})[[len(x) > 0 for x in found]]

    def send_stretches(key: tuple, group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        anchors, ids, found = np.unique(_joined(shared["anchors"], np.uint64)), group["doc_id"].to_numpy(), []
        pack = zstandard.ZstdCompressor(1).compress  # text shrinks more than under the shuffle's own compression
        for texts_at, data, _, cut in _stretches(group, length):
            use = np.flatnonzero(np.isin(cut.anchor, anchors))
            if len(use):
                doc = ids[texts_at[cut.text[use]]]
                order = np.lexsort((doc, cut.name[use]))
                use, doc = use[order], doc[order]
                first = np.flatnonzero(np.append(True, cut.name[use][1:] != cut.name[use][:-1]))
                last = np.append(first[1:], len(use)) - 1
                one = use[first]
                sizes = cut.count[one] + length - 1
                for at, part in _dealt(place(cut.anchor[one]), {"i": np.arange(len(one))}):
                    i = np.frombuffer(part["i"], np.int64)
                    where = np.repeat(cut.start[one[i]] - np.cumsum(sizes[i]) + sizes[i], sizes[i]) + np.arange(sizes[i].sum())
                    found.append((key[0], at, cut.name[one[i]].tobytes(), *(pack(x.tobytes()) for x in (
                        cut.count[one[i]].astype(np.int32), doc[first[i]], doc[last[i]] - doc[first[i]], data[where]))))
        return pd.DataFrame(found, columns=["block", "place", "names", "counts", "low", "range", "bytes"])

    def least_documents(group: pd.DataFrame) -> pd.DataFrame:
        names, counts = _joined(group["names"], np.int64), _unpacked(group["counts"], np.int32).astype(np.int64)
        low = _unpacked(group["low"], np.int64)
        high = low + _unpacked(group["range"], np.int64)
        block = np.repeat(group["block"].to_numpy(), group["names"].map(len) // 8)
        data = np.concatenate([_unpacked(group["bytes"], np.uint8), np.zeros(length + 8, np.uint8)])
        sizes = counts + length - 1
        start = np.cumsum(sizes) - sizes
        distinct, one, own = np.unique(names, return_index=True, return_inverse=True)
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, own, low)
        # Only one copy of each stretch is sorted.
        copied = np.repeat(start[one] - np.cumsum(sizes[one]) + sizes[one], sizes[one]) + np.arange(sizes[one].sum())
        pointer = refined_buckets(np.concatenate([data[copied], data[-length - 8:]]), length)
        begin = np.cumsum(sizes[one]) - sizes[one]
        n = counts[one]
        at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage, owner = pointer[at], np.repeat(np.arange(len(distinct)), n)
        first = np.full(len(pointer), np.iinfo(np.int64).max)
        np.minimum.at(first, passage, least[owner])
        first = first[passage]
        # Runs of passages with the same least document, for each stretch.
        cut = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (first[1:] != first[:-1])))
        offset = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        run_from, run_count, run_doc = offset[cut], np.diff(np.append(cut, len(at))), first[cut]
        run_first = np.searchsorted(owner[cut], np.arange(len(distinct)))
        run_number = np.diff(np.append(run_first, len(cut)))[own]
        which = np.repeat(np.arange(len(names)), run_number)
        run = np.repeat(run_first[own] - np.cumsum(run_number) + run_number, run_number) + np.arange(run_number.sum())
        use = run_doc[run] < high[which]
        which, run = which[use], run[use]
        return pd.DataFrame([(at, *part.values()) for at, part in _dealt(block[which], {
            "names": names[which], "first": run_from[run].astype(np.int32), "count": run_count[run].astype(np.int32),
            "doc": run_doc[run]})], columns=["block", "names", "first", "count", "doc"])

    def cut_texts(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names, doc = _joined(answers["names"], np.int64), _joined(answers["doc"], np.int64)
        first, count = (_joined(answers[x], np.int32).astype(np.int64) for x in ("first", "count"))
        order = np.argsort(names, kind="stable")
        names, ids, out = names[order], group["doc_id"].to_numpy(), []
        for texts_at, data, offsets, cut in _stretches(group, length):
            begin, end = np.searchsorted(names, cut.name, "left"), np.searchsorted(names, cut.name, "right")
            number = end - begin
            which = np.repeat(np.arange(len(number)), number)
            answer = order[np.repeat(begin - np.cumsum(number) + number, number) + np.arange(number.sum())]
            use = doc[answer] < ids[texts_at[cut.text[which]]]
            start = (cut.start[which] + first[answer])[use]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + count[answer[use]] + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                text, part = data[a:b], gone[a:b]
                kept = text[~part].tobytes()
                spans = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
                out.append((ids[texts_at[i]], b - a, int(part.sum()), spans, sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    by_block = rows.groupBy("block")
    shared = (by_block.applyInPandas(name_anchors, "block long, place long, anchors binary")
              .groupBy("place").applyInPandas(shared_anchors, "block long, anchors binary"))
    answers = (by_block.cogroup(shared.groupBy("block"))
               .applyInPandas(send_stretches, "block long, place long, names binary, counts binary,"
                                              " low binary, range binary, bytes binary")
               .groupBy("place").applyInPandas(
                   least_documents, "block long, names binary, first binary, count binary, doc binary"))
    return by_block.cogroup(answers.groupBy("block")).applyInPandas(
        cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
