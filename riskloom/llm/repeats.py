"""Removal of passages that repeat across documents, by suffix arrays of shards.

A byte goes if it lies in a string of ``LENGTH`` bytes that a document with a
smaller key holds too.  One suffix array over everything would not fit any
machine, so strings are dealt to shards by content: each window of ``LENGTH``
bytes has an anchor, the 16 bytes in it with the smallest hash, and equal
windows have equal anchors.

1. Documents are gathered into slices of a few megabytes.
2. Anchors that only one document holds are told apart; their windows repeat
   nowhere.
3. The text around all other anchors goes to the shard of its anchor.  A suffix
   array by induced sorting and its common prefixes show which windows are
   equal, and the smallest key that holds each.
4. Each slice drops what a smaller key holds.

Slices and shards have a bounded size, and a passage that very many documents
share reaches its shard once per slice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import lean, map_batches, settled, slices, store
from riskloom.llm.suffix_array import common_prefixes, suffix_array
from riskloom.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
SLICE_BYTES = 2 << 20
CHUNK_BYTES = 1 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = (np.arange(1, 257, dtype=np.uint64) * _A) ^ ((np.arange(1, 257, dtype=np.uint64) * _B) >> np.uint64(7))


def anchors(raw: bytes) -> np.ndarray:
    """Hash of the anchor of the window that starts at each byte of ``raw``."""
    if len(raw) < LENGTH:
        return np.empty(0, dtype=np.uint64)
    eights = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
    codes = (eights[:-8] * _A) ^ (eights[8:] * _B)
    codes ^= codes >> np.uint64(29)
    codes *= _A
    codes ^= codes >> np.uint64(32)
    wide, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= wide:
        codes = np.minimum(codes[:-span], codes[span:])
        span *= 2
    return np.minimum(codes[:len(codes) - wide + span], codes[wide - span:])


class Slice:
    """The windows of some documents, in stretches that have one anchor."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, packed: bytes):
        self.keys, self.sizes = keys, sizes
        self.raw = zstandard.decompress(packed)
        ends = np.cumsum(sizes)
        codes = anchors(self.raw)
        document = np.repeat(np.arange(len(keys)), sizes)
        whole = document[:len(codes)] == document[LENGTH - 1:]  # false where a window crosses a border
        document = document[:len(codes)]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = (codes[1:] != codes[:-1]) | ~whole[:-1] | (document[1:] != document[:-1])
        starts = np.flatnonzero(new & whole)
        edges = np.flatnonzero(np.append(new | ~whole, True))
        self.starts = starts
        self.windows = edges[np.searchsorted(edges, starts, "right")] - starts
        self.owner = document[starts]
        self.codes, self.which = np.unique(codes[starts], return_inverse=True)
        self.ends = ends

    def shared_within(self) -> np.ndarray:
        """Anchors that several keys of this slice hold."""
        keys = self.keys[self.owner]
        low = np.full(len(self.codes), np.iinfo(np.int64).max)
        high = np.full(len(self.codes), np.iinfo(np.int64).min)
        np.minimum.at(low, self.which, keys)
        np.maximum.at(high, self.which, keys)
        return low < high

    def distinct(self, shared: np.ndarray) -> None:
        """Keep stretches with ``shared`` anchors; number their distinct strings by anchor."""
        kept = np.flatnonzero(shared[self.which])
        kept = kept[np.argsort(self.which[kept], kind="stable")]
        self.starts, self.windows, self.owner, self.which = (
            x[kept] for x in (self.starts, self.windows, self.owner, self.which))
        text = gathered(np.frombuffer(self.raw, np.uint8), self.starts, self.windows + LENGTH - 1)
        self.first, self.string = same_strings(text, self.windows + LENGTH - 1, self.codes[self.which])
        self.lowest = np.full(len(self.first), np.iinfo(np.int64).max)
        np.minimum.at(self.lowest, self.string, self.keys[self.owner])


def gathered(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``text`` one after another."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return text[:0]
    return text[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]


def same_strings(text: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First of each distinct string, in order, and for every string its number among them.

    ``text`` holds the strings in a row; ``codes`` are their anchors, ascending.
    """
    ends = np.cumsum(sizes)
    if not len(ends):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = (np.arange(len(text)) - np.repeat(ends - sizes, sizes)).astype(np.uint64)
    mixed = (_BYTE_CODES[text] ^ (place * _B)) * _A
    mixed ^= mixed >> np.uint64(31)
    digest = np.add.reduceat(mixed * _B, ends - sizes) ^ codes
    _, first, string = np.unique(digest, return_index=True, return_inverse=True)
    order = np.argsort(first, kind="stable")
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    return first[order], number[string]


def lowest_keys(text: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Smallest key that holds each window of the strings in ``text``, window by window.

    ``keys`` has the smallest key of each string.
    """
    windows = sizes - LENGTH + 1
    own = np.repeat(keys, windows)
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    # Equal windows have equal sums of their bytes' codes; the others need no sorting.
    total = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[text], out=total[1:])
    sums = total[starts + LENGTH] - total[starts]
    order = np.argsort(sums)
    equal = sums[order[1:]] == sums[order[:-1]]
    twice = np.zeros(len(sums), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    at = np.flatnonzero(twice)
    if not len(at):
        return own
    # Stretches of such windows; texts that differ elsewhere often have the same one.
    new = np.flatnonzero(np.diff(starts[at], prepend=-2) != 1)
    count = np.diff(new, append=len(at))
    first, stretch = same_strings(gathered(text, starts[at][new], count + LENGTH - 1), count + LENGTH - 1,
                                  np.zeros(len(new), np.uint64))
    low = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(low, stretch, own[at[new]])
    found = _lowest_of_stretches(gathered(text, starts[at][new[first]], count[first] + LENGTH - 1), count[first], low)
    begin = np.cumsum(count[first]) - count[first]
    own[at] = gathered(found, begin[stretch], count)
    return own


def _judged(text: np.ndarray, sizes: np.ndarray, codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """As ``lowest_keys``, for strings that may be equal, in order of their anchors."""
    first, string = same_strings(text, sizes, codes)
    low = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(low, string, keys)
    found = lowest_keys(gathered(text, (np.cumsum(sizes) - sizes)[first], sizes[first]), sizes[first], low)
    windows = sizes - LENGTH + 1
    return gathered(found, (np.cumsum(windows[first]) - windows[first])[string], windows)


def _in_runs(strings: np.ndarray, windows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the string, key and length of each run of equal ``keys`` within a string's windows."""
    first = np.cumsum(windows) - windows
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    return strings[np.searchsorted(first, at, "right") - 1], keys[at], np.diff(at, append=len(keys))


def _lowest_of_stretches(text: np.ndarray, windows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """As ``lowest_keys``, by the suffix array of all stretches."""
    sizes = windows + LENGTH - 1
    # Between stretches stands a byte that no UTF-8 text holds.
    border = np.cumsum(sizes)
    body = np.insert(text, border, 255)
    begin = border - sizes + np.arange(len(sizes))
    order = suffix_array(body, 256, LENGTH)
    window = np.full(len(body), -1)
    window[gathered(np.arange(len(body)), begin, windows)] = np.arange(windows.sum())
    order = order[window[order] >= 0]
    group = np.cumsum(common_prefixes(body, order, LENGTH)[order] < LENGTH)
    window = window[order]
    found = np.repeat(keys, windows)
    low = np.full(int(group[-1]) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, group, found[window])
    found[window] = low[group]
    return found


def _slices_of(docs: DataFrame) -> DataFrame:
    """Rows of about ``SLICE_BYTES``: keys, sizes in bytes and the packed texts."""

    def gather(batches):
        packer = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "keys": pa.array([batch.column("key").to_numpy()], pa.list_(pa.int64())),
                "sizes": pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                "texts": pa.array([packer.compress(b"".join(texts))], pa.binary())})

    rows = map_batches(docs, gather, "keys array<long>, sizes array<long>, texts binary")
    return store(rows.withColumn("slice", F.monotonically_increasing_id()))


def _opened(batches, *more: str):
    """Each row as a ``Slice`` with its number and the other columns' values."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            array = lambda name, row=row: row.column(name).flatten().to_numpy()
            yield (row.column("slice")[0].as_py(), Slice(array("keys"), array("sizes"), row.column("texts")[0].as_py()),
                   *(row.column(name).flatten() for name in more))


def _by_shard(codes: np.ndarray, shards: int) -> list[np.ndarray]:
    shard = (codes % np.uint64(shards)).astype(np.int64)
    return np.split(np.argsort(shard, kind="stable"), np.searchsorted(np.sort(shard), np.arange(1, shards)))


def _marked(docs: DataFrame) -> DataFrame:
    """Slices of the documents with ``shared``: per shard, which anchors other slices hold too."""
    parts = _slices_of(docs)
    shards = _shards(parts)

    def ask(batches):
        for number, part in _opened(batches):
            for shard, at in enumerate(_by_shard(part.codes, shards)):
                # The upper half of a code is enough to tell anchors of one shard apart.
                codes = (part.codes[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "slice": [number],
                                                  "codes": pa.array([codes], pa.list_(pa.int32()))})

    def answer(table: pa.Table) -> pa.Table:
        codes = table.column("codes").combine_chunks()
        flat, sizes = codes.flatten().to_numpy(), np.diff(codes.offsets.to_numpy())
        _, at, counts = np.unique(flat, return_inverse=True, return_counts=True)
        shared = np.split(counts[at] > 1, np.cumsum(sizes)[:-1])
        return pa.table({"shard": table.column("shard"), "slice": table.column("slice"),
                         "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())})

    asked = map_batches(parts, ask, "shard int, slice long, codes array<int>")
    answers = asked.groupBy("shard").applyInArrow(lean(answer), "shard int, slice long, shared binary")
    return parts.join(answers.groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("shard", "shared"))).alias("shared")), "slice")


def _shards(parts: DataFrame) -> int:
    return max(1, parts.count() // 8)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of each row.

    Strings are judged on the input, so overlapping ones all go.  Keys are
    longs; rows with equal keys don't count against each other, and a null key
    counts as the smallest.  A null text is empty.
    """
    lowest = -(1 << 63)
    plain = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("key"), F.col(text).alias("text"))
    marked = settled(lambda: _marked(plain))
    shards = _shards(marked)

    def marks(part: Slice, answers: pa.StructArray) -> None:
        shared = part.shared_within()
        for at, bits in zip(_by_shard(part.codes, shards), answers.field("shared").to_pylist(), strict=True):
            shared[at] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
        part.distinct(shared)

    def send(batches):
        for number, part, answers in _opened(batches, "shared"):
            marks(part, answers)
            codes, sizes = part.codes[part.which[part.first]], part.windows[part.first] + LENGTH - 1
            raw = np.frombuffer(part.raw, np.uint8)
            for shard, at in enumerate(_by_shard(codes, shards)):
                strings = gathered(raw, part.starts[part.first[at]], sizes[at])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "slice": [number],
                    "codes": pa.array([codes[at].view(np.int64)], pa.list_(pa.int64())),
                    "keys": pa.array([part.lowest[at]], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes[at]], pa.list_(pa.int32())),
                    "strings": pa.array([zstandard.compress(strings.tobytes(), 1)], pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
        codes, keys, sizes = flat("codes").view(np.uint64), flat("keys"), flat("sizes").astype(np.int64)
        text = np.frombuffer(b"".join(map(zstandard.decompress, table.column("strings").to_pylist())), np.uint8)
        counts = np.diff(table.column("codes").combine_chunks().offsets.to_numpy())
        order = np.argsort(codes, kind="stable")
        begin, windows = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
        # A few anchors at a time, so that the arrays stay small.
        size, code = sizes[order], codes[order]
        new = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        turn = np.repeat((np.cumsum(size) - size)[new] // CHUNK_BYTES, np.diff(new, append=len(code)))
        found = [_in_runs(at, windows[at], _judged(gathered(text, begin[at], sizes[at]), sizes[at], codes[at], keys[at]))
                 for at in np.split(order, np.flatnonzero(np.diff(turn)) + 1)]
        string, low, run = (np.concatenate(x) for x in zip(*found, strict=True))
        back = np.argsort(string, kind="stable")
        string, low, run = string[back], low[back], run[back]
        edges = np.searchsorted(string, np.concatenate([[0], np.cumsum(counts)]))
        out_keys, out_runs = [], []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part = low[a:b]
            new = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:b - a])
            out_keys.append(part[new])
            out_runs.append(np.add.reduceat(run[a:b], new) if b > a else run[a:b])
        return pa.table({"shard": table.column("shard"), "slice": table.column("slice"),
                         "keys": pa.array(out_keys, pa.list_(pa.int64())),
                         "runs": pa.array(out_runs, pa.list_(pa.int64()))})

    sent = map_batches(marked, send, "shard int, slice long, codes array<long>, keys array<long>, "
                                     "sizes array<int>, strings binary")
    judged = sent.groupBy("shard").applyInArrow(lean(judge), "shard int, slice long, keys array<long>, runs array<long>")
    judged = judged.groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("shard", "keys", "runs"))).alias("judged"))

    def drop(batches):
        for _, part, answers, judged in _opened(batches, "shared", "judged"):
            marks(part, answers)
            codes, windows = part.codes[part.which[part.first]], part.windows[part.first]
            low = np.empty(int(windows.sum()), dtype=np.int64)
            begin = np.cumsum(windows) - windows
            at = np.concatenate(_by_shard(codes, shards))
            into = gathered(np.arange(len(low)), begin[at], windows[at])
            low[into] = np.repeat(*(judged.field(name).flatten().to_numpy() for name in ("keys", "runs")))
            starts = gathered(np.arange(len(part.raw)), part.starts, part.windows)
            held = gathered(low, begin[part.string], part.windows)
            gone = starts[held < np.repeat(part.keys[part.owner], part.windows)]
            change = np.bincount(gone, minlength=len(part.raw) + 1) - np.bincount(gone + LENGTH,
                                                                                  minlength=len(part.raw) + 1)
            covered = np.cumsum(change)[:-1] > 0
            yield _kept(part, covered, key)

    return map_batches(marked.join(judged, "slice"), drop,
                       f"{key} long, kept binary, n_bytes long, n_removed long, n_spans long")


def _kept(part: Slice, covered: np.ndarray, key: str) -> pa.RecordBatch:
    raw = np.frombuffer(part.raw, np.uint8)
    rows = []
    for end, size in zip(part.ends.tolist(), part.sizes.tolist(), strict=True):
        gone = covered[end - size:end]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (size > 0 and gone[0]))
        rows.append((raw[end - size:end][~gone].tobytes(), size, int(gone.sum()), spans))
    kept, *counts = zip(*rows, strict=True)
    keys = pa.array(part.keys, mask=part.keys == -(1 << 63))
    return pa.RecordBatch.from_arrays([keys, pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in counts)],
                                      names=[key, "kept", "n_bytes", "n_removed", "n_spans"])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` of each row, without repeated passages.

    A character that was cut in two goes as a whole.
    """

    def read(batches):
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch.column("kept").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], names=[key, text])

    return map_batches(remove_repeats(docs, key, text).select(key, "kept"), read, f"{key} long, {text} string")
