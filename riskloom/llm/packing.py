"""Best-fit packing of documents into fixed-length training sequences.

Documents longer than a sequence are cut; everything else stays whole.  Packing
depends on lengths alone, of which there are at most as many as a sequence has
tokens, so the plan is made from their histogram by a linear grouping scheme:

1. Large lengths are rounded up within groups of equal cardinality.
2. The few rounded sizes are packed by configurations (how many of each size a
   sequence takes) whose use is optimised by column generation.
3. Actual lengths take the places of the rounded ones.
4. Small lengths, and the few large ones left, go where they fit best.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import extended, map_batches, slices, store
from riskloom.llm.vocabulary import SPLIT, Vocabulary, default_path
from riskloom.sources.tables import read_table

CAPACITY = 2048


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of ``sizes`` and how often to use each, never beyond ``demand``.

    Solves the relaxed problem by the simplex method; a new column is the
    configuration of highest value at the current prices.  Fractions are cut
    off, so a few items of each size may stay without a place.
    """
    count = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    need = np.array(demand, dtype=float)
    for _ in range(60 * count):
        prices = np.linalg.solve(basis.T, np.ones(count))
        column = _most_valuable(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-7:
            break
        direction = np.linalg.solve(basis, column)
        uses = np.linalg.solve(basis, need)
        grows = direction > 1e-9
        ratio = np.where(grows, np.maximum(uses, 0) / np.where(grows, direction, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    uses = np.maximum(np.linalg.solve(basis, need), 0)
    return [(basis[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(uses) if int(n + 1e-6)]


def _most_valuable(sizes: list[int], prices: np.ndarray, capacity: int) -> np.ndarray:
    """The configuration of highest total price (an unbounded knapsack)."""
    lengths = np.array(sizes)
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(int(lengths.min()), capacity + 1):
        fits = np.flatnonzero(lengths <= room)
        values = best[room - lengths[fits]] + prices[fits]
        top = int(values.argmax())
        best[room], taken[room] = best[room - 1], -1
        if values[top] > best[room] + 1e-12:
            best[room], taken[room] = values[top], fits[top]
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            column[taken[room]] += 1
            room -= sizes[taken[room]]
    return column


class _Bins:
    """Runs of equal sequences (lengths within, number of sequences), by free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        self.rooms: list[int] = []

    def add(self, lengths: tuple[int, ...], number: int) -> None:
        if number:
            room = self.capacity - sum(lengths)
            if not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append((lengths, number))

    def put(self, length: int, number: int) -> None:
        """Best fit: each item goes where it leaves the least room, or opens a sequence."""
        while number:
            at = bisect_left(self.rooms, length)
            room = self.rooms[at] if at < len(self.rooms) else self.capacity
            if at < len(self.rooms):
                held, bins = self.runs[room].pop()
                if not self.runs[room]:
                    del self.rooms[at]
            else:
                held, bins = (), -(-number // (room // length))
            each = room // length
            full = min(bins, number // each)
            rest = min(number - full * each, each - 1) if full < bins else 0
            self.add(held + (length,) * each, full)
            if rest:
                self.add(held + (length,) * rest, 1)
            self.add(held, bins - full - (rest > 0))
            number -= full * each + rest


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 48) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts`` items of each length, as runs of equal ones.

    Where large lengths begin decides how much room rounding wastes and how
    much small items can fill: of three borders the best one counts.
    """
    plans = [_plan(counts, capacity, groups, border) for border in
             (max(1, capacity // 8), max(1, capacity // 4), capacity // 2 + 1)]
    return min(plans, key=lambda runs: sum(number for _, number in runs))


def _plan(counts: dict[int, int], capacity: int, groups: int, small: int) -> list[tuple[tuple[int, ...], int]]:
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    if any(n > capacity or n < 1 for n in left):
        raise ValueError("lengths must lie between 1 and the capacity")
    bins = _Bins(capacity)
    bins.add((capacity,), left.pop(capacity, 0))
    large = [(n, c) for n, c in left.items() if n >= small]
    total = sum(c for _, c in large)
    if total:
        # Group borders run through the large items in order of length.
        share = -(-total // groups)
        pools: list[list[list[int]]] = []
        room = 0
        for length, count in large:
            while count:
                if not room:
                    pools.append([])
                    room = share
                took = min(room, count)
                pools[-1].append([length, took])
                room -= took
                count -= took
        sizes = [pool[0][0] for pool in pools]
        amounts = [sum(c for _, c in pool) for pool in pools]
        merged: dict[int, list[int]] = defaultdict(list)  # groups of one size act as one
        for i, size in enumerate(sizes):
            merged[size].append(i)
        keys = list(merged)
        stock = {size: [x for i in merged[size] for x in pools[i]] for size in keys}
        for column, times in configurations(keys, [sum(amounts[i] for i in merged[s]) for s in keys], capacity):
            slots = [size for size, n in zip(keys, column, strict=True) for _ in range(n)]
            while times and all(stock[s] for s in slots):
                # As many equal sequences as the next actual lengths allow.
                uses = {s: slots.count(s) for s in set(slots)}
                run = min(times, *(stock[s][0][1] // n for s, n in uses.items()))
                if run:
                    lengths = tuple(stock[s][0][0] for s in slots)
                    for s, n in uses.items():
                        _take(stock[s], n * run)
                else:
                    run, lengths = 1, tuple(_take(stock[s], 1) for s in slots if stock[s])
                for length in lengths:
                    left[length] -= run
                bins.add(lengths, run)
                times -= run
    for length, number in left.items():
        bins.put(length, number)
    return [run for room in bins.rooms for run in bins.runs[room]]


def _take(stock: list[list[int]], number: int) -> int:
    length = stock[0][0]
    stock[0][1] -= number
    if not stock[0][1]:
        stock.pop(0)
    return length


@lru_cache(maxsize=1)
def _tokenizer(text: str) -> tiktoken.Encoding:
    vocabulary = Vocabulary(text)
    return tiktoken.Encoding("packing", pat_str=SPLIT, special_tokens=vocabulary.special,
                             mergeable_ranks={token: i for i, token in vocabulary.tokens.items()})


def cut(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, separator: int = 0,
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise texts, end each with ``separator`` and cut those above ``capacity``.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` for
    each piece.  All pieces but the first are full.  A null text counts as
    empty: one piece that holds the separator.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key_type = docs.schema[key].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids_crc32"]

    def pieces(batches):
        tokenizer = _tokenizer(shared.value)
        for batch in slices(batches, text):
            rows: list[tuple[int, int, int, int, int]] = []
            for row, words in enumerate(batch.column(text).to_pylist()):
                ids = np.array([*tokenizer.encode(words or "", allowed_special="all"), separator], dtype="<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            row, *columns = (np.array(x, dtype=np.int64) for x in zip(*rows, strict=True))
            columns[0] = columns[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(row)), *map(pa.array, columns)],
                                             names=names)

    return map_batches(docs.select(key, text), pieces,
                       f"{key} {key_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` (written tables read cheaply twice) with ``sequence_id`` and ``offset``.

    ``order`` tells pieces of one length apart.  They are numbered in slices
    of about 5,000 rows, so a length that many pieces share burdens no task.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places, sequence = [], 0
    given: dict[int, int] = defaultdict(int)
    for lengths, number in plan(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, given[length], sequence, offset))
            given[length] += number
            offset += length
        sequence += number
    places.sort()
    lengths, firsts, sequences, offsets = np.array(places, dtype=np.int64).reshape(-1, 4).T
    starts = (lengths << 48) | firsts

    parts = max(1, sum(counts.values()) // 5_000)
    numbered = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order))
    ranked = numbered.withColumn("_rank", rank).join(sizes, ["length", "_part"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before") - 1).alias("_rank"))

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, (length << 48) | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return map_batches(ranked, place, extended(pieces, sequence_id="long", offset="long"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return pack(store(cut(read_table(spark, data_dir, "documents"), vocabulary or default_path())))
