"""Periodic runs of words, found while the words come in.

A run is a stretch in which words repeat at a fixed distance, its period, and
which can't be made longer.  Long runs are the mark of text that got stuck:
menus, padding, a generator in a loop.

Every block of a power of two of words gets a catcher once it is complete.  The
catcher compares its block with each suffix of that length that a later word
completes; where they are equal, their distance is a period, and both together
hold a new square.  Overlapping squares of one period merge into a run.  All
catchers of one block size work at once, on arrays, over many documents.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices

SHORTEST = 6  # words in a run
REPEATS = 4  # periods in a run
CHUNK = 1 << 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of blocks from those of their halves."""
    code = (left * _A) ^ (right + _B)
    code ^= code >> np.uint64(32)
    code *= _B
    code ^= code >> np.uint64(29)
    return code


class Catchers:
    """Catches squares in a sequence of word codes that grows.

    Blocks of ``2**k`` words start at every half block and catch periods of
    more than half a block, up to a whole one.  A run of ``REPEATS`` periods
    holds such a block and its repetition, and the squares caught in it leave
    out less than a period at either end.
    """

    def __init__(self, longest: int):
        """Catch periods up to ``longest`` words."""
        self.count = 0
        # At level k, fingerprints of the 2**k words up to each of the last 2**k words.
        self.tails = [np.zeros(1 << level, np.uint64) for level in range(max(longest - 1, 0).bit_length() + 1)]
        self.done = [-1] * len(self.tails)  # end of the last block that caught a square

    def append(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the next words; return the new squares' starts, ends and periods."""
        ends = np.arange(self.count + 1, self.count + len(codes) + 1)
        marks = codes.astype(np.uint64)
        squares = []
        for level, tail in enumerate(self.tails):
            block, half = 1 << level, 1 << level >> 1
            marks = np.concatenate([tail, marks])
            # The block to compare with ended more than half a block before, a whole one at most.
            caught = ((ends + half - 1) // half - 2) * half if half else ends - 1
            first = int(np.searchsorted(caught, block))
            hit = first + np.flatnonzero(
                marks[block + first:] == marks[caught[first:] - self.count + block - 1])
            # A block's nearest repetition tells its period, later ones its multiples.
            hit = hit[np.diff(caught[hit], prepend=self.done[level]) != 0]
            self.done[level] = caught[hit[-1]] if len(hit) else self.done[level]
            squares.append((caught[hit] - block, ends[hit], ends[hit] - caught[hit]))
            self.tails[level] = marks[-block:]
            marks = _joined(marks[:-block], marks[block:])
        self.count += len(codes)
        starts, stops, periods = (np.concatenate(x) for x in zip(*squares, strict=True))
        return starts, stops, periods


def merged_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                periods: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run that the squares lie in, in order."""
    order = np.lexsort((starts, periods))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (periods[1:] != periods[:-1]) | (starts[1:] > ends[:-1] - periods[1:])
    last = np.append(new[1:], True)[:len(new)]
    runs: dict[tuple[int, int], int] = {}
    for start, end, period in zip(starts[new].tolist(), ends[last].tolist(), periods[new].tolist(), strict=True):
        # The words themselves decide, and show where the run begins and ends.
        start, end = max(0, start - period), min(len(codes), end + period)
        breaks = np.flatnonzero(codes[start:end - period] != codes[start + period:end])
        edges = np.concatenate([[-1], breaks, [end - period - start]])
        lengths = np.diff(edges) - 1 + period
        for at in np.flatnonzero(lengths >= max(SHORTEST, REPEATS * period)).tolist():
            # Multiples of a period span the same words and come later.
            runs.setdefault((start + int(edges[at]) + 1, int(lengths[at])), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) in each list of words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    codes = np.empty(int(sizes.sum()) + len(texts), dtype=np.int64)
    for i, (words, at) in enumerate(zip(texts, first.tolist(), strict=True)):
        codes[at:at + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        codes[at + len(words)] = -1 - i  # a border that equals no word and no other border
    catchers = Catchers(int(sizes.max(initial=0)) // REPEATS)
    squares = [catchers.append(codes[at:at + CHUNK]) for at in range(0, len(codes), CHUNK)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if squares:
        runs = merged_runs(codes, *(np.concatenate(x) for x in zip(*squares, strict=True)))
        owners = np.searchsorted(first, [run[0] for run in runs], "right") - 1
        for (start, length, period), owner in zip(runs, owners.tolist(), strict=True):
            found[owner].append((start - int(first[owner]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` with only the first period of each run, joined by spaces."""
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``runs`` of each text and its ``collapsed`` text.

    Words are what ASCII white space separates.  ``runs`` holds start, length
    and period in words, ordered by start, then period.  In the collapsed text
    one space stands between words.  A null text is empty; rows with the same
    or a null key are texts of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches):
        for batch in slices(batches, text):
            texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch.column(text).to_pylist()]
            found = runs_of(texts)
            left = [collapsed(words, runs).decode("utf-8", "surrogatepass")
                    for words, runs in zip(texts, found, strict=True)]
            rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rows, run), pa.array(left, pa.string())],
                                             names=[key, "runs", "collapsed"])

    return map_batches(docs.select(key, text), read,
                       f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digest(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs per document, its most repetitive one, and digests of all runs and the collapsed text.

    The most repetitive run has the most periods in its length; of equal ones
    the first counts, then the one of the shorter period.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs, key, text).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
