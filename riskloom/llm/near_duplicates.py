"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is a sequence of runs of two words, each labelled with how often it
occurred before.  For each of several hash functions the runs with the smallest
values are kept in text order; that short sequence is a sketch.  Texts agree in
a sketch with a chance that falls quickly with their edit distance, and, unlike
with plain MinHash, not at all if the runs come in another order.

Texts that share a sketch are candidates.  An alignment of their words within
the band that the wanted similarity allows has the last word.  Even if a fifth
of the words differ, here and there, nearly half of the runs are common, and
nearly all such pairs share a sketch.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices, store
from riskloom.llm.components import components
from riskloom.sources.tables import read_table

RUN = 2
SKETCHES = 32
KEPT = 3
SIMILARITY = 0.8
BLOCK = 256  # members of one sketch that meet at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SALTS = (np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def sketches(words: np.ndarray) -> np.ndarray:
    """The ``SKETCHES`` sketches of a text's word codes; none if it has no words.

    A text of fewer than ``RUN`` words counts as a single run.
    """
    if not len(words):
        return np.empty(0, dtype=np.int64)
    size = min(RUN, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * _ODD + words[i:len(runs) + i]
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order], prepend=~runs[order[:1]]) == 0
    if same.any():
        place = np.arange(len(runs))
        runs[order] += (place - np.maximum.accumulate(np.where(same, 0, place))).astype(np.uint64) * _SALTS[0]
    runs = _mixed(runs)
    kept = min(KEPT, len(runs))
    found = np.empty(SKETCHES, dtype=np.uint64)
    step = max(1, (1 << 20) // len(runs))
    for first in range(0, SKETCHES, step):
        salts = _SALTS[first:first + step]
        values = _mixed(runs ^ salts[:, None])
        least = np.argpartition(values, kept - 1, axis=1)[:, :kept] if kept < len(runs) else np.broadcast_to(
            np.arange(kept), (len(salts), kept))
        least = np.sort(least, axis=1)
        total = salts.copy()
        for i in range(kept):
            total = _mixed(total * _ODD + runs[least[:, i]])
        found[first:first + step] = total
    return found.view(np.int64)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edits that turn ``a`` into ``b``, or ``most + 1`` if more than ``most`` are needed.

    Bits of one integer hold a column of the band of ``2 * most + 1`` diagonals.
    """
    short = min(len(a), len(b))
    same = a[:short] == b[:short]
    head = short if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    same = a[len(a) - short:][::-1] == b[len(b) - short:][::-1]
    tail = short if same.all() else int(same.argmin())
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if len(a) < len(b):
        a, b = b, a
    if not len(b) or not most or len(a) - len(b) > most:
        return min(len(a), most + 1)
    most_here = min(most, len(a))
    width = 2 * most_here + 1
    every = (1 << width) - 1
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    up = every >> most_here << most_here  # vertical steps of +1
    down = 0  # and of -1
    distance = most_here
    corner, edge = 1 << (width - 1), 1 << (width - 2)
    shift = -most_here
    for i, word in enumerate(b.tolist()):
        match = places.get(word, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & every
        level = ((((match & up) + up) ^ up) | match | down) & every
        right = (down | ~(level | up)) & every
        left = level & up
        if i < len(a) - most_here:
            distance += not level & corner
        else:
            distance += bool(right & edge) - bool(left & edge)
            edge >>= 1
        up = (left | ~((level >> 1) | right)) & every
        down = (level >> 1) & right
        shift += 1
    return min(distance, most + 1)


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether 1 - edits / words of the longer text reaches ``least``."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    return edit_distance(a, b, most) <= most


def _sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, a digest of the words, their number and the sketches of each text."""

    def sketch(batches):
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            codes = [word_codes(t) for t in texts]
            same = [blake2b(b" ".join(t.encode("utf-8", "surrogatepass").split()), digest_size=16).digest()
                    for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), pa.array(same), pa.array([len(c) for c in codes], pa.int32()),
                 pa.array([sketches(c) for c in codes], pa.list_(pa.int64()))], names=["id", "same", "n", "sketches"])

    return map_batches(docs.select(key, text), sketch, "id long, same binary, n int, sketches array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows ``a``, ``b`` of ``pairs`` whose texts are similar."""

    def align(batches):
        for batch in slices(slices(batches, "x"), "y"):
            near = [similar(word_codes(x), word_codes(y), least) for x, y in
                    zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
    return map_batches(both.select("a", "b", "x", "y"), align, "a long, b long")


def _bags(codes: list[np.ndarray], bins: int = 512) -> np.ndarray:
    return np.stack([np.bincount((c % np.uint64(bins)).astype(np.int64), minlength=bins) for c in codes])


def _rest(placed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Similar texts that share a sketch but aren't connected yet.

    Each member that is ``apart`` from its sketch's first text meets all other
    members, in blocks of bounded size.  A pair is compared only for the first
    sketch that it shares, and aligned only if enough words are the same.
    """
    open_ones = placed.where("apart").select("sketch").distinct()
    rows = placed.join(open_ones, "sketch", "left_semi").join(texts, "id")
    one = F.struct("id", "part", "apart", "sketches", "text")
    block = lambda who, name: who.groupBy("sketch", "block").agg(F.collect_list(one).alias(name)).drop("block")
    met = block(rows.where("apart"), "x").join(block(rows, "y"), "sketch")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                x, y = (batch.column(name).slice(i, 1).flatten() for name in ("x", "y"))
                id_x, id_y, part_x, part_y = (side.field(name).to_numpy() for name in ("id", "part") for side in (x, y))
                signs = [side.field("sketches").flatten().to_numpy().reshape(len(side), -1) for side in (x, y)]
                codes = [[word_codes(t or "") for t in side.field("text").to_pylist()] for side in (x, y)]
                bags, sizes = [_bags(c) for c in codes], [np.array([len(c) for c in side]) for side in codes]
                apart = y.field("apart").to_numpy(zero_copy_only=False)
                sketch = batch.column("sketch")[i].as_py()
                a, b = [], []
                for k in range(len(x)):
                    wanted = (part_y != part_x[k]) & (~apart | (id_y > id_x[k]))
                    longer = np.maximum(sizes[1], sizes[0][k]) * least - 1e-9
                    at = np.flatnonzero(wanted & (np.minimum(sizes[1], sizes[0][k]) >= longer))
                    same = signs[1][at] == signs[0][k]
                    at = at[signs[0][k][same.argmax(axis=1)] == sketch]
                    at = at[np.minimum(bags[1][at], bags[0][k]).sum(axis=1) >= longer[at]]
                    near = [j for j in at.tolist() if similar(codes[0][k], codes[1][j], least)]
                    a += [int(id_x[k])] * len(near)
                    b += id_y[near].tolist()
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return map_batches(met, compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          least: float = SIMILARITY) -> DataFrame:
    """``key`` and ``group``, the smallest key that similar texts lead to.

    Texts with the same words are copies and meet the rest as one; null and
    empty texts are copies of each other.  Of the texts that share a sketch,
    each is first compared with one of them.  What isn't linked after that is
    compared with all members it isn't connected to, so no candidate pair goes
    untested, yet a large group of copies costs one comparison per member.
    Keys are longs and tell rows apart; rows that share one count as one text.
    A row without a key gets one from its text, below ``-2**62``; ``group`` may
    be such a key.
    """
    own = F.lit(-(1 << 62)) - 1 - F.pmod(F.xxhash64(text), F.lit(1 << 62))
    known = docs.select(F.coalesce(F.col(key).cast("long"), own).alias("id"), F.col(text).alias("text"))
    found = store(_sketched(known, "id", "text"))
    ones = found.groupBy("same").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                     F.first("sketches").alias("sketches"))
    members = ones.select("id", "n", F.explode(F.array_distinct("sketches")).alias("sketch"))
    lead = F.min(F.struct(F.xxhash64("sketch", "id").alias("h"), F.col("id").alias("lead"), F.col("n").alias("lead_n")))
    shared = members.groupBy("sketch").agg(lead.alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = store(members.join(shared.select("sketch", "size", "first.lead", "first.lead_n"), "sketch"))
    close = lambda m, n: F.least(m, n) >= F.greatest(m, n) * least - 1e-9
    pair = (F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))

    wanted = members.select("id").distinct()
    texts = store(known.join(wanted, "id").dropDuplicates(["id"]))
    first = members.where((F.col("id") != F.col("lead")) & close(F.col("n"), F.col("lead_n")))
    first = first.withColumnRenamed("lead", "other").select(*pair).distinct()
    links = store(_verified(first, texts, least))

    joined = components(links, "a", "b")
    of = lambda name: joined.select(F.col("node").alias(name), F.col("component").alias(f"{name}_in"))
    placed = members.join(of("id"), "id", "left").join(of("lead"), "lead", "left")
    placed = store(placed.select(
        "sketch", "id", F.coalesce("id_in", "id").alias("part"),
        (F.coalesce("id_in", "id") != F.coalesce("lead_in", "lead")).alias("apart"),
        F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)).alias("block")))
    more = _rest(placed, texts.join(ones.select("id", "sketches"), "id"), least)

    groups = components(links.union(more), "a", "b")
    ones = ones.select("same", F.col("id").alias("node")).join(groups, "node", "left")
    ones = ones.select("same", F.coalesce("component", "node").alias("group"))
    return found.join(ones, "same").select(F.when(F.col("id") >= -(1 << 62), F.col("id")).alias(key), "group")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one that names it is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("group").alias("group_id"), (F.col("doc_id") == F.col("group")).alias("kept"))
