"""Document fingerprints by a homomorphic multiset hash.

A document is the multiset of its paragraphs.  Each paragraph hashes to a wide
vector, and the fingerprint is the sum of these vectors, each lane modulo a
power of two.  So the order of paragraphs doesn't matter, and a paragraph can
be added or taken away without reading the rest.

The vector has two parts.  One is a digest of the paragraph: fingerprints are
equal if, and but for a negligible chance only if, the paragraphs are.  The
other adds up signs of hashed word pairs, each hashed with how often the
paragraph held it before, so the distance of two fingerprints tells how much of
their texts is alike.
"""

from __future__ import annotations

import base64
import hashlib
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices
from riskloom.sources.tables import read_table

EXACT_LANES = 32  # modulo 2**32
LIKENESS_LANES = 256  # modulo 2**32, more than any text has word pairs


class Fingerprint:
    """Sum of paragraph vectors; supports ``+``, ``-`` and ``==``."""

    __slots__ = ("alike", "exact")

    def __init__(self, exact: np.ndarray, alike: np.ndarray):
        self.exact, self.alike = exact, alike

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Fingerprint of the paragraphs (lines) of ``text``, empty ones included."""
        raw = text.encode("utf-8", "surrogatepass")
        digests = b"".join([hashlib.shake_128(p).digest(4 * EXACT_LANES) for p in raw.split(b"\n")])
        exact = np.frombuffer(digests, dtype="<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
        # The border word keeps pairs within their paragraph.
        words = (b"\n" + raw + b"\n").replace(b"\n", b" \0 ").split()
        codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
        pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xD6E8FEB86659FD93)
        pairs += _earlier(pairs, np.cumsum(codes[:-1] == crc32(b"\0"))) * np.uint64(0xA0761D6478BD642F)
        pairs ^= pairs >> np.uint64(32)
        pairs *= np.uint64(0xE7037ED1A0B428DB)
        lanes = (pairs >> np.uint64(48)).astype(np.int64)
        counts = np.bincount(lanes % (2 * LIKENESS_LANES), minlength=2 * LIKENESS_LANES)
        return cls(exact, (counts[0::2] - counts[1::2]).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.alike + other.alike)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.alike - other.alike)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and str(self) == str(other)

    def __hash__(self) -> int:
        return hash(str(self))

    def __str__(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.alike.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of word pairs in common, 0 to 1; 1 for equal fingerprints."""
        if not (self.exact - other.exact).any():
            return 1.0
        a, b, off = (x.view(np.int32).astype(float) for x in (self.alike, other.alike, self.alike - other.alike))
        sizes = a @ a + b @ b
        common = (sizes - off @ off) / 2
        return float(np.clip(common / max(sizes - common, 1.0), 0, 1))


def _earlier(pairs: np.ndarray, paragraph: np.ndarray) -> np.ndarray:
    """How often each pair's paragraph held the same one before."""
    order = np.lexsort((pairs, paragraph))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(pairs[order]) != 0) | (np.diff(paragraph[order]) != 0)
    first = np.flatnonzero(new)
    count = np.empty(len(order), dtype=np.uint64)
    count[order] = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return count


def replace_tail(text: str, whole: Fingerprint, keep: int, tail: str) -> tuple[str, Fingerprint]:
    """``text[:keep] + tail`` and its fingerprint, made from ``whole``, that of ``text``.

    Only the paragraphs from the cut on are hashed.
    """
    edited = text[:keep] + tail
    same = text.rfind("\n", 0, keep) + 1
    return edited, whole - Fingerprint.of(text[same:]) + Fingerprint.of(edited[same:])


def with_follower(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` in ascending order of ``key``, partition by partition.

    Each partition ends with rows marked ``guest``: the first of the next one,
    after the last partition the very first.  So whoever walks through a
    partition meets every row's follower.  Borders come from approximate
    quantiles of the keys; only one key per partition reaches the driver.
    """
    spark = docs.sparkSession
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key), F.col(text), F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("_order"))
    probes = [i / wanted for i in range(1, wanted)]
    borders = sorted(set(docs.select(key).approxQuantile(key, probes, 0.2 / wanted))) if probes else []
    part = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("_order"))) if borders else F.lit(0)
    rows = rows.withColumn("_part", part)
    firsts = sorted(rows.groupBy("_part").agg(F.min("_order").alias("first")).collect())
    if not firsts:
        return rows.select(key, text, F.lit(False).alias("guest"))
    before = {row["first"]: firsts[i - 1]["_part"] for i, row in enumerate(firsts)}
    host = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("_order"))
    places = F.filter(F.array(F.struct(F.col("_part").alias("at"), F.lit(False).alias("guest")),
                              F.struct(host.alias("at"), F.lit(True).alias("guest"))), lambda p: p["at"].isNotNull())
    spread = rows.withColumn("_place", F.explode(places)).select(key, text, "_order", "_place.at", "_place.guest")
    placed = spread.repartitionById(len(borders) + 1, F.col("at"))
    return placed.sortWithinPartitions("guest", "_order", text).select(key, text, "guest")


def edited_fingerprints(docs: DataFrame, share: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each text, and of the text after an edit.

    The edit replaces the last ``1 / share`` of the characters (rounded down)
    by as many from the start of the next document by ``key``, or by all of it
    if it is shorter.  The last document is followed by the first; a single
    one by itself.  Null texts count as empty.  Rows with the same key follow
    one another in order of their texts.
    """
    key_type = docs.schema[key].dataType.simpleString()
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def walk(batches):
        last = None
        for batch in slices(batches, text):
            rows: list[tuple] = []
            for name, words, guest in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist(),
                                          batch.column("guest").to_pylist(), strict=True):
                words = words or ""
                mark = Fingerprint.of(words)
                if last is not None and not last[3]:
                    old, before, its, _ = last
                    cut = len(before) // share
                    edited, new = replace_tail(before, its, len(before) - cut, words[:cut])
                    rows.append((old, len(before), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 str(its), str(new), its.likeness(new), its.likeness(mark)))
                last = (name, words, mark, guest)
            if rows:
                kinds = [batch.schema.field(key).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return map_batches(with_follower(docs, key, text), walk,
                       f"{key} {key_type}, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit, and how alike they are."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
