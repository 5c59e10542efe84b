"""Quality classifier: gradient-boosted trees over statistics of each document.

Trees are grown on histograms of binned features.  The finished forest is a few
flat arrays, so a batch of documents goes down all trees with numpy indexing.
Empty and null texts have statistics like any other (all zero) and get a score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import extended, fold, map_batches, sampled, slices
from riskloom.sources.tables import read_table

#: Bytes by kind: upper case, lower case, digits, blanks, sentence marks, quotes
#: and brackets, other symbols, and each symbol that layouts are made of.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r",
              b".,;:?", b"!", b"\"'()[]{}<>", b"#$%&*+-/=@\\^_`~", b"|", bytes(range(128, 256)))
_KINDS = np.zeros((256, len(BYTE_KINDS)))
for _i, _kind in enumerate(BYTE_KINDS):
    _KINDS[list(_kind), _i] = 1


def statistics(text: str) -> np.ndarray:
    """Shares of byte kinds, and how words and lines repeat and end."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    shares = np.bincount(raw, minlength=256) @ _KINDS / max(1, len(raw))
    words = text.split()
    lines = text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    common = max(counts.values(), default=0)
    return np.array([
        *shares, np.log1p(len(raw)), np.log1p(len(words)), len(text) / n, len(counts) / n, common / n,
        sum(map(eq, words, islice(words, 1, None))) / n, len(set(lines)) / len(lines), n / len(lines),
        sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n,
    ])


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: inner nodes' features and limits, then leaf values."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        inner = self.feature.shape[1]
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(inner.bit_length()):
            right = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.start - self.leaf[trees, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48,
        rate: float = 0.15, ridge: float = 1.0, least: int = 10) -> Forest:
    """Grow a forest on 0/1 labels by the gradients of the logistic loss.

    ``least`` rows must stand on either side of a split.  Without rows every
    score is 0.5; with a single label the forest is as sure as its number of
    rows allows.
    """
    count, width = rows.shape
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    limit = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (labels.sum() + 1) / (count + 2)
    start = float(np.log(share / (1 - share)))
    if count < 2 * least:
        return Forest(feature, limit, leaf, start)
    borders = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(borders[:, f], rows[:, f]) for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    total = np.full(count, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h, n = (np.bincount(at, np.repeat(w, width), nodes * width * bins)
                       .reshape(nodes, width, bins).cumsum(axis=2) for w in (slope, curve, np.ones(count)))
            part = lambda a, b: a * a / (b + ridge)
            gain = part(g, h) + part(g[..., -1:] - g, h[..., -1:] - h) - part(g[..., -1:], h[..., -1:])
            gain[(n < least) | (n[..., -1:] - n < least)] = 0
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            use = gain[np.arange(nodes), f, b] > 1e-6
            feature[tree, first:first + nodes] = f
            limit[tree, first:first + nodes] = np.where(use, borders[b, f], np.inf)
            mine = node - first
            node = 2 * node + 1 + (rows[np.arange(count), f[mine]] > limit[tree, node])
        end = node - inner
        value = rate * np.bincount(end, slope, inner + 1) / (np.bincount(end, curve, inner + 1) + ridge)
        leaf[tree] = value
        total += value[end]
    return Forest(feature, limit, leaf, start)


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> Forest:
    """Fit a forest on all rows of ``labelled``; only their statistics leave the executors.

    The caller bounds the number of rows.  Rows without a label teach nothing.
    """
    width = len(statistics(""))

    def measure(batches):
        for batch in slices(batches, text):
            rows = np.stack([statistics(t or "") for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column(label).cast(pa.int32())],
                names=["row", "label"])

    known = labelled.select(text, label).where(F.col(label).isNotNull())
    found = map_batches(known, measure, "row array<double>, label int").toArrow()
    rows = found.column("row").combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit(rows, found.column("label").to_numpy().astype(float))


def score(docs: DataFrame, forest: Forest, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that each text has label 1."""
    def predict(batches):
        for batch in slices(batches, text):
            rows = np.stack([statistics(t or "") for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(rows))],
                                             names=[*batch.schema.names, into])

    return map_batches(docs, predict, extended(docs, **{into: "double"}))


def quality_forest(spark: SparkSession, data_dir: str, max_training_docs: int = 20_000) -> Forest:
    """Forest for ``labels.quality``, from about ``max_training_docs`` rows outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = sampled(labels.where(fold(F.col("doc_id"), 4) != 2), max_training_docs, "doc_id")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = docs.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id")
    # One id may have many documents and labels; the bound is on what is learnt from.
    return train(sampled(rows.dropDuplicates(), max_training_docs, "doc_id", "text", "label"))


def document_quality(spark: SparkSession, data_dir: str, accept: float = 0.7) -> DataFrame:
    """Quality score of every document; 0.7 or more counts as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, quality_forest(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))
