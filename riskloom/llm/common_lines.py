"""Removal of lines that many documents share, such as menus and licence notes.

What lines have been seen is kept as sorted runs of line hashes, in levels.  A
batch of documents is merged against the runs: hashes of lines that a run has
settled already need no more counting and drop out, and the rest of the batch
becomes a run of its own.  When a level has ``FANOUT`` runs, they are merged
into one run of the next level.  So a new batch costs as much as its own lines
and one sequential read of the runs, and every hash is rewritten a logarithmic
number of times.

Runs are tables bucketed and sorted by hash, so a batch meets them without moving
their rows.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import map_batches, slices, store
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

DOCUMENTS = 10  # that share a line before it goes
FANOUT = 4
BATCHES = 6


def line_hashes(raw: bytes) -> list[bytes]:
    """Hash of each line without white space at its ends and in lower case (ASCII only); empty for blank lines."""
    return [key and xxhash.xxh3_128_digest(key) for key in map(bytes.strip, raw.lower().split(b"\n"))]


class LineRuns:
    """Sorted runs of ``hash`` and ``docs``, the number of documents that hold the line.

    A run's row with ``least`` documents or more settles its line.  Each run is
    a table, named as its folder in the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, least: int = DOCUMENTS):
        self.spark, self.least = spark, least
        self.folder = checkpoint_dir(spark)
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.write.bucketBy(self.buckets, "hash").sortBy("hash")
         .option("path", os.path.join(self.folder, name)).saveAsTable(name))
        return name

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of new documents: ``hash`` and ``docs``, also in several rows per hash."""
        fresh = lines.groupBy("hash").agg(F.sum("docs").alias("docs"))
        for name in self._runs():
            fresh = fresh.join(self.spark.table(name).where(F.col("docs") >= self.least), "hash", "left_anti")
        self._place(0, self._write(fresh))

    def _runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _place(self, level: int, run: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = self._write(self._merged(self.levels[level]))
            self._forget(self.levels[level])
            self.levels[level] = []
            self._place(level + 1, merged)

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema("hash binary, docs long").parquet(*(os.path.join(self.folder, x) for x in runs))
        return rows.groupBy("hash").agg(F.sum("docs").alias("docs"))

    def _forget(self, runs: list[str]) -> None:
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")  # its files stay in the checkpoint folder

    def finish(self) -> DataFrame:
        """Hashes of the lines that ``least`` documents or more hold; takes no more documents."""
        common = store(self._merged(self._runs()).where(F.col("docs") >= self.least).select("hash"))
        self._forget(self._runs())
        return common


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = DOCUMENTS,
                      batches: int = BATCHES) -> DataFrame:
    """``key``, the ``kept`` text, ``n_lines`` before and ``n_dropped`` of each row.

    All copies of a line that ``least`` rows or more hold go, in every row.
    Upper and lower case of ASCII letters and white space around a line don't
    matter, and blank lines stay.  Each row is a document, also if its key is
    null or not the only one.  A null or empty text is one empty line.

    The rows count in ``batches`` parts, as documents that arrive one delivery
    after another do.
    """
    kind = docs.schema[key].dataType.simpleString()
    # Rows with one id may differ in text and copies in id; both together tell which hashes a row needs.
    rows = docs.select(F.col(key), F.col(text), F.xxhash64(key, text).alias("row"))

    def read(parts):
        for batch in parts:
            for part in slices([batch], text):
                found = [list(set(line_hashes(t.encode("utf-8", "surrogatepass"))) - {b""})
                         for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, pa.list_(pa.binary()))],
                                                 names=["row", "hashes"])

    hashes = store(map_batches(rows.where(F.length(text) > 0).select("row", text), read,
                               "row long, hashes array<binary>"))
    runs = LineRuns(docs.sparkSession, least)
    for batch in range(batches):
        part = hashes.where(F.pmod(F.col("row"), F.lit(batches)) == batch)
        runs.add(part.select(F.explode("hashes").alias("hash"), F.lit(1).alias("docs")))
    needed = hashes.select("row", F.explode("hashes").alias("hash")).join(runs.finish(), "hash", "left_semi")
    needed = needed.groupBy("row").agg(F.collect_set("hash").alias("common"))

    def drop(parts):
        for part in slices(parts, text):
            kept, lines, dropped = [], [], []
            for words, common in zip(part.column(text).to_pylist(), part.column("common").to_pylist(), strict=True):
                raw, gone = (words or "").encode("utf-8", "surrogatepass"), set(common or ())
                whole = raw.split(b"\n")
                rest = [line for line, mark in zip(whole, line_hashes(raw), strict=True)
                        if mark not in gone] if gone else whole
                kept.append(b"\n".join(rest).decode("utf-8", "surrogatepass"))
                lines.append(len(whole))
                dropped.append(len(whole) - len(rest))
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                                              pa.array(dropped, pa.int64())], names=[key, "kept", "n_lines", "n_dropped"])

    return map_batches(rows.join(needed, "row", "left").drop("row"), drop,
                       f"`{key}` {kind}, kept string, n_lines long, n_dropped long")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more share."""
    found = drop_common_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
