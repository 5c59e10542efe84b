"""Helpers the corpus operators share: bounded batches, stored results, samples."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

import riskloom
from riskloom.session import checkpoint_dir

_shipped: set[str] = set()
# Folders of the tables stored by the step that runs now.
_passing: ContextVar[list[str]] = ContextVar("passing", default=[])


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps its Python workers for later tasks.  What one of them once held
    would otherwise be missing to the next stage on that machine.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in the GNU C library
        trim(0)


def lean(function: Callable) -> Callable:
    """``function`` for groups of rows, giving back what it has freed after each."""

    def run(table: pa.Table) -> pa.Table:
        result = function(table)
        give_back_memory()
        return result

    return run


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with this package made importable on the executors.

    Spark hands the package to every Python worker, so clusters need no
    installed copy.  It is sent once per application.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(riskloom.__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "riskloom"), "zip", root, "riskloom")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back_memory()

    return df.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``limit`` bytes of ``column``.

    A single longer value gets a batch of its own, so a task never works on
    more than one very long text at a time.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def extended(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with more columns at its end; names must be new."""
    if taken := set(types) & set(df.columns):
        raise ValueError(f"columns exist already: {', '.join(sorted(taken))}")
    more = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in types.items()))
    return StructType([*df.schema.fields, *more.fields])


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and with columns that
    later steps can prune.  A lost executor takes no part of the result along.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _passing.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, and remove all that it stored on the way.

    So a long job needs disk for its largest step, not for all of them.
    """
    around, passing = _passing.get(), []
    token = _passing.set(passing)
    try:
        result = store(build())
    finally:
        _passing.reset(token)
    around.append(passing.pop())
    jvm = result.sparkSession.sparkContext._jvm
    for path in map(jvm.org.apache.hadoop.fs.Path, passing):
        path.getFileSystem(result.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    jvm.System.gc()  # Spark drops shuffle files once nothing refers to them
    return result


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_row``, a number of its own for each row, ascending by ``key``.

    Long keys that are all there and all different are the numbers themselves.
    Otherwise null keys come first, and the numbers are stored with the rows, so
    every later read sees the same ones.
    """
    if rows.schema[key].dataType == LongType():
        unfit = rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
        if unfit.isEmpty():
            return rows.withColumn("_row", F.col(key))
    marked = rows.withColumn("_row", F.monotonically_increasing_id())
    ordered = marked.repartitionByRange(key, "_row").sortWithinPartitions(key, "_row")
    return store(ordered.withColumn("_row", F.monotonically_increasing_id()))


def sampled(df: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` rows of ``df`` at random by ``key``; all if it has fewer."""
    total = df.select(*key).count()
    if total <= most:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *map(F.col, key)), F.lit(1 << 30))
                    < int((1 << 30) * most / total))


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key's text modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(0))
