"""Versioned table publishing on plain Parquet folders.

Parquet folders cannot be updated in place, and a job must never overwrite a
folder it is reading.  A publish therefore writes every table of a change set
into a fresh version folder and marks the version committed only after all
writes succeeded.  Readers take the newest committed version; a failed run
leaves an uncommitted folder that nobody reads, so a rerun starts again from
the last committed version.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
WRITES_AT_ONCE = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version number, folder) of every committed version under ``root``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("v"):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
        if fs.exists(marker):
            try:
                number = int(name[1:].split("-")[0])
            except ValueError:
                continue
            found.append((number, status.getPath().toString()))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The named table of the newest committed version, or None."""
    folder = latest_version(spark, root)
    return None if folder is None else spark.read.parquet(f"{folder}/{table}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            partitions: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` as one new version under ``root`` and commit it.

    ``partitions`` optionally names partition columns per table (one folder
    per channel and month, say).  Returns the version folder.  Nothing is
    visible to readers until every table has been written.
    """
    versions = committed_versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    folder = f"{root.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:12]}"

    def write(name: str) -> None:
        df, cols = tables[name], (partitions or {}).get(name)
        # Rows of one folder come together first, or every task would leave a small file in each.
        writer = (df.hint("rebalance", *cols) if cols else df).write.mode("errorifexists")
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{folder}/{name}")

    # Small tables leave most of a cluster idle, so a few are written at a time.
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(write), tables))
    fs, p, jvm = _fs(spark, folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER), False)
    out.close()
    return folder


def row_counts(spark: SparkSession, folder: str, names) -> dict[str, int]:
    """Rows of the named tables in one version folder, counted in one job."""
    counts = [spark.read.parquet(f"{folder}/{name}").agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"))
              for name in names]
    return {name: n for name, n in reduce(DataFrame.unionByName, counts).collect()} if counts else {}
