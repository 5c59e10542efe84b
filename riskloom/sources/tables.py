"""Scan the Parquet tables under a data folder with their declared layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas


class SchemaMismatch(ValueError):
    """A table's columns do not match its declared layout."""


def conform_to(df: DataFrame, schema, name: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: same names, declared types, declared order.

    Missing columns raise; equal types pass through untouched, so column
    pruning and filter pushdown still reach the scan; other types are cast to
    the declared type with an ANSI cast, so a value that does not fit fails
    the job instead of changing silently.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        if have[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that matches one table only, be it a file or a folder.

    File streams take a plain path for a folder, but any match of a pattern.
    """
    return os.path.join(data_dir, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` and project it onto its declared layout."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.TABLES.get(name)
    return conform_to(df, schema, name) if schema is not None else df


class Tables:
    """Lazy accessor: ``Tables(spark, dir).cust_master`` scans that table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
