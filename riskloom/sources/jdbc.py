"""Pull a query result from a relational database in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import export_csv


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str,
              lower: int, upper: int, num_partitions: int, properties: dict | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``query`` with ``num_partitions`` concurrent range queries on a
    numeric ``partition_column`` (bounds only shape the ranges; no row is
    dropped).  Credentials come in ``properties``, never in the URL."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) src")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def export_source_query(spark: SparkSession, url: str, query: str, partition_column: str,
                        lower: int, upper: int, num_partitions: int, out_path: str,
                        properties: dict | None = None) -> None:
    """Pull a source table in parallel ranges and write it as the quoted CSV
    buffer the migration loads."""
    export_csv(read_jdbc(spark, url, query, partition_column, lower, upper, num_partitions,
                         properties), out_path)
