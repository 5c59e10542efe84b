"""Identifier operators: dense ordered ids and stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir


def assign_ids(df: DataFrame, order_cols: list[str], start, id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ascending ``order_cols`` order.

    ``order_cols`` must identify rows uniquely.  A global ``row_number`` would
    pull every row into one task; instead rows are range-partitioned on the
    order, sorted inside each range and checkpointed so the ranges are fixed,
    then each range gets the running count of the ranges before it.  Only the
    per-range counts (one row per partition) meet in one place.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay in key order.
    ranged = (df.repartitionByRange(num_partitions, *order_cols) if num_partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    tagged = ranged.select("*", F.spark_partition_id().alias("_range"),
                           F.monotonically_increasing_id().alias("_pos"))
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_pos").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(
        id_col, (start_col + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint")
    ).drop("_range", "_pos", "_first", "_offset")


def surrogate_key(namespace: str, *cols) -> Column:
    """Stable key from a namespace and natural key columns (same on every rerun)."""
    parts = [F.lit(namespace)] + [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\u0000"))
                                  for c in cols]
    return F.upper(F.md5(F.concat_ws("\u0001", *parts)))
