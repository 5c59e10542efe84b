"""Join operators whose semantics Spark's join types do not give directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def growing(df: DataFrame) -> DataFrame:
    """``df`` for a join that sorts both sides instead of copying one to every task.

    Spark judges a table by its compressed files and doesn't see the rows that
    an explode adds.  It may so take a table of gigabytes for a small one, and
    copies pass through the driver's memory.  For tables that grow with the data.
    """
    return df.hint("merge")


def not_in(df: DataFrame, key: str, values: DataFrame, value: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``values.value``, with SQL's
    three-valued semantics: a NULL key never qualifies, and a single NULL
    among the values empties the result (a ``left_anti`` join would keep
    those rows).

    The values are reduced to their distinct keys for the anti join; the
    NULL check is a one-row aggregate paired by a constant key.
    """
    vals = values.select(F.col(value).alias("_v"))
    kept = df.filter(F.col(key).isNotNull()).join(
        vals.filter(F.col("_v").isNotNull()).distinct(), F.col(key) == F.col("_v"), "left_anti")
    nulls = vals.agg(F.count(F.when(F.col("_v").isNull(), 1)).alias("_nulls")).withColumn(
        "_one", F.lit(1))
    return (kept.withColumn("_one", F.lit(1)).join(F.broadcast(nulls), "_one")
            .filter(F.col("_nulls") == 0).drop("_one", "_nulls"))


def exists_either(df: DataFrame, left_key, right_key, first: DataFrame, first_key: str,
                  second: DataFrame, second_key: str) -> DataFrame:
    """Rows where ``left_key`` is in ``first`` OR ``right_key`` is in
    ``second`` (two EXISTS joined by OR): two left joins to distinct keys."""
    a = first.select(F.col(first_key).alias("_a")).distinct().withColumn("_in_a", F.lit(True))
    b = second.select(F.col(second_key).alias("_b")).distinct().withColumn("_in_b", F.lit(True))
    j = (df.join(a, F.col(left_key) == F.col("_a"), "left")
         .join(b, F.col(right_key) == F.col("_b"), "left"))
    return j.filter(F.coalesce(F.col("_in_a"), F.lit(False)) | F.coalesce(F.col("_in_b"), F.lit(False))) \
        .drop("_a", "_in_a", "_b", "_in_b")
