"""Table-state operators for Parquet tables that cannot be updated in place.

Each operator returns the table's next state (or the rows to append) as a
DataFrame; publishing it as a new version is left to ``operators.publish``.
With ``text_keys`` the keys compare as business text: case and trailing
spaces ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import name_key


def _key_cols(df: DataFrame, keys: list[str], text_keys: bool, prefix: str) -> list[Column]:
    return [(name_key(df[k]) if text_keys else df[k]).alias(f"{prefix}{i}")
            for i, k in enumerate(keys)]


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target lacks (rows to append).  Repeated
    keys inside the source are all kept, as an INSERT ... WHERE NOT EXISTS
    would keep them."""
    return source.join(target.select(*keys).distinct(), keys, "left_anti")


def update_from(target: DataFrame, source: DataFrame, keys: list[str],
                updates: dict[str, Column]) -> DataFrame:
    """Next state of ``target`` with ``updates`` applied to rows that have a
    source row with the same key.  ``updates`` expressions may use source
    columns, which are exposed with an ``src_`` prefix.  Two source rows for
    one key would be ambiguous; the source is reduced
    to one row per key first (the smallest row) so the result is defined."""
    src_cols = [c for c in source.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_first(c) for c in src_cols])
    one = (source.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
           .select(*keys, *[F.col(c).alias("src_" + c) for c in src_cols])
           .withColumn("_matched", F.lit(True)))
    j = target.join(one, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return j.select(*[F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates
                      else F.col(c) for c in target.columns])


def update_where(target: DataFrame, cond: Column, updates: dict[str, Column]) -> DataFrame:
    """Next state with ``updates`` applied where ``cond`` is true (NULL is not)."""
    hit = F.coalesce(cond, F.lit(False))
    return target.select(*[F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates
                           else F.col(c) for c in target.columns])


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Next state without rows where ``cond`` is true; an unknown (NULL)
    condition keeps the row, as a SQL DELETE does."""
    return target.filter(~F.coalesce(cond, F.lit(False)))


def delete_matching(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Next state without rows whose key appears in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), keys, "left_anti")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (make the order total for a
    stable pick).  Spark limits the window per partition before shuffling."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def stratified_sample(df: DataFrame, strata: list[str], n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``n`` rows per stratum (all rows of smaller strata), chosen by
    a seeded hash of ``key`` so the same seed gives the same sample."""
    draw = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(key).cast("string")))
    w = Window.partitionBy(*strata).orderBy(draw, F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def merge(target: DataFrame, source: DataFrame, keys: list[str], matched: dict[str, Column],
          insert: dict[str, Column], delete_unmatched: Column | None = None,
          matched_when: Column | None = None, text_keys: bool = False) -> DataFrame:
    """One full outer join deciding every row's fate, the way a MERGE does.

    Target columns are exposed as ``t_<name>``, source columns as ``s_<name>``;
    ``matched`` gives new values for matched rows (when ``matched_when`` holds),
    ``insert`` the values of inserted rows, and ``delete_unmatched`` (a
    condition on target columns) marks unmatched target rows for deletion.
    Returns every row with its ``action`` (insert, update, delete, none), the
    next values and the ``t_`` image before the change, so the state and the
    change log come from the same join.
    """
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns],
                      *_key_cols(target, keys, text_keys, "_tk"), F.lit(True).alias("_t_present"))
    s = source.select(*[F.col(c).alias("s_" + c) for c in source.columns],
                      *_key_cols(source, keys, text_keys, "_sk"), F.lit(True).alias("_s_present"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_tk{i}") == F.col(f"_sk{i}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    has_t = F.coalesce(F.col("_t_present"), F.lit(False))
    has_s = F.coalesce(F.col("_s_present"), F.lit(False))
    when_m = F.lit(True) if matched_when is None else F.coalesce(matched_when, F.lit(False))
    action = (F.when(has_t & has_s & when_m, F.lit("update"))
              .when(has_t & has_s, F.lit("none"))
              .when(has_s, F.lit("insert")))
    if delete_unmatched is not None:
        action = action.when(F.coalesce(delete_unmatched, F.lit(False)), F.lit("delete"))
    j = j.withColumn("action", action.otherwise(F.lit("none")))
    out = []
    for c in target.columns:
        expr = F.col("t_" + c)
        if c in matched:
            expr = F.when(F.col("action") == "update", matched[c]).otherwise(expr)
        expr = F.when(F.col("action") == "insert", insert.get(c, F.lit(None))).otherwise(expr)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out, "action", *[F.col("t_" + c) for c in target.columns])


def merged_state(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The table's next state from ``merge`` output (deleted rows dropped)."""
    return changes.filter(F.col("action") != "delete").select(*columns)


def merge_log(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Changed rows with action and before/after images (the OUTPUT clause)."""
    return changes.filter(F.col("action") != "none").select(
        "action", *[F.col(c).alias("after_" + c) for c in columns],
        *[F.col("t_" + c).alias("before_" + c) for c in columns])
