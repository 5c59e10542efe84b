"""Checks and profiles of the migrated bank's exports.

The activity history is the largest input and heavily skewed (one customer
holds about a tenth of its rows).  Every job here is a single aggregation
with map-side partial aggregation, so the hot customer is reduced inside each
scan task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.functions.text import is_blank, row_digest
from riskloom.schemas import MONTHLY_CHANNELS, TRANSACTION_CHANNELS
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import Tables

DEFAULT_FIRST_MONTH = "202501"
HISTORY_RULES = ["late_month", "blank_account", "missing_minmax", "unbalanced", "bad_channel",
                 "repeated"]


def _rule_conditions(first_month: str):
    row_type = F.col("row_type")
    # The channel lists only judge the three known row types.
    channel_ok = (F.when(row_type.isin("M", "A"), F.col("channel").isin(*MONTHLY_CHANNELS))
                  .when(row_type == "T", F.col("channel").isin(*TRANSACTION_CHANNELS))
                  .otherwise(F.lit(True)))
    unbalanced = (F.coalesce(F.col("credit_amt") + F.col("debit_amt") != F.col("total_amt"),
                             F.lit(False))
                  | F.coalesce(F.col("credit_count") + F.col("debit_count") != F.col("txn_count"),
                               F.lit(False)))
    return {
        "late_month": F.col("month") < F.lit(first_month),
        "blank_account": row_type.isin("A", "T") & is_blank("account_key"),
        "missing_minmax": F.col("min_amt").isNull() | F.col("max_amt").isNull(),
        "unbalanced": unbalanced,
        "bad_channel": ~F.coalesce(channel_ok, F.lit(False)),
    }


def history_buffer_validation(history_buffer: DataFrame,
                              first_month: str = DEFAULT_FIRST_MONTH) -> DataFrame:
    """Rows breaking each load rule (rules judged separately), one row per
    rule that at least one row breaks."""
    conds = _rule_conditions(first_month)
    # One pass: rows are grouped by a digest of the whole row (copies share
    # it), the rule counts are weighted by the group size, and every copy
    # beyond the first of a group counts as repeated.
    per_row = history_buffer.groupBy(row_digest(*history_buffer.columns).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(name) for name, c in conds.items()])
    both = per_row.agg(
        *[F.coalesce(F.sum(F.col(name) * F.col("_n")), F.lit(0)).alias(name) for name in conds],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated"))
    stacked = both.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("rows"))
        for name in HISTORY_RULES])).alias("r")).select("r.*")
    return stacked.filter(F.col("rows") > 0)


_MONTHLY = ", ".join(f"'{c}'" for c in MONTHLY_CHANNELS)
_TXN = ", ".join(f"'{c}'" for c in TRANSACTION_CHANNELS)
HISTORY_BUFFER_VALIDATION_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE month < '202501') AS late_month,
         count(*) FILTER (WHERE row_type IN ('A', 'T')
                          AND (account_key IS NULL OR trim(account_key) = '')) AS blank_account,
         count(*) FILTER (WHERE min_amt IS NULL OR max_amt IS NULL) AS missing_minmax,
         count(*) FILTER (WHERE coalesce(credit_amt + debit_amt <> total_amt, false)
                          OR coalesce(credit_count + debit_count <> txn_count, false)) AS unbalanced,
         count(*) FILTER (WHERE NOT coalesce(CASE WHEN row_type IN ('M', 'A')
                                                  THEN channel IN ({_MONTHLY})
                                                  WHEN row_type = 'T' THEN channel IN ({_TXN})
                                                  ELSE true END, false)) AS bad_channel,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM history_buffer)) AS repeated
  FROM history_buffer)
SELECT rule, rows FROM (
  UNPIVOT c ON late_month, blank_account, missing_minmax, unbalanced, bad_channel, repeated
  INTO NAME rule VALUE rows)
WHERE rows > 0"""


def history_rule_flags(history_buffer: DataFrame, first_month: str = DEFAULT_FIRST_MONTH) -> DataFrame:
    """Every history row with the sorted list of rules it breaks.

    A repeated row's first copy is clean of 'repeated'; later copies carry it.
    """
    conds = _rule_conditions(first_month)
    copy_no = F.row_number().over(Window.partitionBy(row_digest(*history_buffer.columns))
                                  .orderBy(F.lit(1)))
    flagged = history_buffer.withColumn("_copy", copy_no)
    rules = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()],
                                    F.when(F.col("_copy") > 1, F.lit("repeated"))))
    return flagged.withColumn("rules", F.array_sort(rules)).drop("_copy")


def write_history_quarantine(history_buffer: DataFrame, quarantine_dir: str, clean_dir: str,
                             first_month: str = DEFAULT_FIRST_MONTH) -> None:
    """Quarantine rows breaking any rule (with their rules) and write the rest,
    one copy of each, as the clean table later loads read.  Both outputs come
    from one checkpointed flagging pass."""
    checkpoint_dir(history_buffer.sparkSession)
    flagged = history_rule_flags(history_buffer, first_month).checkpoint(eager=True)
    flagged.filter(F.size("rules") > 0).write.mode("overwrite").parquet(quarantine_dir)
    flagged.filter(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(clean_dir)


def customer_rule_flags(customer_buffer: DataFrame) -> DataFrame:
    """Every export row with the sorted list of rules it breaks:
    bad_opened, reexported, bad_type, empty_code."""
    def has_empty(col):
        c = F.col(col)
        return F.coalesce((c != "") & F.exists(F.split(c, r"\|"), lambda x: x == ""), F.lit(False))

    newer = F.max("time_key").over(Window.partitionBy("cif_key")) > F.col("time_key")
    rules = F.array_compact(F.array(
        F.when(parse_yyyymmdd("opened").isNull(), F.lit("bad_opened")),
        F.when(newer, F.lit("reexported")),
        F.when(~F.coalesce(F.col("customer_type").isin("P", "N"), F.lit(False)), F.lit("bad_type")),
        F.when(has_empty("product_codes") | has_empty("purpose_codes"), F.lit("empty_code"))))
    return customer_buffer.withColumn("reasons", F.array_sort(rules))


def customer_buffer_validation(customer_buffer: DataFrame) -> DataFrame:
    """Export rows breaking at least one rule, with the sorted list of rules."""
    return (customer_rule_flags(customer_buffer).select("cif_key", "time_key", "reasons")
            .filter(F.size("reasons") > 0))


def write_customer_buffer_quarantine(customer_buffer: DataFrame, quarantine_dir: str,
                                     clean_dir: str) -> None:
    """Quarantine export rows breaking a rule (with their reasons) and write
    the passing rows as the clean buffer the migration reads, both from one
    checkpointed pass."""
    checkpoint_dir(customer_buffer.sparkSession)
    flagged = customer_rule_flags(customer_buffer).checkpoint(eager=True)
    flagged.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_dir)
    (flagged.filter(F.size("reasons") == 0).select(*customer_buffer.columns)
     .write.mode("overwrite").parquet(clean_dir))


CUSTOMER_BUFFER_VALIDATION_SQL = """
WITH r AS (
  SELECT cif_key, time_key, list_sort(list_filter([
    CASE WHEN NOT regexp_full_match(coalesce(opened, ''), '[0-9]{8}')
              OR try_strptime(opened, '%Y%m%d') IS NULL THEN 'bad_opened' END,
    CASE WHEN max(time_key) OVER (PARTITION BY cif_key) > time_key THEN 'reexported' END,
    CASE WHEN customer_type IS NULL OR customer_type NOT IN ('P', 'N') THEN 'bad_type' END,
    CASE WHEN (product_codes <> '' AND list_contains(string_split(product_codes, '|'), ''))
           OR (purpose_codes <> '' AND list_contains(string_split(purpose_codes, '|'), ''))
         THEN 'empty_code' END], lambda x: x IS NOT NULL)) AS reasons
  FROM customer_buffer)
SELECT * FROM r WHERE len(reasons) > 0"""


def history_channel_totals(history_buffer: DataFrame) -> DataFrame:
    """Monthly activity per migrated customer, channel and month."""
    rows = history_buffer.filter(F.col("row_type") == "M")
    return rows.groupBy("cif_key", "channel", "month").agg(
        F.sum("total_amt").alias("total_amt"), F.sum("credit_amt").alias("credit_amt"),
        F.sum("debit_amt").alias("debit_amt"), F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.max("max_amt").alias("max_amt"), F.count(F.lit(1)).alias("source_rows"))


HISTORY_CHANNEL_TOTALS_SQL = """
SELECT cif_key, channel, month, sum(total_amt) AS total_amt, sum(credit_amt) AS credit_amt,
       sum(debit_amt) AS debit_amt, sum(txn_count) AS txn_count, max(max_amt) AS max_amt,
       count(*) AS source_rows
FROM history_buffer WHERE row_type = 'M' GROUP BY ALL"""


def channel_amount_percentiles(history_buffer: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile transaction amounts per
    channel (rank error at most n / ``accuracy``), with the exact count."""
    rows = history_buffer.filter(F.col("row_type") == "T")
    q = F.percentile_approx("total_amt", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("channel").agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("channel", "transactions",
                    *[F.col("_q")[i].cast("decimal(24,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def mapping_chain_resolution(customer_mapping: DataFrame) -> DataFrame:
    """Follow each old number through flag-3 mappings to its final number.

    Each step joins the open chains with the edge table once (a frontier
    join), so the work per step is proportional to the chains still open.
    Ambiguous numbers (two distinct new numbers) end a chain with a NULL
    final number; a chain that revisits a number is a cycle.
    """
    spark = customer_mapping.sparkSession
    checkpoint_dir(spark)
    rows = (customer_mapping.filter(F.col("new_no").isNotNull() & F.col("flag").isNotNull())
            .select(F.rtrim("old_no").alias("old_no"), F.rtrim("new_no").alias("new_no"), "flag")
            .distinct())
    per_old = rows.groupBy("old_no").agg(
        F.count_distinct("new_no").alias("_targets"), F.min("new_no").alias("_next"),
        F.bool_or(F.col("flag") == 3).alias("_flag3"))
    nodes = per_old.select("old_no", (F.col("_targets") > 1).alias("_ambiguous"),
                           "_next", "_flag3").checkpoint(eager=True)

    # Step 1 may use any flag.
    amb = F.col("_ambiguous")
    self_loop = ~amb & (F.col("_next") == F.col("old_no"))
    state = nodes.select(
        F.col("old_no").alias("start"),
        F.when(amb, F.lit(None).cast("string")).otherwise(F.col("_next")).alias("at"),
        F.when(amb, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.array(F.col("old_no"), F.col("_next")).alias("path"),
        amb.alias("stuck"), self_loop.alias("cycle"), (amb | self_loop).alias("done"))
    finished = None
    edges = nodes.filter("_flag3").select(F.col("old_no").alias("at"), "_ambiguous", "_next")
    while True:
        state = state.checkpoint(eager=True)
        closed = state.filter("done")
        finished = closed if finished is None else finished.unionByName(closed)
        open_ = state.filter("NOT done")
        if open_.isEmpty():
            break
        stepped = open_.join(edges, "at", "left")
        follow = F.col("_next").isNotNull()
        amb = F.coalesce(F.col("_ambiguous"), F.lit(False))
        nxt = F.when(amb, F.lit(None).cast("string")).otherwise(F.col("_next"))
        repeat = follow & ~amb & F.array_contains("path", F.col("_next"))
        state = stepped.select(
            "start",
            F.when(follow, nxt).otherwise(F.col("at")).alias("at"),
            F.when(follow & ~amb, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(follow & ~amb, F.array_append("path", F.col("_next")))
            .otherwise(F.col("path")).alias("path"),
            (follow & amb).alias("stuck"),
            repeat.alias("cycle"),
            (~follow | amb | repeat).alias("done"))
    return finished.select(
        F.col("start").alias("old_no"),
        F.when(F.col("cycle") | F.col("stuck"), F.lit(None).cast("string"))
        .otherwise(F.col("at")).alias("final_no"),
        F.col("hops").cast("int").alias("hops"), F.col("cycle"))


MAPPING_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE rows AS (
  SELECT DISTINCT rtrim(old_no) AS old_no, rtrim(new_no) AS new_no, flag FROM customer_mapping
  WHERE new_no IS NOT NULL AND flag IS NOT NULL),
nodes AS (SELECT old_no, count(DISTINCT new_no) > 1 AS amb, min(new_no) AS nxt,
                 bool_or(flag = 3) AS f3 FROM rows GROUP BY old_no),
walk(start, pos, hops, path, stuck, cycle, done) AS (
  SELECT old_no, CASE WHEN amb THEN NULL ELSE nxt END, CASE WHEN amb THEN 0 ELSE 1 END,
         [old_no, nxt], amb, NOT amb AND nxt = old_no, amb OR (NOT amb AND nxt = old_no)
  FROM nodes
  UNION ALL
  SELECT w.start,
         CASE WHEN n.old_no IS NULL THEN w.pos WHEN n.amb THEN NULL ELSE n.nxt END,
         CASE WHEN n.old_no IS NOT NULL AND NOT n.amb THEN w.hops + 1 ELSE w.hops END,
         CASE WHEN n.old_no IS NOT NULL AND NOT n.amb THEN list_append(w.path, n.nxt)
              ELSE w.path END,
         coalesce(n.amb, false),
         coalesce(NOT n.amb AND list_contains(w.path, n.nxt), false),
         n.old_no IS NULL OR n.amb OR list_contains(w.path, n.nxt)
  FROM walk w LEFT JOIN (SELECT * FROM nodes WHERE f3) n ON n.old_no = w.pos
  WHERE NOT w.done)
SELECT start AS old_no, CASE WHEN cycle OR stuck THEN NULL ELSE pos END AS final_no,
       CAST(hops AS INTEGER) AS hops, cycle
FROM walk WHERE done"""


# --- jobs over a data folder ------------------------------------------------

def history_buffer_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_buffer_validation(Tables(spark, data_dir).history_buffer)


def customer_buffer_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_buffer_validation(Tables(spark, data_dir).customer_buffer)


def history_channel_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_channel_totals(Tables(spark, data_dir).history_buffer)


def channel_amount_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_amount_percentiles(Tables(spark, data_dir).history_buffer)


def mapping_chain_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping_chain_resolution(Tables(spark, data_dir).customer_mapping)
