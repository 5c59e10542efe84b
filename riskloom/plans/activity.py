"""Load a migrated bank's activity into a master that already holds part of it.

Rows move to their customer's master key and their account's mapped key.  A
row that the master holds is left out, so a load can be repeated or caught up
after new months arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import not_blank
from riskloom.operators.joins import growing
from riskloom.operators.publish import publish
from riskloom.plans import migration
from riskloom.sources.tables import Tables

ACTIVITY_COLUMNS = ["row_type", "channel", "cif_key", "account_key", "month", "txn_date", "reference",
                    "total_amt", "txn_count"]
# Channels whose transactions carry a reference that tells them apart.
REFERENCED = ["WIRE", "CHK", "OTHER"]


def _identity(customer: str, account: str) -> list:
    """What makes a row the same activity; a NULL part equals nothing.

    Monthly rows are told apart by month, account rows by account and month,
    transactions by account and reference or, in channels without one, time.
    """
    kind = F.col("row_type")
    moment = (F.when(kind != "T", F.col("month"))
              .when(F.col("channel").isin(*REFERENCED), F.col("reference"))
              .otherwise(F.col("txn_date").cast("string")))
    return [kind.alias("_type"), F.col("channel").alias("_channel"), F.col(customer).alias("_customer"),
            F.when(kind == "M", "").otherwise(F.col(account)).alias("_account"), moment.alias("_moment")]


def activity_catch_up(history_buffer: DataFrame, master_activity: DataFrame, account_mapping: DataFrame,
                      crosswalk: DataFrame, prefix: str = migration.ACCOUNT_PREFIX) -> DataFrame:
    """Each distinct activity row of migrated customers, 'held' or 'added'.

    ``crosswalk`` holds ``source_key`` and ``new_key`` of the migrated
    customers.  Accounts without a mapped key get the prefixed one.
    """
    wanted = (F.col("row_type") == "M") | (F.col("row_type").isin("A", "T") & not_blank("account_key"))
    lookup, prefixed = migration._key_columns(prefix)
    mapped = account_mapping.groupBy("lookup_key").agg(F.min("final_key").alias("_mapped"))
    keys = crosswalk.select(F.col("source_key").alias("cif_key"), F.col("new_key").alias("target_key"))
    # Monthly rows have no account to look up; a key of their customer's keeps them apart.
    lookup = F.when(F.col("row_type") == "M", F.concat(F.lit("\u0000"), F.col("cif_key"))).otherwise(lookup)
    rows = (history_buffer.where(wanted).distinct().join(growing(keys), "cif_key")
            .withColumns({"lookup_key": lookup, "final_key": prefixed}).join(growing(mapped), "lookup_key", "left")
            .withColumn("final_key", F.when(F.col("row_type") != "M", F.coalesce("_mapped", "final_key"))))
    held = master_activity.select(*_identity("cif_key", "account_key")).distinct().withColumn("_held", F.lit(True))
    same = [c for c in held.columns if c != "_held"]
    found = rows.select("*", *_identity("target_key", "final_key")).join(growing(held), same, "left")
    return found.select(
        F.col("cif_key").alias("source_key"), "target_key", "row_type", "channel", "month", "final_key",
        "txn_date", "reference", "total_amt", "txn_count",
        F.when(F.col("_held"), "held").otherwise("added").alias("outcome"))


ACTIVITY_CATCH_UP_SQL = f"""
WITH c AS ({migration.CUSTOMER_MIGRATION_CIF_SQL}),
k AS (SELECT lookup_key, min(final_key) AS mapped FROM account_mapping GROUP BY lookup_key),
r AS (SELECT h.*, c.new_key AS target_key,
             CASE WHEN row_type <> 'M' THEN coalesce(mapped, 'MG' || account_key) END AS final_key
      FROM (SELECT DISTINCT * FROM history_buffer) h JOIN c ON h.cif_key = c.source_key
      LEFT JOIN k ON k.lookup_key = CASE WHEN length(account_key) < 25
                                         THEN lpad(account_key, 25, '0') ELSE account_key END
      WHERE row_type = 'M' OR (row_type IN ('A', 'T') AND trim(account_key) <> ''))
SELECT cif_key AS source_key, target_key, row_type, channel, month, final_key, txn_date, reference,
       total_amt, txn_count,
       CASE WHEN row_type = 'M' AND EXISTS (
              SELECT 1 FROM master_activity m WHERE m.row_type = 'M' AND m.channel = r.channel
                AND m.cif_key = r.target_key AND m.month = r.month) THEN 'held'
            WHEN row_type = 'A' AND EXISTS (
              SELECT 1 FROM master_activity m WHERE m.row_type = 'A' AND m.channel = r.channel
                AND m.cif_key = r.target_key AND m.month = r.month AND m.account_key = r.final_key) THEN 'held'
            WHEN row_type = 'T' AND channel IN ('WIRE', 'CHK', 'OTHER') AND EXISTS (
              SELECT 1 FROM master_activity m WHERE m.row_type = 'T' AND m.channel = r.channel
                AND m.cif_key = r.target_key AND m.account_key = r.final_key
                AND m.reference = r.reference) THEN 'held'
            WHEN row_type = 'T' AND channel NOT IN ('WIRE', 'CHK', 'OTHER') AND EXISTS (
              SELECT 1 FROM master_activity m WHERE m.row_type = 'T' AND m.channel = r.channel
                AND m.cif_key = r.target_key AND m.account_key = r.final_key
                AND m.txn_date = r.txn_date) THEN 'held'
            ELSE 'added' END AS outcome
FROM r"""


def with_added(master_activity: DataFrame, loaded: DataFrame) -> DataFrame:
    """The master's activity after the load: its own rows and the added ones."""
    added = loaded.where(F.col("outcome") == "added").select(
        *[F.col({"cif_key": "target_key", "account_key": "final_key"}.get(c, c)).alias(c) for c in ACTIVITY_COLUMNS])
    return master_activity.select(*ACTIVITY_COLUMNS).unionByName(added)


def publish_activity(spark: SparkSession, root: str, log_dir: str, master_activity: DataFrame,
                     loaded: DataFrame) -> str:
    """Publish the master's activity as a new version; failed runs are logged too."""
    outcome = "failure"
    try:
        version = publish(spark, root, {"master_activity": with_added(master_activity, loaded)})
        outcome = "success"
        return version
    finally:
        (spark.createDataFrame([("activity", outcome)], "module string, outcome string")
         .withColumn("logged", F.localtimestamp()).write.mode("append").parquet(log_dir))


def activity_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    classified = migration.classify_customers(t.customer_buffer, t.customer_mapping, t.cust_master)
    return activity_catch_up(t.history_buffer, t.master_activity, t.account_mapping,
                             migration.crosswalk(classified))
