"""The customer master and the review schedule as they stand after a whole migration.

Every source customer of the crosswalk counts towards the customer it went to,
whether that one was in the master before or came in with the same migration.
Both results are published as new versions, so a run that stops halfway leaves
the version before it in place, and every run leaves a log row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.operators.ids import assign_ids
from riskloom.operators.joins import growing
from riskloom.operators.publish import publish, read_latest
from riskloom.plans import migration
from riskloom.session import checkpoint_dir, materialize
from riskloom.sources.tables import Tables

COPIED = ["customer_no", "name", "customer_type", "status", "segment"]
MERGED = ["risk_level", "risk_score", "report_filed", "complex_structure", "screening_bits", "bearer_shares"]


def _sources(customer_buffer: DataFrame, classified: DataFrame) -> DataFrame:
    """Latest buffer row of each migrated source customer, with its action and ``target_key``."""
    rows = classified.where(F.col("action").isNotNull()).select(
        "action", "source_key", "resolved_no", F.col("new_key").alias("target_key"))
    latest = migration.latest_buffer(customer_buffer).withColumnRenamed("cif_key", "source_key")
    return rows.join(growing(latest), "source_key")


def migrated_customer_master(customer_buffer: DataFrame, customer_mapping: DataFrame, cust_master: DataFrame,
                             classified: DataFrame | None = None) -> DataFrame:
    """All customers of the master and all inserted ones, with the risk merged from their sources.

    ``origin_key`` is the master's key, or the source key of an inserted
    customer.  An inserted customer has no risk data of its own before the
    merge.  Customers without sources keep every value.
    """
    classified = migration._classify(customer_buffer, customer_mapping, cust_master, classified)
    sources = _sources(customer_buffer, classified)
    kept = cust_master.select(F.lit("master").alias("origin"), F.col("cif_key").alias("origin_key"), "cif_key",
                              *COPIED, *MERGED)
    blank = [F.lit(None).cast(cust_master.schema[name].dataType).alias(name) for name in MERGED]
    added = sources.where(F.col("action") == "INSERT").select(
        F.lit("inserted").alias("origin"), F.col("source_key").alias("origin_key"), F.col("target_key").alias("cif_key"),
        F.col("resolved_no").alias("customer_no"), *COPIED[1:], *blank)
    rolled = migration.source_rollup(sources).join(
        growing(sources.groupBy("target_key").agg(F.count(F.lit(1)).alias("sources"))), "target_key")
    rows = kept.unionByName(added).join(growing(rolled), F.col("cif_key") == F.col("target_key"), "left")
    merged = migration.rollup_exprs() | migration.flag_exprs()
    fits = {"risk_score": "decimal(20,2)"}
    value = lambda name: F.when(F.col("sources") > 0, merged[name]).otherwise(F.col(name))
    return rows.select("origin", "origin_key", *COPIED, *(
        value(name).cast(fits.get(name, cust_master.schema[name].dataType)).alias(name) for name in MERGED),
        F.coalesce("sources", F.lit(0)).alias("sources"))


_SOURCES_SQL = f"""WITH {migration.CLASSIFY_SQL},
src AS (SELECT x.action, x.source_key, x.new_key, x.resolved_no, b.*,
               CASE upper(trim(b.risk_level)) WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END AS rk
        FROM xwalk x JOIN (SELECT * FROM customer_buffer QUALIFY row_number() OVER (
          PARTITION BY cif_key ORDER BY {migration._LATEST_ORDER}) = 1) b ON b.cif_key = x.source_key)"""

MIGRATED_CUSTOMER_MASTER_SQL = f"""{_SOURCES_SQL},
c AS (SELECT 'master' AS origin, cif_key AS origin_key, cif_key AS k, customer_no, name, customer_type, status, segment,
             risk_level, risk_score, report_filed, complex_structure, screening_bits, bearer_shares,
             CASE upper(trim(risk_level)) WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END AS own
      FROM cust_master
      UNION ALL
      SELECT 'inserted', source_key, new_key, resolved_no, name, customer_type, status, segment,
             NULL, NULL, NULL, NULL, NULL, NULL, 0 FROM src WHERE action = 'INSERT'),
r AS (SELECT new_key, count(*) AS n, max(rk) AS rk, max(risk_score) AS score, bool_or(report_filed) AS filed,
             bool_or(complex_structure) AS complex, bit_or(coalesce(screening_bits, 0)) AS bits,
             bool_or(bearer_shares) AS bearer FROM src GROUP BY new_key)
SELECT origin, origin_key, customer_no, name, customer_type, status, segment,
       CASE WHEN rk > own THEN CASE rk WHEN 3 THEN 'H' WHEN 2 THEN 'M' ELSE 'L' END ELSE risk_level END AS risk_level,
       CAST(CASE WHEN rk > own THEN score WHEN rk = own THEN greatest(risk_score, score)
                 ELSE risk_score END AS DECIMAL(20, 2)) AS risk_score,
       CASE WHEN report_filed OR filed THEN true ELSE coalesce(report_filed, filed) END AS report_filed,
       CASE WHEN complex_structure OR complex THEN true ELSE coalesce(complex_structure, complex) END
         AS complex_structure,
       CASE WHEN n > 0 THEN coalesce(screening_bits, 0) | bits ELSE screening_bits END AS screening_bits,
       CASE WHEN bearer_shares OR bearer THEN true ELSE coalesce(bearer_shares, bearer) END AS bearer_shares,
       coalesce(n, 0) AS sources
FROM c LEFT JOIN r ON r.new_key = c.k"""


def new_reviews(review_schedule: DataFrame, customer_buffer: DataFrame, customer_mapping: DataFrame,
                cust_master: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Reviews that the migration adds: ``cif_key``, ``due`` and why (``change``); ``inserted`` has the source key
    of inserted customers.

    Customers without a pending review get one at their sources' earliest
    review date ('seeded').  Where a source of a master customer has a higher
    risk level than the master and an earlier review than all pending ones,
    one at that date replaces these ('advanced').
    """
    classified = migration._classify(customer_buffer, customer_mapping, cust_master, classified)
    sources = _sources(customer_buffer, classified)
    due = sources.groupBy(F.col("target_key").alias("cif_key")).agg(
        F.min(parse_yyyymmdd("review_date")).cast("timestamp_ntz").alias("due"),
        F.max(migration.level_rank(F.col("risk_level"))).alias("rank"),
        F.max(F.when(F.col("action") == "INSERT", F.col("source_key"))).alias("inserted")).where("due IS NOT NULL")
    pending = review_schedule.where(F.col("status") == "P").groupBy("cif_key").agg(F.min("review_date").alias("first"))
    owner = cust_master.select("cif_key", migration.level_rank(F.col("risk_level")).alias("own"))
    change = (F.when(F.col("first").isNull(), "seeded")
              .when((F.col("rank") > F.col("own")) & (F.col("due") < F.col("first")), "advanced"))
    return materialize(due.join(growing(pending), "cif_key", "left").join(growing(owner), "cif_key", "left")
                       .select("cif_key", "inserted", "due", change.alias("change")).where("change IS NOT NULL"))


def _superseded(review_schedule: DataFrame, new: DataFrame) -> DataFrame:
    """The schedule with ``gone``: whether a new review replaces this one."""
    replaced = new.where(F.col("change") == "advanced").select("cif_key", F.lit(True).alias("replaced"))
    return review_schedule.join(growing(replaced), "cif_key", "left").withColumn(
        "gone", F.coalesce(F.col("replaced") & (F.col("status") == "P"), F.lit(False))).drop("replaced")


def migrated_review_schedule(review_schedule: DataFrame, customer_buffer: DataFrame, customer_mapping: DataFrame,
                             cust_master: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """All reviews after the migration, with what it changed: kept, superseded, advanced or seeded.

    New reviews have no id yet.
    """
    new = new_reviews(review_schedule, customer_buffer, customer_mapping, cust_master, classified)
    held = _superseded(review_schedule, new).select(
        F.lit("master").alias("origin"), F.col("cif_key").alias("customer_key"), "id", "review_date",
        F.when(F.col("gone"), "L").otherwise(F.col("status")).alias("status"),
        F.when(F.col("gone"), "superseded").otherwise("kept").alias("change"))
    return held.unionByName(new.select(
        F.when(F.col("inserted").isNull(), "master").otherwise("inserted").alias("origin"),
        F.coalesce("inserted", "cif_key").alias("customer_key"), F.lit(None).cast("bigint").alias("id"),
        F.col("due").alias("review_date"), F.lit("P").alias("status"), "change"))


def next_schedule(review_schedule: DataFrame, new: DataFrame, at_utc: str) -> DataFrame:
    """The schedule in its own layout after ``new`` reviews; these get ids above the largest."""
    at = F.to_timestamp_ntz(F.lit(at_utc))
    held = _superseded(review_schedule, new).withColumns({
        "status": F.when(F.col("gone"), "L").otherwise(F.col("status")),
        "updated_utc": F.when(F.col("gone"), at).otherwise(F.col("updated_utc"))})
    top = review_schedule.agg(F.max("id")).first()[0] or 0
    return held.select(*review_schedule.columns).unionByName(assign_ids(new, ["cif_key"], top, "id").select(
        "id", "cif_key", F.col("due").alias("review_date"), F.lit("P").alias("status"),
        F.concat("change", F.lit(" by migration")).alias("description"), at.alias("created_utc"), at.alias("updated_utc")))


MIGRATED_REVIEW_SCHEDULE_SQL = f"""{_SOURCES_SQL},
d AS (SELECT new_key, max(rk) AS rk, max(CASE WHEN action = 'INSERT' THEN source_key END) AS inserted,
             min(CASE WHEN regexp_full_match(review_date, '[0-9]{{8}}')
                      THEN try_strptime(review_date, '%Y%m%d') END) AS due
      FROM src GROUP BY new_key),
n AS (SELECT d.*, CASE WHEN p.first IS NULL THEN 'seeded' WHEN due < p.first AND d.rk > (
               SELECT CASE upper(trim(m.risk_level)) WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END
               FROM cust_master m WHERE m.cif_key = new_key) THEN 'advanced' END AS change
      FROM d LEFT JOIN (SELECT cif_key, min(review_date) AS first FROM review_schedule WHERE status = 'P'
                        GROUP BY cif_key) p ON p.cif_key = new_key
      WHERE due IS NOT NULL)
SELECT 'master' AS origin, cif_key AS customer_key, id, review_date,
       CASE WHEN status = 'P' AND n.new_key IS NOT NULL THEN 'L' ELSE status END AS status,
       CASE WHEN status = 'P' AND n.new_key IS NOT NULL THEN 'superseded' ELSE 'kept' END AS change
FROM review_schedule LEFT JOIN n ON n.new_key = cif_key AND n.change = 'advanced'
UNION ALL
SELECT CASE WHEN inserted IS NULL THEN 'master' ELSE 'inserted' END, coalesce(inserted, new_key), NULL, due, 'P', change
FROM n WHERE change IS NOT NULL"""


def publish_logged(spark: SparkSession, root: str, module: str, build: Callable[[], dict[str, DataFrame]]) -> str:
    """Publish the tables that ``build`` returns as one version under ``root``.

    Appends module, outcome, message and time to ``root/run_log``, also when
    the run fails.
    """
    outcome, message = "failure", ""
    try:
        version = publish(spark, os.path.join(root, module), build())
        outcome = "success"
        return version
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        raise
    finally:
        (spark.createDataFrame([(module, outcome, message)], "module string, outcome string, message string")
         .withColumn("logged", F.localtimestamp()).write.mode("append").parquet(os.path.join(root, "run_log")))


def publish_customer_master(spark: SparkSession, root: str, customer_buffer: DataFrame, customer_mapping: DataFrame,
                            cust_master: DataFrame) -> str:
    """Publish the migrated master with the crosswalk and the exceptions of the same run."""

    def build() -> dict[str, DataFrame]:
        customers = (customer_buffer, customer_mapping, cust_master)
        classified = materialize(migration.classify_customers(*customers))
        return {"customer_master": migrated_customer_master(*customers, classified),
                "crosswalk": migration.crosswalk(classified), "migration_exceptions": migration.exceptions(classified)}

    return publish_logged(spark, root, "customer_master", build)


def publish_review_schedule(spark: SparkSession, root: str, review_schedule: DataFrame, customer_buffer: DataFrame,
                            customer_mapping: DataFrame, cust_master: DataFrame) -> str:
    """Publish the schedule after the migration."""

    def build() -> dict[str, DataFrame]:
        customers = (customer_buffer, customer_mapping, cust_master)
        classified = materialize(migration.classify_customers(*customers))
        return {"review_schedule": migrated_review_schedule(review_schedule, *customers, classified)}

    return publish_logged(spark, root, "review_schedule", build)


def _new_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), f"migrated-{uuid.uuid4().hex}")


def migrated_customer_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the migrated master in a new folder of the checkpoint folder and read it back."""
    t, root = Tables(spark, data_dir), _new_root(spark)
    publish_customer_master(spark, root, t.customer_buffer, t.customer_mapping, t.cust_master)
    return read_latest(spark, os.path.join(root, "customer_master"), "customer_master")


def migrated_review_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the schedule in a new folder of the checkpoint folder and read it back."""
    t, root = Tables(spark, data_dir), _new_root(spark)
    publish_review_schedule(spark, root, t.review_schedule, t.customer_buffer, t.customer_mapping, t.cust_master)
    return read_latest(spark, os.path.join(root, "review_schedule"), "review_schedule")
