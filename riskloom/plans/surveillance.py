"""Transaction monitoring over the activity history: surges and split payments.

Both jobs first bring the history down to one row per customer and month or
day, so the windows behind them see a calendar's worth of rows per customer,
however many transactions one customer has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import Tables

SURGE_FACTOR = 3
REPORTING_LIMIT = Decimal("10000.00")
SPLIT_DAYS = 7


def activity_surges(history_buffer: DataFrame, factor: int | Decimal = SURGE_FACTOR) -> DataFrame:
    """Months in which a customer's activity exceeds ``factor`` times the average of all earlier months.

    Only months with activity count, by month and not by arrival.  The limit is
    compared exactly; ``expected_amt`` is the average as a double.
    """
    months = (history_buffer.where(F.col("row_type") == "M").distinct()
              .groupBy("cif_key", "month").agg(F.sum("total_amt").alias("total_amt")))
    earlier = Window.partitionBy("cif_key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.withColumns({"earlier_amt": F.sum("total_amt").over(earlier),
                                "earlier_months": F.count("total_amt").over(earlier)})
    surged = F.col("total_amt") * F.col("earlier_months") > F.lit(Decimal(factor)) * F.col("earlier_amt")
    return known.where(surged).select(
        "cif_key", "month", F.col("total_amt").cast("decimal(34,2)").alias("total_amt"),
        (F.col("earlier_amt").cast("double") / F.col("earlier_months")).alias("expected_amt"), "earlier_months")


ACTIVITY_SURGES_SQL = f"""
WITH m AS (SELECT cif_key, month, sum(total_amt) AS total_amt
           FROM (SELECT DISTINCT * FROM history_buffer WHERE row_type = 'M') GROUP BY cif_key, month)
SELECT a.cif_key, a.month, a.total_amt, CAST(sum(b.total_amt) AS DOUBLE) / count(*) AS expected_amt,
       count(*) AS earlier_months
FROM m a JOIN m b ON a.cif_key = b.cif_key AND b.month < a.month
GROUP BY a.cif_key, a.month, a.total_amt
HAVING a.total_amt * count(*) > {SURGE_FACTOR} * sum(b.total_amt)"""


def structured_transactions(history_buffer: DataFrame, limit: Decimal = REPORTING_LIMIT,
                            days: int = SPLIT_DAYS) -> DataFrame:
    """Episodes of transactions that each stay below ``limit`` and exceed it together within ``days`` days.

    A stretch of ``days`` calendar days is conspicuous if its transactions add
    up to more than ``limit``.  Conspicuous stretches that share a transaction
    are one episode.
    """
    amount = F.col("total_amt")
    daily = (history_buffer.where((F.col("row_type") == "T") & F.col("txn_date").isNotNull()
                                  & (amount > 0) & (amount < F.lit(limit))).distinct()
             .groupBy("cif_key", F.to_date("txn_date").alias("day"))
             .agg(F.sum("total_amt").alias("amt"), F.count(F.lit(1)).alias("n"))
             .withColumn("number", F.unix_date("day")))
    customer = Window.partitionBy("cif_key").orderBy("number")
    # Each stretch may as well start on a day with transactions.  ``reach`` is
    # the last day of the conspicuous ones that have started so far.
    total = F.sum("amt").over(customer.rangeBetween(0, days - 1))
    marked = daily.withColumn("until", F.when(total > F.lit(limit), F.col("number") + days - 1))
    marked = marked.withColumns({
        "reach": F.max("until").over(customer.rowsBetween(Window.unboundedPreceding, 0)),
        "before": F.max("until").over(customer.rowsBetween(Window.unboundedPreceding, -1))})
    first = F.col("before").isNull() | (F.col("before") < F.col("number"))
    covered = marked.where(F.col("reach") >= F.col("number")).withColumn(
        "episode", F.sum(first.cast("int")).over(customer.rowsBetween(Window.unboundedPreceding, 0)))
    return covered.groupBy("cif_key", "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("transactions"),
        F.sum("amt").cast("decimal(34,2)").alias("total_amt")).drop("episode")


# Days linked by a conspicuous stretch reach each other step by step.
STRUCTURED_TRANSACTIONS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT cif_key, CAST(txn_date AS DATE) AS day, sum(total_amt) AS amt, count(*) AS n
  FROM (SELECT DISTINCT * FROM history_buffer
        WHERE row_type = 'T' AND txn_date IS NOT NULL AND total_amt > 0 AND total_amt < {REPORTING_LIMIT})
  GROUP BY ALL),
w AS (SELECT a.cif_key, a.day, max(b.day) AS last
      FROM d a JOIN d b ON a.cif_key = b.cif_key AND b.day BETWEEN a.day AND a.day + {SPLIT_DAYS - 1}
      GROUP BY a.cif_key, a.day HAVING sum(b.amt) > {REPORTING_LIMIT}),
e AS (SELECT cif_key, day AS first_day, last FROM w
      WHERE NOT EXISTS (SELECT 1 FROM w v WHERE v.cif_key = w.cif_key AND v.day < w.day AND v.last >= w.day)
      UNION
      SELECT e.cif_key, e.first_day, w.last FROM e JOIN w
        ON w.cif_key = e.cif_key AND w.day > e.first_day AND w.day <= e.last AND w.last > e.last),
s AS (SELECT cif_key, first_day, max(last) AS last_day FROM e GROUP BY ALL)
SELECT s.cif_key, first_day, last_day, CAST(sum(n) AS BIGINT) AS transactions, sum(amt) AS total_amt
FROM s JOIN d ON d.cif_key = s.cif_key AND d.day BETWEEN first_day AND last_day
GROUP BY s.cif_key, first_day, last_day"""


def activity_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_surges(Tables(spark, data_dir).history_buffer)


def structured_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return structured_transactions(Tables(spark, data_dir).history_buffer)
