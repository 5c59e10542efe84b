"""High-risk customer reports.

All reports share one cohort: open personal customers whose risk score lies
between 70 and 99 inclusive.  Side tables (filings, review schedule) are
aggregated to one row per join key *before* they meet the cohort, so a key that
files or reviews often is reduced map-side instead of fanning out the join.
"""

from __future__ import annotations

from functools import reduce


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import yyyymmdd
from riskloom.functions.text import flag_yn
from riskloom.sources.files import export_csv
from riskloom.sources.tables import Tables

# Screening bit masks of the customer master, in bit order.
SCREENING_FLAG_BITS = [
    ("blacklist", 1), ("pep", 2), ("negative_news", 4), ("foreign_pep", 8),
    ("local_pep", 16), ("foreign_org_pep", 32), ("former_pep", 64), ("related_pep", 128),
]

COHORT_MIN_SCORE = 70
COHORT_MAX_SCORE = 99


def cohort_condition():
    return ((F.upper(F.rtrim("status")) == "O")
            & (F.upper(F.rtrim("customer_type")) == "P")
            & F.col("risk_score").between(COHORT_MIN_SCORE, COHORT_MAX_SCORE))


def cohort_customers(cust_master: DataFrame) -> DataFrame:
    """Cohort rows with every master column (used by the other reports)."""
    return cust_master.filter(cohort_condition())


def high_risk_cohort(cust_master: DataFrame) -> DataFrame:
    """The report cohort: open personal customers scored 70-99 inclusive."""
    return cohort_customers(cust_master).select("cif_key", "customer_no", "id_number", "risk_score")


HIGH_RISK_COHORT_SQL = """
SELECT cif_key, customer_no, id_number, risk_score
FROM cust_master
WHERE upper(rtrim(status)) = 'O' AND upper(rtrim(customer_type)) = 'P'
  AND risk_score BETWEEN 70 AND 99
"""


def first_filing_by_id(filings: DataFrame) -> DataFrame:
    """Earliest filing per identity number (trailing spaces ignored)."""
    return (filings.groupBy(F.rtrim("id_number").alias("filing_id"))
            .agg(F.min("filed").alias("first_filed")))


def high_risk_profile(cust_master: DataFrame, filings: DataFrame) -> DataFrame:
    """Profile report: dormancy, suspicious-activity filing date, offshore flag.

    The filing date is only looked up for customers whose report flag is set;
    it is their earliest filing matched by identity number, falling back to
    the date the flag was raised.
    """
    cohort = cohort_customers(cust_master)
    first = first_filing_by_id(filings)
    joined = cohort.join(first, F.rtrim(cohort["id_number"]) == first["filing_id"], "left")
    filed = F.col("report_filed") == F.lit(True)
    return joined.select(
        F.concat(F.lit("_"), F.col("customer_no")).alias("customer_no"),
        "name", "native_name",
        F.concat(F.lit("_"), F.col("branch")).alias("branch"),
        yyyymmdd("opened").alias("opened"),
        F.coalesce(F.col("nationality"), F.lit("")).alias("nationality"),
        "risk_level", "risk_score",
        flag_yn(F.col("customer_level") == 2).alias("dormant"),
        flag_yn(filed).alias("filed"),
        F.when(filed, F.coalesce(yyyymmdd("first_filed"), yyyymmdd("report_flag_updated")))
         .otherwise(F.lit("")).alias("filing_date"),
        "suspicious", "suspicious_remark",
        flag_yn(F.col("offshore_flag") == "Y").alias("offshore"),
    )


HIGH_RISK_PROFILE_SQL = """
WITH cohort AS (
  SELECT * FROM cust_master
  WHERE upper(rtrim(status)) = 'O' AND upper(rtrim(customer_type)) = 'P'
    AND risk_score BETWEEN 70 AND 99),
first AS (SELECT rtrim(id_number) AS filing_id, min(filed) AS first_filed
          FROM filings GROUP BY 1)
SELECT '_' || customer_no AS customer_no, name, native_name, '_' || branch AS branch,
       strftime(opened, '%Y%m%d') AS opened, coalesce(nationality, '') AS nationality,
       risk_level, risk_score,
       CASE WHEN customer_level = 2 THEN 'Y' ELSE 'N' END AS dormant,
       CASE WHEN report_filed THEN 'Y' ELSE 'N' END AS filed,
       CASE WHEN report_filed THEN coalesce(strftime(first_filed, '%Y%m%d'),
                                            strftime(report_flag_updated, '%Y%m%d'))
            ELSE '' END AS filing_date,
       suspicious, suspicious_remark,
       CASE WHEN offshore_flag = 'Y' THEN 'Y' ELSE 'N' END AS offshore
FROM cohort LEFT JOIN first ON rtrim(cohort.id_number) = first.filing_id
"""


def next_review_date(cust_master: DataFrame, review_schedule: DataFrame) -> DataFrame:
    """Earliest pending enhanced-due-diligence review per cohort customer."""
    pending = (review_schedule.filter(F.col("status") == "P")
               .groupBy("cif_key").agg(F.min("review_date").alias("next_review")))
    cohort = cohort_customers(cust_master)
    return (cohort.join(pending, "cif_key", "left")
            .select("customer_no", "name", yyyymmdd("next_review").alias("next_review"),
                    "risk_score"))


NEXT_REVIEW_DATE_SQL = """
WITH cohort AS (
  SELECT * FROM cust_master
  WHERE upper(rtrim(status)) = 'O' AND upper(rtrim(customer_type)) = 'P'
    AND risk_score BETWEEN 70 AND 99),
pending AS (SELECT cif_key, min(review_date) AS next_review FROM review_schedule
            WHERE status = 'P' GROUP BY cif_key)
SELECT customer_no, name, strftime(next_review, '%Y%m%d') AS next_review, risk_score
FROM cohort LEFT JOIN pending USING (cif_key)
"""


def screening_flag_report(cust_master: DataFrame) -> DataFrame:
    """Decode each cohort customer's screening bits into Y/N flags.

    A customer without a screening record (NULL bits) gets NULL flags rather
    than 'N', so 'not screened' stays distinguishable from 'screened clean'.
    """
    bits = F.col("screening_bits")
    flags = [F.when(bits.isNull(), F.lit(None).cast("string"))
             .when(bits.bitwiseAND(mask) != 0, F.lit("Y")).otherwise(F.lit("N")).alias(name)
             for name, mask in SCREENING_FLAG_BITS]
    complex_ = flag_yn((F.col("customer_type") == "N") & (F.col("complex_structure") == F.lit(True)))
    return cohort_customers(cust_master).select(
        "customer_no", "name", "risk_score", *flags, "bearer_shares", complex_.alias("complex"))


SCREENING_FLAG_REPORT_SQL = """
SELECT customer_no, name, risk_score,
""" + ",\n".join(
    f"  CASE WHEN screening_bits IS NULL THEN NULL WHEN (screening_bits & {mask}) <> 0 "
    f"THEN 'Y' ELSE 'N' END AS {name}" for name, mask in SCREENING_FLAG_BITS) + """,
  bearer_shares,
  CASE WHEN customer_type = 'N' AND complex_structure THEN 'Y' ELSE 'N' END AS complex
FROM cust_master
WHERE upper(rtrim(status)) = 'O' AND upper(rtrim(customer_type)) = 'P'
  AND risk_score BETWEEN 70 AND 99
"""


def filing_history(cust_master: DataFrame, filings: DataFrame) -> DataFrame:
    """First, last and number of filings per identity number of the cohort.

    Filings are aggregated per trimmed identity number first (partial
    aggregation absorbs the few numbers that file very often), then kept only
    where a cohort customer holds that number.
    """
    per_id = (filings.groupBy(F.rtrim("id_number").alias("id_number"))
              .agg(F.min("filed").alias("first_filed"), F.count(F.lit(1)).alias("filings"),
                   F.max("filed").alias("last_filed")))
    cohort_ids = cohort_customers(cust_master).select(F.rtrim("id_number").alias("id_number"))
    return (per_id.join(cohort_ids, "id_number", "left_semi")
            .select("id_number", "first_filed", "filings", "last_filed"))


FILING_HISTORY_SQL = """
SELECT rtrim(id_number) AS id_number, min(filed) AS first_filed, count(*) AS filings,
       max(filed) AS last_filed
FROM filings
WHERE rtrim(id_number) IN (
  SELECT rtrim(id_number) FROM cust_master
  WHERE upper(rtrim(status)) = 'O' AND upper(rtrim(customer_type)) = 'P'
    AND risk_score BETWEEN 70 AND 99 AND id_number IS NOT NULL)
GROUP BY 1
"""


def customer_risk_distribution(cust_master: DataFrame) -> DataFrame:
    """Customers by type, status and risk level with the score range, for
    risk-appetite reporting."""
    score = F.col("risk_score")
    return (cust_master.groupBy("customer_type", "status", "risk_level")
            .agg(F.count(F.lit(1)).alias("customers"), F.min(score).alias("min_score"),
                 F.max(score).alias("max_score"),
                 F.count(F.when(score.between(COHORT_MIN_SCORE, COHORT_MAX_SCORE), 1))
                 .alias("high_band")))


CUSTOMER_RISK_DISTRIBUTION_SQL = """
SELECT customer_type, status, risk_level, count(*) AS customers,
       min(risk_score) AS min_score, max(risk_score) AS max_score,
       count(*) FILTER (WHERE risk_score BETWEEN 70 AND 99) AS high_band
FROM cust_master GROUP BY ALL
"""


# --- jobs over a data folder ------------------------------------------------

def high_risk_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_cohort(Tables(spark, data_dir).cust_master)


def high_risk_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return high_risk_profile(t.cust_master, t.filings)


def next_review_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return next_review_date(t.cust_master, t.review_schedule)


def screening_flag_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening_flag_report(Tables(spark, data_dir).cust_master)


def filing_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return filing_history(t.cust_master, t.filings)


def customer_risk_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_risk_distribution(Tables(spark, data_dir).cust_master)


# --- reports with side tables ---------------------------------------------------

CLOSED_CASE_STATUS = "3"
CASE_ORIGIN = "HRS"


def open_case_queues(cust_master: DataFrame, cases: DataFrame, queues: DataFrame) -> DataFrame:
    """Unclosed high-risk review cases of cohort customers with their work
    queue; customers without an open case are kept with NULL case columns.
    Repeated case rows count once; trailing spaces and letter case don't matter.

    ``cases``: (batch_id, cif_key, status, origin, queue_id);
    ``queues``: (queue_id, name)."""
    open_cases = (cases.distinct().filter((F.rtrim("status") != CLOSED_CASE_STATUS)
                                          & (F.upper(F.rtrim("origin")) == CASE_ORIGIN))
                  .join(queues.select("queue_id", F.col("name").alias("queue_name")), "queue_id")
                  .select("cif_key", "batch_id", F.rtrim("status").alias("case_status"), "queue_name"))
    return (cohort_customers(cust_master).join(open_cases, "cif_key", "left")
            .select(F.concat(F.lit("_"), F.col("customer_no")).alias("customer_no"), "name",
                    F.concat(F.lit("_"), F.col("branch")).alias("branch"), "batch_id",
                    "case_status", "queue_name"))


def code_label(code, description):
    """'code_description' as the reports print it; NULL when either is NULL."""
    return F.concat(code, F.lit("_"), F.rtrim(description))


def occupation_labels(cust_master: DataFrame, occupations: DataFrame, titles: DataFrame,
                      industries: DataFrame) -> DataFrame:
    """Occupation, job title and industry codes of cohort customers with their
    descriptions.  Code tables are small dimension tables: (code,
    description) each; titles are keyed by an integer id."""
    occ = occupations.select(F.col("code").alias("occupation"),
                             F.col("description").alias("occupation_desc"))
    tit = titles.select(F.col("id").alias("job_title"), F.col("code").alias("title_code"),
                        F.col("description").alias("title_desc"))
    ind = industries.select(F.col("code").alias("industry_code"),
                            F.col("description").alias("industry_desc"))
    rows = (cohort_customers(cust_master).join(occ, "occupation", "left")
            .join(tit, "job_title", "left").join(ind, "industry_code", "left"))
    return rows.select(
        F.concat(F.lit("_"), F.col("customer_no")).alias("customer_no"), "name", "risk_score",
        "occupation", F.rtrim("occupation_desc").alias("occupation_desc"),
        code_label(F.col("occupation"), F.col("occupation_desc")).alias("occupation_label"),
        "title_code", F.rtrim("title_desc").alias("title_desc"),
        F.when(F.col("title_code").isNotNull(), code_label(F.col("title_code"), F.col("title_desc")))
        .otherwise(F.lit("")).alias("title_label"),
        F.coalesce(F.col("employer"), F.lit("")).alias("employer"),
        "industry_code", F.rtrim("industry_desc").alias("industry_desc"),
        code_label(F.coalesce(F.col("industry_code"), F.lit("")), F.col("industry_desc"))
        .alias("industry_label"))


def alert_extract(alerts: DataFrame, customers: DataFrame, chosen: DataFrame) -> DataFrame:
    """Name, customer number, analysis and scenario of the alerts of chosen
    customers.  ``alerts``: (cif_key, alert_id, analysis, scenario);
    ``chosen``: (customer_no)."""
    picked = customers.join(chosen.select(F.rtrim("customer_no").alias("_no")),
                            F.rtrim(customers["customer_no"]) == F.col("_no"), "left_semi")
    return (alerts.join(picked.select("cif_key", "name", "customer_no"), "cif_key")
            .select("name", "customer_no", "alert_id", "analysis", "scenario"))


# Each report of the pack: its rows and the sort the file is written in.
def report_pack(cust_master: DataFrame, filings: DataFrame, review_schedule: DataFrame,
                cases: DataFrame | None = None, queues: DataFrame | None = None,
                codes: dict | None = None, as_of: str | None = None) -> dict[str, tuple[DataFrame, list]]:
    """The high-risk report pack: report name -> (rows, sort order).

    With ``as_of`` (a date), filings after that day don't count.
    """
    if as_of is not None:
        filings = filings.where(F.to_date("filed") <= F.lit(as_of).cast("date"))
    pack = {
        "01_profile": (high_risk_profile(cust_master, filings), ["customer_no"]),
        "03_next_review": (next_review_date(cust_master, review_schedule),
                           [F.asc_nulls_first("next_review"), "customer_no"]),
        "04_screening_flags": (screening_flag_report(cust_master), [F.desc("risk_score"),
                                                                     "customer_no"]),
        "06_filing_history": (filing_history(cust_master, filings),
                              [F.desc("filings"), "id_number"]),
    }
    if cases is not None and queues is not None:
        pack["02_open_cases"] = (open_case_queues(cust_master, cases, queues),
                                 [F.asc_nulls_first("queue_name"), "customer_no"])
    if codes is not None:
        pack["05_occupations"] = (occupation_labels(cust_master, codes["occupations"],
                                                    codes["titles"], codes["industries"]),
                                  [F.desc("risk_score"), "customer_no"])
    return dict(sorted(pack.items()))


def write_report_pack(pack: dict, out_dir: str) -> DataFrame:
    """Write each report as a quoted CSV folder under ``out_dir``.

    Rows are in the report's sort order (part files follow one another).
    Returns each report's path and the number of rows in its files.
    """
    written = []
    for name, (rows, order) in pack.items():
        path = f"{out_dir}/{name}"
        export_csv(rows.orderBy(*order), path)
        files = rows.sparkSession.read.csv(path, header=True, escape='"', multiLine=True)
        written.append(files.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, written)
