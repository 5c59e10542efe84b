"""Payment message intake: validate message files and batch them for submission.

Each file is named ``bank_date_reference_seq.txt``; the reference may itself
contain '_'.  Files are judged in file-name order: the first well-named file
of a reference claims it, later ones are duplicates, blank bodies are
rejected (but still claim their reference), and accepted bodies are trimmed
and closed with '-}'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.text import trim_whitespace
from riskloom.operators.ids import assign_ids
from riskloom.sources.tables import Tables

NAME_PATTERN = r"^([^_]+)_([^_]+)_(.+)_([^_]+)$"
MESSAGE_END = "-}"


def parse_file_names(files: DataFrame, suffix: str = "0") -> DataFrame:
    """Keep '.txt' files and split their names; ``reference_no`` is NULL for
    names that do not follow the pattern."""
    txt = files.filter(F.lower(F.col("file_name")).endswith(".txt"))
    stem = F.expr("substring(file_name, 1, length(file_name) - 4)")
    reference = F.regexp_extract(stem, NAME_PATTERN, 3)
    well_named = stem.rlike(NAME_PATTERN)
    return txt.withColumn("reference_no",
                          F.when(well_named, F.concat(reference, F.lit(suffix))))


def judge_files(named: DataFrame, claimed: DataFrame | None = None) -> DataFrame:
    """Status per file: bad_name, duplicate, blank or accepted.

    ``claimed`` optionally holds references claimed by files judged earlier
    (one column ``reference_no``); a file whose reference is there is a
    duplicate too.
    """
    # Files without a reference are each their own group, so bad names never
    # gather in one partition.
    first = Window.partitionBy(F.coalesce(F.col("reference_no"),
                                          F.concat(F.lit("\u0000"), F.col("file_name")))) \
        .orderBy("file_name")
    ranked = named.withColumn(
        "_rank", F.when(F.col("reference_no").isNotNull(), F.row_number().over(first)))
    if claimed is not None:
        seen = claimed.select("reference_no").distinct().withColumn("_seen", F.lit(True))
        ranked = ranked.join(seen, "reference_no", "left")
    else:
        ranked = ranked.withColumn("_seen", F.lit(None).cast("boolean"))
    body = trim_whitespace("body")
    status = (F.when(F.col("reference_no").isNull(), F.lit("bad_name"))
              .when((F.col("_rank") > 1) | (F.col("_seen") == F.lit(True)), F.lit("duplicate"))
              .when(F.coalesce(body, F.lit("")) == "", F.lit("blank"))
              .otherwise(F.lit("accepted")))
    message = F.when(body.endswith(MESSAGE_END), body).otherwise(F.concat(body, F.lit(MESSAGE_END)))
    return ranked.withColumn("status", status).select(
        "file_name", "reference_no", "status",
        F.when(F.col("status") == "accepted", message).alias("message"))


def message_file_validation(message_files: DataFrame, suffix: str = "0") -> DataFrame:
    """Validate a folder's worth of message files (see module docstring)."""
    return judge_files(parse_file_names(message_files, suffix))


def _validation_sql(suffix: str = "0") -> str:
    return f"""
WITH f AS (
  SELECT file_name, body,
         CASE WHEN regexp_matches(substr(file_name, 1, length(file_name) - 4),
                                  '^([^_]+)_([^_]+)_(.+)_([^_]+)$')
              THEN regexp_extract(substr(file_name, 1, length(file_name) - 4),
                                  '^([^_]+)_([^_]+)_(.+)_([^_]+)$', 3) || '{suffix}' END
           AS reference_no,
         regexp_replace(body, '^\\s+|\\s+$', '', 'g') AS b
  FROM message_files WHERE lower(file_name) LIKE '%.txt'),
r AS (SELECT *, CASE WHEN reference_no IS NOT NULL THEN row_number() OVER (
        PARTITION BY reference_no ORDER BY file_name) END AS rk FROM f)
SELECT file_name, reference_no, status,
       CASE WHEN status = 'accepted' THEN
         CASE WHEN suffix(b, '-}}') THEN b ELSE b || '-}}' END END AS message
FROM (SELECT *, CASE WHEN reference_no IS NULL THEN 'bad_name' WHEN rk > 1 THEN 'duplicate'
                     WHEN coalesce(b, '') = '' THEN 'blank' ELSE 'accepted' END AS status
      FROM r)"""


MESSAGE_FILE_VALIDATION_SQL = _validation_sql()


def message_request_batches(message_files: DataFrame, batch_size: int = 1000,
                            suffix: str = "0") -> DataFrame:
    """Accepted messages numbered in file-name order into batches of
    ``batch_size``, each with its JSON request body."""
    accepted = message_file_validation(message_files, suffix).filter(F.col("status") == "accepted")
    numbered = assign_ids(accepted, ["file_name"], 0, "_n")
    request = F.to_json(F.struct(F.col("reference_no").alias("ReferenceNo"),
                                 F.col("message").alias("RawMessage")))
    return numbered.select(
        "file_name", "reference_no",
        (F.floor((F.col("_n") - 1) / batch_size) + 1).cast("int").alias("batch_no"),
        (F.pmod(F.col("_n") - 1, F.lit(batch_size)) + 1).cast("int").alias("seq"),
        request.alias("request"))


def build_requests(message_files: DataFrame, config: DataFrame, batch_size: int = 1000,
                   fmt: str = "json", suffix: str = "0") -> DataFrame:
    """Request bodies for accepted messages with the settings of their
    bank: ``config`` holds one row per bank code (the file name's first
    part) with the fields every request of that bank carries (country,
    sender, channel, ...).  Bodies are JSON or XML; numbering and batching
    follow ``message_request_batches``.
    """
    batches = message_request_batches(message_files, batch_size, suffix)
    accepted = (message_file_validation(message_files, suffix)
                .filter(F.col("status") == "accepted")
                .select("file_name", "message",
                        F.regexp_extract("file_name", r"^([^_]+)_", 1).alias("bank")))
    settings = [c for c in config.columns if c != "bank"]
    rows = batches.drop("request").join(accepted, "file_name").join(config, "bank", "left")
    body = F.struct(F.col("reference_no").alias("ReferenceNo"),
                    F.col("message").alias("RawMessage"),
                    *[F.col(c) for c in settings])
    if fmt == "json":
        request = F.to_json(body)
    elif fmt == "xml":
        request = F.to_xml(body, {"rowTag": "Request"})
    else:
        raise ValueError(f"unknown request format {fmt!r}")
    return rows.select("file_name", "reference_no", "bank", "batch_no", "seq",
                       request.alias("request"))


MESSAGE_REQUEST_BATCHES_SQL = f"""
WITH v AS ({MESSAGE_FILE_VALIDATION_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY file_name) AS n FROM v WHERE status = 'accepted')
SELECT file_name, reference_no, CAST((n - 1) // 1000 + 1 AS INTEGER) AS batch_no,
       CAST((n - 1) % 1000 + 1 AS INTEGER) AS seq,
       to_json({{'ReferenceNo': reference_no, 'RawMessage': message}}) AS request
FROM n"""


def submission_summary(results: DataFrame) -> DataFrame:
    """Totals of a submission run from its per-request results table
    (``status`` 'success' or other, ``started`` and ``finished`` stamps)."""
    ok = F.col("status") == "success"
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(~ok | F.col("status").isNull(), 1)).alias("failed"),
        F.min("started").alias("started"), F.max("finished").alias("finished"),
    ).withColumn("elapsed_seconds",
                 F.expr("timestampdiff(MILLISECOND, started, finished) / 1000.0"))


def write_validation(validated: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Write accepted messages for submission (``outcome=accepted``) and
    rejected files with their reasons (``outcome=rejected``, the quarantine)
    in one job, so the validation is evaluated once."""
    outcome = F.when(F.col("status") == "accepted", F.lit("accepted")).otherwise(F.lit("rejected"))
    validated.withColumn("outcome", outcome).write.mode(mode).partitionBy("outcome").parquet(out_dir)


# --- jobs over a data folder ------------------------------------------------

def message_file_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_file_validation(Tables(spark, data_dir).message_files)


def message_request_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_request_batches(Tables(spark, data_dir).message_files)
