"""Host event-log monitoring: error grading, digests and daily trends.

The event log is polled, so the same record can arrive twice (overlapping
polls) and some records arrive late.  Copies share a record id and are exact,
so counts use distinct record ids and "latest" picks use ``max`` over a
struct, both of which are unaffected by copies and aggregate map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import collapse_crlf
from riskloom.sources.tables import Tables

DEFAULT_AS_OF = "2026-11-15 12:00:00"
DEFAULT_MINUTES = 5
DEFAULT_LOG_NAMES = ("System", "Application")
ERROR_LEVELS = (1, 2)
DIGEST_SIZE = 10


def _ts(value):
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def error_events(log_events: DataFrame, log_names=DEFAULT_LOG_NAMES) -> DataFrame:
    """Critical and error events of the chosen logs."""
    return log_events.filter(F.col("level").isin(*ERROR_LEVELS)
                             & F.col("log_name").isin(*log_names))


def recent_error_events(log_events: DataFrame, as_of=DEFAULT_AS_OF, minutes=DEFAULT_MINUTES,
                        log_names=DEFAULT_LOG_NAMES) -> DataFrame:
    end = _ts(as_of)
    start = end - F.make_interval(mins=F.lit(minutes))
    return error_events(log_events, log_names).filter(F.col("created").between(start, end))


def grade(count_col, warn: int, crit: int, labels=("CRITICAL", "WARNING", "OK"),
          strictly_above_crit: bool = False):
    crit_hit = count_col > crit if strictly_above_crit else count_col >= crit
    return (F.when(crit_hit, F.lit(labels[0])).when(count_col >= warn, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def error_status(log_events: DataFrame, as_of=DEFAULT_AS_OF, minutes=DEFAULT_MINUTES,
                 log_names=DEFAULT_LOG_NAMES, warn: int = 1, crit: int = 5) -> DataFrame:
    """One row: how many critical/error events the chosen logs had in the
    last ``minutes`` before ``as_of``, graded OK / WARNING / CRITICAL, and the
    latest of them."""
    events = recent_error_events(log_events, as_of, minutes, log_names)
    latest = F.max(F.struct("created", "record_id", "event_id", "provider"))
    row = events.agg(F.count_distinct("record_id").alias("error_count"), latest.alias("_l"))
    return row.select(grade(F.col("error_count"), warn, crit).alias("status"), "error_count",
                      F.col("_l.event_id").alias("latest_event_id"),
                      F.col("_l.provider").alias("latest_provider"))


def _recent_sql(as_of=DEFAULT_AS_OF, minutes=DEFAULT_MINUTES, log_names=DEFAULT_LOG_NAMES):
    names = ", ".join(f"'{n}'" for n in log_names)
    return f"""
SELECT * FROM log_events
WHERE level IN (1, 2) AND log_name IN ({names})
  AND created BETWEEN TIMESTAMP '{as_of}' - INTERVAL {minutes} MINUTE AND TIMESTAMP '{as_of}'"""


ERROR_STATUS_SQL = f"""
WITH e AS ({_recent_sql()}),
l AS (SELECT event_id, provider FROM e ORDER BY created DESC, record_id DESC LIMIT 1)
SELECT CASE WHEN c >= 5 THEN 'CRITICAL' WHEN c >= 1 THEN 'WARNING' ELSE 'OK' END AS status,
       c AS error_count, (SELECT event_id FROM l) AS latest_event_id,
       (SELECT provider FROM l) AS latest_provider
FROM (SELECT count(DISTINCT record_id) AS c FROM e)"""


def error_digest(log_events: DataFrame, as_of=DEFAULT_AS_OF, minutes=DEFAULT_MINUTES,
                 log_names=DEFAULT_LOG_NAMES, warn: int = 1, crit: int = 5) -> DataFrame:
    """One row: status (Critical above ``crit``), count and the ten newest
    events with CR/LF runs collapsed, newest first."""
    events = recent_error_events(log_events, as_of, minutes, log_names).dropDuplicates(["record_id"])
    entry = F.struct(
        F.col("created"), F.col("record_id"), F.col("log_name"), F.col("provider"),
        F.col("event_id"), collapse_crlf("message").alias("message"))
    newest = (events.orderBy(F.desc("created"), F.desc("record_id")).limit(DIGEST_SIZE)
              .agg(F.sort_array(F.collect_list(entry), asc=False).alias("_e")))
    errors = F.transform(F.coalesce(F.col("_e"), F.array()), lambda e: F.struct(
        e["created"].alias("created"), e["log_name"].alias("log_name"),
        e["provider"].alias("provider"), e["event_id"].alias("event_id"),
        e["message"].alias("message")))
    count = events.agg(F.count(F.lit(1)).alias("error_count"))
    # Both sides are one-row aggregates; a constant key pairs them.
    one = F.lit(1).alias("_one")
    return count.select("*", one).join(newest.select("*", one), "_one").select(
        grade(F.col("error_count"), warn, crit, ("Critical", "Warning", "OK"),
              strictly_above_crit=True).alias("status"),
        "error_count", errors.alias("errors"))


def error_digest_json(digest: DataFrame) -> DataFrame:
    """The digest as one compact JSON document per row."""
    return digest.select(F.to_json(F.struct(*digest.columns)).alias("digest"))


ERROR_DIGEST_SQL = f"""
WITH e AS (SELECT DISTINCT ON (record_id) * FROM ({_recent_sql()})),
t AS (SELECT * FROM e ORDER BY created DESC, record_id DESC LIMIT 10)
SELECT CASE WHEN c > 5 THEN 'Critical' WHEN c >= 1 THEN 'Warning' ELSE 'OK' END AS status,
       c AS error_count,
       coalesce((SELECT list({{'created': created, 'log_name': log_name, 'provider': provider,
                               'event_id': event_id,
                               'message': trim(regexp_replace(message, '[\\r\\n]+', ' ', 'g'))}}
                             ORDER BY created DESC, record_id DESC) FROM t), []) AS errors
FROM (SELECT count(*) AS c FROM e)"""


def provider_error_counts(log_events: DataFrame) -> DataFrame:
    """Daily critical and error counts per log and provider."""
    # Copies share their record id and are exact, so one copy per id is kept
    # first; the daily counts are then plain map-side aggregates.
    events = log_events.filter(F.col("level").isin(*ERROR_LEVELS)).dropDuplicates(["record_id"])
    return (events.groupBy(F.to_date("created").alias("day"), "log_name", "provider")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count(F.when(F.col("level") == 1, 1)).alias("critical"),
                 F.min("created").alias("first"), F.max("created").alias("last")))


PROVIDER_ERROR_COUNTS_SQL = """
SELECT CAST(created AS DATE) AS day, log_name, provider, count(DISTINCT record_id) AS errors,
       count(DISTINCT record_id) FILTER (WHERE level = 1) AS critical,
       min(created) AS "first", max(created) AS "last"
FROM log_events WHERE level IN (1, 2) GROUP BY ALL"""


def log_event_rows(log_events: DataFrame) -> DataFrame:
    """The clean event table: one row per record id, late rows kept."""
    return log_events.dropDuplicates(["record_id"]).select(
        "record_id", "created", "log_name", "level", "provider", "event_id", "message")


LOG_EVENT_INGEST_SQL = """
SELECT DISTINCT record_id, created, log_name, level, provider, event_id, message
FROM log_events"""


# --- jobs over a data folder ------------------------------------------------

def error_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_status(Tables(spark, data_dir).log_events)


def error_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_digest(Tables(spark, data_dir).log_events)


def provider_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_error_counts(Tables(spark, data_dir).log_events)


def log_event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_event_rows(Tables(spark, data_dir).log_events)
