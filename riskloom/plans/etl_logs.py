"""ETL session logs: errors and row counts per session.

A session log is tab-separated text: Severity, Timestamp, Node, Thread,
Message Code, Message.  Messages that span lines continue on lines that do
not start with a severity; load summaries list one table per entry with its
row counts on the continuation line.  Timestamps carry a Chinese morning or
afternoon marker, which is mapped to AM/PM before parsing.

Lines of one file are ordered by line number and each continuation line is
attached to the entry before it with a running count over the file, then
every session is aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

SEVERITIES = ["INFO", "WARNING", "ERROR", "FATAL", "DEBUG", "TRACE"]
ERROR_SEVERITIES = ["ERROR", "FATAL"]
SESSION_START_CODE = "TM_6014"
SOURCE_SUMMARY_CODE = "TM_6252"
TARGET_SUMMARY_CODE = "TM_6253"
TABLE_SUMMARY_CODE = "CMN_1740"
# Morning and afternoon markers of the log's locale, and their English form.
DAY_HALF_MARKERS = {"上午": "AM", "下午": "PM"}


CHUNK = 100_000


def _running_over_chunks(df: DataFrame, part: str, order: str, value, carry_sum: bool):
    """Running value over a long ordered sequence without one task per
    sequence: rows are cut into chunks of ``CHUNK`` positions, the running
    value is taken inside each chunk, and each chunk adds what the chunks
    before it carried (one summary row per chunk).

    With ``carry_sum`` the value is a running sum; otherwise it is the last
    non-NULL value so far.
    """
    chunk = F.floor(F.col(order) / CHUNK)
    df = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(part, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    before = Window.partitionBy(part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    if carry_sum:
        local = F.sum(value).over(inside)
        summary = df.groupBy(part, "_chunk").agg(F.sum(value).alias("_chunk_v"))
        carried = summary.withColumn("_carry", F.coalesce(F.sum("_chunk_v").over(before), F.lit(0)))
        combine = F.col("_local") + F.col("_carry")
    else:
        local = F.last(value, ignorenulls=True).over(inside)
        summary = df.groupBy(part, "_chunk").agg(
            F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias("_chunk_v"))
        carried = summary.withColumn("_carry", F.last("_chunk_v", ignorenulls=True).over(before))
        combine = F.coalesce(F.col("_local"), F.col("_carry"))
    return (df.withColumn("_local", local)
            .join(carried.select(part, "_chunk", "_carry"), [part, "_chunk"])
            .withColumn("_running", combine).drop("_chunk", "_local", "_carry"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """One row per log entry: (file_name, entry_no, severity, ts, code,
    message) with continuation lines folded into the message.

    A line's entry is the number of entry lines up to it in its file; the
    count runs over chunks of the file, so even a very large log file is
    spread over many tasks.
    """
    sev = "|".join(SEVERITIES)
    is_entry = F.col("text").rlike(f"^({sev})\t")
    body = lines.filter(~F.col("text").startswith("Severity\t")).withColumn(
        "_head", is_entry.cast("int"))
    numbered = (_running_over_chunks(body, "file_name", "line_no", F.col("_head"), True)
                .withColumnRenamed("_running", "_entry").filter(F.col("_entry") > 0))
    entries = numbered.groupBy("file_name", "_entry").agg(
        F.min_by(F.when(is_entry, F.col("text")), F.when(is_entry, F.col("line_no"))).alias("_head"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(~is_entry, F.struct(
            "line_no", "text")))), lambda s: s["text"]), "\n").alias("_more"))
    head = F.split(F.col("_head"), "\t")
    stamp = head.getItem(1)
    for marker, english in DAY_HALF_MARKERS.items():
        stamp = F.regexp_replace(stamp, marker, english)
    return entries.select(
        "file_name", F.col("_entry").alias("entry_no"), head.getItem(0).alias("severity"),
        # Parsed and turned back into a wall-clock time in the same session
        # zone, so the result does not depend on the session's time zone.
        F.try_to_timestamp(stamp, F.lit("yyyy/MM/dd a hh:mm:ss")).cast("timestamp_ntz").alias("ts"),
        head.getItem(4).alias("code"),
        F.concat_ws("\n", F.element_at(head, -1), F.nullif(F.col("_more"), F.lit("")))
        .alias("message"))


def _count(pattern: str):
    return F.coalesce(F.regexp_extract(F.col("message"), pattern, 1).try_cast("bigint"),
                      F.lit(0))


def _summed(cond, pattern: str):
    return F.coalesce(F.sum(F.when(cond, _count(pattern))), F.lit(0)).cast("bigint")


def etl_run_summary(lines: DataFrame) -> DataFrame:
    """Per session log: session name, start and end, errors and warnings,
    and rows read from sources and written to targets by the load summaries."""
    entries = parse_log_lines(lines)
    marker = F.when(F.col("code").isin(SOURCE_SUMMARY_CODE, TARGET_SUMMARY_CODE), F.col("code"))
    tagged = (_running_over_chunks(entries, "file_name", "entry_no", marker, False)
              .withColumnRenamed("_running", "_section"))
    table_row = F.col("code") == TABLE_SUMMARY_CODE
    return tagged.groupBy("file_name").agg(
        F.max(F.when(F.col("code") == SESSION_START_CODE,
                     F.regexp_extract("message", r"session \[([^\]]*)\]", 1))).alias("session"),
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count(F.when(F.col("severity").isin(*ERROR_SEVERITIES), 1)).alias("errors"),
        F.count(F.when(F.col("severity") == "WARNING", 1)).alias("warnings"),
        _summed(table_row & (F.col("_section") == SOURCE_SUMMARY_CODE),
                r"Output Rows \[(\d+)\]").alias("rows_read"),
        _summed(table_row & (F.col("_section") == TARGET_SUMMARY_CODE),
                r"Applied Rows \[(\d+)\]").alias("rows_written"),
        _summed(table_row & (F.col("_section") == TARGET_SUMMARY_CODE),
                r"Rejected Rows \[(\d+)\]").alias("rows_rejected"),
        F.count(F.lit(1)).alias("entries"))


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every session log in ``folder`` as (file_name, line_no, text).

    Large logs are read in splits by many tasks.  A line's number is its place
    in its split after the lines of the splits before it, in byte order.  The
    lines are written once, so that counting and numbering see equal splits.
    """
    lines = materialize(
        spark.read.option("lineSep", "\n").text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("place"), F.rtrim("value", F.lit("\r")).alias("text")))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "split")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    return (lines.join(splits, ["file_name", "split"])
            .select("file_name", (F.col("place") - F.col("first") + F.col("earlier") + 1).alias("line_no"), "text"))
