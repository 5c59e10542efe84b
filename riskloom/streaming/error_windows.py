"""Error status per event-time window, as a batch job or a Structured Stream.

The polling monitor looked back a fixed number of minutes every few minutes;
here that becomes an event-time window aggregation.  The stream's checkpoint
is the bookmark between polls, the watermark bounds the state, and append
mode emits every window exactly once, when it is final.

Event times are zone-less wall-clock times.  They are mapped to instants as if
they were UTC (micro-second arithmetic, independent of the session time
zone) so window boundaries land on whole minutes of the wall clock.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.publish import _exists
from riskloom.plans.monitoring import DEFAULT_LOG_NAMES, error_events, grade
from riskloom.schemas import LOG_EVENTS
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import stream_path

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
WINDOW_ROWS = ("window_start timestamp_ntz, window_end timestamp_ntz, error_count bigint, "
               "status string, latest_provider string")


def _to_instant(col: str):
    micros = F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {col})")
    return F.timestamp_micros(micros)


def _to_wall_clock(col):
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col}), {EPOCH_NTZ})")


def windowed_events(events: DataFrame, watermark: str | None,
                    log_names=DEFAULT_LOG_NAMES) -> DataFrame:
    errors = error_events(events, log_names).withColumn("_t", _to_instant("created"))
    if watermark is not None:
        errors = errors.withWatermark("_t", watermark)
    # Copies of one record share its event time, so the pair is a valid
    # streaming de-duplication key that the watermark can expire.
    return errors.dropDuplicates(["record_id", "_t"])


def error_status_windows(events: DataFrame, window: str = "5 minutes", slide: str = "5 minutes",
                         watermark: str | None = "7 hours", log_names=DEFAULT_LOG_NAMES,
                         warn: int = 1, crit: int = 5) -> DataFrame:
    """Error count, status and latest provider per window holding events."""
    deduped = windowed_events(events, watermark, log_names)
    per_window = deduped.groupBy(F.window("_t", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.max(F.struct("_t", "record_id", "provider")).alias("_l"))
    return _window_rows(per_window, "w", "error_count", "_l", warn, crit)


def _window_rows(windows: DataFrame, window: str, count: str, latest: str, warn: int, crit: int) -> DataFrame:
    return windows.select(
        _to_wall_clock(f"{window}.start").alias("window_start"),
        _to_wall_clock(f"{window}.end").alias("window_end"),
        F.col(count).alias("error_count"), grade(F.col(count), warn, crit).alias("status"),
        F.col(f"{latest}.provider").alias("latest_provider"))


ERROR_STATUS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT ON (record_id) * FROM log_events
           WHERE level IN (1, 2) AND log_name IN ('System', 'Application')),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, created, TIMESTAMP '2026-11-01 00:00:00') AS s, *
      FROM e)
SELECT s AS window_start, s + INTERVAL 5 MINUTE AS window_end, count(*) AS error_count,
       CASE WHEN count(*) >= 5 THEN 'CRITICAL' WHEN count(*) >= 1 THEN 'WARNING' ELSE 'OK' END
         AS status,
       arg_max(provider, (created, record_id)) AS latest_provider
FROM w GROUP BY s"""


def start_error_status_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                              checkpoint: str, window: str = "5 minutes",
                              slide: str = "5 minutes", watermark: str = "7 hours",
                              available_now: bool = True, **grading):
    """Read Parquet event files from ``source_dir`` as a stream and append
    final windows to ``sink_dir``.  Restarting with the same ``checkpoint``
    resumes after the last processed file."""
    stream = spark.readStream.schema(LOG_EVENTS).parquet(source_dir)
    result = error_status_windows(stream, window, slide, watermark, **grading)
    writer = (result.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 minutes")
    return writer.start()


def open_windows(spark: SparkSession, checkpoint: str, warn: int = 1, crit: int = 5) -> DataFrame:
    """Windows that the stream's watermark still holds open, as they stand.

    They come from the state that the stream keeps in ``checkpoint``, so the
    event log isn't read again.  The stream must have run at least once.
    """
    aggregate = (spark.read.format("state-metadata").load(checkpoint)
                 .where("operatorName = 'stateStoreSave'").first())
    state = spark.read.format("statestore").option("operatorId", aggregate.operatorId).load(checkpoint)
    return _window_rows(state, "key.window", "value.count", "value.max", warn, crit)


def status_to_date(spark: SparkSession, sink_dir: str, checkpoint: str, **grading) -> DataFrame:
    """All windows found so far: final ones from the sink, open ones from the state.

    A stream that never had an event gives no rows.  Read it between two runs
    of the stream: a window that closes in between could show up in both.
    """
    if not _exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], WINDOW_ROWS)
    still_open = open_windows(spark, checkpoint, **grading)
    if not _exists(spark, sink_dir):
        return still_open
    return spark.read.schema(WINDOW_ROWS).parquet(sink_dir).unionByName(still_open)


def error_status_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into windows and return all of them, open ones too."""
    work = os.path.join(checkpoint_dir(spark), f"error-status-{uuid.uuid4().hex}")
    sink, checkpoint = os.path.join(work, "windows"), os.path.join(work, "checkpoint")
    start_error_status_stream(spark, stream_path(data_dir, "log_events"), sink, checkpoint).awaitTermination()
    return status_to_date(spark, sink, checkpoint)
