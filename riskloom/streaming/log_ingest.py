"""Append polled event-log rows to a clean event table, exactly once.

Polls overlap, so a record can arrive again in a later file.  Each
micro-batch is de-duplicated by record id, then anti-joined with the rows the
table already holds for the same days (the table is partitioned by day of
``created``, so only those partitions are read) and appended.  Because the
check is against the table itself, a micro-batch replayed after a failure
appends nothing twice, and late rows of any age are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.publish import _exists
from riskloom.plans.monitoring import log_event_rows
from riskloom.schemas import LOG_EVENTS

TABLE_SCHEMA = T.StructType(LOG_EVENTS.fields + [T.StructField("day", T.DateType())])


def append_new_events(spark: SparkSession, batch: DataFrame, table_dir: str) -> int:
    """Append the batch's records that the table does not hold yet; returns
    the number of distinct days touched."""
    rows = log_event_rows(batch).withColumn("day", F.to_date("created"))
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        return 0
    if _exists(spark, table_dir):
        held = (spark.read.schema(TABLE_SCHEMA).parquet(table_dir)
                .filter(F.col("day").isin(days)).select("record_id"))
        rows = rows.join(held, "record_id", "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(table_dir)
    return len(days)


def start_log_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Stream Parquet poll files from ``source_dir`` into the event table.
    The checkpoint is the bookmark: a restart resumes after the last file."""
    stream = spark.readStream.schema(LOG_EVENTS).parquet(source_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: append_new_events(spark, df, table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 minutes")
    return writer.start()
