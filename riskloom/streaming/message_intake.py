"""Take up payment message files continuously as they land in a folder.

The stream stores each file once, with the reference read from its name; its
checkpoint records which files were taken up, so a restart neither repeats nor
skips any.  Files may land in any order, yet the first file by name claims a
reference.  So the stored files are judged together, whenever results are
wanted, and any number of micro-batches gives the result of one validation of
the whole folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.publish import _exists
from riskloom.plans.messages import MESSAGE_FILE_VALIDATION_SQL, judge_files, parse_file_names, write_validation
from riskloom.schemas import MESSAGE_FILES
from riskloom.session import checkpoint_dir, materialize
from riskloom.sources.files import zero_byte_files
from riskloom.sources.tables import stream_path

ARRIVED = T.StructType(MESSAGE_FILES.fields + [T.StructField("reference_no", T.StringType())])


def start_intake(files: DataFrame, arrived_dir: str, checkpoint: str, suffix: str = "0",
                 available_now: bool = True):
    """Store the (file_name, body) rows of the stream ``files`` in ``arrived_dir``."""
    writer = (parse_file_names(files, suffix).writeStream.format("parquet")
              .option("path", arrived_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_message_intake(spark: SparkSession, folder: str, arrived_dir: str, checkpoint: str,
                         suffix: str = "0", available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Watch ``folder`` for message files, which must appear there complete."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    return start_intake(files, arrived_dir, checkpoint, suffix, available_now)


def intake_results(spark: SparkSession, arrived_dir: str, folder: str | None = None,
                   suffix: str = "0") -> DataFrame:
    """Status of every file taken up so far, judged in file-name order.

    File streams skip empty files; with ``folder`` given, they are added from
    its listing.  ``append_results`` writes the accepted and rejected files to
    their tables.
    """
    if _exists(spark, arrived_dir):
        arrived = spark.read.schema(ARRIVED).parquet(arrived_dir)
    else:
        arrived = spark.createDataFrame([], ARRIVED)
    if folder is not None:
        arrived = arrived.unionByName(parse_file_names(zero_byte_files(spark, folder), suffix))
    return judge_files(arrived)


def append_results(spark: SparkSession, arrived_dir: str, out_dir: str, folder: str | None = None,
                   suffix: str = "0") -> None:
    """Append what is new since the last call to the accepted and rejected tables.

    A result is appended once.  It comes again only if it changed: a file
    that was the first of its reference becomes a duplicate when a file with
    an earlier name lands.  A call that was cut short can be repeated; what it
    had stored isn't stored again.
    """
    results = intake_results(spark, arrived_dir, folder, suffix)
    if _exists(spark, out_dir):
        stored = spark.read.parquet(out_dir).select("file_name", "status")
        results = results.join(stored, ["file_name", "status"], "left_anti")
        # What the append reads must not change under it.
        results = materialize(results)
    write_validation(results, out_dir)


def standing_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result that stands for each file of the accepted and rejected tables."""
    latest = F.struct((F.col("status") == "duplicate").alias("changed"), "reference_no", "status", "message")
    return (spark.read.parquet(out_dir).groupBy("file_name").agg(F.max(latest).alias("r"))
            .select("file_name", "r.reference_no", "r.status", "r.message"))


def message_intake_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message table through the intake and return all results."""
    work = os.path.join(checkpoint_dir(spark), f"message-intake-{uuid.uuid4().hex}")
    files = spark.readStream.schema(MESSAGE_FILES).parquet(stream_path(data_dir, "message_files"))
    arrived = os.path.join(work, "arrived")
    start_intake(files, arrived, os.path.join(work, "checkpoint")).awaitTermination()
    return intake_results(spark, arrived)


# Once every file has arrived, the intake's results are the folder's validation.
MESSAGE_INTAKE_STREAM_SQL = MESSAGE_FILE_VALIDATION_SQL
