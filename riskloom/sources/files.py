"""File sources and sinks: message folders, list CSV files, quoted exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column header of the manual list file, in file order.
LIST_CSV_COLUMNS = ["SOURCE", "NAME", "CHINESE_NAME", "TAXIDCD", "TAXID", "ADDRESS", "STATE",
                    "COUNTRY", "IDENT", "IDENTO", "ISSBY", "REMARK", "IDNUM", "DOB", "Action"]
LIST_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LIST_CSV_COLUMNS])


def zero_byte_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(file_name, '') for every empty file in ``folder``.

    File scans skip zero-length files, so they are found from the folder's
    metadata listing (the same listing a scan plans from); only the names of
    empty files are kept.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + pattern)
    statuses = glob.getFileSystem(conf).globStatus(glob) or []
    names = [(st.getPath().getName(), "") for st in statuses if st.isFile() and st.getLen() == 0]
    return spark.createDataFrame(names, "file_name string, body string")


def read_message_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row (file_name, body) per file in ``folder``, zero-byte files included."""
    text = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))
    return text.unionByName(zero_byte_files(spark, folder, pattern))


def read_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read manual list files: UTF-8 with byte-order mark, header row, every
    field quoted.  Empty fields come back as '' rather than NULL."""
    df = (spark.read.option("header", True).option("encoding", "UTF-8").option("quote", '"')
          .option("escape", '"').option("multiLine", True).schema(LIST_CSV_SCHEMA).csv(path))
    return df.fillna("", subset=LIST_CSV_COLUMNS)


def list_csv_to_entries(rows: DataFrame, group_id: int, first_entry_no: int,
                        loaded_utc: str) -> DataFrame:
    """Map list-file rows onto list entries of a manual group, numbered from
    ``first_entry_no`` in (NAME, IDNUM, SOURCE) order."""
    from riskloom.operators.ids import assign_ids

    ts = F.to_timestamp_ntz(F.lit(loaded_utc))

    def blank_null(c):
        return F.when(F.trim(F.col(c)) != "", F.col(c))

    numbered = assign_ids(rows, ["NAME", "IDNUM", "SOURCE", "REMARK", "ADDRESS"],
                          first_entry_no - 1, "entry_no")
    return numbered.select(
        "entry_no", F.lit(group_id).cast("bigint").alias("group_id"),
        F.col("NAME").alias("name"), F.lit(None).cast("string").alias("entity_ref"),
        F.date_format(ts, "yyyyMMdd").alias("updated"), F.lit(False).alias("deleted"),
        blank_null("ADDRESS").alias("address"), F.col("STATE").alias("city"),
        blank_null("COUNTRY").alias("country"), blank_null("IDENT").alias("id_type"),
        blank_null("IDNUM").alias("id_number"), blank_null("DOB").alias("dob"),
        F.lit(None).cast("string").alias("gender"), blank_null("SOURCE").alias("source"),
        blank_null("ISSBY").alias("issuer"), F.lit("M").alias("enter_flag"),
        ts.alias("created_utc"), ts.alias("updated_utc"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_utc"))


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None,
               mode: str = "overwrite") -> None:
    """UTF-8 CSV folder with a header row, every field quoted and embedded
    quotes doubled; NULLs become empty quoted fields."""
    out = df.select(*(columns or df.columns))
    (out.write.mode(mode).option("header", True).option("quoteAll", True)
     .option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
