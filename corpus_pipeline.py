"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its decisions take
effect: rejected documents and copies go, repeated passages and secrets leave
the texts.  Between stages the documents are written as Parquet and read again,
so a failure costs one stage at most and every stage plans from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import near_duplicates, packing, quality, repeats, secrets
from riskloom.llm.common import numbered, settled, store
from riskloom.llm.vocabulary import default_path
from riskloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (score 0.7 or more)."""
    scored = quality.score(docs, quality.quality_forest(spark, data_dir), into="_quality")
    return scored.where(F.col("_quality") >= 0.7).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near duplicates.

    Each row is a document, also if its ``doc_id`` is null or not the only one.
    """
    rows = numbered(docs, "doc_id")
    groups = settled(lambda: near_duplicates.near_duplicate_groups(rows, "_row"))
    return rows.join(groups.where(F.col("_row") == F.col("group")).select("_row"), "_row", "left_semi").drop("_row")


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; none goes as a whole.

    Each row is a document, also if its ``doc_id`` is null or not the only one.
    """
    rows = numbered(docs, "doc_id")
    left = settled(lambda: repeats.without_repeats(rows, "_row"))
    rest = rows.drop("text", "n_chars").join(left, "_row")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets blotted out."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 2048 tokens."""
    return packing.pack(store(packing.cut(docs, default_path())))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", drop_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
