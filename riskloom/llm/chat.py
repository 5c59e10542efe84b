"""Chat formatting from every participant's point of view.

A dialogue of several speakers becomes one training text per speaker: that
speaker's turns are the assistant's, all others' come from named users, and a
mask marks the assistant's words, the only ones to learn from.

Long dialogues are cut into parts of a few turns each, so no task ever holds a
whole one, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.ids import assign_ids
from riskloom.sources.tables import read_table

SYSTEM = "system"
NAMELESS = "unknown"


def _header(speaker: Column, perspective: Column) -> Column:
    name = F.to_json(F.struct(_unmarked(speaker).alias("n")))
    return (F.when(speaker == SYSTEM, F.lit("<|system|>\n"))
            .when(speaker == perspective, F.lit("<|assistant|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), name.substr(F.lit(6), F.length(name) - 6), F.lit("|>\n"))))


def _unmarked(said: Column) -> Column:
    """``said`` with all marks broken up."""
    return F.replace(F.replace(said, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
           text: str = "text", turns_per_part: int = 64) -> DataFrame:
    """One row per conversation, perspective and part.

    ``text`` is the rendered part, ``mask`` the assistant's stretches in it
    (start and end in characters, the closing mark included), ``turns`` how
    many turns it holds and ``part`` its number from 0.

    System turns belong to every perspective and have none of their own.  A
    null speaker is called "unknown", a null text is empty.  Turns without a
    number come first, turns with the same number in order of speaker and
    text, repeated rows one after another.  Rows without a conversation form
    one of their own.  Marks written out in a text or a speaker's name are
    broken up by a space.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit(NAMELESS)).alias("speaker"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
    numbered = assign_ids(rows, ["conv", "turn", "speaker", "said"], 0, "number")
    first = numbered.groupBy(F.col("conv").alias("c")).agg(F.min("number").alias("first"))
    people = numbered.where(F.col("speaker") != SYSTEM).select(F.col("conv").alias("c"), F.col("speaker").alias("as"))
    views = people.distinct().join(first.withColumnRenamed("c", "f"), F.col("c").eqNullSafe(F.col("f"))).drop("f")
    seen = numbered.join(views, F.col("conv").eqNullSafe(F.col("c"))).drop("c")
    head = _header(F.col("speaker"), F.col("as"))
    seen = seen.select(
        "conv", "as", "number", F.floor((F.col("number") - F.col("first")) / turns_per_part).cast("int").alias("part"),
        (F.col("speaker") == F.col("as")).alias("own"), F.length(head).alias("skip"),
        F.concat(head, "said", F.lit("<|end|>\n")).alias("line"))
    part = Window.partitionBy("conv", "as", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = seen.withColumn("at", F.coalesce(F.sum(F.length("line")).over(part), F.lit(0)).cast("int"))
    stretch = F.when(F.col("own"), F.struct((F.col("at") + F.col("skip")).alias("start"),
                                            (F.col("at") + F.length("line") - 1).alias("end")))
    parts = placed.groupBy("conv", "as", "part").agg(
        F.sort_array(F.collect_list(F.struct("number", "line"))).alias("lines"),
        F.sort_array(F.collect_list(stretch)).alias("mask"))
    return parts.select(F.col("conv").alias(conversation), F.col("as").alias("perspective"), "part",
                        F.size("lines").alias("turns"), F.array_join("lines.line", "").alias("text"), "mask")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return rotate(read_table(spark, data_dir, "conversations"))
