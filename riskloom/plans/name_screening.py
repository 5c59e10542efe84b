"""Screening of customers and payment messages against the internal lists by name.

Customers match with one typing error.  Two names that differ by one character
become equal once the right character is left out, so every name is filed under
all its forms with one character missing, and an equi-join of these forms finds
every pair without comparing all names.  Messages match word by word: the first
words of each list name are looked up among the messages' word sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import growing
from riskloom.plans.messages import message_file_validation
from riskloom.sources.tables import Tables

SHORTEST_WITH_TYPO = 8  # characters
LONGEST_SPELT_OUT = 64
LEAD_WORDS = 3


def name_words_key(name: Column) -> Column:
    """The words of a name in upper case, in code point order, joined by a space; '' without words."""
    return F.array_join(F.array_sort(F.filter(F.split(F.upper(name), "[ \t\r\n]+"), lambda w: w != "")), " ")


def typo_forms(key: Column) -> Column:
    """Hashes of which two keys share one if they are equal or a character apart.

    These are the key itself and its forms with one character left out.  Long
    keys have too many of those.  There a typing error leaves the first or the
    last half alone, counted by the shorter of both lengths, so the halves for
    either length stand in.
    """
    size = F.length(key)
    left_out = lambda i: F.xxhash64(F.concat(F.substring(key, 1, i - 1), F.substring(key, i + 1, size)))
    half = lambda n: F.floor(n / 2).cast("int")
    halves = F.flatten(F.transform(F.array(size - 1, size), lambda n: F.array(
        F.xxhash64(n, F.lit("first"), F.substring(key, 1, half(n))),
        F.xxhash64(n, F.lit("last"), F.substring(key, size - half(n) + 1, half(n))))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(key)),
        F.when(size.between(SHORTEST_WITH_TYPO, LONGEST_SPELT_OUT + 1),
               F.transform(F.sequence(F.lit(1), size), left_out)).otherwise(none),
        F.when(size > LONGEST_SPELT_OUT, halves).otherwise(none)))


def customer_name_screening(cust_master: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Customers whose name is on a live list entry, by any order of its words and up to one typing error.

    Typing errors count between names of ``SHORTEST_WITH_TYPO`` characters or
    more.  Equal names meet once, whoever and however many hold them.
    """
    entries = (list_entries.where(~F.col("deleted")).groupBy(name_words_key(F.col("name")).alias("listed"))
               .agg(F.count(F.lit(1)).alias("entries"), F.min("entry_no").alias("entry_no")).where("listed <> ''"))
    customers = cust_master.select("cif_key", name_words_key(F.col("name")).alias("key")).where("key <> ''")
    filed = lambda names, key: names.select("*", F.explode(typo_forms(F.col(key))).alias("form"))
    met = filed(customers.select("key").distinct(), "key").join(growing(filed(entries, "listed")), "form")
    equal = F.col("key") == F.col("listed")
    close = ((F.least(F.length("key"), F.length("listed")) >= SHORTEST_WITH_TYPO)
             & F.levenshtein("key", "listed", 1).between(0, 1))
    pairs = met.where(equal | close).drop("form").distinct()
    hits = pairs.groupBy("key").agg(
        F.sum("entries").alias("entries"), F.coalesce(F.sum(F.when(equal, F.col("entries"))), F.lit(0)).alias("exact_entries"),
        F.coalesce(F.min(F.when(equal, F.col("entry_no"))), F.min("entry_no")).alias("best_entry_no"))
    return customers.join(growing(hits), "key").drop("key")


def text_words(text: Column) -> Column:
    """Runs of letters, marks and digits of any script, in upper case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)), F.upper)


def payment_message_screening(message_files: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Names of live list entries that accepted messages hold as whole words in a row.

    One row per message and distinct name, and one without a name for messages
    that hold none.
    """
    words = F.col("words")
    names = (list_entries.where(~F.col("deleted")).select("entry_no", text_words(F.col("name")).alias("words"))
             .where(F.size(words) > 0).groupBy("words")
             .agg(F.count(F.lit(1)).alias("entries"), F.min("entry_no").alias("first_entry_no"))
             .select(F.array_join(words, " ").alias("matched_name"), "entries", "first_entry_no",
                     F.array_join(F.slice(words, 1, LEAD_WORDS), " ").alias("lead"), F.size(words).alias("size")))
    messages = (message_file_validation(message_files).where(F.col("status") == "accepted")
                .select("file_name", "reference_no", text_words(F.col("message")).alias("words")))
    # Every place of a message starts a sequence of one, two and three words.
    leads = F.transform(words, lambda _, at: F.array(
        *(F.array_join(F.slice(words, at + 1, n), " ") for n in range(1, LEAD_WORDS + 1))))
    started = messages.select("file_name", F.explode(F.array_distinct(F.flatten(leads))).alias("lead"))
    met = started.join(growing(names), "lead").drop("lead")
    short = met.where(F.col("size") <= LEAD_WORDS)
    spelt = messages.select("file_name", F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).alias("text"))
    long = met.where(F.col("size") > LEAD_WORDS).join(growing(spelt), "file_name").where(
        F.contains("text", F.concat(F.lit(" "), "matched_name", F.lit(" ")))).drop("text")
    found = short.unionByName(long).drop("size")
    return messages.drop("words").join(growing(found), "file_name", "left").select(
        "file_name", "reference_no", "matched_name", F.coalesce("entries", F.lit(0)).alias("entries"), "first_entry_no")


def customer_name_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_name_screening(t.cust_master, t.list_entries)


def payment_message_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payment_message_screening(t.message_files, t.list_entries)
