"""Applying a migration's merged risk to open cases and related parties.

Shared customers whose risk attributes changed get their open onboarding
and review cases updated and marked for rescoring.  Related parties of the
migrated customers are merged per (customer, role, reference): bits are
OR-ed into existing parties, and new parties are inserted as deleted only
when every source had deleted them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import growing
from riskloom.plans.migration import any_true

CLOSED = "3"
RESCORE = "C"
PARTY_ROLES = ["APP", "BOD", "LA", "MC", "MS", "OTH"]
SUBTYPE_ROLE = "OTH"


def case_changes(change_set: DataFrame, rollup: DataFrame, answers: DataFrame) -> DataFrame:
    """Per changed customer: the flag, bit and answer changes a case takes.

    ``change_set`` is the risk change set (NULL where unchanged), ``rollup``
    the risk roll-up (for the warn-restrict flag), ``answers`` the merged
    questionnaire answers.
    """
    return (change_set.select("cif_key", F.col("complex_structure").alias("chg_complex"),
                              F.col("bearer_shares").alias("chg_bearer"),
                              F.col("screening_bits").alias("chg_bits"))
            .join(growing(rollup.select("cif_key", F.col("warn_restrict").alias("chg_warn"))), "cif_key",
                  "left")
            .join(growing(answers.select("cif_key", F.col("answer").alias("chg_answer"))), "cif_key", "left"))


def _apply(cases: DataFrame, changes: DataFrame, overwrite_complex: bool):
    hit = cases.join(growing(changes), "cif_key", "left").withColumn(
        "_touch", (F.col("status") != CLOSED) & F.col("_changed"))
    touch = F.coalesce(F.col("_touch"), F.lit(False))
    complex_ = (F.coalesce(F.col("chg_complex"), F.col("complex_structure")) if overwrite_complex
                else any_true(F.col("complex_structure"), F.col("chg_complex")))
    new = {
        "complex_structure": complex_,
        "bearer_shares": any_true(F.col("bearer_shares"), F.col("chg_bearer")),
        "warn_restrict": F.coalesce(F.when(F.col("chg_warn") == F.lit(True), F.lit("Y")),
                                    F.col("warn_restrict")),
        "screening_bits": F.coalesce(F.col("screening_bits"), F.lit(0))
        .bitwiseOR(F.coalesce(F.col("chg_bits"), F.lit(0))),
        "answer": F.coalesce(F.col("chg_answer"), F.col("answer")),
        "calculated": F.lit(RESCORE),
    }
    cols = [F.when(touch, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
            for c in cases.columns]
    return hit.select(*cols, F.when(touch, F.lit("updated")).otherwise(F.lit("none")).alias("action"))


def update_onboarding_cases(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Next state of onboarding cases: open cases of changed customers merge
    the flags (three-valued OR), OR in the screening bits (NULL as 0), take
    the merged answer and are marked for rescoring."""
    return _apply(cases, changes.withColumn("_changed", F.lit(True)), False)


def update_review_cases(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Next state of review cases (one row per batch and customer): as
    onboarding cases, but the complex-structure flag takes the merged value
    outright."""
    return _apply(cases, changes.withColumn("_changed", F.lit(True)), True)


PARTY_COLUMNS = ["cif_key", "role", "reference", "screening_bits", "deleted"]


def merge_related_parties(parties: DataFrame, crosswalk: DataFrame, target: DataFrame) -> DataFrame:
    """Related parties of migrated customers merged into the target table.

    Sources are rolled up per (customer, role, reference) first: bits OR-ed
    with NULL read as 0, deleted only when every source is deleted.  A
    matching target party ORs the bits in; a new one is inserted.  Returns
    the touched and inserted parties with their action.
    """
    src = (parties.filter(F.col("role").isin(*PARTY_ROLES))
           .join(growing(crosswalk.select("source_key", F.col("new_key").alias("cif_key"))), "source_key")
           .groupBy("cif_key", "role", "reference")
           .agg(F.bit_or(F.coalesce(F.col("screening_bits"), F.lit(0))).alias("src_bits"),
                F.bool_and(F.coalesce(F.col("deleted"), F.lit(False))).alias("src_deleted")))
    tgt = target.select(*PARTY_COLUMNS).withColumn("_exists", F.lit(True))
    j = src.join(growing(tgt), ["cif_key", "role", "reference"], "left")
    matched = F.coalesce(F.col("_exists"), F.lit(False))
    return j.select(
        "cif_key", "role", "reference",
        F.when(matched, F.coalesce(F.col("screening_bits"), F.lit(0)).bitwiseOR(F.col("src_bits")))
        .otherwise(F.col("src_bits")).alias("screening_bits"),
        F.when(matched, F.col("deleted")).otherwise(F.col("src_deleted")).alias("deleted"),
        F.when(matched, F.lit("update")).otherwise(F.lit("insert")).alias("action"))


def load_party_subtypes(parties: DataFrame, crosswalk: DataFrame, target: DataFrame) -> DataFrame:
    """Subtypes of 'other' related parties, one row per (customer, reference,
    subtype) from the pipe-separated lists; rows the target holds are skipped."""
    rows = (parties.filter(F.col("role") == SUBTYPE_ROLE)
            .join(growing(crosswalk.select("source_key", F.col("new_key").alias("cif_key"))), "source_key")
            .select("cif_key", "reference", F.explode(F.filter(
                F.transform(F.split(F.coalesce(F.col("subtypes"), F.lit("")), r"\|"),
                            lambda x: F.trim(x)), lambda x: x != "")).alias("subtype"))
            .distinct())
    return rows.join(growing(target.select("cif_key", "reference", "subtype")),
                     ["cif_key", "reference", "subtype"], "left_anti")
