"""Running, checking and undoing a customer migration.

``run_migration_module`` is the entry point of a migration run: the CIF module
classifies the customers and writes the crosswalk once; the other modules read
that crosswalk back, so they never recompute the classification.  Every run
appends a log row (module, outcome, message, times).  The checks compare the
master after migration with its sources, and ``undo_run`` removes every customer
that a run inserted from all tables it wrote, in one published version.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.dates import parse_yyyymmdd
from riskloom.operators.joins import growing
from riskloom.operators.publish import publish, read_latest, row_counts
from riskloom.plans import activity, cases, lists, migrated_state
from riskloom.plans import migration as mig
from riskloom.session import checkpoint_dir, materialize
from riskloom.sources.tables import Tables

MODULES = ("CIF", "ACCT", "TRXN", "CUST_NP", "RP_NP", "SPEC")
# Channel tables have one folder per channel.
OUTPUT_PARTITIONS = {name: ["channel"] for name in ("monthly_facts", "account_summaries", "transactions")}
REVIEW_STAMP = "2026-11-15 12:00:00"
LOG_SCHEMA = "module string, outcome string, message string, started timestamp_ntz, " \
             "finished timestamp_ntz, rows bigint, tables map<string, bigint>"
# Tables that hold rows of inserted customers: module, table, and the column
# with the source's or the new key.
CUSTOMER_TABLES = [
    ("CIF", "cust_master", "cif_key", "new_key"), ("CIF", "profiles", "new_key", "new_key"),
    ("CIF", "key_registry", "new_key", "new_key"), ("CIF", "product_purpose_codes", "source_key", "source_key"),
    ("ACCT", "accounts", "new_key", "new_key"), ("ACCT", "account_summaries", "target_key", "new_key"),
    ("TRXN", "monthly_facts", "target_key", "new_key"), ("TRXN", "transactions", "target_key", "new_key"),
    ("CUST_NP", "review_schedule", "cif_key", "new_key"), ("RP_NP", "related_parties", "cif_key", "new_key"),
    ("RP_NP", "party_subtypes", "cif_key", "new_key")]


# --- master after migration --------------------------------------------------

def inserted_master_rows(customer_buffer: DataFrame, classified: DataFrame) -> DataFrame:
    """Inserted customers in the master layout, carrying their own source risk."""
    ins = classified.filter(F.col("action") == "INSERT").select("source_key", "new_key", "resolved_no")
    buf = mig.latest_buffer(customer_buffer)
    rows = ins.join(growing(buf), ins["source_key"] == buf["cif_key"])
    values = {
        "cif_key": F.col("new_key"), "customer_no": F.col("resolved_no"),
        "opened": parse_yyyymmdd("opened").cast("timestamp_ntz"),
        "nationality": F.col("nationality_1"),
        "risk_score": F.col("risk_score").cast("decimal(7,2)"),
    }
    taken = {"name", "native_name", "customer_type", "status", "segment", "risk_level",
             "report_filed", "complex_structure", "screening_bits", "bearer_shares"}
    cols = []
    for f in schemas.CUST_MASTER.fields:
        if f.name in values:
            cols.append(values[f.name].cast(f.dataType).alias(f.name))
        elif f.name in taken:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def master_after_migration(customer_buffer: DataFrame, customer_mapping: DataFrame,
                           cust_master: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """The customer master once the CIF and risk modules ran: inserted
    customers appended, and every merge target (UPDATE into the master,
    UPDATE2 into an insert) carrying its rolled-up risk and flags."""
    classified = mig._classify(customer_buffer, customer_mapping, cust_master, classified)
    base = cust_master.unionByName(inserted_master_rows(customer_buffer, classified))
    merging = classified.filter(F.col("action").isin("UPDATE", "UPDATE2")).select(
        "source_key", F.col("new_key").alias("target_key"))
    buf = mig.latest_buffer(customer_buffer)
    rolled = mig.source_rollup(merging.join(growing(buf), merging["source_key"] == buf["cif_key"])
                               .drop("cif_key"))
    joined = base.join(growing(rolled), base["cif_key"] == rolled["target_key"], "left")
    has = F.col("target_key").isNotNull()
    merged = {**mig.rollup_exprs(), **mig.flag_exprs()}
    cols = []
    for f in schemas.CUST_MASTER.fields:
        if f.name in merged:
            cols.append(F.when(has, merged[f.name]).otherwise(F.col(f.name)).cast(f.dataType)
                        .alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


# --- checks -----------------------------------------------------------------

RESULT_ORDER = {"missing": 0, "mismatch": 1, "higher level kept": 2, "OK": 3}


def verify_migration_sample(sample: DataFrame, crosswalk: DataFrame, customer_buffer: DataFrame,
                            cust_master: DataFrame, master_after: DataFrame) -> DataFrame:
    """Check sampled (or all) crosswalk rows against the master after the
    migration: OK, missing, mismatch, or 'higher level kept' when a shared
    customer kept a master risk level above its sources'; failures first.

    A customer must have the highest level among all sources that the
    crosswalk merges into it, sampled or not."""
    buf = mig.latest_buffer(customer_buffer).select(
        F.col("cif_key").alias("source_key"), F.col("name").alias("src_name"),
        F.col("risk_level").alias("src_level"))
    highest = crosswalk.select("source_key", "new_key").join(growing(buf), "source_key").groupBy("new_key").agg(
        F.max(mig.level_rank(F.col("src_level"))).alias("src_rank"))
    before = cust_master.select(F.col("cif_key").alias("new_key"),
                                F.col("risk_level").alias("before_level"))
    after = master_after.select(F.col("cif_key").alias("new_key"),
                                F.col("customer_no").alias("after_no"),
                                F.col("name").alias("after_name"),
                                F.col("risk_level").alias("after_level"), F.lit(True).alias("_found"))
    j = (sample.select("source_key", "action", "new_key", "resolved_no")
         .join(growing(buf), "source_key", "left").join(growing(before), "new_key", "left")
         .join(growing(highest), "new_key", "left").join(growing(after), "new_key", "left"))
    src_rank, before_rank = F.col("src_rank"), mig.level_rank(F.col("before_level"))
    insert_ok = (F.rtrim("after_no") == F.rtrim("resolved_no")) & F.col("after_name").eqNullSafe(
        F.col("src_name"))
    result = (F.when(F.col("_found").isNull(), F.lit("missing"))
              .when(F.col("action") == "INSERT",
                    F.when(insert_ok, F.lit("OK")).otherwise(F.lit("mismatch")))
              .when(before_rank > src_rank, F.when(
                  F.col("after_level").eqNullSafe(F.col("before_level")),
                  F.lit("higher level kept")).otherwise(F.lit("mismatch")))
              .when(mig.level_rank(F.col("after_level")) == src_rank, F.lit("OK"))
              .otherwise(F.lit("mismatch")))
    order = F.create_map(*[x for k, v in RESULT_ORDER.items() for x in (F.lit(k), F.lit(v))])
    out = j.select("source_key", "action", "new_key", result.alias("result"),
                   "src_level", "before_level", "after_level")
    return out.orderBy(order[F.col("result")], "source_key")


def verify_renumbering(customer_buffer: DataFrame, customer_mapping: DataFrame,
                       cust_master: DataFrame, master_after: DataFrame,
                       classified: DataFrame | None = None) -> DataFrame:
    """Renumbered customers (flags 2 and 3) with the number the master holds
    for them, found through the crosswalk.

    ``mismatch`` marks numbers that differ from the mapping, ``mismatches``
    counts them.  Customers that the migration set aside have no key in the
    master, so nothing is stored for them that could differ.
    """
    classified = mig._classify(customer_buffer, customer_mapping, cust_master, classified)
    maps = (mig.valid_mappings(customer_mapping).filter(F.col("flag").isin(2, 3))
            .select("old_key", "new_no", "flag"))
    buf = mig.latest_buffer(customer_buffer).select(
        F.col("cif_key").alias("source_key"), F.rtrim("customer_no").alias("old_key"))
    xw = mig.crosswalk(classified).select("source_key", "new_key")
    stored = master_after.select(F.col("cif_key").alias("new_key"),
                                 F.col("customer_no").alias("stored_no"))
    rows = (buf.join(growing(maps), "old_key").join(growing(xw), "source_key", "left")
            .join(growing(stored), "new_key", "left"))
    mismatch = F.col("new_key").isNotNull() & ~F.coalesce(
        F.rtrim("stored_no") == F.rtrim("new_no"), F.lit(False))
    listed = materialize(rows.select("source_key", F.col("old_key").alias("old_no"), "new_no", "flag",
                                     "new_key", "stored_no", mismatch.alias("mismatch")))
    return listed.withColumn("mismatches", F.lit(listed.where("mismatch").count()))


def verify_screening_flags(customer_buffer: DataFrame, customer_mapping: DataFrame,
                           cust_master: DataFrame, master_after: DataFrame, both: bool = False,
                           classified: DataFrame | None = None) -> DataFrame:
    """Customers whose final screening bits differ from their renumbered
    (flag 2) source's bits; with ``both`` only numbers that also receive a
    merging (flag 1) source."""
    classified = mig._classify(customer_buffer, customer_mapping, cust_master, classified)
    maps = mig.valid_mappings(customer_mapping)
    renum = maps.filter(F.col("flag") == 2).select("old_key", "new_no")
    if both:
        targets = (maps.filter(F.col("flag").isin(1, 2)).groupBy("new_no")
                   .agg(F.count_distinct("flag").alias("_flags")).filter("_flags = 2")
                   .select("new_no"))
        renum = renum.join(growing(targets), "new_no", "left_semi")
    buf = mig.latest_buffer(customer_buffer).select(
        F.col("cif_key").alias("source_key"), F.rtrim("customer_no").alias("old_key"),
        F.col("screening_bits").alias("expected_bits"))
    xw = mig.crosswalk(classified).select("source_key", "new_key")
    final = master_after.select(F.col("cif_key").alias("new_key"),
                                F.col("screening_bits").alias("actual_bits"))
    rows = buf.join(growing(renum), "old_key").join(growing(xw), "source_key").join(growing(final), "new_key")
    return (rows.filter(~F.col("expected_bits").eqNullSafe(F.col("actual_bits")))
            .select("new_no", "expected_bits", "actual_bits", F.col("old_key").alias("old_no"),
                    "source_key", "new_key"))


# --- module runner -------------------------------------------------------------

class Inputs:
    """Tables of a data folder, of which some may be given as DataFrames instead."""

    def __init__(self, tables: Tables, given: dict[str, DataFrame]):
        self._tables, self.given = tables, given

    def __getattr__(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else getattr(self._tables, name)


def _added_activity(t: Inputs, classified: DataFrame, row_type: str) -> DataFrame:
    """Activity of one kind that the master doesn't hold yet."""
    wanted = t.history_buffer.where(F.col("row_type") == row_type)
    held = t.master_activity.where(F.col("row_type") == row_type)
    loaded = activity.activity_catch_up(wanted, held, t.account_mapping, mig.crosswalk(classified))
    return loaded.where(F.col("outcome") == "added").drop("outcome", "row_type")


def module_outputs(module: str, t: Inputs, classified: DataFrame) -> dict[str, DataFrame]:
    """The tables a module writes, given the crosswalk run's classification.

    RP_NP reads ``party_buffer`` (the second bank's related parties),
    ``related_parties`` and ``party_subtypes`` (the master's); SPEC reads
    ``exported_groups`` and ``exported_entries`` (the second bank's lists),
    ``list_entries`` and ``screening_settings``.  ACCT loads accounts if
    ``accounts`` is given.
    """
    args = (t.customer_buffer, t.customer_mapping, t.cust_master)
    if module == "CIF":
        return {"crosswalk": mig.crosswalk(classified),
                "migration_exceptions": mig.exceptions(classified),
                "profiles": mig.customer_profile_load(*args, classified=classified),
                "product_purpose_codes": mig.product_purpose_codes(*args, classified=classified),
                "key_registry": mig.customer_key_registry(*args, classified=classified),
                "cust_master": master_after_migration(*args, classified)}
    if module == "ACCT":
        keys = mig.account_key_mapping(t.history_buffer)
        loaded = {"account_keys": keys, "account_summaries": _added_activity(t, classified, "A")}
        if "accounts" in t.given:
            none = t.accounts.select("account_key", "application").limit(0)
            loaded["accounts"] = mig.load_accounts(t.accounts, keys, none, *args, classified=classified)
        return loaded
    if module == "TRXN":
        return {"monthly_facts": _added_activity(t, classified, "M"),
                "transactions": _added_activity(t, classified, "T")}
    if module == "CUST_NP":
        reviews = migrated_state.new_reviews(t.review_schedule, *args, classified)
        return {"risk_rollup": mig.risk_rollup_merge(*args, classified=classified),
                "review_schedule": migrated_state.next_schedule(t.review_schedule, reviews, REVIEW_STAMP),
                "screening_flags": mig.screening_flag_merge(*args, classified=classified),
                "risk_changes": mig.risk_change_set(*args, classified=classified),
                "answers": mig.questionnaire_answer_merge(*args, classified=classified)}
    if module == "RP_NP":
        keys = mig.crosswalk(classified)
        return {"related_parties": cases.merge_related_parties(t.party_buffer, keys, t.related_parties),
                "party_subtypes": cases.load_party_subtypes(t.party_buffer, keys, t.party_subtypes)}
    if module == "SPEC":
        groups = materialize(lists.remap_groups(t.exported_groups, t.list_entries.select("group_id")))
        first = (t.list_entries.agg(F.max("entry_no")).first()[0] or 0) + 1
        return {"list_groups": groups,
                "list_entries": lists.migrate_list_entries(t.exported_entries, groups, t.list_entries, first),
                "screening_settings": lists.configure_groups(groups, t.screening_settings, REVIEW_STAMP)}
    raise KeyError(module)


def run_migration_module(spark: SparkSession, module: str, data_dir: str, out_root: str,
                         now: str | None = None, **given: DataFrame) -> DataFrame:
    """Run one module, publish what it writes, and append its log row.

    CIF writes the classification once (``out_root/classified``); the other
    modules read it back.  Its exceptions follow those of earlier runs.  The
    log at ``out_root/run_log`` gets one row per run: success, failure (with
    the error) or unknown module, and the rows of each table written.

    Tables come from ``data_dir``; those in ``given`` take their place, such as
    buffers without the rows that validation set aside.
    """
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None) if now is None else \
        _dt.datetime.fromisoformat(now)
    t = Inputs(Tables(spark, data_dir), given)
    outcome, message, rows = "success", "", {}
    try:
        if module not in MODULES:
            outcome, message = "unknown", f"unknown module {module}"
        else:
            if module == "CIF":
                classified = mig.classify_customers(t.customer_buffer, t.customer_mapping,
                                                    t.cust_master)
                publish(spark, f"{out_root}/classified", {"classified": classified})
            classified = read_latest(spark, f"{out_root}/classified", "classified")
            if classified is None:
                raise RuntimeError("run the CIF module first: no crosswalk has been written")
            outputs = module_outputs(module, t, classified)
            if module == "CIF":
                found = outputs["migration_exceptions"].withColumn("run_started", F.lit(started))
                earlier = read_latest(spark, f"{out_root}/cif", "migration_exceptions")
                outputs["migration_exceptions"] = found if earlier is None else earlier.unionByName(found)
            folder = publish(spark, f"{out_root}/{module.lower()}", outputs, OUTPUT_PARTITIONS)
            rows = row_counts(spark, folder, outputs)
    except Exception as exc:  # the run is logged, then the error is raised again
        outcome, message = "failure", f"{type(exc).__name__}: {exc}"
        _append_log(spark, out_root, module, outcome, message, started, rows)
        raise
    return _append_log(spark, out_root, module, outcome, message, started, rows)


def _append_log(spark, out_root, module, outcome, message, started, rows) -> DataFrame:
    finished = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(module, outcome, message, started, finished, sum(rows.values()), rows)], LOG_SCHEMA)
    log.write.mode("append").parquet(f"{out_root}/run_log")
    return log


def run_all(spark: SparkSession, data_dir: str, out_root: str, modules=MODULES, **given: DataFrame) -> DataFrame:
    """Run ``modules`` in order; the rows that each of their tables got, by the log."""
    for module in modules:
        run_migration_module(spark, module, data_dir, out_root, **given)
    log = spark.read.parquet(f"{out_root}/run_log")
    return log.select("module", "outcome", F.explode_outer("tables").alias("table", "rows"))


# --- undo ---------------------------------------------------------------------

def undo_run(spark: SparkSession, out_root: str) -> DataFrame:
    """Publish all tables of a run without the customers it inserted; rows of each before and after.

    The stored crosswalk tells who was inserted.  Rows of shared customers stay
    as they are, merged values included.  The tables become visible together,
    in ``out_root/undone``; a run that fails halfway changes nothing.
    """
    classified = read_latest(spark, f"{out_root}/classified", "classified")
    if classified is None:
        raise RuntimeError("nothing to undo: no crosswalk has been written")
    inserted = classified.where(F.col("action") == "INSERT").select("source_key", "new_key")
    runs = spark.read.parquet(f"{out_root}/run_log").where(F.col("outcome") == "success")
    written = dict(runs.groupBy("module").agg(F.max_by(F.map_keys("tables"), "finished")).collect())
    before, undone = {}, {}
    for module, name, column, key in CUSTOMER_TABLES:
        if name in written.get(module, ()):
            table = read_latest(spark, f"{out_root}/{module.lower()}", name)
            before[name] = table.count()
            undone[name] = table.join(growing(inserted.select(F.col(key).alias(column))), column, "left_anti")
    version = publish(spark, f"{out_root}/undone", undone, OUTPUT_PARTITIONS)
    after = row_counts(spark, version, undone)
    return spark.createDataFrame([(name, n, n - after[name], after[name]) for name, n in before.items()],
                                 "table string, rows_before bigint, removed bigint, rows_after bigint")


# --- jobs over a data folder ------------------------------------------------

def _after(spark, data_dir):
    t = Tables(spark, data_dir)
    args = (t.customer_buffer, t.customer_mapping, t.cust_master)
    classified = materialize(mig.classify_customers(*args))
    return t, args, classified, master_after_migration(*args, classified)


def verify_migration_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args, classified, after = _after(spark, data_dir)
    keys = mig.crosswalk(classified)
    sample = mig.migration_sample(*args, classified=classified)
    with_keys = sample.join(keys.select("source_key", "new_key", "resolved_no"), "source_key")
    return verify_migration_sample(with_keys, keys, t.customer_buffer, t.cust_master, after)


def verify_renumbering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args, classified, after = _after(spark, data_dir)
    return verify_renumbering(*args, after, classified=classified)


def verify_screening_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args, classified, after = _after(spark, data_dir)
    return verify_screening_flags(*args, after, classified=classified)


def new_run_folder(spark: SparkSession) -> str:
    """A folder of its own for a run, in the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"migration-{uuid.uuid4().hex}")


def migration_undo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all customers with their activity and reviews into a new folder, then undo it."""
    root = new_run_folder(spark)
    run_all(spark, data_dir, root, ("CIF", "ACCT", "TRXN", "CUST_NP"))
    return undo_run(spark, root)
