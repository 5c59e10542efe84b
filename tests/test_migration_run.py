"""Migration runs over several modules, their checks, and undoing them."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import publish
from riskloom.plans import migration, migration_run
from riskloom.session import materialize
from riskloom.sources.tables import Tables

from .conftest import ODD, SF_MEDIUM, SF_SMALL


@pytest.mark.parametrize("folder", [SF_MEDIUM, ODD])
def test_all_customers_check_out_after_a_right_run_and_faults_show(spark, folder):
    t = Tables(spark, folder)
    customers = (t.customer_buffer, t.customer_mapping, t.cust_master)
    classified = materialize(migration.classify_customers(*customers))
    keys = migration.crosswalk(classified)
    after = migration_run.master_after_migration(*customers, classified)
    check = lambda master: migration_run.verify_migration_sample(keys, keys, t.customer_buffer, t.cust_master, master)
    right = {r.result: r["count"] for r in check(after).groupBy("result").count().collect()}
    assert set(right) <= {"OK", "higher level kept"} and sum(right.values()) == keys.count()
    spoilt = after.withColumn("risk_level", F.lit("L")).where("cif_key NOT LIKE 'C%1'")
    assert {"mismatch", "missing"} <= {r.result for r in check(spoilt).select("result").distinct().collect()}


def party_tables(spark, source, target):
    """Related parties, made up for the test."""
    buffer = spark.createDataFrame(
        [(source, "BOD", "ANN", 1, True, None), (source, "BOD", "ANN", 4, False, None), (source, "OTH", "BOB", None, True, "a| b |")],
        "source_key string, role string, reference string, screening_bits int, deleted boolean, subtypes string")
    held = spark.createDataFrame([(target, "BOD", "ANN", 2, False)],
                                 "cif_key string, role string, reference string, screening_bits int, deleted boolean")
    subtypes = spark.createDataFrame([(target, "BOB", "a")], "cif_key string, reference string, subtype string")
    return {"party_buffer": buffer, "related_parties": held, "party_subtypes": subtypes}


def test_related_parties_follow_the_stored_crosswalk(spark, scratch):
    with pytest.raises(Exception, match="party_buffer"):
        migration_run.run_migration_module(spark, "CIF", SF_SMALL, scratch)
        migration_run.run_migration_module(spark, "RP_NP", SF_SMALL, scratch)
    source, target = publish.read_latest(spark, os.path.join(scratch, "cif"), "crosswalk").select(
        "source_key", "new_key").first()
    log = migration_run.run_migration_module(spark, "RP_NP", SF_SMALL, scratch, **party_tables(spark, source, target))
    assert log.first().tables == {"related_parties": 2, "party_subtypes": 1}
    folder = os.path.join(scratch, "rp_np")
    found = publish.read_latest(spark, folder, "related_parties").orderBy("role").collect()
    assert [(r.cif_key, r.reference, r.screening_bits, r.deleted, r.action) for r in found] == [
        (target, "ANN", 7, False, "update"), (target, "BOB", 0, True, "insert")]
    assert publish.read_latest(spark, folder, "party_subtypes").first().subtype == "b"


def test_lists_move_with_their_settings(spark, scratch):
    migration_run.run_migration_module(spark, "CIF", SF_SMALL, scratch)
    entries = Tables(spark, SF_SMALL).list_entries.withColumn("list_type", F.lit(1))
    groups = spark.createDataFrame([(7, "old list", None, "ann", None)],
                                   "group_id long, description string, source string, created_by string, created timestamp_ntz")
    one = entries.where("name <> ''").limit(1).withColumns({"group_id": F.lit(7).cast("long"), "country": F.lit("XX")})
    kinds = {1: "A made-up name", 2: None, 7: None}
    new = one.withColumns({"name": F.lit(kinds[1])}).unionByName(one.withColumns({"list_type": F.lit(2)})).unionByName(
        one.withColumns({"list_type": F.lit(7), "id_number": F.lit("MADEUPXX")}))
    known = entries.unionByName(one.withColumns({"list_type": F.lit(7), "id_number": F.lit("OTHERXXX")}))
    settings = spark.createDataFrame(
        [("CIF", None, None, "customer", None, "SPEC", 1, True, False, True, 4)],
        "module string, channel string, direction string, table_name string, column_name string, list string, "
        "list_id long, enabled boolean, deleted boolean, shown boolean, version int")
    migration_run.run_migration_module(spark, "SPEC", SF_SMALL, scratch, exported_groups=groups, exported_entries=new,
                                       list_entries=known, screening_settings=settings)
    folder, top = os.path.join(scratch, "spec"), known.agg(F.max("group_id"), F.max("entry_no")).first()
    moved = publish.read_latest(spark, folder, "list_entries").orderBy("list_type").collect()
    assert [(r.list_type, r.group_id) for r in moved] == [(kind, top[0] + 1) for kind in (1, 2, 7)]
    assert sorted(r.entry_no for r in moved) == [top[1] + i for i in (1, 2, 3)]
    live = publish.read_latest(spark, folder, "screening_settings").where("copy = 'live'")
    assert {r.version for r in live.select("version").distinct().collect()} == {5}
    assert live.where(F.col("list_id") == top[0] + 1).count() > 5


def test_exceptions_of_earlier_runs_stay(spark, scratch):
    for _ in range(2):
        migration_run.run_migration_module(spark, "CIF", SF_SMALL, scratch)
    kept = publish.read_latest(spark, os.path.join(scratch, "cif"), "migration_exceptions")
    assert {r["count"] for r in kept.groupBy("source_key").count().collect()} == {2}
    assert kept.select("run_started").distinct().count() == 2


def test_undo_that_fails_changes_nothing(spark, scratch, monkeypatch):
    with pytest.raises(RuntimeError, match="nothing to undo"):
        migration_run.undo_run(spark, scratch)
    migration_run.run_all(spark, SF_SMALL, scratch, ("CIF", "TRXN"))
    real = publish.publish
    broken = lambda spark, root, tables, parts: real(
        spark, root, tables | {"last": spark.range(1).select(F.raise_error(F.lit("made to fail for the test")))}, parts)
    monkeypatch.setattr(migration_run, "publish", broken)
    with pytest.raises(Exception, match="made to fail"):
        migration_run.undo_run(spark, scratch)
    assert publish.latest_version(spark, os.path.join(scratch, "undone")) is None
    monkeypatch.undo()
    undone = {r.table: r for r in migration_run.undo_run(spark, scratch).collect()}
    assert undone["cust_master"].rows_after == Tables(spark, SF_SMALL).cust_master.count()
    assert undone["transactions"].removed > 0 and undone["product_purpose_codes"].rows_after == 0


def copying_joins(capsys, tables):
    """Joins that copy one table to every task; numbering copies a row per partition and doesn't count."""
    capsys.readouterr()
    for table in tables:
        table.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line and "_range" not in line]


def test_runs_and_undo_copy_no_table_through_the_driver(spark, scratch, monkeypatch, capsys):
    published, copying = [], []

    def publish_seen(session, root, tables, *rest):
        published.extend(tables)
        copying.extend(copying_joins(capsys, tables.values()))
        return publish.publish(session, root, tables, *rest)

    monkeypatch.setattr(migration_run, "publish", publish_seen)
    migration_run.run_all(spark, SF_SMALL, scratch, ("CIF", "ACCT", "TRXN", "CUST_NP"))
    migration_run.undo_run(spark, scratch)
    assert published.count("transactions") == 2 and not copying
