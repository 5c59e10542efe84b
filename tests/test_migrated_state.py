"""The master and the schedule after a migration: against SQL, their laws, and runs that fail."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import publish
from riskloom.plans import migrated_state, migration
from riskloom.sources.tables import Tables

from .conftest import ODD, SF_MEDIUM, SF_SMALL
from .oracle import assert_matches


@pytest.mark.parametrize("folder", [SF_MEDIUM, ODD])
@pytest.mark.parametrize("name", ["migrated_customer_master", "migrated_review_schedule"])
def test_matches_sql(spark, folder, name):
    assert_matches(getattr(migrated_state, f"{name}_job")(spark, folder),
                   getattr(migrated_state, f"{name.upper()}_SQL"), folder)


def test_no_source_and_no_risk_is_lost(spark):
    t = Tables(spark, SF_MEDIUM)
    after = migrated_state.migrated_customer_master(t.customer_buffer, t.customer_mapping, t.cust_master)
    moved = migration.customer_migration_cif(t.customer_buffer, t.customer_mapping, t.cust_master)
    assert after.agg(F.sum("sources")).first()[0] == moved.count()
    assert after.where("origin = 'inserted' AND sources = 0").count() == 0
    before = t.cust_master.select(F.col("cif_key").alias("origin_key"), F.col("risk_level").alias("level"),
                                  F.col("screening_bits").alias("bits"))
    both = after.where("origin = 'master'").join(before, "origin_key")
    assert both.count() == t.cust_master.count()
    fallen = migration.level_rank(F.col("risk_level")) < migration.level_rank(F.col("level"))
    assert both.where(fallen | (F.expr("bits & ~coalesce(screening_bits, 0)") != 0)).count() == 0


def test_second_run_changes_no_review(spark):
    t = Tables(spark, SF_MEDIUM)
    customers = (t.customer_buffer, t.customer_mapping, t.cust_master)
    first = migrated_state.migrated_review_schedule(t.review_schedule, *customers)
    assert {r.change for r in first.select("change").distinct().collect()} == {"kept", "superseded", "advanced", "seeded"}
    keys = migration.crosswalk(migration.classify_customers(*customers)).where("action = 'INSERT'").select(
        F.col("source_key").alias("customer_key"), F.lit("inserted").alias("origin"), "new_key")
    state = first.join(keys, ["origin", "customer_key"], "left").select(
        F.coalesce("new_key", "customer_key").alias("cif_key"), "id", "review_date", "status")
    again = migrated_state.migrated_review_schedule(state, *customers)
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}


def test_failed_run_leaves_the_version_before_and_a_log_row(spark, scratch):
    t = Tables(spark, SF_SMALL)
    migrated_state.publish_customer_master(spark, scratch, t.customer_buffer, t.customer_mapping, t.cust_master)
    folder = os.path.join(scratch, "customer_master")
    version = publish.latest_version(spark, folder)
    assert publish.read_latest(spark, folder, "crosswalk").count() > 0
    broken = t.cust_master.withColumn("segment", F.raise_error(F.lit("made to fail for the test")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        migrated_state.publish_customer_master(spark, scratch, t.customer_buffer, t.customer_mapping, broken)
    assert publish.latest_version(spark, folder) == version
    log = spark.read.parquet(os.path.join(scratch, "run_log"))
    assert sorted(r.outcome for r in log.collect()) == ["failure", "success"]
