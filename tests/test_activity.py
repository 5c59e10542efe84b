"""Catching up a master's activity: against SQL, repeated, and logged."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import publish
from riskloom.plans import activity, migration
from riskloom.session import materialize
from riskloom.sources.tables import Tables

from .conftest import ODD, SF_MEDIUM, SF_SMALL
from .oracle import assert_matches


@pytest.mark.parametrize("folder", [SF_MEDIUM, ODD])
def test_matches_sql(spark, folder):
    assert_matches(activity.activity_catch_up_job(spark, folder), activity.ACTIVITY_CATCH_UP_SQL, folder)


def test_second_load_adds_only_rows_that_nothing_identifies(spark, scratch):
    t = Tables(spark, SF_SMALL)
    root, log = os.path.join(scratch, "master"), os.path.join(scratch, "log")
    keys = materialize(migration.crosswalk(
        migration.classify_customers(t.customer_buffer, t.customer_mapping, t.cust_master)))
    first = materialize(activity.activity_catch_up(t.history_buffer, t.master_activity, t.account_mapping, keys))
    assert {r.outcome for r in first.select("outcome").distinct().collect()} == {"held", "added"}
    activity.publish_activity(spark, root, log, t.master_activity, first)
    state = publish.read_latest(spark, root, "master_activity")
    assert state.count() == t.master_activity.count() + first.where("outcome = 'added'").count()
    again = activity.activity_catch_up(t.history_buffer, state, t.account_mapping, keys).where("outcome = 'added'")
    moment = F.when(F.col("channel").isin("WIRE", "CHK", "OTHER"), F.col("reference")).otherwise(
        F.col("txn_date").cast("string"))
    assert again.where((F.col("row_type") != "T") | moment.isNotNull()).count() == 0
    with pytest.raises(Exception, match="missing"):
        activity.publish_activity(spark, root, log, t.master_activity.drop("month").withColumn(
            "month", F.raise_error(F.lit("missing")).cast("string")), first)
    assert sorted(r.outcome for r in spark.read.parquet(log).collect()) == ["failure", "success"]
