"""Surges and split payments: stated examples, and SQL over whole tables."""

import datetime as dt
from decimal import Decimal

import pytest

from riskloom import schemas
from riskloom.plans import surveillance

from .conftest import ODD, SF_MEDIUM
from .oracle import assert_matches


@pytest.mark.parametrize("folder", [SF_MEDIUM, ODD])
@pytest.mark.parametrize("name", ["activity_surges", "structured_transactions"])
def test_matches_sql(spark, folder, name):
    found = getattr(surveillance, f"{name}_job")(spark, folder)
    assert found.count() > 0
    assert_matches(found, getattr(surveillance, f"{name.upper()}_SQL"), folder)


def history(spark, rows):
    """Rows of the given values, made up for the test; all other columns are alike."""
    plain = {f.name: None for f in schemas.HISTORY_BUFFER.fields}
    return spark.createDataFrame([{**plain, "channel": "WIRE", "txn_count": 1, **row} for row in rows],
                                 schemas.HISTORY_BUFFER)


def months(spark, customer, *amounts):
    rows = [{"row_type": "M", "cif_key": customer, "month": month, "total_amt": Decimal(amount)}
            for month, amount in amounts]
    return history(spark, rows)


@pytest.mark.parametrize("last,found", [("300.00", []), ("300.01", [("202603", 2)])])
def test_surges_exceed_the_limit_whatever_arrives_last(spark, last, found):
    rows = months(spark, "a", ("202603", last), ("202602", "100.00"), ("202601", "100.00"), ("202601", "100.00"))
    assert [(r.month, r.earlier_months) for r in surveillance.activity_surges(rows).collect()] == found


def test_late_months_take_their_place(spark):
    rows = months(spark, "a", ("202601", "1.00"), ("202603", "10.00"), ("202602", "9.00"))
    found = surveillance.activity_surges(rows).collect()
    assert [(r.month, r.expected_amt) for r in found] == [("202602", 1.0)]


def paid(spark, *payments):
    return history(spark, [{"row_type": "T", "cif_key": "a", "month": "202605", "total_amt": Decimal(amount),
                            "txn_date": dt.datetime(2026, 5, day, hour), "channel": channel}
                           for day, hour, amount, channel in payments])


@pytest.mark.parametrize("day,amount,found", [(7, "4000.01", 1), (8, "4000.01", 0), (7, "4000.00", 0)])
def test_split_payments_exceed_the_limit_within_seven_days(spark, day, amount, found):
    rows = paid(spark, (1, 23, "6000.00", "WIRE"), (day, 0, amount, "CHK"))
    assert surveillance.structured_transactions(rows).count() == found


def test_episodes_join_where_they_share_a_payment(spark):
    rows = paid(spark, *[(day, 9, "6000.00", "CHK") for day in (1, 6, 11, 19, 25)], (14, 9, "10.00", "CHK"))
    found = surveillance.structured_transactions(rows).orderBy("first_day").collect()
    assert [(r.first_day.day, r.last_day.day, r.transactions) for r in found] == [(1, 11, 3), (19, 25, 2)]
