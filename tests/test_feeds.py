"""Interface feeds on small core-banking rows built here (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from riskloom.operators.trees import descendants


def test_descendants_and_cycles(spark):
    nodes = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("x", None)],
                                  "id string, parent string")
    roots = nodes.filter("id IN ('a', 'c')").select("id")
    got = sorted(tuple(r) for r in descendants(nodes, roots, "id", "parent").collect())
    assert got == [("a", "a"), ("a", "b"), ("a", "c"), ("a", "d"), ("c", "c"), ("c", "d")]
    loop = spark.createDataFrame([("a", "b"), ("b", "a")], "id string, parent string")
    with pytest.raises(RuntimeError):
        descendants(loop, loop.select("id"), "id", "parent")


def test_deep_trees_take_few_rounds(spark, monkeypatch):
    from riskloom.operators import trees

    written = []
    monkeypatch.setattr(trees, "materialize", lambda df: written.append(1) or df.checkpoint())
    chain = spark.range(1000).selectExpr("id", "nullif(id - 1, -1) AS parent")
    # Listed twice, as a reload would leave it.
    got = descendants(chain.union(chain), chain.where("id IN (0, 990)"), "id", "parent")
    assert {tuple(r) for r in got.collect()} == {(0, n) for n in range(1000)} | {(990, n) for n in range(990, 1000)}
    assert got.count() == 1010 and len(written) <= 2 + 2 * 10


def rows_of(spark, *rows, **types):
    """A table from dictionaries; columns are text unless ``types`` says otherwise."""
    names = sorted({name for row in rows for name in row} | set(types))
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in names)
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def core_customer(seq, **fields):
    names = ("customer_eng_name customer_name correspondence_eng_address correspondence_address "
             "correspondence_country country registered_eng_address registered_address local_industry_code "
             "tel_country tel office_tel_country office_tel mobile_phone_country mobile_phone fax_no_country "
             "fax_no division guarantor customer_status status opening_date establish_date date_inactive "
             "business_sector_code pb gender aliases").split()
    return {**dict.fromkeys(names), "cust_seq": seq, "kyc_seq": seq, "customer_id": f"C{seq}",
            "customer_type": "01", "id_type": "01", **fields}
