"""Case updates, related-party merges and list-group migration on rows built here."""

from riskloom.plans import cases

CASES = ("batch_id long, cif_key string, status string, calculated string, "
         "complex_structure boolean, bearer_shares boolean, screening_bits int, "
         "warn_restrict string, answer boolean")
CHANGES = ("cif_key string, chg_complex boolean, chg_bearer boolean, chg_bits int, "
           "chg_warn boolean, chg_answer boolean")


def test_open_cases_take_changes(spark):
    rows = spark.createDataFrame([
        (1, "A", "1", "N", None, False, None, None, None),
        (2, "A", "3", "N", None, False, 1, None, None),
        (3, "B", "1", "N", True, None, 2, "N", False)], CASES)
    changes = spark.createDataFrame([("A", True, None, 6, True, True), ("B", False, None, None, None, None)],
                                    CHANGES)
    got = {r.batch_id: r for r in cases.update_onboarding_cases(rows, changes).collect()}
    assert (got[1].complex_structure, got[1].screening_bits, got[1].warn_restrict, got[1].answer,
            got[1].calculated, got[1].action) == (True, 6, "Y", True, "C", "updated")
    assert got[2].action == "none" and got[2].screening_bits == 1
    assert (got[3].complex_structure, got[3].bearer_shares, got[3].warn_restrict) == (True, None, "N")
    review = {r.batch_id: r for r in cases.update_review_cases(rows, changes).collect()}
    assert review[3].complex_structure is False


def test_related_party_merge(spark):
    parties = spark.createDataFrame([
        ("S1", "BOD", "R1", 3, True, None), ("S2", "BOD", "R1", 2, False, None),
        ("S3", "OTH", "R2", None, True, "A|B|A|"), ("S4", "OTH", "R2", 4, True, "C"),
        ("S5", "XXX", "R3", 1, False, None)],
        "source_key string, role string, reference string, screening_bits int, deleted boolean, "
        "subtypes string")
    xw = spark.createDataFrame([("S1", "T1"), ("S2", "T1"), ("S3", "T2"), ("S4", "T2"), ("S5", "T3")],
                               "source_key string, new_key string")
    target = spark.createDataFrame([("T1", "BOD", "R1", 8, False)],
                                   "cif_key string, role string, reference string, "
                                   "screening_bits int, deleted boolean")
    got = {r.cif_key: r for r in cases.merge_related_parties(parties, xw, target).collect()}
    assert (got["T1"].screening_bits, got["T1"].deleted, got["T1"].action) == (11, False, "update")
    assert (got["T2"].screening_bits, got["T2"].deleted, got["T2"].action) == (4, True, "insert")
    assert "T3" not in got
    held = spark.createDataFrame([("T2", "R2", "C")], "cif_key string, reference string, subtype string")
    subs = sorted(r.subtype for r in cases.load_party_subtypes(parties, xw, held).collect())
    assert subs == ["A", "B"]


def test_expected_activity_and_wide_layout(spark):
    from decimal import Decimal
    from riskloom import schemas
    from riskloom.plans import migration
    row = ("A", "WIRE", "C1", "APP", "K1", "202601", None, None, Decimal("30"), 3, None, None,
           Decimal("20"), 2, Decimal("10"), 1)
    later = row[:5] + ("202602",) + row[6:12] + (Decimal("40"), 2, Decimal("0"), 0)
    hist = spark.createDataFrame([row, later], schemas.HISTORY_BUFFER)
    got = {r.direction: r for r in migration.expected_activity(hist).collect()}
    assert (got["in"].expected_txn_amt, got["in"].expected_month_amt,
            got["in"].expected_month_count) == (Decimal("15.00"), Decimal("30.00"), Decimal("2.00"))
    assert (got["out"].expected_txn_amt, got["out"].expected_month_amt) == \
        (Decimal("10.00"), Decimal("5.00"))
    wide = migration.expected_activity_wide(migration.expected_activity(hist))
    assert len(wide.columns) == 1 + 72 and wide.count() == 1
