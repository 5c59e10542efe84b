"""Invariants: results that must not depend on partitioning, boundaries the
jobs promise, and rules on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from riskloom import schemas
from riskloom.plans import messages, migration, watchlist

from riskloom.sources.tables import Tables

from .conftest import ODD


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [
    lambda t: migration.customer_migration_cif(t.customer_buffer, t.customer_mapping,
                                               t.cust_master),
    lambda t: watchlist.entry_numbering(t.watch_names, t.list_entries),
    lambda t: messages.message_request_batches(t.message_files, batch_size=7),
    lambda t: migration.migration_sample(t.customer_buffer, t.customer_mapping, t.cust_master),
], ids=["crosswalk", "entry_numbering", "request_batches", "migration_sample"])
def test_results_do_not_depend_on_partitioning(spark, job):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "1")
        one = _rows(job(Tables(spark, ODD)))
        spark.conf.set(key, "13")
        many = _rows(job(Tables(spark, ODD)))
    finally:
        spark.conf.set(key, before)
    assert one == many and len(one) > 0


def _entity(spark, entity_id, refs):
    return (entity_id, "Name", "Male", "Active", False, False, dt.datetime(2026, 1, 1),
            [], [], [], [], refs)


def test_reference_text_length_boundary(spark):
    # Made-up programme references: 399 and 400 characters once joined.
    rows = [_entity(spark, 1, ["a" * 199, "b" * 199]),
            _entity(spark, 2, ["a" * 199, "b" * 200]),
            _entity(spark, 3, ["a" * 399 + "   "]),
            _entity(spark, 4, [])]
    ents = spark.createDataFrame(rows, schemas.WATCH_ENTITIES)
    got = {r.entity_id: r for r in watchlist.sanction_reference_text(ents, "NOTICE").collect()}
    assert len(got[1].reference_text) == 399 and got[1].ref_count == 2
    assert got[2].reference_text == "NOTICE"
    assert got[3].reference_text == "a" * 399 + "   "
    assert 4 not in got


def test_primary_names_fold_case_and_trailing_spaces(spark):
    names = spark.createDataFrame([
        (1, 1, "Acme  ", "20250101", 1, 1, None), (1, 2, "ACME", "20260101", 3, 2, "AKA"),
        (1, 3, " acme", "20240101", 1, 1, None), (1, 4, "Acme", "20270101", 1, 4, None),
        (1, 5, "Other", "20250101", 2, 1, None)], schemas.WATCH_NAMES)
    got = sorted(tuple(r) for r in watchlist.primary_name_selection(names, 3).collect())
    assert got == [(1, " acme", "20240101"), (1, "ACME", "20260101")]
    everything = sorted(tuple(r) for r in watchlist.primary_name_selection(names, None).collect())
    assert everything == [(1, " acme", "20240101"), (1, "ACME", "20270101")]


def test_shared_customer_risk_rules(spark):
    # Made-up customers: master (M, 90) with source (H, 75) gives (H, 75);
    # master (H, 80) with (H, 75) keeps (H, 80).
    master = spark.createDataFrame([
        ("C1", "100", None, "P", "x", None, "001", dt.datetime(2020, 1, 1), None, None, "O", None,
         "M", Decimal("90.00"), None, None, None, None, None, None, None, None, None, None, 3, None),
        ("C2", "200", None, "P", "y", None, "001", dt.datetime(2020, 1, 1), None, None, "O", None,
         "H", Decimal("80.00"), None, False, None, None, None, None, True, None, None, None, None,
         None)], schemas.CUST_MASTER)
    def buf_row(key, no, level, score, filed, bits):
        return (key, "20260101", no, "n", None, None, None, None, None, None, "20200101", None,
                None, "O", None, "P", level, Decimal(score), filed, bits, None, None, None, None,
                None)

    buffer = spark.createDataFrame([buf_row("B1", "500", "H", 75, None, 2),
                                    buf_row("B2", "600", "H", 75, True, None),
                                    buf_row("B3", "700", "L", 99, None, 4)],
                                   schemas.CUSTOMER_BUFFER)
    mapping = spark.createDataFrame([("500", "100", 1), ("600", "200", 1), ("700", "200", 1)],
                                    schemas.CUSTOMER_MAPPING)
    got = {r.cif_key: r for r in migration.risk_rollup_merge(buffer, mapping, master).collect()}
    assert (got["C1"].risk_level, got["C1"].risk_score, got["C1"].level_raised) == \
        ("H", Decimal("75.00"), True)
    assert (got["C2"].risk_level, got["C2"].risk_score, got["C2"].report_filed) == \
        ("H", Decimal("99.00"), True)
    flags = {r.cif_key: r.screening_bits for r in
             migration.screening_flag_merge(buffer, mapping, master).collect()}
    assert flags == {"C1": 3 | 2, "C2": 4}


def _entry(no, name, ref, updated, deleted, group=11):
    return (no, group, name, ref, updated, deleted, "old addr", "old city", "XX", None, None, None,
            "M", "SRC", "ISS", "D", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), None)


def test_sync_actions_and_audit_codes(spark):
    # Made-up vendor rows and list entries covering every sync action.
    names = spark.createDataFrame([
        (1, 1, "Alpha", "20260101", 1, 1, None),      # entry 1 live, same date -> none
        (2, 1, "Beta", "20260202", 1, 1, None),       # entry 2 live, newer date -> refresh '02'
        (3, 1, "Gamma", "20260101", 1, 1, None),      # entry 3 deleted -> refresh '01'
        (5, 1, "Epsilon", "20260101", 1, 1, None),    # no entry -> insert '01'
        (6, 1, "Zeta", "20260101", 1, 1, None)],      # entry with NULL date -> none
        schemas.WATCH_NAMES)
    ents = spark.createDataFrame([
        (5, "Epsilon", "Female", "Active", False, False, dt.datetime(2026, 1, 1),
         [(1, "1 Road", None, "SG", False)], [], [], [], [])], schemas.WATCH_ENTITIES)
    entries = spark.createDataFrame([
        _entry(10, "ALPHA ", " 1", "20260101", False), _entry(11, "beta", "2", "20260101", False),
        _entry(12, "Gamma", "3", "20260101", True), _entry(13, "Delta", "4", "20260101", False),
        _entry(14, "Zeta", "6", None, False), _entry(15, "Other", None, "20260101", False, 21)],
        schemas.LIST_ENTRIES)
    as_of = dt.datetime(2026, 11, 15, 12, 0)
    state = {r.entry_no: r for r in
             watchlist.watchlist_sync_primary(names, ents, entries, as_of=as_of).collect()}
    assert {k: v.action for k, v in state.items()} == {
        10: "none", 11: "refresh", 12: "refresh", 13: "delete", 14: "none", 16: "insert"}
    assert (state[13].deleted, state[13].deleted_utc) == (True, as_of)
    assert (state[12].deleted, state[12].city, state[12].updated) == (False, "", "20260101")
    assert (state[16].name, state[16].entity_ref, state[16].city, state[16].gender) == \
        ("Epsilon", "5", "", "F")
    audit = {r.entry_no: (r.action_code, r.updated, r.deleted) for r in
             watchlist.sync_audit(names, ents, entries, as_of=as_of).collect()}
    assert audit == {11: ("02", "20260101", False), 12: ("01", "20260101", True),
                     13: ("03", "20260101", False), 16: ("01", "20260101", False)}
