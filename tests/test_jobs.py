"""Job behaviour on hand-built rows and invariants on the shared test tables."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import publish
from riskloom.plans import history, messages, migrated_state, migration, migration_run, monitoring, reports, watchlist
from riskloom.sources import files
from riskloom.sources.tables import Tables

from .conftest import ODD, SF_MEDIUM, SF_SMALL
from .oracle import duck

AS_OF = dt.datetime(2026, 11, 15, 12, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_EVENTS)


def error_rows(n, start=AS_OF - dt.timedelta(minutes=4), log="System"):
    return [(i, start + dt.timedelta(seconds=i), log, 2, f"p{i}", 100 + i, f"m{i}\r\nx")
            for i in range(n)]


@pytest.mark.parametrize("n,status", [(0, "OK"), (1, "WARNING"), (5, "CRITICAL"), (6, "CRITICAL")])
def test_error_status_thresholds(spark, n, status):
    rows = error_rows(n) + error_rows(n)  # overlapping polls repeat every row
    rows += [(900, AS_OF, "Security", 1, "sec", 1, "other log"),
             (901, AS_OF - dt.timedelta(minutes=6), "System", 1, "old", 2, "too old"),
             (902, AS_OF, "System", 3, "warn", 3, "warning level")]
    r = monitoring.error_status(events(spark, rows)).first()
    assert (r.status, r.error_count) == (status, n)
    if n:
        assert r.latest_provider == f"p{n - 1}" and r.latest_event_id == 100 + n - 1
    else:
        assert r.latest_provider is None


@pytest.mark.parametrize("n,status", [(0, "OK"), (1, "Warning"), (5, "Warning"), (6, "Critical")])
def test_error_digest(spark, n, status):
    df = events(spark, error_rows(n) + error_rows(n) + error_rows(12, log="Batch Service"))
    r = monitoring.error_digest(df).first()
    assert (r.status, r.error_count, len(r.errors)) == (status, n, min(n, 10))
    if n:
        assert r.errors[0].provider == f"p{n - 1}" and r.errors[0].message == "m{} x".format(n - 1)
    doc = monitoring.error_digest_json(monitoring.error_digest(df)).first()[0]
    assert doc.startswith('{"status"')


def test_error_digest_keeps_ten_newest(spark):
    r = monitoring.error_digest(events(spark, error_rows(14))).first()
    assert [e.event_id for e in r.errors] == list(range(113, 103, -1))


def test_error_windows_stream_equals_batch(spark, scratch):
    from riskloom.streaming import error_windows
    src = os.path.join(scratch, "events")
    logs = Tables(spark, SF_MEDIUM).log_events
    logs.repartition(4).write.parquet(src)
    batch = error_windows.error_status_windows(logs, watermark=None)
    q = error_windows.start_error_status_stream(
        spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(scratch, "out"))
    assert streamed.count() > 0
    # Append mode only emits windows the watermark has closed; those must
    # equal the batch result exactly.
    last = streamed.agg(F.max("window_end")).first()[0]
    final_batch = batch.filter(F.col("window_end") <= F.lit(last))
    cols = ["window_start", "window_end", "error_count", "status", "latest_provider"]
    assert sorted(streamed.select(*cols).collect()) == sorted(final_batch.select(*cols).collect())
    whole = error_windows.status_to_date(spark, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert sorted(whole.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    # A restart with the same checkpoint finds nothing new to emit.
    q = error_windows.start_error_status_stream(
        spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == streamed.count()


def test_open_windows_of_a_stream_without_final_ones(spark, scratch):
    from riskloom.streaming import error_windows
    src, out, ckpt = (os.path.join(scratch, n) for n in ("events", "out", "ckpt"))
    events(spark, [(1, dt.datetime(2026, 11, 2, 0, 5, 30), "System", 1, "p", 1, "m"),
                   (1, dt.datetime(2026, 11, 2, 0, 5, 30), "System", 1, "p", 1, "m"),
                   (2, dt.datetime(2026, 11, 2, 0, 7), "System", 2, "q", 2, "m")]).write.parquet(src)
    assert error_windows.status_to_date(spark, out, ckpt).count() == 0
    error_windows.start_error_status_stream(spark, src, out, ckpt, "6 minutes", "5 minutes").awaitTermination()
    got = error_windows.status_to_date(spark, out, ckpt, crit=2).collect()
    assert sorted((r.window_start.minute, r.error_count, r.latest_provider, r.status) for r in got) == [
        (0, 1, "p", "WARNING"), (5, 2, "q", "CRITICAL")]


def test_sliding_windows_cover_each_event_twice(spark):
    from riskloom.streaming import error_windows
    df = events(spark, [(1, dt.datetime(2026, 11, 2, 0, 5, 30), "System", 1, "p", 1, "m"),
                        (2, dt.datetime(2026, 11, 2, 0, 7), "System", 2, "q", 2, "m")])
    got = error_windows.error_status_windows(df, "6 minutes", "5 minutes", None).collect()
    assert sorted((r.window_start.minute, r.window_end.minute, r.error_count, r.latest_provider)
                  for r in got) == [(0, 6, 1, "p"), (5, 11, 2, "q")]


def test_log_ingest_stream_is_exactly_once(spark, scratch):
    from riskloom.streaming import log_ingest
    logs = Tables(spark, ODD).log_events
    src = os.path.join(scratch, "polls")
    parts = logs.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(os.path.join(src, "poll1"))
    table = os.path.join(scratch, "events")
    ckpt = os.path.join(scratch, "ckpt")
    pattern = os.path.join(src, "*")
    log_ingest.start_log_ingest(spark, pattern, table, ckpt).awaitTermination()
    # Second poll overlaps the first one completely and adds the rest.
    logs.write.parquet(os.path.join(src, "poll2"))
    log_ingest.start_log_ingest(spark, pattern, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == logs.select("record_id").distinct().count()
    assert got.select("record_id").distinct().count() == got.count()


def write_files(folder, rows):
    os.makedirs(folder, exist_ok=True)
    for name, body in rows:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)


# Made-up message file names and bodies for the test.
MESSAGE_ROWS = [
    ("0012_20261101_REF_A_001.txt", "{1:F01}{4:\r\n:20:REF_A\r\n-}"),
    ("0012_20261102_REF_A_002.txt", "{1:F01}{4:\r\n:20:REF_A again\r\n-}"),
    ("0012_20261103_REF_B_001.TXT", "  \r\n {1:F01}{4:\r\n:20:REF_B\r\n  "),
    ("0012_20261104_REF_C_001.txt", "  \r\n\t "),
    ("0012_20261105_REF_C_002.txt", "{1:F01}{4:\r\n:20:REF_C\r\n-}"),
    ("0012-REFD.txt", "{1:F01}"),
    ("0012_20261106_REF_E_001.bak", "{1:F01}"),
    ("0012_20261107_REF_F_001.txt", ""),
]


def test_message_validation_rules(spark):
    df = spark.createDataFrame(MESSAGE_ROWS, schemas.MESSAGE_FILES)
    got = {r.file_name: r for r in messages.message_file_validation(df).collect()}
    assert "0012_20261106_REF_E_001.bak" not in got
    assert got["0012_20261101_REF_A_001.txt"].status == "accepted"
    assert got["0012_20261101_REF_A_001.txt"].reference_no == "REF_A0"
    assert got["0012_20261102_REF_A_002.txt"].status == "duplicate"
    assert got["0012_20261103_REF_B_001.TXT"].message == "{1:F01}{4:\r\n:20:REF_B-}"
    assert got["0012_20261104_REF_C_001.txt"].status == "blank"
    assert got["0012_20261105_REF_C_002.txt"].status == "duplicate"
    assert got["0012-REFD.txt"].status == "bad_name" and got["0012-REFD.txt"].reference_no is None
    assert got["0012_20261107_REF_F_001.txt"].status == "blank"


def test_message_folder_reader_keeps_empty_files(spark, scratch):
    folder = os.path.join(scratch, "inbox")
    write_files(folder, MESSAGE_ROWS)
    got = files.read_message_folder(spark, folder)
    assert sorted(r.file_name for r in got.collect()) == sorted(n for n, _ in MESSAGE_ROWS)
    v = messages.message_file_validation(got)
    assert v.filter("status = 'blank'").count() == 2


def test_message_intake_stream_matches_batch(spark, scratch):
    from riskloom.streaming import message_intake
    table = Tables(spark, SF_MEDIUM).message_files
    rows = sorted((r.file_name, r.body) for r in table.collect())
    folder = os.path.join(scratch, "inbox")
    results = os.path.join(scratch, "results")
    ckpt = os.path.join(scratch, "ckpt")
    # The last names land first, in three drops, with a restart between drops.
    for chunk in [rows[170:], rows[80:170], rows[:80]]:
        write_files(folder, chunk)
        q = message_intake.start_message_intake(spark, folder, results, ckpt,
                                                max_files_per_trigger=25)
        q.awaitTermination()
    got = message_intake.intake_results(spark, results, folder)
    expected = messages.message_file_validation(table)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_intake_appends_each_result_once(spark, scratch):
    from riskloom.streaming import message_intake
    folder, arrived, ckpt, out = (os.path.join(scratch, n) for n in ("inbox", "arrived", "ckpt", "out"))
    stored = []
    # Made-up message files; the second drop holds an earlier name of REF_A.
    for drop in [[("0012_20261102_REF_A_002.txt", "{1:Y}"), ("odd.txt", "x"), ("0012_20261102_REF_B_001.txt", "")],
                 [("0012_20261101_REF_A_001.txt", "{1:X}")], []]:
        write_files(folder, drop)
        message_intake.start_message_intake(spark, folder, arrived, ckpt).awaitTermination()
        message_intake.append_results(spark, arrived, out, folder)
        stored.append(spark.read.parquet(out).count())
    assert stored == [3, 5, 5]
    standing = message_intake.standing_results(spark, out)
    assert sorted(standing.collect(), key=str) == sorted(
        message_intake.intake_results(spark, arrived, folder).collect(), key=str)


def test_empty_file_does_not_claim_before_an_earlier_name(spark, scratch):
    from riskloom.streaming import message_intake
    folder, arrived, ckpt = (os.path.join(scratch, n) for n in ("inbox", "arrived", "ckpt"))
    assert message_intake.intake_results(spark, arrived).count() == 0
    # Made-up message files: the later name is empty and lands first.
    for drop in [[("0012_20261102_REF_A_002.txt", "")], [("0012_20261101_REF_A_001.txt", "{1:X}")]]:
        write_files(folder, drop)
        message_intake.start_message_intake(spark, folder, arrived, ckpt).awaitTermination()
    got = {r.file_name: r.status for r in message_intake.intake_results(spark, arrived, folder).collect()}
    assert got == {"0012_20261101_REF_A_001.txt": "accepted", "0012_20261102_REF_A_002.txt": "duplicate"}


def test_submission_summary_times_the_run(spark):
    at = lambda second: dt.datetime(2026, 11, 15, 12, 0, second)
    rows = [("success", at(5), at(7)), ("refused", at(1), at(2)), (None, at(8), None)]
    df = spark.createDataFrame(rows, "status string, started timestamp_ntz, finished timestamp_ntz")
    r = messages.submission_summary(df).first()
    assert (r.total, r.succeeded, r.failed, float(r.elapsed_seconds)) == (3, 1, 2, 6.0)


def test_report_pack_writes_sorted_files_for_one_date(spark, scratch):
    t = Tables(spark, SF_SMALL)
    pack = reports.report_pack(t.cust_master, t.filings, t.review_schedule, as_of="2020-06-30")
    written = {r.report: r for r in reports.write_report_pack(pack, scratch).collect()}
    assert list(written) == ["01_profile", "03_next_review", "04_screening_flags", "06_filing_history"]
    assert all(written[name].rows == rows.count() for name, (rows, _order) in pack.items())
    listed = spark.read.csv(written["01_profile"].path, header=True).select("customer_no").collect()
    assert listed == sorted(listed)
    late = pack["06_filing_history"][0].where("last_filed >= timestamp_ntz'2020-07-01'")
    assert late.count() == 0


def test_open_cases_ignore_spaces_case_and_repeats(spark):
    master = Tables(spark, SF_SMALL).cust_master
    one, other = (r.cif_key for r in reports.cohort_customers(master).select("cif_key").distinct().limit(2).collect())
    cases = spark.createDataFrame(
        [(1, one, "1 ", "hrs", 7), (1, one, "1 ", "hrs", 7), (2, one, "3 ", "HRS", 7), (3, other, "0", "ONB", 7)],
        "batch_id long, cif_key string, status string, origin string, queue_id long")
    queues = spark.createDataFrame([(7, "Desk")], "queue_id long, name string")
    got = reports.open_case_queues(master, cases, queues).where("batch_id is not null").collect()
    assert [(r.batch_id, r.case_status, r.queue_name) for r in got] == [(1, "1", "Desk")]


def test_renumbering_counts_only_numbers_that_differ(spark):
    t = Tables(spark, SF_SMALL)
    args = t.customer_buffer, t.customer_mapping, t.cust_master
    after = migration_run.master_after_migration(*args)
    right = migration_run.verify_renumbering(*args, after).collect()
    assert right and any(r.new_key is None for r in right)
    changed = next(r.new_key for r in right if r.stored_no is not None and not r.mismatch)
    number = F.when(F.col("cif_key") == changed, "?").otherwise(F.col("customer_no"))
    wrong = migration_run.verify_renumbering(*args, after.withColumn("customer_no", number)).collect()
    assert not any(r.mismatch for r in wrong if r.new_key is None)
    assert {r.mismatches for r in wrong} == {sum(r.mismatch for r in wrong)}
    more = sum(r.new_key == changed for r in right)
    assert wrong[0].mismatches == right[0].mismatches + more


def test_request_batches(spark):
    df = spark.createDataFrame(MESSAGE_ROWS, schemas.MESSAGE_FILES)
    got = messages.message_request_batches(df, batch_size=1).orderBy("file_name").collect()
    assert [(r.batch_no, r.seq) for r in got] == [(1, 1), (2, 1)]
    assert '"ReferenceNo":"REF_A0"' in got[0].request


def test_sync_is_idempotent_and_publishes_together(spark, scratch):
    t = Tables(spark, ODD)
    source = watchlist.primary_sync_source(t.watch_names, t.watch_entities)
    changes = watchlist.sync_changes(t.list_entries, source, 11, AS_OF)
    root = os.path.join(scratch, "lists")
    watchlist.publish_sync(spark, root, t.list_entries, changes, 11, AS_OF)
    state = publish.read_latest(spark, root, "list_entries")
    audit = publish.read_latest(spark, root, "list_audit")
    acted = changes.filter("action <> 'none'").count()
    assert audit.count() == acted
    assert state.count() == t.list_entries.count() + changes.filter("action = 'insert'").count()
    assert state.select("entry_no").distinct().count() == state.count()
    again = watchlist.sync_changes(state, source, 11, AS_OF)
    assert again.filter("action <> 'none'").count() == 0


def test_uncommitted_version_is_ignored(spark, scratch):
    root = os.path.join(scratch, "v")
    df = spark.range(3)
    publish.publish(spark, root, {"t": df})
    df.write.parquet(os.path.join(root, "v000002-broken", "t"))  # a failed run's leftovers
    assert publish.read_latest(spark, root, "t").count() == 3
    assert publish.publish(spark, root, {"t": spark.range(5)}).split("/")[-1].startswith("v000002")
    assert publish.read_latest(spark, root, "t").count() == 5


def test_list_export_csv_round_trip(spark, scratch):
    rows = watchlist.list_export_rows(Tables(spark, ODD).list_entries)
    path = os.path.join(scratch, "export")
    files.export_csv(rows, path)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .schema(rows.schema).csv(path)
    norm = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in rows.columns]
    assert sorted(back.select(*norm).collect()) == sorted(rows.select(*norm).collect())
    first = open([os.path.join(path, f) for f in sorted(os.listdir(path))
                  if f.endswith(".csv")][0], encoding="utf-8").readline()
    assert first.startswith('"entry_no","group_id"')


def test_list_csv_import_reads_bom_and_quotes(spark, scratch):
    path = os.path.join(scratch, "list.csv")
    header = ",".join(f'"{c}"' for c in files.LIST_CSV_COLUMNS)
    # A made-up manual list entry for the test.
    row = '"Agency","DOE, JOHN","","","","1 Main ""Old"" St","","XX","B","","XX","note","ID1","19800101","New"'
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(header + "\r\n" + row + "\r\n")
    df = files.read_list_csv(spark, path)
    r = df.first()
    assert (r.SOURCE, r.NAME, r.ADDRESS, r.CHINESE_NAME) == ("Agency", "DOE, JOHN",
                                                              '1 Main "Old" St', "")
    entries = files.list_csv_to_entries(df, 21, 5001, "2026-11-15 12:00:00").first()
    assert (entries.entry_no, entries.name, entries.city, entries.enter_flag) == (5001, "DOE, JOHN", "", "M")


def test_channel_percentiles_within_rank_tolerance(spark):
    got = history.channel_amount_percentiles(Tables(spark, SF_MEDIUM).history_buffer).collect()
    con = duck(SF_MEDIUM)
    for r in got:
        amounts = [a for (a,) in con.execute(
            "SELECT total_amt FROM history_buffer WHERE row_type = 'T' AND channel = ? "
            "ORDER BY total_amt", [r.channel]).fetchall()]
        n = len(amounts)
        assert r.transactions == n
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo = amounts.index(value) + 1
            hi = n - amounts[::-1].index(value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_migration_sample_one_per_stratum(spark):
    t = Tables(spark, SF_MEDIUM)
    args = (t.customer_buffer, t.customer_mapping, t.cust_master)
    got = migration.migration_sample(*args).collect()
    again = migration.migration_sample(*args).collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)
    other = migration.migration_sample(*args, seed=7).collect()
    assert {(r.customer_type, r.action, r.risk_level) for r in other} == \
        {(r.customer_type, r.action, r.risk_level) for r in got}
    expected = {(a, b, c): n for a, b, c, n in duck(SF_MEDIUM).execute(
        migration.stratum_counts_sql()).fetchall()}
    assert {(r.customer_type, r.action, r.risk_level): r.stratum_size for r in got} == expected
    xw = {r.source_key: r.action for r in migration.customer_migration_cif(*args).collect()}
    assert all(xw[r.source_key] == r.action for r in got)


def test_crosswalk_keys_are_fresh_and_unique(spark):
    t = Tables(spark, ODD)
    master = t.cust_master
    xw = migration.customer_migration_cif(t.customer_buffer, t.customer_mapping, master)
    ins = xw.filter("action = 'INSERT'")
    assert ins.select("new_key").distinct().count() == ins.count()
    keys = master.select(F.col("cif_key").alias("new_key"))
    assert ins.join(keys, "new_key", "left_semi").count() == 0
    assert xw.select("source_key").distinct().count() == xw.count()


def test_history_quarantine_splits_rows(spark, scratch):
    hb = Tables(spark, ODD).history_buffer
    q, c = os.path.join(scratch, "q"), os.path.join(scratch, "c")
    history.write_history_quarantine(hb, q, c)
    quarantined, clean = spark.read.parquet(q), spark.read.parquet(c)
    assert quarantined.count() + clean.count() == hb.count()
    assert clean.distinct().count() == clean.count()
    counts = {r.rule: r.rows for r in history.history_buffer_validation(hb).collect()}
    flat = quarantined.select(F.explode("rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in flat} == counts


def test_migration_modules_run_in_order_and_log(spark, scratch):
    from riskloom.plans import migration_run
    out = os.path.join(scratch, "run")
    with pytest.raises(RuntimeError):
        migration_run.run_migration_module(spark, "ACCT", ODD, out)
    cif = migration_run.run_migration_module(spark, "CIF", ODD, out).first()
    assert cif.outcome == "success" and cif.rows > 0
    assert migration_run.run_migration_module(spark, "TRXN", ODD, out).first().outcome == "success"
    assert migration_run.run_migration_module(spark, "BOGUS", ODD, out).first().outcome == "unknown"
    log = spark.read.parquet(os.path.join(out, "run_log"))
    assert sorted(r.outcome for r in log.collect()) == ["failure", "success", "success", "unknown"]
    xw = publish.read_latest(spark, os.path.join(out, "cif"), "crosswalk")
    t = Tables(spark, ODD)
    assert xw.count() == migration.customer_migration_cif(
        t.customer_buffer, t.customer_mapping, t.cust_master).count()


def test_undo_removes_exactly_the_inserted_customers(spark):
    t = Tables(spark, ODD)
    summary = {r.table: r for r in migration_run.migration_undo_job(spark, ODD).collect()}
    inserted = migration.customer_migration_cif(
        t.customer_buffer, t.customer_mapping, t.cust_master).filter("action = 'INSERT'").count()
    assert summary["cust_master"].removed == inserted
    assert summary["cust_master"].rows_after == t.cust_master.count()
    assert summary["profiles"].rows_after == 0


# A made-up ETL session log in the tool's tab-separated layout.
SESSION_LOG = "\n".join([
    "Severity\tTimestamp\tNode\tThread\tMessage Code\tMessage",
    "INFO\t2026/11/12 下午 03:12:36\tnode01\tDIRECTOR\tTM_6014\tInitializing session [s_load_01] at [x].",
    "ERROR\t2026/11/12 下午 03:12:38\tnode01\tREADER_1\tRR_4035\tSQL Error [",
    "ORA-00936: missing expression",
    "]",
    "INFO\t2026/11/12 下午 03:12:38\tnode01\tDIRECTOR\tTM_6252\tSource Load Summary.",
    "INFO\t2026/11/12 下午 03:12:38\tnode01\tDIRECTOR\tCMN_1740\tTable: [SQ_A] (Instance Name: [SQ_A])",
    "\t Output Rows [7360], Affected Rows [7360], Applied Rows [7360], Rejected Rows [0]",
    "INFO\t2026/11/12 下午 03:12:38\tnode01\tDIRECTOR\tCMN_1740\tTable: [SQ_B] (Instance Name: [SQ_B])",
    "\t Output Rows [40], Affected Rows [40], Applied Rows [40], Rejected Rows [0]",
    "INFO\t2026/11/12 下午 03:12:39\tnode01\tDIRECTOR\tTM_6253\tTarget Load Summary.",
    "INFO\t2026/11/12 上午 11:59:59\tnode01\tDIRECTOR\tCMN_1740\tTable: [T] (Instance Name: [T])",
    "\t Output Rows [0], Affected Rows [0], Applied Rows [12], Rejected Rows [3]",
])


def test_etl_run_summary_from_session_log(spark, scratch):
    from riskloom.plans import etl_logs
    folder = os.path.join(scratch, "logs")
    write_files(folder, [("s_load_01.log", SESSION_LOG)])
    r = etl_logs.etl_run_summary(etl_logs.read_log_folder(spark, folder)).first()
    assert (r.session, r.errors, r.rows_read, r.rows_written, r.rows_rejected, r.entries) == \
        ("s_load_01", 1, 7400, 12, 3, 7)
    assert r.started == dt.datetime(2026, 11, 12, 11, 59, 59)
    assert r.ended == dt.datetime(2026, 11, 12, 15, 12, 39)


def test_sync_all_publishes_every_list_once(spark, scratch):
    t = Tables(spark, ODD)
    root = os.path.join(scratch, "all")
    entries = t.list_entries
    watchlist.publish_sync_all(spark, root, t.watch_names, t.watch_entities, entries, AS_OF)
    state = publish.read_latest(spark, root, "list_entries")
    audit = publish.read_latest(spark, root, "list_audit")
    assert state.select("entry_no").distinct().count() == state.count()
    deceased = watchlist.deceased_additions(t.watch_names, t.watch_entities)
    listed = state.filter("group_id = 15")
    assert listed.count() == deceased.select("name", "entity_id").distinct().count()
    assert {(r.source, r.issuer) for r in listed.collect()} <= {("VENDOR-DEC", "VENDOR")}
    untouched = entries.filter(~F.col("group_id").isin(11, 12, 13, 14, 15))
    assert state.filter(~F.col("group_id").isin(11, 12, 13, 14, 15)).count() == untouched.count()
    again = watchlist.sync_all_changes(t.watch_names, t.watch_entities, state, AS_OF)
    assert sum(c.filter("action <> 'none'").count() for *_x, c in again) == 0
    assert audit.count() > 0


def test_customer_buffer_quarantine(spark, scratch):
    buf = Tables(spark, ODD).customer_buffer
    q, c = os.path.join(scratch, "q"), os.path.join(scratch, "c")
    history.write_customer_buffer_quarantine(buf, q, c)
    bad = history.customer_buffer_validation(buf).count()
    assert spark.read.parquet(q).count() == bad
    assert spark.read.parquet(c).count() == buf.count() - bad


def test_etl_summary_is_the_same_across_chunks(spark, scratch, monkeypatch):
    from riskloom.plans import etl_logs
    folder = os.path.join(scratch, "logs")
    write_files(folder, [("s_load_01.log", SESSION_LOG), ("s_load_02.log", SESSION_LOG * 3)])
    lines = etl_logs.read_log_folder(spark, folder)
    whole = sorted(etl_logs.etl_run_summary(lines).collect())
    monkeypatch.setattr(etl_logs, "CHUNK", 2)
    chunked = sorted(etl_logs.etl_run_summary(lines).collect())
    assert whole == chunked and len(whole) == 2


def test_large_logs_are_read_in_splits(spark, scratch):
    from riskloom.plans import etl_logs
    folder = os.path.join(scratch, "logs")
    text = [f"line {i} " + "x" * (i * 37 % 90) for i in range(3000)]
    write_files(folder, [("long.log", "\r\n".join(text)), ("short.log", "a\n\nb\n")])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = etl_logs.read_log_folder(spark, folder).collect()
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    lines = {(r.file_name, r.line_no): r.text for r in rows}
    assert len(lines) == len(rows) == 3003
    assert [lines["long.log", i + 1] for i in range(3000)] == text
    assert [lines["short.log", i] for i in (1, 2, 3)] == ["a", "", "b"]


def test_requests_carry_bank_settings(spark):
    df = spark.createDataFrame(MESSAGE_ROWS, schemas.MESSAGE_FILES)
    config = spark.createDataFrame([("0012", "MY", "SENDER1")],
                                   "bank string, country string, sender string")
    js = {r.file_name: r.request for r in messages.build_requests(df, config).collect()}
    assert '"country":"MY"' in js["0012_20261101_REF_A_001.txt"]
    xml = messages.build_requests(df, config, fmt="xml").first().request
    assert "<Request>" in xml and "<country>MY</country>" in xml


def test_write_validation_splits_outcomes(spark, scratch):
    folder = os.path.join(scratch, "inbox")
    write_files(folder, MESSAGE_ROWS)
    validated = messages.message_file_validation(files.read_message_folder(spark, folder))
    out = os.path.join(scratch, "out")
    messages.write_validation(validated, out)
    stored = spark.read.parquet(out)
    assert stored.filter("outcome = 'accepted'").count() == 2
    assert stored.filter("outcome = 'rejected'").count() == 5
    assert {"outcome=accepted", "outcome=rejected"} <= set(os.listdir(out))


def test_channel_tables_and_review_schedule_next_state(spark, scratch):
    from riskloom.plans import migration_run
    out = os.path.join(scratch, "run")
    migration_run.run_migration_module(spark, "CIF", ODD, out)
    migration_run.run_migration_module(spark, "ACCT", ODD, out)
    migration_run.run_migration_module(spark, "CUST_NP", ODD, out)
    acct = publish.latest_version(spark, os.path.join(out, "acct"))
    channels = os.listdir(os.path.join(acct.replace("file:", ""), "account_summaries"))
    assert any(c.startswith("channel=") for c in channels)
    t = Tables(spark, ODD)
    nxt = publish.read_latest(spark, os.path.join(out, "cust_np"), "review_schedule")
    customers = (t.customer_buffer, t.customer_mapping, t.cust_master)
    advanced = migration.review_advance(*customers, t.review_schedule)
    planned = migrated_state.migrated_review_schedule(t.review_schedule, *customers)
    seeded = planned.where("change = 'seeded'").count()
    assert seeded >= migration.review_seed(*customers, t.review_schedule).count() > 0
    assert nxt.count() == t.review_schedule.count() + advanced.count() + seeded
    assert nxt.select("id").distinct().count() == nxt.count()
    superseded = advanced.agg(F.sum("superseded")).first()[0] or 0
    before_l = t.review_schedule.filter("status = 'L'").count()
    assert nxt.filter("status = 'L'").count() == before_l + superseded
