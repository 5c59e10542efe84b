"""Operators and row-level rules on small rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.functions.dates import birth_date_text, parse_yyyymmdd, utc_to_local
from riskloom.functions.text import collapse_crlf, is_blank, name_key
from riskloom.operators.ids import assign_ids, surrogate_key


def test_assign_ids_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"),
                                     F.col("id").cast("string").alias("v"))
    got = assign_ids(df, ["k"], 100, "n", num_partitions=7)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k")) + 100)
    assert sorted(got.select("k", "n").collect()) == sorted(expected.select("k", "n").collect())


def test_assign_ids_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert assign_ids(df, ["k"], 10, "n").count() == 0


def test_surrogate_key_is_stable_and_distinct(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "k string")
    keys = [r[0] for r in df.select(surrogate_key("ns", "k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and len(keys[0]) == 32


def test_birth_dates(spark):
    rows = [("30", "Feb", "1980", None), ("1", "jan", "1980", "19800101"),
            ("7", "2", "1975", "19750207"), (None, "Mar", "1990", "1990"),
            ("5", None, "1991", "1991"), ("5", "Sept", "1991", None),
            ("31", "4", "2001", None), ("29", "Feb", "2000", "20000229"),
            ("29", "FEB", "1900", None), ("12", "13", "1999", None), ("12", "DEC", None, None)]
    df = spark.createDataFrame(rows, "d string, m string, y string, want string")
    got = df.select(birth_date_text("d", "m", "y").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_parse_yyyymmdd_rejects_bad_text(spark):
    df = spark.createDataFrame([("20250230",), ("2025011",), ("",), (None,), ("20240229",),
                                (" 20240101",)], "t string")
    got = [r[0] for r in df.select(parse_yyyymmdd("t")).collect()]
    assert got == [None, None, None, None, dt.date(2024, 2, 29), None]


def test_text_rules(spark):
    df = spark.createDataFrame([("Acme  ", "a\r\n\r\nb \r", "  ")], "n string, m string, b string")
    r = df.select(name_key("n"), collapse_crlf("m"), is_blank("b"), is_blank(F.lit(None))).first()
    assert tuple(r) == ("ACME", "a b", True, True)


def test_utc_to_local(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 30, 20, 0),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(utc_to_local("t", "Asia/Taipei")).collect()]
    assert got == [dt.datetime(2026, 12, 1, 4, 0), None]


def test_not_in_is_null_aware(spark):
    from riskloom.operators.joins import not_in
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    vals = spark.createDataFrame([("a",)], "v string")
    assert sorted(r.k for r in not_in(df, "k", vals, "v").collect()) == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "v string")
    assert not_in(df, "k", with_null, "v").count() == 0
    empty = spark.createDataFrame([], "v string")
    assert sorted(r.k for r in not_in(df, "k", empty, "v").collect()) == ["a", "b"]


def test_exists_either(spark):
    from riskloom.operators.joins import exists_either
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "a long, b long")
    first = spark.createDataFrame([(1,), (1,)], "x long")
    second = spark.createDataFrame([(30,)], "y long")
    got = sorted(r.a for r in exists_either(df, "a", "b", first, "x", second, "y").collect())
    assert got == [1, 3]


def test_merge_decides_each_row_once(spark):
    from riskloom.operators import merge as m
    target = spark.createDataFrame([("A ", 1, False), ("b", 2, False), ("c", 3, False)],
                                   "k string, v int, deleted boolean")
    source = spark.createDataFrame([("a", 10), ("B", 2), ("d", 4)], "k string, v int")
    changes = m.merge(target, source, ["k"],
                      matched={"v": F.col("s_v")},
                      insert={"k": F.col("s_k"), "v": F.col("s_v"), "deleted": F.lit(False)},
                      delete_unmatched=F.col("t_deleted") == F.lit(False),
                      matched_when=F.col("s_v") != F.col("t_v"), text_keys=True)
    acts = {(r.k, r.action) for r in changes.collect()}
    assert acts == {("A ", "update"), ("b", "none"), ("c", "delete"), ("d", "insert")}
    state = {r.k: r.v for r in m.merged_state(changes, target.columns).collect()}
    assert state == {"A ": 10, "b": 2, "d": 4}
    log = {r.action: (r.before_v, r.after_v) for r in m.merge_log(changes, target.columns).collect()}
    assert log["update"] == (1, 10) and log["insert"] == (None, 4)


def test_state_operators(spark):
    from riskloom.operators import merge as m
    t = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k int, v string")
    s = spark.createDataFrame([(2, "new"), (2, "alt"), (4, "four")], "k int, v string")
    assert sorted(r.k for r in m.insert_missing(t, s, ["k"]).collect()) == [4]
    upd = {r.k: r.v for r in m.update_from(t, s, ["k"], {"v": F.col("src_v")}).collect()}
    assert upd == {1: "x", 2: "alt", 3: "z"}
    kept = sorted(r.k for r in m.delete_where(t, F.col("v") == "x").collect())
    assert kept == [2, 3]
    assert sorted(r.k for r in m.delete_matching(t, s, ["k"]).collect()) == [1, 3]
    first = m.first_per_key(s, ["k"], [F.col("v")]).collect()
    assert sorted((r.k, r.v) for r in first) == [(2, "alt"), (4, "four")]
    sample = m.stratified_sample(spark.range(100).withColumn("g", F.col("id") % 3), ["g"], 5, 7, "id")
    counts = {r.g: r["count"] for r in sample.groupBy("g").count().collect()}
    assert counts == {0: 5, 1: 5, 2: 5}


def test_assign_ids_with_adaptive_ranges(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"))
    got = assign_ids(df, ["k"], 0, "n")
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k")))
    assert sorted(got.select("k", "n").collect()) == sorted(expected.select("k", "n").collect())


def test_command_line_resolves_jobs():
    import pytest
    from riskloom.__main__ import resolve
    from riskloom.plans import reports
    from riskloom.streaming import error_windows
    assert resolve("reports.high_risk_profile") is reports.high_risk_profile_job
    assert resolve("error_windows.error_status_stream") is error_windows.error_status_stream_job
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")
    with pytest.raises(SystemExit):
        resolve("nomodule")


def test_tables_follow_their_declared_layout(spark):
    import pytest
    from pyspark.sql import types as T
    from riskloom.sources.tables import SchemaMismatch, conform_to
    layout = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([(1, "x", 9)], "a int, b string, extra int")
    got = conform_to(df, layout, "t")
    assert got.schema == layout and got.first() == (1, "x")
    with pytest.raises(SchemaMismatch):
        conform_to(df.drop("b"), layout, "t")
