"""Rules that must hold on rows built for them."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions.text import row_digest
from riskloom.operators.trees import descendants
from riskloom.plans import history, screening


def test_rows_a_microsecond_apart_differ(spark):
    at = dt.datetime(2026, 1, 1, 12, 0, 0, 123456)
    rows = [(at, 1), (at + dt.timedelta(microseconds=1), 1), (at, 1)]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(rows, "t timestamp, n int").select(F.col("t").cast(kind).alias("t"), "n")
        assert df.select(row_digest("t", "n")).distinct().count() == 2


def test_groups_without_a_list_type_keep_their_names(spark):
    hit = "detected_name string, list_name string, list_type string, entity_id bigint, rule string"
    data = spark.createDataFrame([(1, [("Ann", "L", None, 1, None)] * 2), (2, [("Bob", "L", "T", 1, "R")])],
                                 f"message_key bigint, hits array<struct<{hit.replace(' ', ':').replace(',:', ',')}>>")
    found = {(r.list_type, r.rule): (r.hits, r.top_names) for r in screening.hit_profile(data).collect()}
    assert found == {(None, None): (2, "ANN"), ("T", "R"): (1, "BOB")}


def test_trees_deeper_than_a_hundred_levels(spark):
    chain = spark.createDataFrame([(str(i), str(i - 1) if i else None) for i in range(104)], "id string, parent string")
    found = descendants(chain, chain.filter("id = '0'"), "id", "parent")
    assert found.count() == 104


def test_long_mapping_chains_end(spark):
    rows = [(f"n{i}", f"n{i + 1}", 3) for i in range(12)]
    found = history.mapping_chain_resolution(spark.createDataFrame(rows, "old_no string, new_no string, flag int"))
    assert {r.old_no: r.final_no for r in found.collect()} == {f"n{i}": "n12" for i in range(12)}
