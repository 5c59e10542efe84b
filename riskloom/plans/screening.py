"""Screening reconciliation: flatten, compare and profile screening runs.

Payment messages were screened twice (a first run and a replay).  Each
message row carries its hits as an array; flattening is a per-row
``explode_outer`` with no shuffle, and run comparisons group the flattened
rows once by their comparison key instead of joining the runs to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.text import strip_crlf
from riskloom.sources.tables import Tables

RUN_A = ("2026-11-18 00:00:00", "2026-11-18 02:00:00")
RUN_B = ("2026-11-19 00:00:00", "2026-11-19 02:00:00")

def _ts(text: str):
    return F.to_timestamp_ntz(F.lit(text))


def base_reference():
    """Reference without its trailing run digit."""
    return F.expr("substring(reference, 1, length(reference) - 1)")


def screening_hits(screened_messages: DataFrame, start: str = RUN_A[0],
                   end: str = RUN_A[1]) -> DataFrame:
    """One row per hit of the messages created in [start, end); a message
    without hits gives one row with NULL hit columns.  CR and LF are removed
    from detected names; identical rows appear once."""
    msgs = screened_messages.filter((F.col("created") >= _ts(start)) & (F.col("created") < _ts(end)))
    flat = msgs.select("reference", "message_type", F.explode_outer("hits").alias("h"))
    return flat.select(
        base_reference().alias("base_reference"), "reference", "message_type",
        strip_crlf(F.col("h.detected_name")).alias("detected_name"),
        F.col("h.list_name").alias("list_name"), F.col("h.list_type").alias("list_type"),
        F.col("h.entity_id").alias("entity_id"), F.col("h.rule").alias("rule"),
    ).distinct()


def _hits_sql(start: str, end: str) -> str:
    return f"""
SELECT DISTINCT substr(reference, 1, length(reference) - 1) AS base_reference, reference,
       message_type, regexp_replace(h.detected_name, '[\\r\\n]', '', 'g') AS detected_name,
       h.list_name, h.list_type, h.entity_id, h.rule
FROM (SELECT reference, message_type,
             unnest(CASE WHEN hits IS NULL OR len(hits) = 0 THEN [NULL] ELSE hits END) AS h
      FROM screened_messages
      WHERE created >= TIMESTAMP '{start}' AND created < TIMESTAMP '{end}')"""


SCREENING_HITS_SQL = _hits_sql(*RUN_A)


def _two_runs(screened_messages: DataFrame, cols, run_a=RUN_A, run_b=RUN_B) -> DataFrame:
    a = screening_hits(screened_messages, *run_a).select(*cols).withColumn("side", F.lit("A"))
    b = screening_hits(screened_messages, *run_b).select(*cols).withColumn("side", F.lit("B"))
    return a.unionByName(b).distinct()


def hit_diff(screened_messages: DataFrame, run_a=RUN_A, run_b=RUN_B) -> DataFrame:
    """Hits found in one run only, by (base reference, detected name, entity).

    NULL names and entities compare as ''.  Both runs are unioned and grouped
    once by the comparison key; keys seen on a single side are reported.
    """
    rows = _two_runs(screened_messages, ["base_reference", "detected_name", "entity_id"],
                     run_a, run_b)
    key = Window.partitionBy("base_reference", F.coalesce(F.col("detected_name"), F.lit("")),
                             F.coalesce(F.col("entity_id").cast("string"), F.lit("")))
    return (rows.withColumn("_sides", F.size(F.collect_set("side").over(key)))
            .filter(F.col("_sides") == 1)
            .select("base_reference", "detected_name", "entity_id", "side"))


HIT_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT base_reference, detected_name, entity_id
           FROM ({_hits_sql(*RUN_A)})),
b AS (SELECT DISTINCT base_reference, detected_name, entity_id FROM ({_hits_sql(*RUN_B)}))
SELECT *, 'A' AS side FROM a WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.base_reference = a.base_reference
   AND coalesce(b.detected_name, '') = coalesce(a.detected_name, '')
   AND coalesce(CAST(b.entity_id AS VARCHAR), '') = coalesce(CAST(a.entity_id AS VARCHAR), ''))
UNION ALL
SELECT *, 'B' AS side FROM b WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE b.base_reference = a.base_reference
   AND coalesce(b.detected_name, '') = coalesce(a.detected_name, '')
   AND coalesce(CAST(b.entity_id AS VARCHAR), '') = coalesce(CAST(a.entity_id AS VARCHAR), ''))"""


def hit_change_classes(screened_messages: DataFrame, run_a=RUN_A, run_b=RUN_B) -> DataFrame:
    """Per (base reference, entity): identical, new (run B only) or missing
    (run A only); per message: changed when it both gains and loses entities."""
    rows = _two_runs(screened_messages, ["base_reference", "entity_id"], run_a, run_b)
    pairs = rows.groupBy("base_reference", "entity_id").agg(
        F.bool_or(F.col("side") == "A").alias("_a"), F.bool_or(F.col("side") == "B").alias("_b"))
    status = (F.when(F.col("_a") & F.col("_b"), F.lit("identical"))
              .when(F.col("_b"), F.lit("new")).otherwise(F.lit("missing")))
    per_msg = Window.partitionBy("base_reference")
    pairs = pairs.withColumn("status", status)
    any_new = F.max((F.col("status") == "new").cast("int")).over(per_msg) == 1
    any_missing = F.max((F.col("status") == "missing").cast("int")).over(per_msg) == 1
    message_status = (F.when(any_new & any_missing, F.lit("changed"))
                      .when(any_new, F.lit("new")).when(any_missing, F.lit("missing"))
                      .otherwise(F.lit("identical")))
    return pairs.select("base_reference", "entity_id", "status",
                        message_status.alias("message_status"))


HIT_CHANGE_CLASSES_SQL = f"""
WITH a AS (SELECT DISTINCT base_reference, entity_id FROM ({_hits_sql(*RUN_A)})),
b AS (SELECT DISTINCT base_reference, entity_id FROM ({_hits_sql(*RUN_B)})),
p AS (
  SELECT coalesce(a.base_reference, b.base_reference) AS base_reference,
         CASE WHEN a.base_reference IS NOT NULL THEN a.entity_id ELSE b.entity_id END AS entity_id,
         CASE WHEN a.base_reference IS NOT NULL AND b.base_reference IS NOT NULL THEN 'identical'
              WHEN b.base_reference IS NOT NULL THEN 'new' ELSE 'missing' END AS status
  FROM a FULL OUTER JOIN b
    ON a.base_reference = b.base_reference AND a.entity_id IS NOT DISTINCT FROM b.entity_id)
SELECT base_reference, entity_id, status,
       CASE WHEN bool_or(status = 'new') OVER w AND bool_or(status = 'missing') OVER w
              THEN 'changed'
            WHEN bool_or(status = 'new') OVER w THEN 'new'
            WHEN bool_or(status = 'missing') OVER w THEN 'missing'
            ELSE 'identical' END AS message_status
FROM p WINDOW w AS (PARTITION BY base_reference)"""


def hit_profile(screened_messages: DataFrame, k: int = 3) -> DataFrame:
    """Alert volume per (list type, rule) with its k most frequent detected
    names (CR/LF removed, case folded to upper, ties by name)."""
    hits = screened_messages.select("message_key", F.explode("hits").alias("h")).select(
        "message_key", F.col("h.list_type").alias("list_type"), F.col("h.rule").alias("rule"),
        F.upper(strip_crlf(F.col("h.detected_name"))).alias("name"))
    volume = hits.groupBy("list_type", "rule").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("message_key").alias("messages"))
    per_name = (hits.filter(F.col("name").isNotNull())
                .groupBy("list_type", "rule", "name").agg(F.count(F.lit(1)).alias("n")))
    rank = Window.partitionBy("list_type", "rule").orderBy(F.desc("n"), F.asc("name"))
    top = (per_name.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= k)
           .groupBy("list_type", "rule")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "name"))),
                                         lambda s: s["name"]), "|").alias("top_names")))
    same_group = (volume["list_type"].eqNullSafe(top["list_type"]) & volume["rule"].eqNullSafe(top["rule"]))
    return (volume.join(top, same_group, "left")
            .select(volume["list_type"], volume["rule"], "hits", "messages",
                    F.coalesce(F.col("top_names"), F.lit("")).alias("top_names")))


def _hit_profile_sql(k: int = 3) -> str:
    return f"""
WITH h AS (
  SELECT message_key, x.list_type, x.rule,
         upper(regexp_replace(x.detected_name, '[\\r\\n]', '', 'g')) AS name
  FROM (SELECT message_key, unnest(hits) AS x FROM screened_messages)),
v AS (SELECT list_type, rule, count(*) AS hits, count(DISTINCT message_key) AS messages
      FROM h GROUP BY ALL),
n AS (SELECT list_type, rule, name, count(*) AS c FROM h WHERE name IS NOT NULL GROUP BY ALL),
t AS (SELECT list_type, rule, string_agg(name, '|' ORDER BY c DESC, name) AS top_names
      FROM (SELECT *, row_number() OVER (PARTITION BY list_type, rule
                                         ORDER BY c DESC, name) AS r FROM n)
      WHERE r <= {k} GROUP BY ALL)
SELECT v.list_type, v.rule, v.hits, v.messages, coalesce(t.top_names, '') AS top_names
FROM v LEFT JOIN t ON v.list_type IS NOT DISTINCT FROM t.list_type
                  AND v.rule IS NOT DISTINCT FROM t.rule"""


HIT_PROFILE_SQL = _hit_profile_sql()


def screening_run_summary(screened_messages: DataFrame) -> DataFrame:
    """Per run (last reference character): messages, messages with hits,
    hits, distinct entities and the creation time span."""
    msgs = screened_messages.withColumn("run", F.expr("right(reference, 1)"))
    n_hits = F.when(F.col("hits").isNull(), F.lit(0)).otherwise(F.size("hits"))
    per_run = msgs.groupBy("run").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(n_hits > 0, 1)).alias("hit_messages"),
        F.sum(n_hits).cast("bigint").alias("hits"),
        F.min("created").alias("first_created"), F.max("created").alias("last_created"))
    entities = (msgs.select("run", F.explode("hits").alias("h"))
                .groupBy("run").agg(F.count_distinct(F.col("h.entity_id")).alias("entities")))
    return (per_run.join(entities, "run", "left")
            .select("run", "messages", "hit_messages", "hits",
                    F.coalesce(F.col("entities"), F.lit(0)).alias("entities"),
                    "first_created", "last_created"))


SCREENING_RUN_SUMMARY_SQL = """
WITH m AS (SELECT *, right(reference, 1) AS run, coalesce(len(hits), 0) AS n FROM screened_messages),
r AS (SELECT run, count(*) AS messages, count(*) FILTER (WHERE n > 0) AS hit_messages,
             sum(n) AS hits, min(created) AS first_created, max(created) AS last_created
      FROM m GROUP BY run),
e AS (SELECT run, count(DISTINCT h.entity_id) AS entities
      FROM (SELECT run, unnest(hits) AS h FROM m) GROUP BY run)
SELECT r.run, messages, hit_messages, hits, coalesce(entities, 0) AS entities,
       first_created, last_created
FROM r LEFT JOIN e USING (run)"""


def hit_entity_status(screened_messages: DataFrame, watch_entities: DataFrame) -> DataFrame:
    """Hit entities checked against the vendor's current records: absent,
    deleted, inactive or live."""
    hits = (screened_messages.select(F.explode("hits").alias("h"))
            .select(F.col("h.entity_id").alias("entity_id"))
            .filter(F.col("entity_id").isNotNull())
            .groupBy("entity_id").agg(F.count(F.lit(1)).alias("hits")))
    ents = watch_entities.select("entity_id", F.col("deleted").alias("_deleted"),
                                 F.col("status").alias("_status"), F.lit(True).alias("_known"))
    state = (F.when(F.col("_known").isNull(), F.lit("absent"))
             .when(F.col("_deleted") == F.lit(True), F.lit("deleted"))
             .when(F.col("_status") == "Inactive", F.lit("inactive"))
             .otherwise(F.lit("live")))
    return hits.join(ents, "entity_id", "left").select("entity_id", "hits",
                                                       state.alias("entity_state"))


HIT_ENTITY_STATUS_SQL = """
WITH h AS (SELECT x.entity_id, count(*) AS hits
           FROM (SELECT unnest(hits) AS x FROM screened_messages)
           WHERE x.entity_id IS NOT NULL GROUP BY 1)
SELECT h.entity_id, h.hits,
       CASE WHEN e.entity_id IS NULL THEN 'absent' WHEN e.deleted THEN 'deleted'
            WHEN e.status = 'Inactive' THEN 'inactive' ELSE 'live' END AS entity_state
FROM h LEFT JOIN watch_entities e USING (entity_id)"""


# --- jobs over a data folder ------------------------------------------------

def screening_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening_hits(Tables(spark, data_dir).screened_messages)


def hit_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_diff(Tables(spark, data_dir).screened_messages)


def hit_change_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_change_classes(Tables(spark, data_dir).screened_messages)


def hit_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_profile(Tables(spark, data_dir).screened_messages)


def screening_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening_run_summary(Tables(spark, data_dir).screened_messages)


def hit_entity_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hit_entity_status(t.screened_messages, t.watch_entities)
