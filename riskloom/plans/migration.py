"""Customer migration: fold a second bank's customers into the master.

The second bank exports customers (``customer_buffer``), a number mapping
(``customer_mapping``: old number, new number, flag 1 merge / 2 renumber /
3 map to another source number) and its activity history.  The CIF step
decides, per source customer, one of:

* ``UPDATE``  - flag 1 onto an existing master customer (a *shared* customer);
* ``INSERT``  - a new master customer with a fresh key;
* ``UPDATE2`` - flag 1 onto a customer inserted by this same run;
* an exception with a reason (ambiguous mapping, number already in the
  master, number taken by another customer's mapping, duplicate number).

The decision is one DataFrame (``classify_customers``) built from a handful of
equi-joins on customer numbers; the crosswalk and the exception log are two
projections of it, and every later module joins to the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_yyyymmdd, yyyymmdd
from riskloom.functions.text import not_blank
from riskloom.operators.ids import surrogate_key
from riskloom.operators.joins import growing
from riskloom.schemas import CUSTOMER_BUFFER
from riskloom.sources.tables import Tables

NEW_KEY_NAMESPACE = "riskloom-migration"
NEW_KEY_PREFIX = "K"
LEVEL_RANKS = {"H": 3, "M": 2, "L": 1}
DEFAULT_TEMPLATE_ID = "Q07"
ACCOUNT_PREFIX = "MG"
LOOKUP_KEY_WIDTH = 25
REFERENCE_CHANNELS = ["WIRE", "CHK", "CASHIERCHK", "OTHER"]

CROSSWALK_COLUMNS = ["action", "source_key", "new_key", "resolved_no"]
EXCEPTION_COLUMNS = ["source_key", "customer_no", "resolved_no", "reason"]


def latest_buffer(customer_buffer: DataFrame) -> DataFrame:
    """Each source customer's row from its latest export (largest time_key)."""
    order = [F.desc("time_key")] + [F.asc_nulls_first(c) for c in customer_buffer.columns
                                    if c not in ("cif_key", "time_key")]
    w = Window.partitionBy("cif_key").orderBy(*order)
    return customer_buffer.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def valid_mappings(customer_mapping: DataFrame) -> DataFrame:
    """Usable mapping rows: new number and flag present, repeats once,
    old number without trailing spaces."""
    return (customer_mapping.filter(F.col("new_no").isNotNull() & F.col("flag").isNotNull())
            .select(F.rtrim("old_no").alias("old_key"), "new_no", "flag").distinct())


def new_customer_key(source_key: Column) -> Column:
    """Fresh master key for an inserted customer: stable on rerun, distinct per
    source customer, and shaped unlike the master's own keys."""
    return F.concat(F.lit(NEW_KEY_PREFIX), surrogate_key(NEW_KEY_NAMESPACE, source_key))


def classify_customers(customer_buffer: DataFrame, customer_mapping: DataFrame,
                       cust_master: DataFrame) -> DataFrame:
    """One row per source customer with its action, exception reason and keys.

    Columns: source_key, customer_no, resolved_no, action (INSERT, UPDATE,
    UPDATE2 or NULL), reason (ambiguous, shared, in_master, target_taken,
    duplicate_number or NULL) and new_key.
    """
    buf = latest_buffer(customer_buffer).select(
        F.col("cif_key").alias("source_key"), "customer_no",
        F.rtrim("customer_no").alias("_no"))
    maps = valid_mappings(customer_mapping)
    per_no = maps.groupBy("old_key").agg(
        F.count(F.lit(1)).alias("_maps"), F.min("new_no").alias("_new_no"),
        F.min("flag").alias("_flag"))
    # Numbers that some source customer's mapping points at.
    taken = (maps.join(growing(buf.select(F.col("_no").alias("old_key"))), "old_key", "left_semi")
             .select(F.rtrim("new_no").alias("_no")).distinct()
             .withColumn("_taken", F.lit(True)))
    # One master key per number, even if two spellings differ only in
    # trailing spaces.
    master = (cust_master.groupBy(F.rtrim("customer_no").alias("_resolved_key"))
              .agg(F.min("cif_key").alias("_master_key")))

    c = buf.join(growing(per_no), buf["_no"] == per_no["old_key"], "left").drop("old_key")
    mapped = F.col("_maps").isNotNull()
    ambiguous = F.coalesce(F.col("_maps") > 1, F.lit(False))
    c = c.withColumn("resolved_no", F.when(ambiguous, F.lit(None).cast("string"))
                     .when(mapped, F.col("_new_no")).otherwise(F.col("customer_no")))
    c = (c.withColumn("_resolved_key", F.rtrim("resolved_no"))
         .join(growing(master), "_resolved_key", "left")
         .join(growing(taken), "_no", "left"))

    in_master = F.col("_master_key").isNotNull()
    flag1 = F.coalesce(F.col("_flag") == 1, F.lit(False)) & ~ambiguous
    is_update = flag1 & in_master
    pre_reason = (F.when(ambiguous, F.lit("ambiguous"))
                  .when(is_update, F.lit("shared"))
                  .when(in_master, F.lit("in_master"))
                  .when(~mapped & F.coalesce(F.col("_taken"), F.lit(False)), F.lit("target_taken")))
    c = c.withColumn("_pre", pre_reason).withColumn("_update", is_update).withColumn("_flag1", flag1)

    candidate = F.col("_pre").isNull() & ~F.col("_flag1")
    # Candidates compete per resolved number; every other row is its own
    # group, so rows without a number never pile up in one partition.
    compete = F.when(candidate, F.concat(F.lit("#"), F.col("_resolved_key"))).otherwise(
        F.concat(F.lit("\u0000"), F.col("source_key")))
    c = c.withColumn("_cand", candidate).withColumn(
        "_rank", F.when(F.col("_cand"), F.row_number().over(
            Window.partitionBy(compete).orderBy("source_key"))))
    is_insert = F.col("_cand") & (F.col("_rank") == 1)
    c = c.withColumn("_insert", is_insert).withColumn(
        "_insert_key", F.when(is_insert, new_customer_key(F.col("source_key"))))

    # A flag-1 customer whose new number is the resolved number of an insert
    # of this run merges into that insert (UPDATE2).  Both sides share one
    # link key, so a window over it finds the insert's key without joining
    # the classification to itself; rows outside any link keep their own
    # unique key and never form a large group.
    link = (F.when(F.col("_insert"), F.col("_resolved_key"))
            .when(F.col("_flag1") & ~F.col("_update"), F.rtrim("_new_no")))
    c = c.withColumn("_link", F.coalesce(link, F.concat(F.lit("\u0000"), F.col("source_key"))))
    c = c.withColumn("_update2_key", F.when(
        F.col("_flag1") & ~F.col("_update"),
        F.max(F.when(F.col("_insert"), F.col("_insert_key"))).over(Window.partitionBy("_link"))))
    is_update2 = F.col("_flag1") & ~F.col("_update") & F.col("_update2_key").isNotNull()

    action = (F.when(F.col("_update"), F.lit("UPDATE")).when(F.col("_insert"), F.lit("INSERT"))
              .when(is_update2, F.lit("UPDATE2")))
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(
        F.col("_cand") & ~F.col("_insert"), F.lit("duplicate_number"))
    new_key = (F.when(F.col("_update"), F.col("_master_key"))
               .when(F.col("_insert"), F.col("_insert_key"))
               .when(is_update2, F.col("_update2_key")))
    return c.select("source_key", "customer_no", "resolved_no", action.alias("action"),
                    reason.alias("reason"), new_key.alias("new_key"))


def _classify(customer_buffer, customer_mapping, cust_master, classified=None) -> DataFrame:
    """The given classification (e.g. read back from the written crosswalk
    run) or a fresh one."""
    if classified is not None:
        return classified
    return classify_customers(customer_buffer, customer_mapping, cust_master)


def crosswalk(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("action").isNotNull()).select(*CROSSWALK_COLUMNS)


def exceptions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*EXCEPTION_COLUMNS)


def customer_migration_cif(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """The key crosswalk: action, source key, new master key, resolved number."""
    return crosswalk(_classify(customer_buffer, customer_mapping, cust_master, classified))


def migration_exceptions(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Customers the migration sets aside, with the first reason that applies;
    shared (merged) customers are logged here as well."""
    return exceptions(_classify(customer_buffer, customer_mapping, cust_master, classified))


def migration_preview(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Dry run: customers per action, exceptions other than 'shared' included."""
    c = _classify(customer_buffer, customer_mapping, cust_master, classified)
    label = F.when(F.col("action").isNotNull(), F.col("action")).when(
        F.col("reason").isNotNull() & (F.col("reason") != "shared"), F.lit("EXCEPTION"))
    return (c.select(label.alias("action"), "source_key").filter(F.col("action").isNotNull())
            .groupBy("action").agg(F.count_distinct("source_key").alias("customers")))


# Latest export row per source customer; ties on time_key fall back to the
# other columns so the pick is the same in every engine.
_LATEST_ORDER = "time_key DESC, " + ", ".join(
    f"{f.name} ASC NULLS FIRST" for f in CUSTOMER_BUFFER.fields
    if f.name not in ("cif_key", "time_key"))

CLASSIFY_SQL = f"""
buf AS (
  SELECT cif_key AS source_key, customer_no, rtrim(customer_no) AS no FROM customer_buffer
  QUALIFY row_number() OVER (PARTITION BY cif_key ORDER BY {_LATEST_ORDER}) = 1),
maps AS (SELECT DISTINCT rtrim(old_no) AS old_key, new_no, flag FROM customer_mapping
         WHERE new_no IS NOT NULL AND flag IS NOT NULL),
per_no AS (SELECT old_key, count(*) AS n, min(new_no) AS new_no, min(flag) AS flag
           FROM maps GROUP BY old_key),
taken AS (SELECT DISTINCT rtrim(new_no) AS no FROM maps
          WHERE old_key IN (SELECT no FROM buf)),
c0 AS (
  SELECT b.source_key, b.customer_no, b.no, p.n, p.new_no, p.flag,
         CASE WHEN p.n > 1 THEN NULL WHEN p.n IS NOT NULL THEN p.new_no ELSE b.customer_no END
           AS resolved_no
  FROM buf b LEFT JOIN per_no p ON b.no = p.old_key),
c1 AS (
  SELECT c0.*, m.cif_key AS master_key, t.no IS NOT NULL AS is_taken,
         coalesce(c0.n > 1, false) AS ambiguous,
         coalesce(c0.flag = 1, false) AND NOT coalesce(c0.n > 1, false) AS flag1
  FROM c0 LEFT JOIN (SELECT rtrim(customer_no) AS k, min(cif_key) AS cif_key FROM cust_master
                     GROUP BY 1) m ON rtrim(c0.resolved_no) = m.k
          LEFT JOIN taken t ON t.no = c0.no),
c2 AS (
  SELECT *, flag1 AND master_key IS NOT NULL AS is_update,
         CASE WHEN ambiguous THEN 'ambiguous'
              WHEN flag1 AND master_key IS NOT NULL THEN 'shared'
              WHEN master_key IS NOT NULL THEN 'in_master'
              WHEN n IS NULL AND is_taken THEN 'target_taken' END AS pre
  FROM c1),
c3 AS (
  SELECT *, pre IS NULL AND NOT flag1 AS cand,
         CASE WHEN pre IS NULL AND NOT flag1 THEN row_number() OVER (
           PARTITION BY pre IS NULL AND NOT flag1, rtrim(resolved_no) ORDER BY source_key) END AS rk
  FROM c2),
c4 AS (
  SELECT *, cand AND rk = 1 AS is_insert,
         CASE WHEN cand AND rk = 1 THEN
           'K' || upper(md5('{NEW_KEY_NAMESPACE}' || chr(1) || source_key)) END AS insert_key
  FROM c3),
classified AS (
  SELECT c4.source_key, c4.customer_no, c4.resolved_no,
         CASE WHEN is_update THEN 'UPDATE' WHEN is_insert THEN 'INSERT'
              WHEN flag1 AND NOT is_update AND i.insert_key IS NOT NULL THEN 'UPDATE2' END AS action,
         CASE WHEN pre IS NOT NULL THEN pre WHEN cand AND NOT is_insert THEN 'duplicate_number'
              END AS reason,
         CASE WHEN is_update THEN master_key WHEN is_insert THEN c4.insert_key
              WHEN flag1 AND NOT is_update THEN i.insert_key END AS new_key
  FROM c4 LEFT JOIN (SELECT rtrim(resolved_no) AS target_no, insert_key FROM c4 WHERE is_insert) i
    ON rtrim(c4.new_no) = i.target_no),
xwalk AS (SELECT action, source_key, new_key, resolved_no FROM classified
          WHERE action IS NOT NULL)"""

CUSTOMER_MIGRATION_CIF_SQL = f"WITH {CLASSIFY_SQL}\nSELECT * FROM xwalk"
MIGRATION_EXCEPTIONS_SQL = f"""WITH {CLASSIFY_SQL}
SELECT source_key, customer_no, resolved_no, reason FROM classified WHERE reason IS NOT NULL"""
MIGRATION_PREVIEW_SQL = f"""WITH {CLASSIFY_SQL}
SELECT action, count(DISTINCT source_key) AS customers FROM (
  SELECT CASE WHEN action IS NOT NULL THEN action
              WHEN reason IS NOT NULL AND reason <> 'shared' THEN 'EXCEPTION' END AS action,
         source_key FROM classified)
WHERE action IS NOT NULL GROUP BY action"""


# --- loads for inserted customers -------------------------------------------

def _inserted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("action") == "INSERT")


def customer_profile_load(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Profile rows of inserted customers under their new key; the number is
    the resolved one and the opening date is parsed (NULL when invalid)."""
    ins = _inserted(_classify(customer_buffer, customer_mapping, cust_master, classified))
    buf = latest_buffer(customer_buffer)
    return (ins.select("source_key", "new_key", "resolved_no")
            .join(growing(buf), ins["source_key"] == buf["cif_key"])
            .select("source_key", "new_key", F.col("resolved_no").alias("customer_no"), "name",
                    "native_name", "customer_type", "status", "segment", "nationality_1",
                    parse_yyyymmdd("opened").alias("opened")))


CUSTOMER_PROFILE_LOAD_SQL = f"""WITH {CLASSIFY_SQL},
lb AS (SELECT * FROM customer_buffer
       QUALIFY row_number() OVER (PARTITION BY cif_key ORDER BY {_LATEST_ORDER}) = 1)
SELECT x.source_key, x.new_key, x.resolved_no AS customer_no, b.name, b.native_name,
       b.customer_type, b.status, b.segment, b.nationality_1,
       CASE WHEN regexp_full_match(b.opened, '[0-9]{{8}}')
            THEN CAST(try_strptime(b.opened, '%Y%m%d') AS DATE) END AS opened
FROM xwalk x JOIN lb b ON x.source_key = b.cif_key WHERE x.action = 'INSERT'"""


def split_codes(col) -> Column:
    """Pipe-separated code list as trimmed, non-empty codes."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), r"\|"), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def product_purpose_codes(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Bridge rows (source key, product or purpose, code) of inserted customers."""
    ins = _inserted(_classify(customer_buffer, customer_mapping, cust_master, classified))
    buf = latest_buffer(customer_buffer)
    rows = ins.select("source_key").join(growing(buf), ins["source_key"] == buf["cif_key"])
    kinds = F.array(
        F.struct(F.lit("product").alias("kind"), split_codes(F.col("product_codes")).alias("codes")),
        F.struct(F.lit("purpose").alias("kind"), split_codes(F.col("purpose_codes")).alias("codes")))
    return (rows.select("source_key", F.explode(kinds).alias("k"))
            .select("source_key", F.col("k.kind").alias("kind"),
                    F.explode("k.codes").alias("code"))
            .distinct())


PRODUCT_PURPOSE_CODES_SQL = f"""WITH {CLASSIFY_SQL},
lb AS (SELECT * FROM customer_buffer
       QUALIFY row_number() OVER (PARTITION BY cif_key ORDER BY {_LATEST_ORDER}) = 1),
r AS (SELECT x.source_key, b.product_codes, b.purpose_codes
      FROM xwalk x JOIN lb b ON x.source_key = b.cif_key WHERE x.action = 'INSERT')
SELECT DISTINCT source_key, kind, code FROM (
  SELECT source_key, 'product' AS kind, trim(unnest(string_split(product_codes, '|'))) AS code FROM r
  UNION ALL
  SELECT source_key, 'purpose', trim(unnest(string_split(purpose_codes, '|'))) FROM r)
WHERE code IS NOT NULL AND code <> ''"""


def customer_key_registry(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Resolved number to new internal key for inserted customers whose
    number the master does not know yet."""
    ins = _inserted(_classify(customer_buffer, customer_mapping, cust_master, classified))
    known = cust_master.select(F.rtrim("customer_no").alias("_k"))
    return (ins.join(growing(known), F.rtrim(ins["resolved_no"]) == known["_k"], "left_anti")
            .select("resolved_no", "new_key", "source_key"))


CUSTOMER_KEY_REGISTRY_SQL = f"""WITH {CLASSIFY_SQL}
SELECT resolved_no, new_key, source_key FROM xwalk
WHERE action = 'INSERT'
  AND rtrim(resolved_no) NOT IN (SELECT rtrim(customer_no) FROM cust_master)"""


# --- merges into shared customers ------------------------------------------

def level_rank(col) -> Column:
    c = F.upper(F.trim(col))
    expr = F.lit(0)
    for level, rank in LEVEL_RANKS.items():
        expr = F.when(c == level, F.lit(rank)).otherwise(expr)
    return expr


def rank_level(rank_col) -> Column:
    expr = F.lit(None).cast("string")
    for level, rank in LEVEL_RANKS.items():
        expr = F.when(rank_col == rank, F.lit(level)).otherwise(expr)
    return expr


def any_true(*cols) -> Column:
    """Three-valued 'any': true if any is true, NULL if all are NULL, else false."""
    truth = F.lit(False)
    all_null = F.lit(True)
    for c in cols:
        truth = truth | F.coalesce(c, F.lit(False))
        all_null = all_null & c.isNull()
    return F.when(truth, F.lit(True)).when(all_null, F.lit(None).cast("boolean")).otherwise(F.lit(False))


def update_sources(classified: DataFrame, customer_buffer: DataFrame) -> DataFrame:
    """Each shared master customer with the latest buffer rows that merge into it."""
    upd = classified.filter(F.col("action") == "UPDATE").select(
        "source_key", F.col("new_key").alias("target_key"))
    buf = latest_buffer(customer_buffer)
    return upd.join(growing(buf), upd["source_key"] == buf["cif_key"]).drop("cif_key")


def source_rollup(sources: DataFrame) -> DataFrame:
    """Per target: highest source level and score, flag and bit unions,
    earliest valid review date, any yes answer."""
    return sources.groupBy("target_key").agg(
        F.max(level_rank(F.col("risk_level"))).alias("src_rank"),
        F.max("risk_score").alias("src_score"),
        F.bool_or("report_filed").alias("src_report_filed"),
        F.bool_or("complex_structure").alias("src_complex"),
        F.bool_or("warn_restrict").alias("src_warn"),
        F.bool_or("bearer_shares").alias("src_bearer"),
        F.bit_or(F.coalesce(F.col("screening_bits"), F.lit(0))).alias("src_bits"),
        F.bool_or("answer").alias("src_answer"),
        F.min(parse_yyyymmdd("review_date")).alias("src_review_date"))


def shared_customers(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Source roll-up joined with the master's current values per target."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    rolled = source_rollup(update_sources(classified, customer_buffer))
    return rolled.join(growing(cust_master), rolled["target_key"] == cust_master["cif_key"])


def rollup_exprs() -> dict:
    """Merged risk values of a target from its master row and source roll-up."""
    m_rank = level_rank(F.col("risk_level"))
    raised = F.col("src_rank") > m_rank
    score = (F.when(raised, F.col("src_score"))
             .when(F.col("src_rank") == m_rank, F.greatest(F.col("risk_score"), F.col("src_score")))
             .otherwise(F.col("risk_score")))
    return {
        "risk_level": F.when(raised, rank_level(F.col("src_rank"))).otherwise(F.col("risk_level")),
        "risk_score": score.cast("decimal(20,2)"),
        "report_filed": any_true(F.col("report_filed"), F.col("src_report_filed")),
        "complex_structure": any_true(F.col("complex_structure"), F.col("src_complex")),
        "warn_restrict": any_true(F.col("src_warn")),
        "level_raised": raised,
    }


def flag_exprs() -> dict:
    """Merged screening bits (OR, NULL as 0) and bearer-share flag of a target."""
    return {
        "screening_bits": F.coalesce(F.col("screening_bits"), F.lit(0)).bitwiseOR(F.col("src_bits")),
        "bearer_shares": any_true(F.col("bearer_shares"), F.col("src_bearer")),
    }


def _rollup_columns() -> list[Column]:
    return [F.col("cif_key")] + [c.alias(n) for n, c in rollup_exprs().items()]


def risk_rollup_merge(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Merged risk of each shared customer: a higher source level wins with
    its score, an equal level keeps the higher score, flags combine
    three-valued."""
    return shared_customers(customer_buffer, customer_mapping, cust_master, classified).select(*_rollup_columns())


def _flag_columns() -> list[Column]:
    return [F.col("cif_key")] + [c.alias(n) for n, c in flag_exprs().items()]


def screening_flag_merge(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Screening bits OR-ed over the master and its sources (NULL as 0) and
    the bearer-share flag combined three-valued."""
    return shared_customers(customer_buffer, customer_mapping, cust_master, classified).select(*_flag_columns())


CHANGE_COLUMNS = ["risk_level", "risk_score", "report_filed", "complex_structure",
                  "screening_bits", "bearer_shares"]


def risk_change_set(customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Risk attributes a merge changed, per shared customer (NULL where unchanged)."""
    shared = shared_customers(customer_buffer, customer_mapping, cust_master, classified)
    new = shared.select(*_rollup_columns(), *_flag_columns()[1:])
    old = cust_master.select("cif_key", *[F.col(c).alias("old_" + c) for c in CHANGE_COLUMNS])
    j = new.join(growing(old), "cif_key")
    changed = [~F.col(c).eqNullSafe(F.col("old_" + c)) for c in CHANGE_COLUMNS]
    any_change = changed[0]
    for ch in changed[1:]:
        any_change = any_change | ch
    return j.filter(any_change).select(
        "cif_key", *[F.when(ch, F.col(c)).alias(c) for c, ch in zip(CHANGE_COLUMNS, changed)])


def questionnaire_answer_merge(customer_buffer, customer_mapping, cust_master,
                               template_id: str = DEFAULT_TEMPLATE_ID,
        classified: DataFrame | None = None) -> DataFrame:
    """A yes answer for each shared customer with at least one yes source."""
    shared = shared_customers(customer_buffer, customer_mapping, cust_master, classified)
    return shared.filter(F.col("src_answer") == F.lit(True)).select(
        "cif_key", F.lit(template_id).alias("template_id"), F.lit(True).alias("answer"))


def review_seed(customer_buffer, customer_mapping, cust_master, review_schedule,
        classified: DataFrame | None = None) -> DataFrame:
    """A pending review for shared customers without one, dated by the
    earliest valid source review date."""
    shared = shared_customers(customer_buffer, customer_mapping, cust_master, classified)
    pending = review_schedule.filter(F.col("status") == "P").select("cif_key")
    return (shared.join(growing(pending), "cif_key", "left_anti")
            .filter(F.col("src_review_date").isNotNull())
            .select("cif_key", F.col("src_review_date").alias("review_date")))


def review_advance(customer_buffer, customer_mapping, cust_master, review_schedule,
        classified: DataFrame | None = None) -> DataFrame:
    """Shared customers whose riskier source has an earlier review: how many
    pending reviews are superseded and the new review date."""
    shared = shared_customers(customer_buffer, customer_mapping, cust_master, classified)
    pending = (review_schedule.filter(F.col("status") == "P").groupBy("cif_key")
               .agg(F.count(F.lit(1)).cast("int").alias("superseded"),
                    F.min("review_date").alias("_first_pending")))
    j = shared.join(growing(pending), "cif_key")
    return (j.filter((F.col("src_rank") > level_rank(F.col("risk_level")))
                     & (F.col("src_review_date") < F.to_date("_first_pending")))
            .select("cif_key", "superseded", F.col("src_review_date").alias("new_review_date")))


_SHARED_SQL = f"""WITH {CLASSIFY_SQL},
lb AS (SELECT * FROM customer_buffer
       QUALIFY row_number() OVER (PARTITION BY cif_key ORDER BY {_LATEST_ORDER}) = 1),
src AS (SELECT x.new_key AS target_key, b.* FROM xwalk x JOIN lb b ON x.source_key = b.cif_key
        WHERE x.action = 'UPDATE'),
roll AS (
  SELECT target_key,
         max(CASE upper(trim(risk_level)) WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END)
           AS src_rank,
         max(risk_score) AS src_score, bool_or(report_filed) AS src_report_filed,
         bool_or(complex_structure) AS src_complex, bool_or(warn_restrict) AS src_warn,
         bool_or(bearer_shares) AS src_bearer, bit_or(coalesce(screening_bits, 0)) AS src_bits,
         bool_or(answer) AS src_answer,
         min(CASE WHEN regexp_full_match(review_date, '[0-9]{{8}}')
                  THEN CAST(try_strptime(review_date, '%Y%m%d') AS DATE) END) AS src_review_date
  FROM src GROUP BY target_key),
sh AS (
  SELECT m.*, r.*,
         CASE upper(trim(m.risk_level)) WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END
           AS m_rank
  FROM roll r JOIN cust_master m ON r.target_key = m.cif_key),
merged AS (
  SELECT cif_key,
         CASE WHEN src_rank > m_rank THEN CASE src_rank WHEN 3 THEN 'H' WHEN 2 THEN 'M'
                                                        WHEN 1 THEN 'L' END
              ELSE risk_level END AS new_level,
         CAST(CASE WHEN src_rank > m_rank THEN src_score
                   WHEN src_rank = m_rank THEN greatest(risk_score, src_score)
                   ELSE risk_score END AS DECIMAL(20, 2)) AS new_score,
         CASE WHEN coalesce(report_filed, false) OR coalesce(src_report_filed, false) THEN true
              WHEN report_filed IS NULL AND src_report_filed IS NULL THEN NULL ELSE false END
           AS new_report_filed,
         CASE WHEN coalesce(complex_structure, false) OR coalesce(src_complex, false) THEN true
              WHEN complex_structure IS NULL AND src_complex IS NULL THEN NULL ELSE false END
           AS new_complex,
         src_warn AS new_warn, src_rank > m_rank AS level_raised,
         coalesce(screening_bits, 0) | src_bits AS new_bits,
         CASE WHEN coalesce(bearer_shares, false) OR coalesce(src_bearer, false) THEN true
              WHEN bearer_shares IS NULL AND src_bearer IS NULL THEN NULL ELSE false END
           AS new_bearer
  FROM sh)"""

RISK_ROLLUP_MERGE_SQL = _SHARED_SQL + """
SELECT cif_key, new_level AS risk_level, new_score AS risk_score,
       new_report_filed AS report_filed, new_complex AS complex_structure,
       new_warn AS warn_restrict, level_raised
FROM merged"""

SCREENING_FLAG_MERGE_SQL = _SHARED_SQL + """
SELECT cif_key, new_bits AS screening_bits, new_bearer AS bearer_shares FROM merged"""

RISK_CHANGE_SET_SQL = _SHARED_SQL + """
SELECT n.cif_key,
       CASE WHEN n.new_level IS DISTINCT FROM m.risk_level THEN n.new_level END AS risk_level,
       CASE WHEN n.new_score IS DISTINCT FROM m.risk_score THEN n.new_score END AS risk_score,
       CASE WHEN n.new_report_filed IS DISTINCT FROM m.report_filed THEN n.new_report_filed END
         AS report_filed,
       CASE WHEN n.new_complex IS DISTINCT FROM m.complex_structure THEN n.new_complex END
         AS complex_structure,
       CASE WHEN n.new_bits IS DISTINCT FROM m.screening_bits THEN n.new_bits END AS screening_bits,
       CASE WHEN n.new_bearer IS DISTINCT FROM m.bearer_shares THEN n.new_bearer END AS bearer_shares
FROM merged n JOIN cust_master m USING (cif_key)
WHERE n.new_level IS DISTINCT FROM m.risk_level OR n.new_score IS DISTINCT FROM m.risk_score
   OR n.new_report_filed IS DISTINCT FROM m.report_filed
   OR n.new_complex IS DISTINCT FROM m.complex_structure
   OR n.new_bits IS DISTINCT FROM m.screening_bits OR n.new_bearer IS DISTINCT FROM m.bearer_shares"""

QUESTIONNAIRE_ANSWER_MERGE_SQL = _SHARED_SQL + """
SELECT cif_key, 'Q07' AS template_id, true AS answer FROM sh WHERE src_answer"""

REVIEW_SEED_SQL = _SHARED_SQL + """
SELECT cif_key, src_review_date AS review_date FROM sh
WHERE src_review_date IS NOT NULL
  AND cif_key NOT IN (SELECT cif_key FROM review_schedule WHERE status = 'P')"""

REVIEW_ADVANCE_SQL = _SHARED_SQL + """
SELECT sh.cif_key, CAST(p.n AS INTEGER) AS superseded, sh.src_review_date AS new_review_date
FROM sh JOIN (SELECT cif_key, count(*) AS n, min(review_date) AS first_pending
              FROM review_schedule WHERE status = 'P' GROUP BY cif_key) p USING (cif_key)
WHERE sh.src_rank > sh.m_rank AND sh.src_review_date < CAST(p.first_pending AS DATE)"""


# --- history loads -----------------------------------------------------------

def account_key_mapping(history_buffer: DataFrame, prefix: str = ACCOUNT_PREFIX) -> DataFrame:
    """Final account keys of the migrated bank: the zero-padded lookup key and
    the prefixed key used when no account mapping exists."""
    keys = (history_buffer.filter(F.col("row_type").isin("A", "T") & not_blank("account_key"))
            .select("account_key").distinct())
    return keys.select("account_key", *_key_columns(prefix))


def _key_columns(prefix: str):
    k = F.col("account_key")
    lookup = F.when(F.length(k) < LOOKUP_KEY_WIDTH, F.lpad(k, LOOKUP_KEY_WIDTH, "0")).otherwise(k)
    return [lookup.alias("lookup_key"), F.concat(F.lit(prefix), k).alias("final_key")]


ACCOUNT_KEY_MAPPING_SQL = """
SELECT account_key,
       CASE WHEN length(account_key) < 25 THEN lpad(account_key, 25, '0') ELSE account_key END
         AS lookup_key,
       'MG' || account_key AS final_key
FROM (SELECT DISTINCT account_key FROM history_buffer
      WHERE row_type IN ('A', 'T') AND account_key IS NOT NULL AND trim(account_key) <> '')"""


def _migrated_history(history_buffer: DataFrame, classified: DataFrame, row_type: str) -> DataFrame:
    xw = crosswalk(classified).select(F.col("source_key"), F.col("new_key").alias("target_key"))
    rows = history_buffer.filter(F.col("row_type") == row_type)
    return rows.join(growing(xw), rows["cif_key"] == xw["source_key"])


def monthly_fact_load(history_buffer, customer_buffer, customer_mapping, cust_master,
        classified: DataFrame | None = None) -> DataFrame:
    """Monthly channel totals of migrated customers under their master key;
    every input row is kept (existing target months would be skipped)."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    return _migrated_history(history_buffer, classified, "M").select(
        "source_key", "target_key", "channel", "month", "total_amt", "txn_count",
        "credit_amt", "debit_amt")


def account_summary_load(history_buffer, customer_buffer, customer_mapping, cust_master,
                         prefix: str = ACCOUNT_PREFIX,
        classified: DataFrame | None = None) -> DataFrame:
    """Monthly per-account summaries of migrated customers under final keys."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    rows = _migrated_history(history_buffer, classified, "A").filter(not_blank("account_key"))
    return rows.select("source_key", "target_key", "channel", "month",
                       _key_columns(prefix)[1], "total_amt", "txn_count")


def transaction_load(history_buffer, customer_buffer, customer_mapping, cust_master,
                     prefix: str = ACCOUNT_PREFIX,
        classified: DataFrame | None = None) -> DataFrame:
    """Transactions of migrated customers keyed by customer, final account
    and reference (wire, cheque, other) or date (all other channels)."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    rows = _migrated_history(history_buffer, classified, "T").filter(not_blank("account_key"))
    txn_key = F.when(F.col("channel").isin(*REFERENCE_CHANNELS), F.col("reference")).otherwise(
        yyyymmdd("txn_date"))
    return rows.select("source_key", "target_key", "channel", _key_columns(prefix)[1],
                       txn_key.alias("txn_key"), "total_amt", "credit_amt", "debit_amt")


def account_crosswalk(history_buffer, customer_buffer, customer_mapping, cust_master,
                      prefix: str = ACCOUNT_PREFIX,
        classified: DataFrame | None = None) -> DataFrame:
    """Old and new customer and account keys, labelled new, shared or unmatched."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    xw = crosswalk(classified).select(F.col("source_key").alias("_sk"), "new_key", "action")
    accts = (history_buffer.filter(F.col("row_type").isin("A", "T") & not_blank("account_key"))
             .select(F.col("cif_key").alias("source_key"), "account_key").distinct())
    label = (F.when(F.col("action") == "INSERT", F.lit("new"))
             .when(F.col("action").isin("UPDATE", "UPDATE2"), F.lit("shared"))
             .otherwise(F.lit("unmatched")))
    return (accts.join(growing(xw), accts["source_key"] == xw["_sk"], "left")
            .select("source_key", "account_key", _key_columns(prefix)[1], "new_key",
                    label.alias("label")))


_HISTORY_SQL = f"WITH {CLASSIFY_SQL}"

MONTHLY_FACT_LOAD_SQL = _HISTORY_SQL + """
SELECT x.source_key, x.new_key AS target_key, h.channel, h.month, h.total_amt, h.txn_count,
       h.credit_amt, h.debit_amt
FROM history_buffer h JOIN xwalk x ON h.cif_key = x.source_key WHERE h.row_type = 'M'"""

ACCOUNT_SUMMARY_LOAD_SQL = _HISTORY_SQL + """
SELECT x.source_key, x.new_key AS target_key, h.channel, h.month, 'MG' || h.account_key AS final_key,
       h.total_amt, h.txn_count
FROM history_buffer h JOIN xwalk x ON h.cif_key = x.source_key
WHERE h.row_type = 'A' AND h.account_key IS NOT NULL AND trim(h.account_key) <> ''"""

TRANSACTION_LOAD_SQL = _HISTORY_SQL + """
SELECT x.source_key, x.new_key AS target_key, h.channel, 'MG' || h.account_key AS final_key,
       CASE WHEN h.channel IN ('WIRE', 'CHK', 'CASHIERCHK', 'OTHER') THEN h.reference
            ELSE strftime(h.txn_date, '%Y%m%d') END AS txn_key,
       h.total_amt, h.credit_amt, h.debit_amt
FROM history_buffer h JOIN xwalk x ON h.cif_key = x.source_key
WHERE h.row_type = 'T' AND h.account_key IS NOT NULL AND trim(h.account_key) <> ''"""

ACCOUNT_CROSSWALK_SQL = _HISTORY_SQL + """
SELECT a.source_key, a.account_key, 'MG' || a.account_key AS final_key, x.new_key,
       CASE WHEN x.action = 'INSERT' THEN 'new' WHEN x.action IN ('UPDATE', 'UPDATE2') THEN 'shared'
            ELSE 'unmatched' END AS label
FROM (SELECT DISTINCT cif_key AS source_key, account_key FROM history_buffer
      WHERE row_type IN ('A', 'T') AND account_key IS NOT NULL AND trim(account_key) <> '') a
LEFT JOIN xwalk x USING (source_key)"""


def write_channel_tables(rows: DataFrame, out_dir: str, by_month: bool = True,
                         mode: str = "append") -> None:
    """Write one table per channel (a ``channel=`` folder each), partitioned
    by month where the target is monthly."""
    parts = ["channel", "month"] if by_month else ["channel"]
    rows.write.mode(mode).partitionBy(*parts).parquet(out_dir)


# --- spot checks -------------------------------------------------------------

def migration_sample(customer_buffer, customer_mapping, cust_master, seed: int = 42,
        classified: DataFrame | None = None) -> DataFrame:
    """One randomly chosen customer per (type, action, risk level) stratum of
    inserted and shared customers, with the stratum size; the same seed gives
    the same choice."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    pop = (classified.filter(F.col("action").isin("INSERT", "UPDATE"))
           .join(growing(latest_buffer(customer_buffer).select(
               F.col("cif_key").alias("source_key"), "customer_type", "risk_level")), "source_key"))
    strata = ["customer_type", "action", "risk_level"]
    draw = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("source_key")))
    # An aggregate, not a window: each stratum is reduced map-side to its
    # size and its smallest draw, so a very large stratum never lands whole
    # in one task.
    return (pop.groupBy(*strata)
            .agg(F.min(F.struct(draw.alias("d"), F.col("source_key").alias("k"))).alias("_pick"),
                 F.count(F.lit(1)).alias("stratum_size"))
            .select(*strata, F.col("_pick.k").alias("source_key"), "stratum_size"))


def stratum_counts_sql() -> str:
    return f"""WITH {CLASSIFY_SQL},
lb AS (SELECT * FROM customer_buffer
       QUALIFY row_number() OVER (PARTITION BY cif_key ORDER BY {_LATEST_ORDER}) = 1)
SELECT b.customer_type, x.action, b.risk_level, count(*) AS stratum_size
FROM xwalk x JOIN lb b ON x.source_key = b.cif_key
WHERE x.action IN ('INSERT', 'UPDATE') GROUP BY ALL"""


# --- jobs over a data folder ------------------------------------------------

def _mig(spark, data_dir):
    t = Tables(spark, data_dir)
    return t, (t.customer_buffer, t.customer_mapping, t.cust_master)


def customer_migration_cif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_migration_cif(*_mig(spark, data_dir)[1])


def migration_exceptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_exceptions(*_mig(spark, data_dir)[1])


def migration_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_preview(*_mig(spark, data_dir)[1])


def customer_profile_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile_load(*_mig(spark, data_dir)[1])


def product_purpose_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_purpose_codes(*_mig(spark, data_dir)[1])


def customer_key_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_key_registry(*_mig(spark, data_dir)[1])


def risk_rollup_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_rollup_merge(*_mig(spark, data_dir)[1])


def screening_flag_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening_flag_merge(*_mig(spark, data_dir)[1])


def risk_change_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_change_set(*_mig(spark, data_dir)[1])


def questionnaire_answer_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return questionnaire_answer_merge(*_mig(spark, data_dir)[1])


def review_seed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return review_seed(*args, t.review_schedule)


def review_advance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return review_advance(*args, t.review_schedule)


def account_key_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_key_mapping(Tables(spark, data_dir).history_buffer)


def monthly_fact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return monthly_fact_load(t.history_buffer, *args)


def account_summary_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return account_summary_load(t.history_buffer, *args)


def transaction_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return transaction_load(t.history_buffer, *args)


def account_crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t, args = _mig(spark, data_dir)
    return account_crosswalk(t.history_buffer, *args)


def migration_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_sample(*_mig(spark, data_dir)[1])


# --- accounts and expected activity ---------------------------------------------

ACTIVITY_MEASURES = ["expected_txn_amt", "expected_month_amt", "expected_month_count"]
DIRECTIONS = [("in", "credit"), ("out", "debit")]


def expected_activity(history_buffer: DataFrame) -> DataFrame:
    """Expected activity per account, channel and direction from the monthly
    per-account history: the average transaction amount, the average monthly
    amount and the average monthly count.  Long format; ``expected_activity_wide``
    pivots it to one row per account."""
    rows = history_buffer.filter((F.col("row_type") == "A") & not_blank("account_key"))
    parts = []
    for direction, side in DIRECTIONS:
        per = rows.groupBy("account_key", "channel").agg(
            F.count_distinct("month").alias("_months"),
            F.sum(f"{side}_amt").alias("_amt"), F.sum(f"{side}_count").alias("_cnt"))
        parts.append(per.select(
            "account_key", "channel", F.lit(direction).alias("direction"),
            F.when(F.col("_cnt") > 0, F.col("_amt") / F.col("_cnt")).cast("decimal(24,2)")
            .alias("expected_txn_amt"),
            (F.col("_amt") / F.col("_months")).cast("decimal(24,2)").alias("expected_month_amt"),
            (F.col("_cnt") / F.col("_months")).cast("decimal(18,2)").alias("expected_month_count")))
    return parts[0].unionByName(parts[1])


def expected_activity_wide(activity: DataFrame) -> DataFrame:
    """One row per account with a column per (measure, channel, direction):
    12 channels x 2 directions x 3 measures = 72 columns.  The pivot values
    are listed, so Spark needs no extra pass to discover them."""
    from riskloom.schemas import MONTHLY_CHANNELS
    keys = [f"{c}_{d}" for c in MONTHLY_CHANNELS for d, _ in DIRECTIONS]
    return (activity.withColumn("_k", F.concat_ws("_", "channel", "direction"))
            .groupBy("account_key").pivot("_k", keys)
            .agg(*[F.first(m).alias(m) for m in ACTIVITY_MEASURES]))


def load_accounts(accounts: DataFrame, key_map: DataFrame, target: DataFrame,
                  customer_buffer, customer_mapping, cust_master,
                  classified: DataFrame | None = None) -> DataFrame:
    """Accounts of inserted customers under their final key and new customer
    key, insert-only on (final key, application).  An account whose final
    key equals any source account key is skipped and reported with
    ``skipped`` true (with no prefix and no account mapping, every account
    would be skipped)."""
    classified = _classify(customer_buffer, customer_mapping, cust_master, classified)
    ins = classified.filter(F.col("action") == "INSERT").select(
        F.col("source_key").alias("cif_key"), "new_key")
    source_keys = accounts.select(F.col("account_key").alias("final_key")).distinct() \
        .withColumn("_clash", F.lit(True))
    rows = (accounts.join(growing(ins), "cif_key")
            .join(growing(key_map.select("account_key", "final_key")), "account_key")
            .join(growing(source_keys), "final_key", "left")
            .withColumn("skipped", F.coalesce(F.col("_clash"), F.lit(False))).drop("_clash"))
    present = target.select(F.col("account_key").alias("final_key"), "application")
    return rows.join(growing(present), ["final_key", "application"], "left_anti")


def expected_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_activity(Tables(spark, data_dir).history_buffer)
