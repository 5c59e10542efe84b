"""Watchlist jobs: derive the bank's screening lists from the sanctions vendor
feed and keep them in sync.

The vendor feed has one row per entity with its child records nested as
arrays (addresses, identifiers, dates, categories, programme references) and
a separate, much larger name table.  Every per-entity rule here is evaluated
with higher-order functions on the entity row itself, so it needs no shuffle;
only the name table is grouped and joined, by entity id.

A list sync is one join of the list group's current entries with the source
rows.  The same joined rows give the group's next state and its audit trail.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_to_local, with_birth_date, yyyymmdd
from riskloom.functions.text import is_blank, name_key, not_blank, row_digest
from riskloom.operators.ids import assign_ids
from riskloom.operators.publish import publish, read_latest
from riskloom.schemas import LIST_ENTRIES
from riskloom.session import materialize
from riskloom.sources.tables import Tables

PRIMARY_GROUP = 11
OWNERSHIP_GROUP = 12
IDENTIFIER_GROUP = 13
JURISDICTION_GROUP = 14
DECEASED_GROUP = 15

# Category texts that mark majority ownership or control by a sanctioned
# party: four for Regime A and four for Union B.  Two of them are written with
# an en dash in the vendor feed; they must be matched exactly as written.
OWNERSHIP_CATEGORIES = [
    "Regime A Related - Majority Owned",
    "Regime A Related – Control",
    "Regime A - Regional Related - Majority Owned",
    "Regime A - Regional Related - Control",
    "Union B Related - Majority Owned",
    "Union B Related - Control",
    "Union B - Regional Related - Majority Owned",
    "Union B - Regional Related – Control",
]
SANCTIONS_CATEGORY2 = "Sanctions Lists"
DEFAULT_PATTERN = "Eastern Finance Ministry"
DEFAULT_NOTICE = "See the vendor record for further information"
OTHER_ID_TYPE = "09"
BIRTH_DATE_TYPE = "Date of Birth"
EXCLUDED_SUBTYPE = "OSN"
DEFAULT_AS_OF = "2026-11-15 12:00:00"
REFERENCE_NOTICE_LENGTH = 400


def _ts(value) -> F.Column:
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def _sql_text_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# --- name selection and entity enrichment ----------------------------------

def primary_name_selection(watch_names: DataFrame, strength_mask: int | None = 3) -> DataFrame:
    """Primary vendor names, one row per (entity, name key).

    A name is primary when property bit 1 is set; with a strength mask it must
    also carry one of the masked strength bits.  The name key is upper case
    without trailing spaces; the smallest spelling and the latest date win.
    """
    cond = F.col("property_bits").bitwiseAND(1) == 1
    if strength_mask is not None:
        cond = cond & (F.col("strength_bits").bitwiseAND(strength_mask) != 0)
    return (watch_names.filter(cond)
            .groupBy("entity_id", name_key("name").alias("_key"))
            .agg(F.min("name").alias("name"), F.max("updated").alias("updated"))
            .select("entity_id", "name", "updated"))


def _primary_names_sql(strength_mask: int | None) -> str:
    cond = "(property_bits & 1) = 1"
    if strength_mask is not None:
        cond += f" AND (strength_bits & {strength_mask}) <> 0"
    return f"""
SELECT entity_id, min(name) AS name, max(updated) AS updated
FROM watch_names WHERE {cond}
GROUP BY entity_id, upper(rtrim(name))"""


PRIMARY_NAME_SELECTION_SQL = _primary_names_sql(3)


def entity_details(watch_entities: DataFrame) -> DataFrame:
    """Per entity: first live address, identifier and birth date, and gender.

    "First" is the live child record with the smallest id; ``array_min`` on the
    filtered child array picks it because the id is the struct's first field.
    The picked records are projected first and their fields read in a second
    projection, so each child array is filtered once per row.
    """
    def live(c):
        return F.filter(c, lambda x: x["deleted"] == F.lit(False))

    picked = watch_entities.select(
        "entity_id", "gender", "deleted",
        F.array_min(live("addresses")).alias("_addr"),
        F.array_min(live("identifiers")).alias("_ident"),
        F.array_min(F.filter("dates", lambda x: (x["deleted"] == F.lit(False))
                             & (x["date_type"] == BIRTH_DATE_TYPE))).alias("_dob"))
    gender = (F.when(F.col("deleted") == F.lit(True), F.lit(None).cast("string"))
              .when(F.col("gender") == "Male", F.lit("M"))
              .when(F.col("gender") == "Female", F.lit("F")))
    dated = with_birth_date(picked, F.col("_dob.day"), F.col("_dob.month"), F.col("_dob.year"))
    return dated.select(
        "entity_id",
        F.col("_addr.address").alias("address"),
        F.substring("_addr.city", 1, 100).alias("city"),
        F.substring("_addr.country", 1, 100).alias("country"),
        F.when(not_blank(F.col("_ident.id_type")), F.lit(OTHER_ID_TYPE)).alias("id_type"),
        F.substring("_ident.id_number", 1, 44).alias("id_number"),
        "dob", gender.alias("gender"),
    )


ENRICHED_COLUMNS = ["entity_id", "name", "updated", "address", "city", "country", "id_type",
                    "id_number", "dob", "gender"]


def enrich(names: DataFrame, watch_entities: DataFrame) -> DataFrame:
    """Attach entity details to selected names (names without an entity keep NULLs)."""
    return names.join(entity_details(watch_entities), "entity_id", "left").select(*ENRICHED_COLUMNS)


def entity_enrichment(watch_names: DataFrame, watch_entities: DataFrame,
                      strength_mask: int | None = 3) -> DataFrame:
    """Primary names with the first live address, identifier, birth date and gender."""
    return enrich(primary_name_selection(watch_names, strength_mask), watch_entities)


_BIRTH_DATE_SQL = """
CASE WHEN {d}.day IS NULL OR {d}.month IS NULL THEN {d}.year
     WHEN regexp_full_match(trim({d}.year), '[0-9]{{4}}')
      AND regexp_full_match(trim({d}.day), '[0-9]{{1,2}}') THEN
       strftime(try_strptime(trim({d}.year)
         || lpad(CAST(CASE WHEN regexp_full_match(trim({d}.month), '[0-9]{{1,2}}')
                           THEN CAST(trim({d}.month) AS INTEGER)
                           ELSE coalesce(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL',
                                 'AUG','SEP','OCT','NOV','DEC'], upper(trim({d}.month))), 0) END
                 AS VARCHAR), 2, '0')
         || lpad(trim({d}.day), 2, '0'), '%Y%m%d'), '%Y%m%d')
END"""


def _enrichment_sql(strength_mask: int | None, with_id_type: bool = True) -> str:
    id_type = ("CASE WHEN i.id_type IS NOT NULL AND trim(i.id_type) <> '' THEN '09' END AS id_type,"
               if with_id_type else "")
    return f"""
WITH names AS ({_primary_names_sql(strength_mask)}),
addr AS (
  SELECT entity_id, a.address, a.city, a.country FROM (
    SELECT entity_id, unnest(addresses) AS a FROM watch_entities)
  WHERE a.deleted = false
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY a.id) = 1),
ident AS (
  SELECT entity_id, i.id_type, i.id_number FROM (
    SELECT entity_id, unnest(identifiers) AS i FROM watch_entities)
  WHERE i.deleted = false
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY i.id) = 1),
dob AS (
  SELECT entity_id, {_BIRTH_DATE_SQL.format(d='d')} AS dob FROM (
    SELECT entity_id, unnest(dates) AS d FROM watch_entities)
  WHERE d.deleted = false AND d.date_type = 'Date of Birth'
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY d.id) = 1)
SELECT n.entity_id, n.name, n.updated, a.address, substr(a.city, 1, 100) AS city,
       substr(a.country, 1, 100) AS country,
       {id_type}
       substr(i.id_number, 1, 44) AS id_number, b.dob,
       CASE WHEN e.deleted THEN NULL WHEN e.gender = 'Male' THEN 'M'
            WHEN e.gender = 'Female' THEN 'F' END AS gender
FROM names n
LEFT JOIN watch_entities e USING (entity_id)
LEFT JOIN addr a USING (entity_id)
LEFT JOIN ident i USING (entity_id)
LEFT JOIN dob b USING (entity_id)"""


ENTITY_ENRICHMENT_SQL = _enrichment_sql(3)


def birth_date_normalization(watch_entities: DataFrame) -> DataFrame:
    """Every 'Date of Birth' child record (live or not) as normalised text."""
    d = F.explode("dates").alias("d")
    rows = watch_entities.select("entity_id", d).filter(F.col("d.date_type") == BIRTH_DATE_TYPE)
    return with_birth_date(rows, F.col("d.day"), F.col("d.month"), F.col("d.year")).select(
        "entity_id", F.col("d.id").alias("date_id"), "dob")


BIRTH_DATE_NORMALIZATION_SQL = f"""
SELECT entity_id, d.id AS date_id, {_BIRTH_DATE_SQL.format(d='d')} AS dob
FROM (SELECT entity_id, unnest(dates) AS d FROM watch_entities)
WHERE d.date_type = 'Date of Birth'"""


# --- derived lists ----------------------------------------------------------

def sanction_reference_text(watch_entities: DataFrame, notice: str = DEFAULT_NOTICE) -> DataFrame:
    """One programme-reference text per entity, joined with ';'.

    Texts of 400 characters or more (trailing spaces ignored) are replaced by
    a fixed notice, since the list column cannot hold them.
    """
    joined = F.array_join("sanction_refs", ";")
    return (watch_entities.filter(F.size("sanction_refs") > 0)
            .select("entity_id",
                    F.when(F.length(F.rtrim(joined)) >= REFERENCE_NOTICE_LENGTH, F.lit(notice))
                    .otherwise(joined).alias("reference_text"),
                    F.size("sanction_refs").alias("ref_count")))


def _reference_text_sql(notice: str = DEFAULT_NOTICE) -> str:
    return f"""
SELECT entity_id,
       CASE WHEN length(rtrim(array_to_string(sanction_refs, ';'))) >= 400
            THEN '{notice}' ELSE array_to_string(sanction_refs, ';') END AS reference_text,
       CAST(len(sanction_refs) AS INTEGER) AS ref_count
FROM watch_entities WHERE len(sanction_refs) > 0"""


SANCTION_REFERENCE_TEXT_SQL = _reference_text_sql()


def _listable(watch_entities: DataFrame) -> F.Column:
    return F.col("status").isNotNull() & (F.col("status") != "Inactive")


def ownership_entities(watch_entities: DataFrame, categories=None) -> DataFrame:
    cats = F.array(*[F.lit(c) for c in (categories or OWNERSHIP_CATEGORIES)])
    live_owned = F.exists("categories", lambda c: (c["deleted"] == F.lit(False))
                          & F.array_contains(cats, c["category3"]))
    return watch_entities.filter(_listable(watch_entities) & live_owned)


def ownership_list(watch_names: DataFrame, watch_entities: DataFrame, categories=None,
                   notice: str = DEFAULT_NOTICE) -> DataFrame:
    """Names of entities owned or controlled by sanctioned parties.

    Every name of a qualifying entity counts, whatever its property or
    strength, except the 'OSN' subtype.  The entity's reference text rides
    along for the list's address column.
    """
    owned = ownership_entities(watch_entities, categories)
    refs = sanction_reference_text(owned, notice).select("entity_id", "reference_text")
    owners = owned.select("entity_id").join(refs, "entity_id", "left")
    names = (watch_names
             .filter(F.col("subtype").isNull() | (F.col("subtype") != EXCLUDED_SUBTYPE))
             .join(owners.select("entity_id"), "entity_id", "left_semi")
             .groupBy("entity_id", name_key("name").alias("_key"))
             .agg(F.min("name").alias("name"), F.max("updated").alias("updated")))
    return (names.join(owners, "entity_id", "left")
            .select("entity_id", "name", "updated", "reference_text"))


_OWNED_ENTITIES_SQL = f"""
SELECT entity_id FROM watch_entities e
WHERE status IS NOT NULL AND status <> 'Inactive'
  AND len(list_filter(categories, lambda c: c.deleted = false
      AND list_contains([{_sql_text_list(OWNERSHIP_CATEGORIES)}], c.category3))) > 0"""

OWNERSHIP_LIST_SQL = f"""
WITH owned AS ({_OWNED_ENTITIES_SQL}),
refs AS ({_reference_text_sql()})
SELECT n.entity_id, min(n.name) AS name, max(n.updated) AS updated,
       any_value(r.reference_text) AS reference_text
FROM watch_names n JOIN owned o USING (entity_id) LEFT JOIN refs r USING (entity_id)
WHERE n.subtype IS NULL OR n.subtype <> 'OSN'
GROUP BY n.entity_id, upper(rtrim(n.name))"""


def identifier_list(watch_names: DataFrame, watch_entities: DataFrame, categories=None) -> DataFrame:
    """Identifier numbers of sanctioned or owned entities, screened as names.

    Qualifying entities are listable (status set and not 'Inactive') with a
    live sanctions-list or ownership category and at least one name.  Each
    live identifier with a type and a number gives one row, dated by the
    entity's latest name.
    """
    cats = F.array(*[F.lit(c) for c in (categories or OWNERSHIP_CATEGORIES)])
    qualifies = F.exists("categories", lambda c: (c["deleted"] == F.lit(False))
                         & ((c["category2"] == SANCTIONS_CATEGORY2)
                            | F.array_contains(cats, c["category3"])))
    ids = (watch_entities.filter(_listable(watch_entities) & qualifies)
           .select("entity_id", F.explode(F.filter(
               "identifiers", lambda i: (i["deleted"] == F.lit(False)) & not_blank(i["id_type"])
               & i["id_number"].isNotNull())).alias("i"))
           .select("entity_id", F.col("i.id_type").alias("id_type"),
                   F.col("i.id_number").alias("id_number"))
           .distinct())
    latest = watch_names.groupBy("entity_id").agg(F.max("updated").alias("updated"))
    return ids.join(latest, "entity_id").select("entity_id", "id_type", "id_number", "updated")


IDENTIFIER_LIST_SQL = f"""
WITH ents AS (
  SELECT * FROM watch_entities
  WHERE status IS NOT NULL AND status <> 'Inactive'
    AND len(list_filter(categories, lambda c: c.deleted = false AND (c.category2 = 'Sanctions Lists'
        OR list_contains([{_sql_text_list(OWNERSHIP_CATEGORIES)}], c.category3)))) > 0),
ids AS (
  SELECT DISTINCT entity_id, i.id_type, i.id_number FROM (
    SELECT entity_id, unnest(identifiers) AS i FROM ents)
  WHERE i.deleted = false AND i.id_type IS NOT NULL AND trim(i.id_type) <> ''
    AND i.id_number IS NOT NULL),
latest AS (SELECT entity_id, max(updated) AS updated FROM watch_names GROUP BY entity_id)
SELECT entity_id, id_type, id_number, updated FROM ids JOIN latest USING (entity_id)"""


def _mentions(pattern: str) -> F.Column:
    p = pattern.lower()
    return F.exists("sanction_refs", lambda r: F.lower(r).contains(p))


JURISDICTION_COLUMNS = ["entity_id", "name", "updated", "address", "city", "country",
                        "id_number", "dob", "gender"]


def jurisdiction_list(watch_names: DataFrame, watch_entities: DataFrame,
                      pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Primary names (any strength) of entities whose programme references
    mention ``pattern`` (case ignored), enriched like the primary list."""
    matching = watch_entities.filter(_mentions(pattern))
    names = primary_name_selection(watch_names, None).join(
        matching.select("entity_id"), "entity_id", "left_semi")
    return enrich(names, matching).select(*JURISDICTION_COLUMNS)


def _jurisdiction_sql(pattern: str = DEFAULT_PATTERN) -> str:
    p = pattern.lower().replace("'", "''")
    cols = ", ".join("x." + c for c in JURISDICTION_COLUMNS)
    return f"""
WITH x AS ({_enrichment_sql(None, with_id_type=False)})
SELECT {cols} FROM x
WHERE entity_id IN (SELECT entity_id FROM watch_entities
                    WHERE len(list_filter(sanction_refs, lambda r: contains(lower(r), '{p}'))) > 0)"""


JURISDICTION_LIST_SQL = _jurisdiction_sql()


def deceased_additions(watch_names: DataFrame, watch_entities: DataFrame,
                       pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Deceased entities mentioning ``pattern`` that the jurisdiction list
    does not already hold, listed under their full name."""
    listed = jurisdiction_list(watch_names, watch_entities, pattern).select("entity_id")
    return (watch_entities.filter((F.col("deceased") == F.lit(True)) & _mentions(pattern))
            .join(listed, "entity_id", "left_anti")
            .select("entity_id", F.col("full_name").alias("name"),
                    yyyymmdd("updated_utc").alias("updated")))


def _deceased_sql(pattern: str = DEFAULT_PATTERN) -> str:
    p = pattern.lower().replace("'", "''")
    return f"""
WITH j AS ({_jurisdiction_sql(pattern)})
SELECT entity_id, full_name AS name, strftime(updated_utc, '%Y%m%d') AS updated
FROM watch_entities
WHERE deceased AND len(list_filter(sanction_refs, lambda r: contains(lower(r), '{p}'))) > 0
  AND entity_id NOT IN (SELECT entity_id FROM j)"""


DECEASED_ADDITIONS_SQL = _deceased_sql()


# --- list sync --------------------------------------------------------------

SYNC_COLUMNS = ["entry_no", "group_id", "name", "entity_ref", "updated", "deleted", "address",
                "city", "country", "id_type", "id_number", "dob", "gender", "deleted_utc"]
AUDIT_COLUMNS = ["entry_no", "group_id", "name", "entity_ref", "updated", "deleted", "address",
                 "city", "country", "id_number", "action_code", "action_time"]


def entry_numbering(watch_names: DataFrame, list_entries: DataFrame,
                    group_id: int = PRIMARY_GROUP, strength_mask: int | None = 3) -> DataFrame:
    """Entry numbers for a sync's source rows.

    Matched rows keep their entry's number (the smallest when several
    match); new rows get consecutive numbers above the whole table's maximum,
    in (entity_id, name) order.
    """
    source = primary_name_selection(watch_names, strength_mask)
    entries = list_entries.filter(F.col("group_id") == group_id).select(
        "entry_no", F.col("name").alias("e_name"), "entity_ref")
    s = source.alias("s")
    matched = (s.join(entries, (name_key(F.col("s.name")) == name_key(F.col("e_name")))
                      & (F.trim(F.col("entity_ref")) == F.col("s.entity_id").cast("string")))
               .groupBy("s.entity_id", "s.name").agg(F.min("entry_no").alias("entry_no")))
    unmatched = source.join(matched.select("entity_id", "name"), ["entity_id", "name"], "left_anti")
    top = list_entries.agg(F.max("entry_no")).first()[0] or 0
    numbered = assign_ids(unmatched, ["entity_id", "name"], top, "entry_no")
    return (matched.select("entity_id", "name", "entry_no", F.lit(False).alias("is_new"))
            .unionByName(numbered.select("entity_id", "name", "entry_no",
                                         F.lit(True).alias("is_new"))))


ENTRY_NUMBERING_SQL = f"""
WITH src AS ({PRIMARY_NAME_SELECTION_SQL}),
m AS (
  SELECT s.entity_id, s.name, min(e.entry_no) AS entry_no
  FROM src s JOIN list_entries e
    ON e.group_id = 11 AND upper(rtrim(e.name)) = upper(rtrim(s.name))
   AND trim(e.entity_ref) = CAST(s.entity_id AS VARCHAR)
  GROUP BY s.entity_id, s.name)
SELECT entity_id, name, entry_no, false AS is_new FROM m
UNION ALL
SELECT entity_id, name,
       (SELECT max(entry_no) FROM list_entries)
         + row_number() OVER (ORDER BY entity_id, name) AS entry_no, true AS is_new
FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.entity_id = s.entity_id AND m.name = s.name)"""


def sync_changes(list_entries: DataFrame, source: DataFrame, group_id: int, as_of=DEFAULT_AS_OF,
                 with_id_type: bool = False, start: int | None = None) -> DataFrame:
    """Join a list group's entries with the source rows once and decide each
    row's fate.

    Returns the group's next state (``SYNC_COLUMNS``), the action (insert,
    delete, refresh, none) and the old entry image (``old_*`` columns) the
    audit trail needs.  ``source`` carries ``ENRICHED_COLUMNS``.
    """
    as_of_ts = _ts(as_of)
    entries = list_entries.filter(F.col("group_id") == group_id)
    old = entries.select(*[F.col(c).alias("old_" + c) for c in LIST_ENTRIES.fieldNames()])
    src = source.select(*[F.col(c).alias("src_" + c) for c in ENRICHED_COLUMNS])
    cond = ((name_key(F.col("old_name")) == name_key(F.col("src_name")))
            & (F.trim(F.col("old_entity_ref")) == F.col("src_entity_id").cast("string")))
    if with_id_type:
        cond = cond & (F.col("old_id_type") == F.col("src_id_type"))
    joined = old.join(src, cond, "full_outer")

    has_old = F.col("old_entry_no").isNotNull()
    has_src = F.col("src_entity_id").isNotNull()
    differs = F.coalesce(F.col("old_updated") != F.col("src_updated"), F.lit(False))
    action = (F.when(has_old & ~has_src,
                     F.when(F.col("old_deleted") == F.lit(False), F.lit("delete"))
                     .otherwise(F.lit("none")))
              .when(~has_old, F.lit("insert"))
              .when((F.col("old_deleted") == F.lit(True)) | differs, F.lit("refresh"))
              .otherwise(F.lit("none")))
    # Materialise the decision once: the numbering below and every consumer
    # of the result (state, audit) then read the same joined rows.
    decided = materialize(joined.withColumn("action", action))

    inserts = decided.filter(F.col("action") == "insert")
    if start is None:
        start = list_entries.agg(F.max("entry_no")).first()[0] or 0
    numbered_inserts = assign_ids(inserts, ["src_entity_id", "src_name"] +
                                  (["src_id_type"] if with_id_type else []), start, "new_entry_no")
    rest = decided.filter(F.col("action") != "insert").withColumn(
        "new_entry_no", F.lit(None).cast("bigint"))
    rows = rest.unionByName(numbered_inserts)

    take_src = F.col("action").isin("insert", "refresh")
    is_ins = F.col("action") == "insert"

    def pick(c, from_src):
        return F.when(take_src, from_src).otherwise(F.col("old_" + c))

    state = [
        F.when(is_ins, F.col("new_entry_no")).otherwise(F.col("old_entry_no")).alias("entry_no"),
        F.when(is_ins, F.lit(group_id).cast("bigint")).otherwise(F.col("old_group_id")).alias("group_id"),
        F.when(is_ins, F.col("src_name")).otherwise(F.col("old_name")).alias("name"),
        F.when(is_ins, F.col("src_entity_id").cast("string")).otherwise(F.col("old_entity_ref"))
        .alias("entity_ref"),
        pick("updated", F.col("src_updated")).alias("updated"),
        F.when(take_src, F.lit(False)).when(F.col("action") == "delete", F.lit(True))
        .otherwise(F.col("old_deleted")).alias("deleted"),
        pick("address", F.col("src_address")).alias("address"),
        pick("city", F.coalesce(F.col("src_city"), F.lit(""))).alias("city"),
        pick("country", F.col("src_country")).alias("country"),
        pick("id_type", F.col("src_id_type")).alias("id_type"),
        pick("id_number", F.col("src_id_number")).alias("id_number"),
        pick("dob", F.col("src_dob")).alias("dob"),
        pick("gender", F.col("src_gender")).alias("gender"),
        F.when(take_src, F.lit(None).cast("timestamp_ntz"))
        .when(F.col("action") == "delete", as_of_ts)
        .otherwise(F.col("old_deleted_utc")).alias("deleted_utc"),
    ]
    olds = [F.col("old_" + c) for c in LIST_ENTRIES.fieldNames()]
    return rows.select(*state, "action", *olds)


def sync_state(changes: DataFrame) -> DataFrame:
    """The group's next state with each entry's action."""
    return changes.select(*SYNC_COLUMNS, "action")


def sync_audit_rows(changes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit rows of a sync: '01' insert or reactivation, '02' refresh of a
    live entry, '03' soft delete.  Inserts log the new entry; every other
    change logs the entry as it was before the sync."""
    acted = changes.filter(F.col("action") != "none")
    is_ins = F.col("action") == "insert"
    code = (F.when(is_ins | ((F.col("action") == "refresh") & (F.col("old_deleted") == F.lit(True))),
                   F.lit("01"))
            .when(F.col("action") == "delete", F.lit("03")).otherwise(F.lit("02")))
    image = [F.when(is_ins, F.col(c)).otherwise(F.col("old_" + c)).alias(c)
             for c in AUDIT_COLUMNS[:-2]]
    return acted.select(*image, code.alias("action_code"), _ts(as_of).alias("action_time"))


def sync_table_rows(changes: DataFrame, as_of=DEFAULT_AS_OF, source_label: str = "VENDOR",
                    issuer: str = "VENDOR") -> DataFrame:
    """The group's next state in the full list-entry layout: inserts are
    vendor entries stamped at ``as_of``; refreshes restamp the update time;
    soft deletes only set the deletion stamp."""
    ts = _ts(as_of)
    is_ins = F.col("action") == "insert"
    touched = F.col("action").isin("insert", "refresh")
    extra = {
        "source": F.when(is_ins, F.lit(source_label)).otherwise(F.col("old_source")),
        "issuer": F.when(is_ins, F.lit(issuer)).otherwise(F.col("old_issuer")),
        "enter_flag": F.when(touched, F.lit("D")).otherwise(F.col("old_enter_flag")),
        "created_utc": F.when(is_ins, ts).otherwise(F.col("old_created_utc")),
        "updated_utc": F.when(touched, ts).otherwise(F.col("old_updated_utc")),
    }
    cols = [extra[c].alias(c) if c in extra else F.col(c) for c in LIST_ENTRIES.fieldNames()]
    return changes.select(*cols)


def publish_sync(spark: SparkSession, root: str, list_entries: DataFrame, changes: DataFrame,
                 group_id: int, as_of=DEFAULT_AS_OF, source_label: str = "VENDOR",
                 issuer: str = "VENDOR") -> str:
    """Publish the list table's next version (other groups copied unchanged)
    together with the audit trail: all earlier rows and this sync's."""
    others = list_entries.filter(F.col("group_id") != group_id)
    state = others.unionByName(sync_table_rows(changes, as_of, source_label, issuer))
    audit = _continued(spark, root, sync_audit_rows(changes, as_of))
    return publish(spark, root, {"list_entries": state, "list_audit": audit})


def _continued(spark: SparkSession, root: str, audit: DataFrame) -> DataFrame:
    earlier = read_latest(spark, root, "list_audit")
    return audit if earlier is None else earlier.unionByName(audit, allowMissingColumns=True)


def primary_sync_source(watch_names: DataFrame, watch_entities: DataFrame,
                        strength_mask: int | None = 3) -> DataFrame:
    return entity_enrichment(watch_names, watch_entities, strength_mask)


def watchlist_sync_primary(watch_names: DataFrame, watch_entities: DataFrame,
                           list_entries: DataFrame, group_id: int = PRIMARY_GROUP,
                           strength_mask: int | None = 3, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next state of the primary-name list group with each entry's action."""
    source = primary_sync_source(watch_names, watch_entities, strength_mask)
    return sync_state(sync_changes(list_entries, source, group_id, as_of))


def sync_audit(watch_names: DataFrame, watch_entities: DataFrame, list_entries: DataFrame,
               group_id: int = PRIMARY_GROUP, strength_mask: int | None = 3,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit trail of the primary-name list sync."""
    source = primary_sync_source(watch_names, watch_entities, strength_mask)
    return sync_audit_rows(sync_changes(list_entries, source, group_id, as_of), as_of)


_SYNC_BASE_SQL = f"""
WITH src AS ({ENTITY_ENRICHMENT_SQL}),
old AS (SELECT * FROM list_entries WHERE group_id = 11),
j AS (
  SELECT o.entry_no AS o_entry_no, o.group_id AS o_group_id, o.name AS o_name,
         o.entity_ref AS o_entity_ref, o.updated AS o_updated, o.deleted AS o_deleted,
         o.address AS o_address, o.city AS o_city, o.country AS o_country,
         o.id_type AS o_id_type, o.id_number AS o_id_number, o.dob AS o_dob,
         o.gender AS o_gender, o.deleted_utc AS o_deleted_utc, s.*,
         CASE WHEN o.entry_no IS NOT NULL AND s.entity_id IS NULL
                THEN CASE WHEN o.deleted = false THEN 'delete' ELSE 'none' END
              WHEN o.entry_no IS NULL THEN 'insert'
              WHEN o.deleted OR coalesce(o.updated <> s.updated, false) THEN 'refresh'
              ELSE 'none' END AS action
  FROM old o FULL OUTER JOIN src s
    ON upper(rtrim(o.name)) = upper(rtrim(s.name))
   AND trim(o.entity_ref) = CAST(s.entity_id AS VARCHAR)),
n AS (
  SELECT *, CASE WHEN action = 'insert' THEN (SELECT max(entry_no) FROM list_entries)
            + row_number() OVER (PARTITION BY action = 'insert' ORDER BY entity_id, name) END
            AS new_no
  FROM j)"""

WATCHLIST_SYNC_PRIMARY_SQL = _SYNC_BASE_SQL + """
SELECT CASE WHEN action = 'insert' THEN new_no ELSE o_entry_no END AS entry_no,
       CASE WHEN action = 'insert' THEN 11 ELSE o_group_id END AS group_id,
       CASE WHEN action = 'insert' THEN name ELSE o_name END AS name,
       CASE WHEN action = 'insert' THEN CAST(entity_id AS VARCHAR) ELSE o_entity_ref END
         AS entity_ref,
       CASE WHEN action IN ('insert', 'refresh') THEN updated ELSE o_updated END AS updated,
       CASE WHEN action IN ('insert', 'refresh') THEN false WHEN action = 'delete' THEN true
            ELSE o_deleted END AS deleted,
       CASE WHEN action IN ('insert', 'refresh') THEN address ELSE o_address END AS address,
       CASE WHEN action IN ('insert', 'refresh') THEN coalesce(city, '') ELSE o_city END AS city,
       CASE WHEN action IN ('insert', 'refresh') THEN country ELSE o_country END AS country,
       CASE WHEN action IN ('insert', 'refresh') THEN id_type ELSE o_id_type END AS id_type,
       CASE WHEN action IN ('insert', 'refresh') THEN id_number ELSE o_id_number END AS id_number,
       CASE WHEN action IN ('insert', 'refresh') THEN dob ELSE o_dob END AS dob,
       CASE WHEN action IN ('insert', 'refresh') THEN gender ELSE o_gender END AS gender,
       CASE WHEN action IN ('insert', 'refresh') THEN NULL
            WHEN action = 'delete' THEN TIMESTAMP '2026-11-15 12:00:00'
            ELSE o_deleted_utc END AS deleted_utc,
       action
FROM n"""

SYNC_AUDIT_SQL = _SYNC_BASE_SQL + """
SELECT CASE WHEN action = 'insert' THEN new_no ELSE o_entry_no END AS entry_no,
       CASE WHEN action = 'insert' THEN 11 ELSE o_group_id END AS group_id,
       CASE WHEN action = 'insert' THEN name ELSE o_name END AS name,
       CASE WHEN action = 'insert' THEN CAST(entity_id AS VARCHAR) ELSE o_entity_ref END
         AS entity_ref,
       CASE WHEN action = 'insert' THEN updated ELSE o_updated END AS updated,
       CASE WHEN action = 'insert' THEN false ELSE o_deleted END AS deleted,
       CASE WHEN action = 'insert' THEN address ELSE o_address END AS address,
       CASE WHEN action = 'insert' THEN coalesce(city, '') ELSE o_city END AS city,
       CASE WHEN action = 'insert' THEN country ELSE o_country END AS country,
       CASE WHEN action = 'insert' THEN id_number ELSE o_id_number END AS id_number,
       CASE WHEN action = 'insert' OR (action = 'refresh' AND o_deleted) THEN '01'
            WHEN action = 'delete' THEN '03' ELSE '02' END AS action_code,
       TIMESTAMP '2026-11-15 12:00:00' AS action_time
FROM n WHERE action <> 'none'"""


# --- all vendor-fed lists ----------------------------------------------------

# Vendor-fed lists in the order a full sync runs them: list name, list group,
# source label and issuer written on inserted entries.
DEFAULT_PROFILE = [
    ("primary", PRIMARY_GROUP, "VENDOR", "VENDOR"),
    ("ownership", OWNERSHIP_GROUP, "VENDOR-SCO", "VENDOR"),
    ("identifier", IDENTIFIER_GROUP, "VENDOR-ID", "VENDOR"),
    ("jurisdiction", JURISDICTION_GROUP, "VENDOR-JUR", "VENDOR"),
    ("deceased", DECEASED_GROUP, "VENDOR-DEC", "VENDOR"),
]


def _as_source(df: DataFrame, **cols) -> DataFrame:
    """Shape list rows as sync source rows (``ENRICHED_COLUMNS``)."""
    out = []
    for c in ENRICHED_COLUMNS:
        if c in cols:
            out.append(cols[c].alias(c))
        elif c in df.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return df.select(*out)


def list_sources(watch_names: DataFrame, watch_entities: DataFrame, pattern: str = DEFAULT_PATTERN,
                 strength_mask: int | None = 3) -> dict[str, DataFrame]:
    """Source rows of every vendor-fed list, keyed by list name."""
    ownership = ownership_list(watch_names, watch_entities)
    identifiers = identifier_list(watch_names, watch_entities)
    jurisdiction = jurisdiction_list(watch_names, watch_entities, pattern)
    deceased = deceased_additions(watch_names, watch_entities, pattern)
    return {
        "primary": primary_sync_source(watch_names, watch_entities, strength_mask),
        # The reference text is stored in the ownership list's address column.
        "ownership": _as_source(ownership, address=F.col("reference_text")),
        # The identifier number is screened as the name; its type stays a column.
        "identifier": _as_source(identifiers, name=F.col("id_number")),
        "jurisdiction": _as_source(jurisdiction),
        "deceased": _as_source(deceased),
    }


def sync_all_changes(watch_names: DataFrame, watch_entities: DataFrame,
                     list_entries: DataFrame, as_of=DEFAULT_AS_OF, profile=None,
                     pattern: str = DEFAULT_PATTERN) -> list[tuple]:
    """Decide every vendor-fed list of a profile, in order.

    Returns (list name, group, source label, issuer, changes) per list.  New
    entries of a later list are numbered above those of the lists before
    it, so numbers never collide across groups.
    """
    sources = list_sources(watch_names, watch_entities, pattern)
    start = list_entries.agg(F.max("entry_no")).first()[0] or 0
    out = []
    for name, group, label, issuer in (profile or DEFAULT_PROFILE):
        changes = sync_changes(list_entries, sources[name], group, as_of,
                               with_id_type=(name == "identifier"), start=start)
        start += changes.filter(F.col("action") == "insert").count()
        out.append((name, group, label, issuer, changes))
    return out


def watchlist_sync_all(watch_names: DataFrame, watch_entities: DataFrame,
                       list_entries: DataFrame, as_of=DEFAULT_AS_OF, profile=None,
                       pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Run every vendor-fed list of a profile in order and return each
    group's next state with its actions."""
    parts = [sync_state(changes).withColumn("list_name", F.lit(name))
             for name, _g, _l, _i, changes in sync_all_changes(
                 watch_names, watch_entities, list_entries, as_of, profile, pattern)]
    out = parts[0]
    for r in parts[1:]:
        out = out.unionByName(r)
    return out.select("list_name", *SYNC_COLUMNS, "action")


def publish_sync_all(spark: SparkSession, root: str, watch_names: DataFrame,
                     watch_entities: DataFrame, list_entries: DataFrame, as_of=DEFAULT_AS_OF,
                     profile=None, pattern: str = DEFAULT_PATTERN) -> str:
    """Publish the list table after syncing every vendor-fed list, with the
    audit rows of all lists, as one version (all lists or none)."""
    decided = sync_all_changes(watch_names, watch_entities, list_entries, as_of, profile, pattern)
    groups = [g for _n, g, _l, _i, _c in decided]
    state = list_entries.filter(~F.col("group_id").isin(*groups))
    audit = None
    for name, _group, label, issuer, changes in decided:
        state = state.unionByName(sync_table_rows(changes, as_of, label, issuer))
        rows = sync_audit_rows(changes, as_of).withColumn("list_name", F.lit(name))
        audit = rows if audit is None else audit.unionByName(rows)
    return publish(spark, root, {"list_entries": state, "list_audit": _continued(spark, root, audit)})


# --- feed checks and list views ----------------------------------------------

def watch_feed_validation(watch_names: DataFrame, watch_entities: DataFrame) -> DataFrame:
    """Counts of feed defects after a bulk load, one row per check (0 included)."""
    ents = watch_entities.select("entity_id")
    name_ids = watch_names.select("entity_id").distinct()

    def one(check, df):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(check).alias("check"), "rows")

    per_entity = watch_names.groupBy("entity_id").agg(
        F.max(F.col("property_bits").bitwiseAND(1)).alias("_primary"))
    idents = watch_entities.select(F.explode("identifiers").alias("i"))
    dates = watch_entities.select(F.explode("dates").alias("d"))
    repeated = (watch_names.groupBy(row_digest(*watch_names.columns).alias("_d"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("rows"))
                .select(F.lit("repeated_names").alias("check"), "rows"))
    return (one("orphan_names", watch_names.join(ents, "entity_id", "left_anti"))
            .unionByName(one("nameless_entities", ents.join(name_ids, "entity_id", "left_anti")))
            .unionByName(one("no_primary", per_entity.filter(F.col("_primary") != 1)
                             .join(ents, "entity_id", "left_semi")))
            .unionByName(one("blank_id_type", idents.filter(is_blank(F.col("i.id_type")))))
            .unionByName(one("partial_birth_date", dates.filter(
                (F.col("d.date_type") == BIRTH_DATE_TYPE)
                & (F.col("d.day").isNull() | F.col("d.month").isNull()))))
            .unionByName(repeated))


WATCH_FEED_VALIDATION_SQL = """
SELECT 'orphan_names' AS "check", count(*) AS rows FROM watch_names
  WHERE entity_id NOT IN (SELECT entity_id FROM watch_entities)
UNION ALL SELECT 'nameless_entities', count(*) FROM watch_entities
  WHERE entity_id NOT IN (SELECT entity_id FROM watch_names)
UNION ALL SELECT 'no_primary', count(*) FROM (
  SELECT entity_id FROM watch_names GROUP BY entity_id HAVING max(property_bits & 1) <> 1)
  WHERE entity_id IN (SELECT entity_id FROM watch_entities)
UNION ALL SELECT 'blank_id_type', count(*) FROM (
  SELECT unnest(identifiers) AS i FROM watch_entities) WHERE i.id_type IS NULL OR trim(i.id_type) = ''
UNION ALL SELECT 'partial_birth_date', count(*) FROM (
  SELECT unnest(dates) AS d FROM watch_entities)
  WHERE d.date_type = 'Date of Birth' AND (d.day IS NULL OR d.month IS NULL)
UNION ALL SELECT 'repeated_names', (SELECT count(*) FROM watch_names)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_names))"""


LOOKUP_COLUMNS = ["entry_no", "group_id", "name", "entity_ref", "country", "updated"]


def list_entry_lookup(list_entries: DataFrame, name_query: str | None = "KALO",
                      group_id: int | None = None, entity_ref: str | None = None) -> DataFrame:
    """Live entries whose name contains ``name_query`` (case and surrounding
    spaces ignored on both sides), optionally only in one group or for one
    vendor entity, as the screening desk looks them up."""
    cond = F.col("deleted") == F.lit(False)
    if name_query is not None:
        cond = cond & F.upper(F.trim("name")).contains(name_query.strip(" ").upper())
    if group_id is not None:
        cond = cond & (F.col("group_id") == group_id)
    if entity_ref is not None:
        cond = cond & (F.trim("entity_ref") == entity_ref.strip(" "))
    return list_entries.filter(cond).select(*LOOKUP_COLUMNS)


LIST_ENTRY_LOOKUP_SQL = """
SELECT entry_no, group_id, name, entity_ref, country, updated FROM list_entries
WHERE deleted = false AND contains(upper(trim(name)), 'KALO')"""

EXPORT_COLUMNS = ["entry_no", "group_id", "name", "entity_ref", "address", "city", "country",
                  "id_type", "id_number", "dob"]
DEFAULT_EXPORT_GROUPS = [PRIMARY_GROUP, OWNERSHIP_GROUP, IDENTIFIER_GROUP, JURISDICTION_GROUP]


def list_export_rows(list_entries: DataFrame, groups=None) -> DataFrame:
    """Live entries of the chosen groups, as the export file holds them."""
    groups = list(groups or DEFAULT_EXPORT_GROUPS)
    return (list_entries.filter((F.col("deleted") == F.lit(False)) & F.col("group_id").isin(groups))
            .select(*EXPORT_COLUMNS))


LIST_EXPORT_CSV_SQL = """
SELECT entry_no, group_id, name, entity_ref, address, city, country, id_type, id_number, dob
FROM list_entries WHERE deleted = false AND group_id IN (11, 12, 13, 14)"""


def list_entries_local_time(list_entries: DataFrame, zone: str = "Asia/Taipei") -> DataFrame:
    """Entries' UTC stamps with the bank's local wall-clock time beside them."""
    return list_entries.select(
        "entry_no",
        utc_to_local("created_utc", zone).alias("created_local"),
        utc_to_local("updated_utc", zone).alias("updated_local"),
        utc_to_local("deleted_utc", zone).alias("deleted_local"))


LIST_ENTRIES_LOCAL_TIME_SQL = """
SELECT entry_no, created_utc + INTERVAL 8 HOUR AS created_local,
       updated_utc + INTERVAL 8 HOUR AS updated_local,
       deleted_utc + INTERVAL 8 HOUR AS deleted_local
FROM list_entries"""


# --- jobs over a data folder ------------------------------------------------

def primary_name_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_name_selection(Tables(spark, data_dir).watch_names)


def entity_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return entity_enrichment(t.watch_names, t.watch_entities)


def birth_date_normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return birth_date_normalization(Tables(spark, data_dir).watch_entities)


def sanction_reference_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sanction_reference_text(Tables(spark, data_dir).watch_entities)


def ownership_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ownership_list(t.watch_names, t.watch_entities)


def identifier_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identifier_list(t.watch_names, t.watch_entities)


def jurisdiction_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jurisdiction_list(t.watch_names, t.watch_entities)


def deceased_additions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return deceased_additions(t.watch_names, t.watch_entities)


def entry_numbering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return entry_numbering(t.watch_names, t.list_entries)


def watchlist_sync_primary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return watchlist_sync_primary(t.watch_names, t.watch_entities, t.list_entries)


def sync_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sync_audit(t.watch_names, t.watch_entities, t.list_entries)


def watch_feed_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return watch_feed_validation(t.watch_names, t.watch_entities)


def list_entry_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_entry_lookup(Tables(spark, data_dir).list_entries)


def list_export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_export_rows(Tables(spark, data_dir).list_entries)


def watchlist_sync_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return watchlist_sync_all(t.watch_names, t.watch_entities, t.list_entries)


def list_entries_local_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_entries_local_time(Tables(spark, data_dir).list_entries)
