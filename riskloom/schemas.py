"""Declared layouts of the tables the jobs read.

Jobs never rely on inferred types: ``sources.tables.read_table`` projects every
table onto its layout here, so a file with a drifting type fails loudly (or is
cast where the cast is lossless) instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _struct(("id", L), ("address", S), ("city", S), ("country", S), ("deleted", B))
IDENTIFIER = _struct(("id", L), ("id_type", S), ("id_number", S), ("deleted", B))
DATE_PART = _struct(("id", L), ("date_type", S), ("day", S), ("month", S), ("year", S), ("deleted", B))
CATEGORY = _struct(("category2", S), ("category3", S), ("deleted", B))
HIT = _struct(("detected_name", S), ("list_name", S), ("list_type", S), ("entity_id", L), ("rule", S))

WATCH_ENTITIES = _struct(
    ("entity_id", L), ("full_name", S), ("gender", S), ("status", S), ("deceased", B),
    ("deleted", B), ("updated_utc", TS),
    ("addresses", T.ArrayType(ADDRESS)), ("identifiers", T.ArrayType(IDENTIFIER)),
    ("dates", T.ArrayType(DATE_PART)), ("categories", T.ArrayType(CATEGORY)),
    ("sanction_refs", T.ArrayType(S)),
)

WATCH_NAMES = _struct(
    ("entity_id", L), ("alt_id", L), ("name", S), ("updated", S), ("property_bits", I),
    ("strength_bits", I), ("subtype", S),
)

LIST_ENTRIES = _struct(
    ("entry_no", L), ("group_id", L), ("name", S), ("entity_ref", S), ("updated", S),
    ("deleted", B), ("address", S), ("city", S), ("country", S), ("id_type", S),
    ("id_number", S), ("dob", S), ("gender", S), ("source", S), ("issuer", S),
    ("enter_flag", S), ("created_utc", TS), ("updated_utc", TS), ("deleted_utc", TS),
)

CUST_MASTER = _struct(
    ("cif_key", S), ("customer_no", S), ("id_number", S), ("customer_type", S), ("name", S),
    ("native_name", S), ("branch", S), ("opened", TS), ("nationality", S),
    ("industry_code", S), ("status", S), ("segment", S), ("risk_level", S),
    ("risk_score", T.DecimalType(7, 2)), ("customer_level", I), ("report_filed", B),
    ("report_flag_updated", TS), ("suspicious", S), ("suspicious_remark", S),
    ("offshore_flag", S), ("complex_structure", B), ("occupation", S), ("job_title", I),
    ("employer", S), ("screening_bits", I), ("bearer_shares", B),
)

REVIEW_SCHEDULE = _struct(
    ("id", L), ("cif_key", S), ("review_date", TS), ("status", S), ("description", S),
    ("created_utc", TS), ("updated_utc", TS),
)

FILINGS = _struct(("id_number", S), ("filed", TS), ("report_no", S))

CUSTOMER_BUFFER = _struct(
    ("cif_key", S), ("time_key", S), ("customer_no", S), ("name", S), ("native_name", S),
    ("alias", S), ("country", S), ("nationality_1", S), ("nationality_2", S),
    ("opening_method", S), ("opened", S), ("product_codes", S), ("purpose_codes", S),
    ("status", S), ("segment", S), ("customer_type", S), ("risk_level", S),
    ("risk_score", T.DecimalType(18, 0)), ("report_filed", B), ("screening_bits", I),
    ("review_date", S), ("warn_restrict", B), ("answer", B), ("complex_structure", B),
    ("bearer_shares", B),
)

CUSTOMER_MAPPING = _struct(("old_no", S), ("new_no", S), ("flag", I))

AMOUNT = T.DecimalType(24, 2)
HISTORY_BUFFER = _struct(
    ("row_type", S), ("channel", S), ("cif_key", S), ("application", S), ("account_key", S),
    ("month", S), ("txn_date", TS), ("reference", S), ("total_amt", AMOUNT), ("txn_count", I),
    ("min_amt", AMOUNT), ("max_amt", AMOUNT), ("credit_amt", AMOUNT), ("credit_count", I),
    ("debit_amt", AMOUNT), ("debit_count", I),
)

SCREENED_MESSAGES = _struct(
    ("message_key", L), ("reference", S), ("created", TS), ("message_type", S),
    ("hits", T.ArrayType(HIT)),
)

LOG_EVENTS = _struct(
    ("record_id", L), ("created", TS), ("log_name", S), ("level", I), ("provider", S),
    ("event_id", I), ("message", S),
)

MESSAGE_FILES = _struct(("file_name", S), ("body", S))

TABLES = {
    "watch_entities": WATCH_ENTITIES,
    "watch_names": WATCH_NAMES,
    "list_entries": LIST_ENTRIES,
    "cust_master": CUST_MASTER,
    "review_schedule": REVIEW_SCHEDULE,
    "filings": FILINGS,
    "customer_buffer": CUSTOMER_BUFFER,
    "customer_mapping": CUSTOMER_MAPPING,
    "history_buffer": HISTORY_BUFFER,
    "screened_messages": SCREENED_MESSAGES,
    "log_events": LOG_EVENTS,
    "message_files": MESSAGE_FILES,
}

# Channels of the migrated bank's activity history.  Monthly rows (M, A) use
# the first list, transaction rows (T) the second.
MONTHLY_CHANNELS = ["WIRE", "TTL", "CTS", "ACH", "MOI", "CHK", "ATM_CSH", "ATM_NCSH",
                    "OTHER", "TRSF", "CCD", "DCD"]
TRANSACTION_CHANNELS = ["WIRE", "CTS", "ACH", "CASHIERCHK", "CHK", "OTHER", "TRSF",
                        "CCARD", "DCARD"]
