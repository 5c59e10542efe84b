"""Every job with a SQL statement of what it returns is compared with DuckDB
over the same tables, at a small scale and on the table copy with nulls,
repeated rows and repeated keys."""

import pytest

from riskloom.plans import history, messages, migration, monitoring, reports, screening, watchlist
from riskloom.streaming import error_windows, message_intake

from .conftest import ODD, SF_MEDIUM
from .oracle import assert_matches

CASES = [
    ("high_risk_cohort", reports.high_risk_cohort_job, reports.HIGH_RISK_COHORT_SQL),
    ("high_risk_profile", reports.high_risk_profile_job, reports.HIGH_RISK_PROFILE_SQL),
    ("next_review_date", reports.next_review_date_job, reports.NEXT_REVIEW_DATE_SQL),
    ("screening_flag_report", reports.screening_flag_report_job, reports.SCREENING_FLAG_REPORT_SQL),
    ("filing_history", reports.filing_history_job, reports.FILING_HISTORY_SQL),
    ("customer_risk_distribution", reports.customer_risk_distribution_job,
     reports.CUSTOMER_RISK_DISTRIBUTION_SQL),
]


CASES += [
    ("primary_name_selection", watchlist.primary_name_selection_job,
     watchlist.PRIMARY_NAME_SELECTION_SQL),
    ("entity_enrichment", watchlist.entity_enrichment_job, watchlist.ENTITY_ENRICHMENT_SQL),
    ("birth_date_normalization", watchlist.birth_date_normalization_job,
     watchlist.BIRTH_DATE_NORMALIZATION_SQL),
    ("sanction_reference_text", watchlist.sanction_reference_text_job,
     watchlist.SANCTION_REFERENCE_TEXT_SQL),
    ("ownership_list", watchlist.ownership_list_job, watchlist.OWNERSHIP_LIST_SQL),
    ("identifier_list", watchlist.identifier_list_job, watchlist.IDENTIFIER_LIST_SQL),
    ("jurisdiction_list", watchlist.jurisdiction_list_job, watchlist.JURISDICTION_LIST_SQL),
    ("deceased_additions", watchlist.deceased_additions_job, watchlist.DECEASED_ADDITIONS_SQL),
    ("entry_numbering", watchlist.entry_numbering_job, watchlist.ENTRY_NUMBERING_SQL),
    ("watchlist_sync_primary", watchlist.watchlist_sync_primary_job,
     watchlist.WATCHLIST_SYNC_PRIMARY_SQL),
    ("sync_audit", watchlist.sync_audit_job, watchlist.SYNC_AUDIT_SQL),
    ("watch_feed_validation", watchlist.watch_feed_validation_job,
     watchlist.WATCH_FEED_VALIDATION_SQL),
    ("list_entry_lookup", watchlist.list_entry_lookup_job, watchlist.LIST_ENTRY_LOOKUP_SQL),
    ("list_export_csv", watchlist.list_export_csv_job, watchlist.LIST_EXPORT_CSV_SQL),
    ("list_entries_local_time", watchlist.list_entries_local_time_job,
     watchlist.LIST_ENTRIES_LOCAL_TIME_SQL),
    ("screening_hits", screening.screening_hits_job, screening.SCREENING_HITS_SQL),
    ("hit_diff", screening.hit_diff_job, screening.HIT_DIFF_SQL),
    ("hit_change_classes", screening.hit_change_classes_job, screening.HIT_CHANGE_CLASSES_SQL),
    ("hit_profile", screening.hit_profile_job, screening.HIT_PROFILE_SQL),
    ("screening_run_summary", screening.screening_run_summary_job,
     screening.SCREENING_RUN_SUMMARY_SQL),
    ("hit_entity_status", screening.hit_entity_status_job, screening.HIT_ENTITY_STATUS_SQL),
    ("error_status", monitoring.error_status_job, monitoring.ERROR_STATUS_SQL),
    ("error_digest", monitoring.error_digest_job, monitoring.ERROR_DIGEST_SQL),
    ("provider_error_counts", monitoring.provider_error_counts_job,
     monitoring.PROVIDER_ERROR_COUNTS_SQL),
    ("log_event_ingest", monitoring.log_event_ingest_job, monitoring.LOG_EVENT_INGEST_SQL),
    ("error_status_stream", error_windows.error_status_stream_job,
     error_windows.ERROR_STATUS_STREAM_SQL),
    ("message_intake_stream", message_intake.message_intake_stream_job,
     message_intake.MESSAGE_INTAKE_STREAM_SQL),
    ("message_file_validation", messages.message_file_validation_job,
     messages.MESSAGE_FILE_VALIDATION_SQL),
    ("message_request_batches", messages.message_request_batches_job,
     messages.MESSAGE_REQUEST_BATCHES_SQL),
    ("customer_migration_cif", migration.customer_migration_cif_job, migration.CUSTOMER_MIGRATION_CIF_SQL),
    ("migration_exceptions", migration.migration_exceptions_job, migration.MIGRATION_EXCEPTIONS_SQL),
    ("migration_preview", migration.migration_preview_job, migration.MIGRATION_PREVIEW_SQL),
    ("customer_profile_load", migration.customer_profile_load_job, migration.CUSTOMER_PROFILE_LOAD_SQL),
    ("product_purpose_codes", migration.product_purpose_codes_job, migration.PRODUCT_PURPOSE_CODES_SQL),
    ("customer_key_registry", migration.customer_key_registry_job, migration.CUSTOMER_KEY_REGISTRY_SQL),
    ("risk_rollup_merge", migration.risk_rollup_merge_job, migration.RISK_ROLLUP_MERGE_SQL),
    ("screening_flag_merge", migration.screening_flag_merge_job, migration.SCREENING_FLAG_MERGE_SQL),
    ("risk_change_set", migration.risk_change_set_job, migration.RISK_CHANGE_SET_SQL),
    ("questionnaire_answer_merge", migration.questionnaire_answer_merge_job, migration.QUESTIONNAIRE_ANSWER_MERGE_SQL),
    ("review_seed", migration.review_seed_job, migration.REVIEW_SEED_SQL),
    ("review_advance", migration.review_advance_job, migration.REVIEW_ADVANCE_SQL),
    ("account_key_mapping", migration.account_key_mapping_job, migration.ACCOUNT_KEY_MAPPING_SQL),
    ("monthly_fact_load", migration.monthly_fact_load_job, migration.MONTHLY_FACT_LOAD_SQL),
    ("account_summary_load", migration.account_summary_load_job, migration.ACCOUNT_SUMMARY_LOAD_SQL),
    ("transaction_load", migration.transaction_load_job, migration.TRANSACTION_LOAD_SQL),
    ("account_crosswalk", migration.account_crosswalk_job, migration.ACCOUNT_CROSSWALK_SQL),
    ("history_buffer_validation", history.history_buffer_validation_job, history.HISTORY_BUFFER_VALIDATION_SQL),
    ("customer_buffer_validation", history.customer_buffer_validation_job, history.CUSTOMER_BUFFER_VALIDATION_SQL),
    ("history_channel_totals", history.history_channel_totals_job, history.HISTORY_CHANNEL_TOTALS_SQL),
    ("mapping_chain_resolution", history.mapping_chain_resolution_job, history.MAPPING_CHAIN_RESOLUTION_SQL),
]


@pytest.mark.parametrize("data_dir", [SF_MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)