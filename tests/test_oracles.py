"""Each query with reference SQL returns exactly what the SQL returns."""

import pytest

from sluice.plans import catchup, landing, periods, quality, results
from tests.oracle import assert_same

CASES = [
    (periods.period_full, periods.ALL_TASKS_SQL),
    (periods.period_deleted, periods.DELETED_TASKS_SQL),
    (periods.period_yesterday, periods.TASKS_CHANGED_YESTERDAY_SQL),
    (periods.period_today, periods.TASKS_CHANGED_FROM_TODAY_SQL),
    (periods.period_last_n_days, periods.TASKS_CHANGED_LAST_2_DAYS_SQL),
    (periods.period_this_week, periods.TASKS_CHANGED_BEFORE_THIS_WEEK_SQL),
    (periods.period_last_week, periods.TASKS_CHANGED_FROM_THIS_WEEK_SQL),
    (periods.period_this_month, periods.TASKS_CHANGED_BEFORE_THIS_MONTH_SQL),
    (periods.period_last_month, periods.ORDERS_CLOSING_FROM_THIS_MONTH_SQL),
    (periods.period_documented, periods.ORDERS_CHANGED_TODAY_SQL),
    (periods.period_by_created, periods.CONTACTS_CREATED_YESTERDAY_SQL),
    (periods.period_with_base_filter, periods.COMPLETED_OR_HIGH_TASKS_YESTERDAY_SQL),
    (periods.drop_attributes_accounts, periods.ACCOUNTS_WITHOUT_ATTRIBUTES_SQL),
    (periods.catalog_query, periods.CATALOG_ROW_COUNTS_SQL),
    (periods.deleted_skips_object, periods.DELETED_RUN_ENTRIES_SQL),
    (landing.landing_extracts, landing.LANDED_EXTRACTS_SQL),
    (landing.landing_manifest, landing.LANDING_MANIFEST_SQL),
    (landing.landing_day_filter, landing.RUN_DAY_FILES_SQL),
    (landing.landing_nonempty_filter, landing.NONEMPTY_FILES_SQL),
    (landing.day_path, landing.WRITE_DAY_PATHS_SQL),
    (landing.zoned_day_parts, landing.AMSTERDAM_WRITE_DAY_PARTS_SQL),
    (landing.partition_path, landing.REFINED_PARTITION_PATHS_SQL),
    (landing.extract_from_path_report, landing.FILE_EXTRACTS_SQL),
    (landing.run_stamp, landing.WRITE_STAMPS_SQL),
    (landing.late_landing_files, landing.LATE_FILES_SQL),
    (landing.latest_landing_per_day, landing.LATEST_FILE_PER_DAY_SQL),
    (landing.landing_inventory, landing.LANDING_INVENTORY_SQL),
    (results.records_to_rows, results.CONTACT_RECORDS_SQL),
    (results.dedupe_page_records, results.RUN_RECORDS_DEDUPED_SQL),
    (results.snapshot_merge, results.CURRENT_SNAPSHOT_SQL),
    (results.change_history, results.VERSION_HISTORY_SQL),
    (results.upsert_increment, results.CONTACTS_UPSERTED_SQL),
    (results.apply_deletions, results.RECORDS_AFTER_DELETIONS_SQL),
    (results.cursor_chain_order, results.CHAIN_ORDER_SQL),
    (results.page_chain_audit, results.CHAIN_AUDIT_SQL),
    (results.reconcile_total_size, results.TOTAL_SIZE_RECONCILED_SQL),
    (results.scan_result_paged, results.CHAINED_RECORDS_SQL),
    (quality.validate_records, quality.BROKEN_TASK_RULES_SQL),
    (results.union_pages, results.UNIONED_RECORDS_SQL),
    (results.schema_drift_report, results.LATE_FIELDS_SQL),
    (periods.period_counts_matrix, periods.PERIOD_COUNTS_SQL),
    (quality.daily_change_volume, quality.DAILY_VOLUME_SQL),
    (results.lake_source_audit, results.LAKE_DIFFERENCES_SQL),
    (catchup.survey_result_extract, catchup.RECENT_SURVEY_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES[15:], ids=[q.__name__ for q, _ in CASES[15:]])
def test_matches_reference_sql_at_larger_scale(spark, data_root, query, sql):
    assert_same(query(spark, f"{data_root}/sf0.1"), f"{data_root}/sf0.1", sql)
