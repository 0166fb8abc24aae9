"""Every job that states its rule in SQL returns the same rows as that SQL run by DuckDB."""

import importlib

import pytest

from tests.oracle import assert_frames_match, run_sql

CASES = [
    ("delinquency", "monthly_transition_matrix", "MONTHLY_TRANSITION_MATRIX_SQL"),
    ("delinquency", "current_dpd_history", "CURRENT_DPD_HISTORY_SQL"),
    ("migration", "snapshot_buckets", "SNAPSHOT_BUCKETS_SQL"),
    ("migration", "dpd_migration", "DPD_MIGRATION_SQL"),
    ("migration", "transition_matrix", "TRANSITION_MATRIX_SQL"),
    ("migration", "roll_rates", "ROLL_RATES_SQL"),
    ("migration", "bucket_entry_date", "BUCKET_ENTRY_DATE_SQL"),
    ("migration", "max_dpd_to_date", "MAX_DPD_TO_DATE_SQL"),
    ("migration", "dpd_trend", "DPD_TREND_SQL"),
    ("loans", "loan_classification", "LOAN_CLASSIFICATION_SQL"),
    ("loans", "instalment_payment_status", "INSTALMENT_PAYMENT_STATUS_SQL"),
    ("loans", "missed_emi_count", "MISSED_EMI_COUNT_SQL"),
    ("loans", "loan_payment_dates", "LOAN_PAYMENT_DATES_SQL"),
    ("loans", "dpd_reconciliation", "DPD_RECONCILIATION_SQL"),
    ("loans", "ptp_break_rate", "PTP_BREAK_RATE_SQL"),
    ("loans", "last_contact_gap", "LAST_CONTACT_GAP_SQL"),
    ("loans", "no_promise_accounts", "NO_PROMISE_ACCOUNTS_SQL"),
    ("portfolio", "portfolio_health", "PORTFOLIO_HEALTH_SQL"),
    ("portfolio", "dpd_aging", "DPD_AGING_SQL"),
    ("portfolio", "portfolio_slices", "PORTFOLIO_SLICES_SQL"),
    ("portfolio", "agent_portfolio_slices", "AGENT_PORTFOLIO_SLICES_SQL"),
    ("portfolio", "borrower_exposure", "BORROWER_EXPOSURE_SQL"),
    ("portfolio", "repayment_behaviour", "REPAYMENT_BEHAVIOUR_SQL"),
    ("collections", "contact_rate", "CONTACT_RATE_SQL"),
    ("collections", "ptp_conversion_rate", "PTP_CONVERSION_RATE_SQL"),
    ("collections", "ptp_success_rate", "PTP_SUCCESS_RATE_SQL"),
    ("collections", "collections_funnel", "COLLECTIONS_FUNNEL_SQL"),
    ("collections", "recovery_rate", "RECOVERY_RATE_SQL"),
    ("collections", "avg_resolution_days", "AVG_RESOLUTION_DAYS_SQL"),
    ("collections", "agent_productivity", "AGENT_PRODUCTIVITY_SQL"),
    ("collections", "branch_performance", "BRANCH_PERFORMANCE_SQL"),
    ("collections", "channel_effectiveness", "CHANNEL_EFFECTIVENESS_SQL"),
    ("collections", "agent_interaction_count", "AGENT_INTERACTION_COUNT_SQL"),
    ("collections", "agent_kpi_summary", "AGENT_KPI_SUMMARY_SQL"),
    ("collections", "star_enrich", "STAR_ENRICH_SQL"),
    ("cohorts", "vintage_delinquency", "VINTAGE_DELINQUENCY_SQL"),
    ("receipts", "ptp_paid_rate", "PTP_PAID_RATE_SQL"),
    ("receipts", "recovery_rate_trend", "RECOVERY_RATE_TREND_SQL"),
    ("receipts", "contact_payment_attribution", "CONTACT_PAYMENT_ATTRIBUTION_SQL"),
    ("receipts", "collections_slices", "COLLECTIONS_SLICES_SQL"),
    ("promises", "promises_from_contacts", "PROMISES_FROM_CONTACTS_SQL"),
    ("promises", "promise_payment_match", "PROMISE_PAYMENT_MATCH_SQL"),
    ("risk", "account_risk_table", "ACCOUNT_RISK_TABLE_SQL"),
    ("risk", "early_warning_signals", "EARLY_WARNING_SIGNALS_SQL"),
    ("risk", "early_watchlist", "EARLY_WATCHLIST_SQL"),
    ("risk", "escalation_queue", "ESCALATION_QUEUE_SQL"),
    ("queues", "collector_queue_coverage", "COLLECTOR_QUEUE_COVERAGE_SQL"),
    ("queues", "collector_queue_dwell", "COLLECTOR_QUEUE_DWELL_SQL"),
    ("queues", "early_warning_backtest", "EARLY_WARNING_BACKTEST_SQL"),
    ("star", "star_schema_build", "STAR_SCHEMA_BUILD_SQL"),
    ("scorecard", "branch_kpi_scorecard", "BRANCH_KPI_SCORECARD_SQL"),
    ("schedule", "emi_schedule_monthly", "EMI_SCHEDULE_MONTHLY_SQL"),
    ("schedule", "emi_schedule_fixed_days", "EMI_SCHEDULE_FIXED_DAYS_SQL"),
    ("schedule", "loan_month_spine", "LOAN_MONTH_SPINE_SQL"),
    ("schedule", "date_dimension", "DATE_DIMENSION_SQL"),
    ("keys", "business_keys", "BUSINESS_KEYS_SQL"),
    ("keys", "instalment_sequence_ids", "INSTALMENT_SEQUENCE_IDS_SQL"),
    ("quality", "validate_book", "VALIDATE_BOOK_SQL"),
    ("quality", "ingest_loan_book", "INGEST_LOAN_BOOK_SQL"),
    ("tables", "agent_table_replace", "AGENT_TABLE_REPLACE_SQL"),
    ("tables", "csv_book_export", "CSV_BOOK_EXPORT_SQL"),
    ("tables", "csv_book_scan", "CSV_BOOK_SCAN_SQL"),
    ("tables", "loan_status_upsert", "LOAN_STATUS_UPSERT_SQL"),
    ("tables", "month_end_close", "MONTH_END_CLOSE_SQL"),
]


@pytest.mark.parametrize("book", ["small_book", "odd_book"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, request, book, module, job, sql):
    book_dir = request.getfixturevalue(book)
    mod = importlib.import_module(f"loanbook.plans.{module}")
    assert_frames_match(getattr(mod, job)(spark, book_dir), run_sql(book_dir, getattr(mod, sql)))
