"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest
from oracle import assert_same, duckdb_frame

from pesolens.plans import cards, fraud, investigation, load, merchants, payments, quality, rates, revisions, runs, staging
from pesolens.streaming import jobs as streams

CASES = {
    "payments_after_fraud": (investigation.payments_after_fraud, investigation.PAYMENTS_AFTER_FRAUD_SQL),
    "fraud_case_files": (investigation.fraud_case_files, investigation.FRAUD_CASE_FILES_SQL),
    "customer_location_jumps": (investigation.customer_location_jumps, investigation.CUSTOMER_LOCATION_JUMPS_SQL),
    "transaction_velocity_features": (investigation.transaction_velocity_features, investigation.TRANSACTION_VELOCITY_FEATURES_SQL),
    "fraud_rings": (investigation.fraud_rings, investigation.FRAUD_RINGS_SQL),
    "customer_identity_matches": (investigation.customer_identity_matches, investigation.CUSTOMER_IDENTITY_MATCHES_SQL),
    "fraud_hotspots": (investigation.fraud_hotspots, investigation.FRAUD_HOTSPOTS_SQL),
    "merchant_name_variants": (merchants.merchant_name_variants, merchants.MERCHANT_NAME_VARIANTS_SQL),
    "fraud_report_revisions": (revisions.fraud_report_revisions, revisions.FRAUD_REPORT_REVISIONS_SQL),
    "card_time_to_fraud": (cards.card_time_to_fraud, cards.CARD_TIME_TO_FRAUD_SQL),
    "card_fraud_exposure": (cards.card_fraud_exposure, cards.CARD_FRAUD_EXPOSURE_SQL),
    "enrich_transactions": (fraud.enrich_transactions, fraud.ENRICH_TRANSACTIONS_SQL),
    "fraud_alerts": (fraud.fraud_alerts, fraud.FRAUD_ALERTS_SQL),
    "fraud_by_category": (fraud.fraud_by_category, fraud.FRAUD_BY_CATEGORY_SQL),
    "fraud_by_channel": (fraud.fraud_by_channel, fraud.FRAUD_BY_CHANNEL_SQL),
    "fraud_by_month": (fraud.fraud_by_month, fraud.FRAUD_BY_MONTH_SQL),
    "fraud_summary": (fraud.fraud_summary, fraud.FRAUD_SUMMARY_SQL),
    "fraud_by_age_segment": (fraud.fraud_by_age_segment, fraud.FRAUD_BY_AGE_SEGMENT_SQL),
    "fraud_by_risk_band": (fraud.fraud_by_risk_band, fraud.FRAUD_BY_RISK_BAND_SQL),
    "fraud_by_weekday": (fraud.fraud_by_weekday, fraud.FRAUD_BY_WEEKDAY_SQL),
    "fraud_by_hour": (fraud.fraud_by_hour, fraud.FRAUD_BY_HOUR_SQL),
    "fraud_by_account_type": (fraud.fraud_by_account_type, fraud.FRAUD_BY_ACCOUNT_TYPE_SQL),
    "fraud_by_gender": (fraud.fraud_by_gender, fraud.FRAUD_BY_GENDER_SQL),
    "fraud_by_category_month": (fraud.fraud_by_category_month, fraud.FRAUD_BY_CATEGORY_MONTH_SQL),
    "fraud_usd_by_month": (fraud.fraud_usd_by_month, fraud.FRAUD_USD_BY_MONTH_SQL),
    "fraud_rate_by_channel": (fraud.fraud_rate_by_channel, fraud.FRAUD_RATE_BY_CHANNEL_SQL),
    "top_fraud_merchants": (fraud.top_fraud_merchants, fraud.TOP_FRAUD_MERCHANTS_SQL),
    "fraud_month_channel_pivot": (fraud.fraud_month_channel_pivot, fraud.FRAUD_MONTH_CHANNEL_PIVOT_SQL),
    "fraud_by_month_cumulative": (fraud.fraud_by_month_cumulative, fraud.FRAUD_BY_MONTH_CUMULATIVE_SQL),
    "fraud_month_over_month": (fraud.fraud_month_over_month, fraud.FRAUD_MONTH_OVER_MONTH_SQL),
    "fraud_rollup_category_channel": (fraud.fraud_rollup_category_channel, fraud.FRAUD_ROLLUP_CATEGORY_CHANNEL_SQL),
    "monthly_activity_by_channel": (fraud.monthly_activity_by_channel, fraud.MONTHLY_ACTIVITY_BY_CHANNEL_SQL),
    "customer_fraud_profile": (fraud.customer_fraud_profile, fraud.CUSTOMER_FRAUD_PROFILE_SQL),
    "flagged_transactions": (fraud.flagged_transactions, fraud.FLAGGED_TRANSACTIONS_SQL),
    "transactions_usd": (fraud.transactions_usd, fraud.TRANSACTIONS_USD_SQL),
    "transactions_usd_asof": (fraud.transactions_usd_asof, fraud.TRANSACTIONS_USD_ASOF_SQL),
    "transactions_with_customers": (fraud.transactions_with_customers, fraud.TRANSACTIONS_WITH_CUSTOMERS_SQL),
    "transactions_with_accounts": (fraud.transactions_with_accounts, fraud.TRANSACTIONS_WITH_ACCOUNTS_SQL),
    "transaction_calendar_parts": (fraud.transaction_calendar_parts, fraud.TRANSACTION_CALENDAR_PARTS_SQL),
    "transaction_risk_bands": (fraud.transaction_risk_bands, fraud.TRANSACTION_RISK_BANDS_SQL),
    "customer_age_segments": (fraud.customer_age_segments, fraud.CUSTOMER_AGE_SEGMENTS_SQL),
    "rate_file_lines": (rates.rate_file_lines, rates.RATE_FILE_LINES_SQL),
    "normalize_rates": (rates.normalize_rates, rates.NORMALIZED_RATES_SQL),
    "rate_rows_rejected": (rates.rate_rows_rejected, rates.RATE_ROWS_REJECTED_SQL),
    "rate_coverage_gaps": (rates.rate_coverage_gaps, rates.RATE_COVERAGE_GAPS_SQL),
    "complete_accounts": (quality.complete_accounts, quality.COMPLETE_ACCOUNTS_SQL),
    "orphan_transactions": (quality.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    "dimension_key_duplicates": (quality.dimension_key_duplicates, quality.DIMENSION_KEY_DUPLICATES_SQL),
    "repeated_transactions": (quality.repeated_transactions, quality.REPEATED_TRANSACTIONS_SQL),
    "transaction_validation": (quality.transaction_validation, quality.TRANSACTION_VALIDATION_SQL),
    "customer_birth_date_anomalies": (quality.customer_birth_date_anomalies, quality.CUSTOMER_BIRTH_DATE_ANOMALIES_SQL),
    "account_owner_mismatch": (quality.account_owner_mismatch, quality.ACCOUNT_OWNER_MISMATCH_SQL),
    "late_registered_transactions": (quality.late_registered_transactions, quality.LATE_REGISTERED_TRANSACTIONS_SQL),
    "csv_read_declared_schema": (staging.csv_read_declared_schema, staging.CSV_READ_DECLARED_SCHEMA_SQL),
    "staging_csv_dates": (staging.staging_csv_dates, staging.STAGING_CSV_DATES_SQL),
    "staging_upsert_transactions": (staging.staging_upsert_transactions, staging.STAGING_UPSERT_TRANSACTIONS_SQL),
    "replace_database_table": (load.replace_database_table, fraud.FRAUD_BY_MONTH_SQL),
    "payment_status_by_month": (payments.payment_status_by_month, payments.PAYMENT_STATUS_BY_MONTH_SQL),
    "transform_datasets": (staging.transform_datasets, staging.TRANSFORM_DATASETS_SQL),
    "alerts_partitioned_by_month": (staging.alerts_partitioned_by_month, staging.ALERTS_PARTITIONED_BY_MONTH_SQL),
    "publish_datasets": (load.publish_datasets, load.PUBLISH_DATASETS_SQL),
    "verify_row_counts": (load.verify_row_counts, load.VERIFY_ROW_COUNTS_SQL),
    "etl_end_to_end": (runs.etl_end_to_end, runs.ETL_END_TO_END_SQL),
    **{name: (getattr(streams, name), sql) for name, sql in streams.STREAM_REFERENCE_SQL.items()},
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duckdb_frame(data_dir, sql))
