"""Feature jobs against the statements beside them, on two table sets."""

from __future__ import annotations

import pytest

from churnlab.plans import features, matrices
from compare import assert_matches_sql

CASES = [
    (features.decode_dates, features.DECODE_DATES_SQL),
    (features.days_since, features.DAYS_SINCE_SQL),
    (features.months_since, features.MONTHS_SINCE_SQL),
    (features.days_until, features.DAYS_UNTIL_SQL),
    (features.invalid_dates_report, features.INVALID_DATES_REPORT_SQL),
    (features.impute_clamp, features.IMPUTE_CLAMP_SQL),
    (features.gender_one_hot, features.GENDER_ONE_HOT_SQL),
    (features.gender_signed, features.GENDER_SIGNED_SQL),
    (features.channel_one_hot, features.CHANNEL_ONE_HOT_SQL),
    (features.equality_flags, features.EQUALITY_FLAGS_SQL),
    (features.cohort_lookup, features.COHORT_LOOKUP_SQL),
    (features.cohort_events, features.COHORT_EVENTS_SQL),
    (features.latest_records, features.LATEST_RECORDS_SQL),
    (features.transaction_summary, features.TRANSACTION_SUMMARY_SQL),
    (features.transaction_recency, features.TRANSACTION_RECENCY_SQL),
    (features.transaction_frequency, features.TRANSACTION_FREQUENCY_SQL),
    (features.transaction_totals, features.TRANSACTION_TOTALS_SQL),
    (features.activity_flag, features.ACTIVITY_FLAG_SQL),
    (features.usage_summary, features.USAGE_SUMMARY_SQL),
    (features.usage_recency, features.USAGE_RECENCY_SQL),
    (features.usage_frequency, features.USAGE_FREQUENCY_SQL),
    (features.usage_totals, features.USAGE_TOTALS_SQL),
    (features.cap_count, features.CAP_COUNT_SQL),
    (features.member_features, features.MEMBER_FEATURES_SQL),
    (features.last_transaction_features, features.LAST_TRANSACTION_FEATURES_SQL),
    (matrices.train_matrix_linear, matrices.TRAIN_MATRIX_LINEAR_SQL),
    (matrices.train_matrix_forest, matrices.TRAIN_MATRIX_FOREST_SQL),
    (matrices.score_matrix_wide, matrices.SCORE_MATRIX_WIDE_SQL),
    (matrices.score_matrix_compact, matrices.SCORE_MATRIX_COMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)
