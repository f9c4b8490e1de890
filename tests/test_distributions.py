"""Churn bands, cohort drift and retention reports: statements and worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlab.plans import distributions, retention
from compare import assert_matches_sql

CASES = [(distributions.churn_by_feature_band, distributions.CHURN_BY_FEATURE_BAND_SQL),
         (distributions.cohort_drift, distributions.COHORT_DRIFT_SQL),
         (retention.membership_survival, retention.MEMBERSHIP_SURVIVAL_SQL),
         (retention.listening_trend, retention.LISTENING_TREND_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_equal_values_share_a_band(spark):
    rows = [(1, 5)] * 6 + [(0, 7), (0, 8), (1, 9), (0, 9), (1, None)]
    matrix = spark.createDataFrame(rows, "is_churn int, bd int")
    out = distributions.churn_bands(matrix, ("bd",)).orderBy("band").collect()
    assert [tuple(r)[1:6] for r in out] == [
        (None, None, None, 1, 1), (1, 5.0, 5.0, 6, 6), (7, 7.0, 7.0, 1, 0), (8, 8.0, 8.0, 1, 0), (9, 9.0, 9.0, 2, 1)]


def test_drift_of_a_flag_is_the_difference_of_means(spark):
    train = spark.createDataFrame([(1,), (1,), (0,), (None,)], "flag int")
    score = spark.createDataFrame([(0,), (0,), (1,), (0,)], "flag int")
    row = distributions.drift(train, score, ("flag",)).first()
    assert (row.train_missing, row.score_missing) == (0.25, 0.0)
    assert row.distance == pytest.approx(row.train_mean - row.score_mean)
    nothing = distributions.drift(train, score.limit(0), ("flag",)).first()
    assert (nothing.score_missing, nothing.score_mean, nothing.distance) == (None, None, None)


def test_open_memberships_lower_no_share(spark):
    day = dt.date.fromisoformat
    spells = spark.createDataFrame([
        ("a", day("2016-01-01"), day("2016-01-31")), ("b", day("2016-01-01"), day("2016-03-31")),
        ("c", day("2017-01-20"), day("2017-03-01")),  # 30 days before the last day: still open
        ("d", day("2017-01-20"), day("2017-02-28")), ("a", day("2017-04-01"), day("2017-05-01"))],
        "msno string, start_date date, end_date date")
    members = spark.createDataFrame([(m, 7) for m in "abcd"], "msno string, registered_via int")
    out = retention.survival(spells, members).orderBy("months").collect()
    assert [tuple(r)[:4] for r in out] == [(7, 1, 4, 2), (7, 3, 1, 1)]
    assert [r.survival for r in out] == [0.5, 0.0]


def test_silences_reach_to_both_ends_of_the_month(spark):
    members = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "msno string")
    days = spark.createDataFrame([("a", 20170311, 240.0), ("a", 20170330, 70.0), ("b", 20170331, 5.0),
                                  ("c", 20170228, 9.0)], "msno string, date int, total_secs double")
    out = retention.listening_habits(members, days).orderBy("msno").collect()
    assert [tuple(r) for r in out] == [("a", 2, 18, 1, 1.0), ("b", 1, 30, 0, None), ("c", 0, 31, 31, None)]
