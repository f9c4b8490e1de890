"""Cohort reports against their statements."""

from __future__ import annotations

import pytest

from churnlab.plans import reports
from compare import assert_matches_sql

CASES = [(reports.churn_rate_by_channel, reports.CHURN_RATE_BY_CHANNEL_SQL),
         (reports.member_activity_segments, reports.MEMBER_ACTIVITY_SEGMENTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)
