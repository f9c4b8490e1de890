"""Membership spells, monthly churn examples and clean listening days: statements and worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlab.plans import histories
from churnlab.sources import committed, schemas
from churnlab.sources.tables import read_table
from compare import assert_matches_sql

CASES = [(histories.membership_spells, histories.MEMBERSHIP_SPELLS_SQL),
         (histories.monthly_churn_panel, histories.MONTHLY_CHURN_PANEL_SQL),
         (histories.clean_usage_days, histories.CLEAN_USAGE_DAYS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_history_matches_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def payments(spark, rows):
    """Made-up payments of member m: (payment day, expiry, amount, cancelled)."""
    return spark.createDataFrame([("m", 41, 30, 149, paid, 1, day, end, cancel) for day, end, paid, cancel in rows],
                                 schemas.TRANSACTIONS)


def test_a_spell_bridges_thirty_days(spark):
    rows = [(20160101, 20160131, 100, 0), (20160301, 20160331, None, 0),  # 30 days after the expiry
            (20160501, 20160531, 50, 0),  # 31 days after it
            (20160415, 20160414, 9, 0), (20160415, 20160430, 9, 1), (20160230, 20160430, 9, 0)]  # all left out
    out = histories.spells(payments(spark, rows)).orderBy("spell").collect()
    assert [tuple(r) for r in out] == [
        ("m", 1, dt.date(2016, 1, 1), dt.date(2016, 3, 31), 2, 100, 31),
        ("m", 2, dt.date(2016, 5, 1), dt.date(2016, 5, 31), 1, 50, None)]


def test_a_late_payment_changes_the_label_alone(spark):
    before = [(20160110, 20160210, 100, 0), (20160110, 20160205, 20, 1)]
    features = ("m", dt.date(2016, 2, 10), 21, 2, 120, 1)
    # 30 and 31 days after the expiry, and a cancellation in time.
    for later, churn in [((20160311, 20160410, 100, 0), 0), ((20160312, 20160410, 100, 0), 1),
                         ((20160215, 20160410, 100, 1), 1)]:
        panel = histories.churn_examples(payments(spark, [*before, later]))
        row = panel.where("snapshot = DATE '2016-01-31'").first()
        assert (row.msno, row.expire_date, row.days_since_last_trans, row.trans_count, row.total_paid,
                row.cancellations) == features
        assert row.is_churn == churn


def test_usage_rows_are_kept_or_set_aside(spark, odd_dir, tmp_dir):
    kept = histories.clean_usage_days(spark, odd_dir, tmp_dir)
    aside = committed.read(spark, tmp_dir)
    logs = read_table(spark, odd_dir, "user_logs")
    assert sum(r.log_rows for r in kept.collect()) + aside.count() == logs.distinct().count()
    assert {r.reason for r in aside.collect()} <= {"date", "total_secs"}
