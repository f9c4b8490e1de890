"""Histories: membership spells, monthly churn examples and clean listening days.

Payments are first reduced to one row per member and day, so a window over a
member's days holds at most as many rows as the calendar, however many payments
the member has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.dates import date_lit, decode_yyyymmdd, is_valid_yyyymmdd
from churnlab.plans.sqltext import date_or_null
from churnlab.session import work_path
from churnlab.sources import committed
from churnlab.sources.tables import read_table

#: Days without membership after which a payment starts a new spell, and within
#: which a payment after the expiry still counts as a renewal.
GRACE_DAYS = 30
FIRST_SNAPSHOT, LAST_SNAPSHOT = "2015-01-31", "2017-01-31"
SECONDS_A_DAY = 86400
USAGE_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")


def dated_payments(transactions: DataFrame) -> DataFrame:
    """Payments whose payment day ``paid_on`` and expiry ``expires_on`` are real dates."""
    return transactions.select(
        "msno", decode_yyyymmdd("transaction_date", None).alias("paid_on"),
        decode_yyyymmdd("membership_expire_date", None).alias("expires_on"),
        "actual_amount_paid", "is_cancel").where("paid_on IS NOT NULL AND expires_on IS NOT NULL")


def spells(transactions: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Unbroken membership periods per member, and the days to the next one.

    Cancellations and payments that expire before their own day are left out.
    A spell ends when more than ``grace_days`` pass between the latest expiry
    so far and the next payment.
    """
    days = (dated_payments(transactions).where("is_cancel = 0 AND expires_on >= paid_on")
            .groupBy("msno", "paid_on")
            .agg(F.max("expires_on").alias("expires_on"), F.count("*").alias("payments"),
                 F.sum("actual_amount_paid").alias("total_paid")))
    by_day = Window.partitionBy("msno").orderBy("paid_on")
    covered = F.max("expires_on").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = covered.isNull() | (F.datediff("paid_on", covered) > grace_days)
    found = (days.withColumn("starts", starts.cast("int"))
             .withColumn("spell", F.sum("starts").over(by_day).cast("int"))
             .groupBy("msno", "spell")
             .agg(F.min("paid_on").alias("start_date"), F.max("expires_on").alias("end_date"),
                  F.sum("payments").alias("payments"), F.sum("total_paid").alias("total_paid")))
    following = F.lead("start_date").over(Window.partitionBy("msno").orderBy("spell"))
    return found.withColumn("gap_days", F.datediff(following, "end_date"))


def churn_examples(transactions: DataFrame, first: str = FIRST_SNAPSHOT, last: str = LAST_SNAPSHOT,
                   grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per month end and member whose membership expires in the month after it.

    Features see payments up to the month end alone; the label sees later ones. A
    day's expiry belongs to one month end only, so no row is multiplied by the
    months: it counts if the day is the member's last one up to that month end.
    """
    days = (dated_payments(transactions).groupBy("msno", "paid_on")
            .agg(F.max("expires_on").alias("expire_date"), F.count("*").alias("n"),
                 F.sum("actual_amount_paid").alias("paid"), F.sum("is_cancel").alias("cancelled"),
                 F.max(F.when(F.col("is_cancel") == 0, F.col("expires_on"))).alias("renewed_to")))
    by_day = Window.partitionBy("msno").orderBy("paid_on")
    snapshot = F.date_sub(F.trunc("expire_date", "month"), 1)
    due = (days.select("msno", "paid_on", "expire_date", snapshot.alias("snapshot"),
                       F.lead("paid_on").over(by_day).alias("next_paid_on"),
                       F.sum("n").over(by_day).alias("trans_count"),
                       F.sum("paid").over(by_day).alias("total_paid"),
                       F.sum("cancelled").over(by_day).alias("cancellations"))
           .where(F.col("snapshot").between(date_lit(first), date_lit(last))
                  & (F.col("paid_on") <= F.col("snapshot"))
                  & (F.col("next_paid_on").isNull() | (F.col("next_paid_on") > F.col("snapshot")))))
    renewals = days.where("renewed_to IS NOT NULL").select(
        F.col("msno").alias("payer"), F.col("paid_on").alias("renewed_on"), "renewed_to")
    renews = ((F.col("msno") == F.col("payer")) & (F.col("renewed_on") > F.col("snapshot"))
              & (F.col("renewed_on") <= F.date_add("expire_date", grace_days))
              & (F.col("renewed_to") > F.col("expire_date")))
    keys = ["snapshot", "msno", "expire_date", "paid_on", "trans_count", "total_paid", "cancellations"]
    return (due.join(renewals, renews, "left").groupBy(*keys)
            .agg(F.max("renewed_to").isNull().cast("int").alias("is_churn"))
            .select("snapshot", "msno", "expire_date", "is_churn",
                    F.datediff("snapshot", "paid_on").alias("days_since_last_trans"),
                    "trans_count", "total_paid", "cancellations"))


def usage_fault() -> Column:
    """Why a usage row can't be true: ``date``, ``total_secs``, or NULL for a sound row."""
    secs = F.col("total_secs")
    return (F.when(~F.coalesce(is_valid_yyyymmdd("date"), F.lit(False)), "date")
            .when(secs.isNull() | F.isnan(secs) | (secs < 0) | (secs > SECONDS_A_DAY), "total_secs"))


def usage_days(user_logs: DataFrame) -> DataFrame:
    """Sound usage rows, exact repeats counted once, summed per member and day."""
    return (user_logs.where(usage_fault().isNull()).distinct().groupBy("msno", "date")
            .agg(F.count("*").alias("log_rows"), *[F.sum(c).alias(c) for c in USAGE_COUNTS],
                 F.sum("total_secs").alias("total_secs")))


def faulty_usage(user_logs: DataFrame) -> DataFrame:
    """The other usage rows, exact repeats counted once, each with its ``reason``."""
    return user_logs.withColumn("reason", usage_fault()).where("reason IS NOT NULL").distinct()


# ---------------------------------------------------------------- queries

def membership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership periods of every paying member, numbered by date, with the gaps between."""
    return spells(read_table(spark, tables_dir, "transactions"))


def monthly_churn_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled churn examples for the 25 month ends from January 2015 to January 2017."""
    return churn_examples(read_table(spark, tables_dir, "transactions"))


def clean_usage_days(spark: SparkSession, tables_dir: str, set_aside_path: str | None = None) -> DataFrame:
    """One row per member and listening day; rows that can't be true are written to
    ``set_aside_path`` (a new work folder by default) with their reason."""
    logs = read_table(spark, tables_dir, "user_logs")
    committed.write(faulty_usage(logs), set_aside_path or work_path(spark, "faulty-usage"))
    return usage_days(logs)


# ---------------------------------------------------------------- statements

_DATED = f"""
  SELECT msno, {date_or_null('transaction_date')} AS d, {date_or_null('membership_expire_date')} AS e,
         actual_amount_paid AS paid, is_cancel
  FROM transactions"""

MEMBERSHIP_SPELLS_SQL = f"""
WITH used AS (SELECT * FROM ({_DATED}) WHERE is_cancel = 0 AND e >= d),
covered AS (
  SELECT *, max(e) OVER (PARTITION BY msno ORDER BY d
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS reach
  FROM used),
starts AS (
  SELECT msno, d AS start_date, CAST(row_number() OVER (PARTITION BY msno ORDER BY d) AS INTEGER) AS spell
  FROM (SELECT DISTINCT msno, d FROM covered WHERE reach IS NULL OR date_diff('day', reach, d) > 30)),
spells AS (
  SELECT u.msno, s.spell, s.start_date, max(u.e) AS end_date, count(*) AS payments,
         CAST(sum(u.paid) AS BIGINT) AS total_paid
  FROM used u ASOF JOIN starts s ON u.msno = s.msno AND u.d >= s.start_date
  GROUP BY ALL)
SELECT *, CAST(date_diff('day', end_date, lead(start_date) OVER (PARTITION BY msno ORDER BY spell)) AS INTEGER) AS gap_days
FROM spells"""

MONTHLY_CHURN_PANEL_SQL = f"""
WITH used AS (SELECT * FROM ({_DATED}) WHERE d IS NOT NULL AND e IS NOT NULL),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS snapshot
  FROM generate_series(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) g(m)),
history AS (
  SELECT snapshot, u.*, max(d) OVER (PARTITION BY snapshot, msno) AS last_day
  FROM months JOIN used u ON u.d <= snapshot),
members AS (
  SELECT snapshot, msno, max(e) FILTER (d = last_day) AS expire_date,
         CAST(date_diff('day', max(d), snapshot) AS INTEGER) AS days_since_last_trans, count(*) AS trans_count,
         CAST(sum(paid) AS BIGINT) AS total_paid, CAST(sum(is_cancel) AS BIGINT) AS cancellations
  FROM history GROUP BY snapshot, msno)
SELECT snapshot, msno, expire_date,
       CASE WHEN EXISTS (SELECT 1 FROM used r WHERE r.msno = m.msno AND r.is_cancel = 0 AND r.d > m.snapshot
                         AND date_diff('day', m.expire_date, r.d) <= 30 AND r.e > m.expire_date)
            THEN 0 ELSE 1 END AS is_churn,
       days_since_last_trans, trans_count, total_paid, cancellations
FROM members m
WHERE date_trunc('month', expire_date) = snapshot + INTERVAL 1 DAY"""

CLEAN_USAGE_DAYS_SQL = f"""
SELECT msno, date, count(*) AS log_rows,
       {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in USAGE_COUNTS)}, sum(total_secs) AS total_secs
FROM (SELECT DISTINCT msno, date, {', '.join(USAGE_COUNTS)}, total_secs FROM user_logs)
WHERE {date_or_null('date')} IS NOT NULL AND NOT isnan(total_secs) AND total_secs BETWEEN 0 AND 86400
GROUP BY msno, date"""
