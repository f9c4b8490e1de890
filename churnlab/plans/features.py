"""Per-row and per-member feature jobs over the raw tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constant beside a job states, in DuckDB's dialect over the same
tables, what the job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import AS_OF
from churnlab.functions import dates, encoding
from churnlab.operators import aggregates, blocks, latest
from churnlab.plans.sqltext import (
    LAST_DAY_ROWS, USAGE_AGG, clean_age, days_after_as_of, days_before_as_of, decoded,
    is_invalid, months_before_as_of)
from churnlab.sources.tables import read_table


def _members(spark, d):
    return read_table(spark, d, "members")


# ---------------------------------------------------------------- dates

def decode_dates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Members' yyyymmdd sign-up numbers as dates; missing or invalid gives ``as_of``."""
    return _members(spark, tables_dir).select(
        "msno", "registration_init_time",
        dates.decode_yyyymmdd("registration_init_time", as_of).alias("regdate"))


DECODE_DATES_SQL = f"""
SELECT msno, registration_init_time, {decoded('registration_init_time')} AS regdate
FROM members"""


def days_since(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days from each member's decoded sign-up date to ``as_of``."""
    regdate = dates.decode_yyyymmdd("registration_init_time", as_of)
    return _members(spark, tables_dir).select(
        "msno", regdate.alias("regdate"),
        dates.days_since(regdate, as_of).alias("days_since_reg"))


DAYS_SINCE_SQL = f"""
SELECT msno, regdate, {days_before_as_of('regdate')} AS days_since_reg
FROM (SELECT msno, {decoded('registration_init_time')} AS regdate FROM members)"""


def months_since(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole 30-day months from each member's decoded sign-up date to ``as_of``."""
    regdate = dates.decode_yyyymmdd("registration_init_time", as_of)
    return _members(spark, tables_dir).select(
        "msno", dates.days_since(regdate, as_of).alias("days_since_reg"),
        dates.months_since(regdate, as_of).alias("months_since_reg"))


MONTHS_SINCE_SQL = f"""
SELECT msno, {days_before_as_of('regdate')} AS days_since_reg,
       {months_before_as_of('regdate')} AS months_since_reg
FROM (SELECT msno, {decoded('registration_init_time')} AS regdate FROM members)"""


def days_until(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days from ``as_of`` to each payment's decoded membership expiry date."""
    texp = dates.decode_yyyymmdd("membership_expire_date", as_of)
    return read_table(spark, tables_dir, "transactions").select(
        "msno", "transaction_date", "membership_expire_date", texp.alias("texpdate"),
        dates.days_until(texp, as_of).alias("days2texp"))


DAYS_UNTIL_SQL = f"""
SELECT msno, transaction_date, membership_expire_date, texpdate,
       {days_after_as_of('texpdate')} AS days2texp
FROM (SELECT *, {decoded('membership_expire_date')} AS texpdate FROM transactions)"""


def invalid_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL yyyymmdd values that spell no date, per table, column and value."""
    sources = [("members", "registration_init_time"),
               ("transactions", "transaction_date"),
               ("transactions", "membership_expire_date"),
               ("user_logs", "date")]
    parts = []
    for table, column in sources:
        v = F.col(column)
        part = (read_table(spark, tables_dir, table).select(v.alias("value"))
                .where(v.isNotNull() & ~dates.is_valid_yyyymmdd(v))
                .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "value", "rows"))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


INVALID_DATES_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows
FROM {t} WHERE {is_invalid(c)} GROUP BY {c}"""
    for t, c in [("members", "registration_init_time"), ("transactions", "transaction_date"),
                 ("transactions", "membership_expire_date"), ("user_logs", "date")])


# ---------------------------------------------------------------- encodings

def impute_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member age with a missing value set to 25, then clamped to 18..70."""
    return _members(spark, tables_dir).select("msno", "bd", encoding.clean_age("bd").alias("bd_clean"))


IMPUTE_CLAMP_SQL = f"SELECT msno, bd, {clean_age('bd')} AS bd_clean FROM members"


def gender_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male, female and unknown flags; only the exact lower-case spellings match."""
    flags = encoding.gender_flags("gender")
    return _members(spark, tables_dir).select(
        "msno", "gender", *[c.alias(n) for n, c in flags.items()])


GENDER_ONE_HOT_SQL = """
SELECT msno, gender,
       CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS gen_male,
       CASE WHEN gender = 'female' THEN 1 ELSE 0 END AS gen_female,
       CASE WHEN gender IN ('male', 'female') THEN 0 ELSE 1 END AS gen_unk
FROM members"""


def gender_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender as one number: female -1, male 1, else 0, ignoring letter case."""
    return _members(spark, tables_dir).select(
        "msno", "gender", encoding.gender_sign("gender").alias("gender_sign"))


GENDER_SIGNED_SQL = """
SELECT msno, gender,
       CASE WHEN lower(gender) = 'female' THEN -1 WHEN lower(gender) = 'male' THEN 1 ELSE 0 END
         AS gender_sign
FROM members"""


def channel_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for sign-up channels 3, 4, 7, 9, 13 and one for any other."""
    flags = encoding.channel_flags("registered_via")
    return _members(spark, tables_dir).select(
        "msno", "registered_via", *[c.alias(n) for n, c in flags.items()])


CHANNEL_ONE_HOT_SQL = """
SELECT msno, registered_via,
       CASE WHEN registered_via = 3 THEN 1 ELSE 0 END AS reg_via_3,
       CASE WHEN registered_via = 4 THEN 1 ELSE 0 END AS reg_via_4,
       CASE WHEN registered_via = 7 THEN 1 ELSE 0 END AS reg_via_7,
       CASE WHEN registered_via = 9 THEN 1 ELSE 0 END AS reg_via_9,
       CASE WHEN registered_via = 13 THEN 1 ELSE 0 END AS reg_via_13,
       CASE WHEN registered_via IN (3, 4, 7, 9, 13) THEN 0 ELSE 1 END AS reg_via_unk
FROM members"""


def equality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment: method-41 and 30-day-plan flags with their complements."""
    return read_table(spark, tables_dir, "transactions").select(
        "msno", "payment_method_id", "payment_plan_days",
        encoding.equals_flag("payment_method_id", 41).alias("pmethod_41"),
        encoding.not_equals_flag("payment_method_id", 41).alias("pmethod_oth"),
        encoding.equals_flag("payment_plan_days", 30).alias("plan_days_30"),
        encoding.not_equals_flag("payment_plan_days", 30).alias("plan_days_oth"))


EQUALITY_FLAGS_SQL = """
SELECT msno, payment_method_id, payment_plan_days,
       CASE WHEN payment_method_id = 41 THEN 1 ELSE 0 END AS pmethod_41,
       CASE WHEN payment_method_id = 41 THEN 0 ELSE 1 END AS pmethod_oth,
       CASE WHEN payment_plan_days = 30 THEN 1 ELSE 0 END AS plan_days_30,
       CASE WHEN payment_plan_days = 30 THEN 0 ELSE 1 END AS plan_days_oth
FROM transactions"""


# ---------------------------------------------------------------- joins

def cohort_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training members with their profile; members without one keep NULLs."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    members = _members(spark, tables_dir).select(
        "msno", "bd", "gender", "registered_via", "registration_init_time")
    return cohort.join(members, "msno", "left")


COHORT_LOOKUP_SQL = """
SELECT c.msno, c.is_churn, m.bd, m.gender, m.registered_via, m.registration_init_time
FROM train_cohort c LEFT JOIN members m ON c.msno = m.msno"""


def cohort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training member paired with each of its payment rows; one empty row
    for a member without payments."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    tx = read_table(spark, tables_dir, "transactions")
    return latest.join_rows(cohort, tx).select(
        "msno", "is_churn", *blocks.PAYMENT_COLUMNS)


COHORT_EVENTS_SQL = """
SELECT c.msno, c.is_churn, t.payment_method_id, t.payment_plan_days, t.plan_list_price,
       t.actual_amount_paid, t.is_auto_renew, t.transaction_date,
       t.membership_expire_date, t.is_cancel
FROM train_cohort c LEFT JOIN transactions t ON c.msno = t.msno"""


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's payment rows on its latest payment date, ties and repeats kept."""
    return latest.latest_rows(read_table(spark, tables_dir, "transactions"),
                              "msno", "transaction_date")


LATEST_RECORDS_SQL = f"""
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, transaction_date, membership_expire_date, is_cancel
FROM ({LAST_DAY_ROWS})"""


# ---------------------------------------------------------------- payment aggregates

def _train_and_tx(spark, d):
    return read_table(spark, d, "train_cohort"), read_table(spark, d, "transactions")


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: payment recency, frequency and totals in one row."""
    return aggregates.transaction_summary(*_train_and_tx(spark, tables_dir))


def transaction_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: latest payment date and days from it to ``as_of``."""
    return transaction_summary(spark, tables_dir).select(
        "msno", "is_churn", "transaction_date", "last_tdate", "days_since_last_trans")


def transaction_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: dated payments, the count capped at 15, any payments."""
    return transaction_summary(spark, tables_dir).select(
        "msno", "is_churn", "trans_count", "tcount", "has_trans")


def transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: total paid and number of cancellations."""
    return transaction_summary(spark, tables_dir).select(
        "msno", "is_churn", "actual_amount_paid", "is_cancel")


def activity_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: whether any dated payment exists."""
    return transaction_summary(spark, tables_dir).select("msno", "has_trans")


TRANSACTION_SUMMARY_SQL = f"""
SELECT c.msno, c.is_churn, a.transaction_date, {decoded('a.transaction_date')} AS last_tdate,
       {days_before_as_of(decoded('a.transaction_date'))} AS days_since_last_trans,
       COALESCE(a.trans_count, 0) AS trans_count,
       CAST(least(COALESCE(a.trans_count, 0), 15) AS INTEGER) AS tcount,
       COALESCE(a.trans_count, 0) > 0 AS has_trans,
       a.actual_amount_paid, a.is_cancel
FROM train_cohort c LEFT JOIN (
  SELECT msno, max(transaction_date) AS transaction_date, count(transaction_date) AS trans_count,
         CAST(sum(actual_amount_paid) AS BIGINT) AS actual_amount_paid,
         CAST(sum(is_cancel) AS BIGINT) AS is_cancel
  FROM transactions GROUP BY msno) a ON c.msno = a.msno"""

TRANSACTION_RECENCY_SQL = f"""
SELECT msno, is_churn, transaction_date, last_tdate, days_since_last_trans
FROM ({TRANSACTION_SUMMARY_SQL})"""

TRANSACTION_FREQUENCY_SQL = f"""
SELECT msno, is_churn, trans_count, tcount, has_trans FROM ({TRANSACTION_SUMMARY_SQL})"""

TRANSACTION_TOTALS_SQL = f"""
SELECT msno, is_churn, actual_amount_paid, is_cancel FROM ({TRANSACTION_SUMMARY_SQL})"""

ACTIVITY_FLAG_SQL = f"SELECT msno, has_trans FROM ({TRANSACTION_SUMMARY_SQL})"


# ---------------------------------------------------------------- usage aggregates

def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: listening recency, frequency and totals in one row."""
    return aggregates.usage_summary(read_table(spark, tables_dir, "train_cohort"),
                                    read_table(spark, tables_dir, "user_logs")).drop("is_churn")


def usage_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: latest listening day and days from it to ``as_of``."""
    return usage_summary(spark, tables_dir).select(
        "msno", "date", "last_udate", "days_since_last_log")


def usage_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: usage rows and that count capped at 25."""
    return usage_summary(spark, tables_dir).select("msno", "ulogs_count", "lcount")


def usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: sums of play counts, distinct songs and seconds."""
    return usage_summary(spark, tables_dir).select("msno", *aggregates.USAGE_SUM_COLUMNS)


USAGE_SUMMARY_SQL = f"""
SELECT c.msno, u.date, {decoded('u.date')} AS last_udate,
       {days_before_as_of(decoded('u.date'))} AS days_since_last_log,
       COALESCE(u.ulogs_count, 0) AS ulogs_count,
       CAST(least(COALESCE(u.ulogs_count, 0), 25) AS INTEGER) AS lcount,
       u.num_25, u.num_50, u.num_985, u.num_unq, u.total_secs
FROM train_cohort c LEFT JOIN ({USAGE_AGG}) u ON c.msno = u.msno"""

USAGE_RECENCY_SQL = f"""
SELECT msno, date, last_udate, days_since_last_log FROM ({USAGE_SUMMARY_SQL})"""

USAGE_FREQUENCY_SQL = f"SELECT msno, ulogs_count, lcount FROM ({USAGE_SUMMARY_SQL})"

USAGE_TOTALS_SQL = f"""
SELECT msno, num_25, num_50, num_985, num_unq, total_secs FROM ({USAGE_SUMMARY_SQL})"""


def cap_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training member: payment and usage row counts with their caps."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    tx = aggregates.transaction_aggregates(read_table(spark, tables_dir, "transactions"))
    logs = aggregates.usage_aggregates(read_table(spark, tables_dir, "user_logs"), sum_columns=())
    tc = F.coalesce(F.col("trans_count"), F.lit(0)).cast("long")
    uc = F.coalesce(F.col("ulogs_count"), F.lit(0)).cast("long")
    return (cohort.join(tx.select("msno", "trans_count"), "msno", "left")
            .join(logs.select("msno", "ulogs_count"), "msno", "left")
            .select("msno", tc.alias("trans_count"),
                    encoding.capped_count(tc, aggregates.TRANSACTION_CAP).alias("tcount_15"),
                    encoding.capped_count(tc, aggregates.TRANSACTION_CAP_FOREST).alias("tcount_25"),
                    uc.alias("ulogs_count"),
                    encoding.capped_count(uc, aggregates.USAGE_CAP).alias("lcount")))


CAP_COUNT_SQL = f"""
SELECT c.msno, COALESCE(t.n, 0) AS trans_count,
       CAST(least(COALESCE(t.n, 0), 15) AS INTEGER) AS tcount_15,
       CAST(least(COALESCE(t.n, 0), 25) AS INTEGER) AS tcount_25,
       COALESCE(u.ulogs_count, 0) AS ulogs_count,
       CAST(least(COALESCE(u.ulogs_count, 0), 25) AS INTEGER) AS lcount
FROM train_cohort c
LEFT JOIN (SELECT msno, count(transaction_date) AS n FROM transactions GROUP BY msno) t
  ON c.msno = t.msno
LEFT JOIN ({USAGE_AGG}) u ON c.msno = u.msno"""


# ---------------------------------------------------------------- blocks

def member_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per training member: cleaned age, gender and channel flags, sign-up date, tenure."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    members = _members(spark, tables_dir).select(*blocks.MEMBER_COLUMNS)
    exprs = blocks.member_expressions(as_of)
    names = ("bd", "gen_male", "gen_female", "gen_unk", "reg_via_3", "reg_via_4", "reg_via_7",
             "reg_via_9", "reg_via_13", "reg_via_unk", "regdate", "days_since_reg",
             "months_since_reg")
    return cohort.join(members, "msno", "left").select(
        "msno", "is_churn", *[exprs[n].alias(n) for n in names])


MEMBER_FEATURES_SQL = f"""
SELECT msno, is_churn, {clean_age('bd')} AS bd,
       CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS gen_male,
       CASE WHEN gender = 'female' THEN 1 ELSE 0 END AS gen_female,
       CASE WHEN gender IN ('male', 'female') THEN 0 ELSE 1 END AS gen_unk,
       CASE WHEN registered_via = 3 THEN 1 ELSE 0 END AS reg_via_3,
       CASE WHEN registered_via = 4 THEN 1 ELSE 0 END AS reg_via_4,
       CASE WHEN registered_via = 7 THEN 1 ELSE 0 END AS reg_via_7,
       CASE WHEN registered_via = 9 THEN 1 ELSE 0 END AS reg_via_9,
       CASE WHEN registered_via = 13 THEN 1 ELSE 0 END AS reg_via_13,
       CASE WHEN registered_via IN (3, 4, 7, 9, 13) THEN 0 ELSE 1 END AS reg_via_unk,
       regdate, {days_before_as_of('regdate')} AS days_since_reg,
       {months_before_as_of('regdate')} AS months_since_reg
FROM (SELECT c.msno, c.is_churn, m.bd, m.gender, m.registered_via,
             {decoded('m.registration_init_time')} AS regdate
      FROM train_cohort c LEFT JOIN members m ON c.msno = m.msno)"""


def last_transaction_features(spark: SparkSession, tables_dir: str,
                              as_of: str = AS_OF) -> DataFrame:
    """Per training member and last-day payment row: details, flags, expiry."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    tx = read_table(spark, tables_dir, "transactions")
    exprs = blocks.payment_expressions(as_of)
    names = ("transaction_date", "days_since_last_trans", "payment_method_id",
             "payment_plan_days", "plan_list_price", "actual_amount_paid", "is_auto_renew",
             "membership_expire_date", "is_cancel", "pmethod_41", "pmethod_oth",
             "plan_days_30", "plan_days_oth", "texpdate", "days2texp")
    return blocks.join_last_day_payments(cohort, tx).select(
        "msno", "is_churn", *[exprs[n].alias(n) for n in names])


LAST_TRANSACTION_FEATURES_SQL = f"""
SELECT c.msno, c.is_churn, t.transaction_date,
       {days_before_as_of(decoded('t.transaction_date'))} AS days_since_last_trans,
       t.payment_method_id, t.payment_plan_days, t.plan_list_price, t.actual_amount_paid,
       t.is_auto_renew, t.membership_expire_date, t.is_cancel,
       CASE WHEN t.payment_method_id = 41 THEN 1 ELSE 0 END AS pmethod_41,
       CASE WHEN t.payment_method_id = 41 THEN 0 ELSE 1 END AS pmethod_oth,
       CASE WHEN t.payment_plan_days = 30 THEN 1 ELSE 0 END AS plan_days_30,
       CASE WHEN t.payment_plan_days = 30 THEN 0 ELSE 1 END AS plan_days_oth,
       {decoded('t.membership_expire_date')} AS texpdate,
       {days_after_as_of(decoded('t.membership_expire_date'))} AS days2texp
FROM train_cohort c LEFT JOIN ({LAST_DAY_ROWS}) t ON c.msno = t.msno"""
