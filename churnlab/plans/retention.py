"""Retention reports: how long memberships last, and who listens less than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab import AS_OF
from churnlab.functions.dates import date_lit, decode_yyyymmdd
from churnlab.plans import histories
from churnlab.plans.sqltext import AS_OF_DATE, date_or_null
from churnlab.sources.tables import read_table

#: Days of the listening window (63 at most), and the last ones of them, which are compared with the rest.
LISTENING_DAYS, RECENT_DAYS = 31, 7


def survival(spells: DataFrame, members: DataFrame, as_of: str = AS_OF, grace_days: int = histories.GRACE_DAYS) -> DataFrame:
    """Share of memberships that outlast each length in 30-day months, per sign-up channel.

    ``spells`` are membership periods (msno, start_date, end_date). One that ended within
    ``grace_days`` of ``as_of`` may still be renewed: it counts as open, in the shares up to its
    length only. Spells that start later are left out. Members without a channel are a group
    of their own, NULL.
    """
    today = date_lit(as_of)
    lengths = (spells.where(F.col("start_date") <= today).join(members.select("msno", "registered_via"), "msno", "left")
               .groupBy("registered_via", F.floor(F.datediff(F.least("end_date", today), "start_date") / 30).cast("int").alias("months"))
               .agg(F.count("*").alias("spells"), F.count_if(F.datediff(today, "end_date") > grace_days).alias("ended")))
    # One row per channel and month of length is left, so a channel's window is small.
    by_length = Window.partitionBy("registered_via").orderBy("months")
    return (lengths.withColumn("at_risk", F.sum("spells").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
            .select("registered_via", "months", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length).alias("survival")))


def listening_habits(members: DataFrame, usage_days: DataFrame, last_day: str = AS_OF,
                     days: int = LISTENING_DAYS, recent: int = RECENT_DAYS) -> DataFrame:
    """Active days, silences and recent listening of each of ``members`` in the ``days`` up to ``last_day``.

    ``usage_days`` has msno, date and total_secs. ``recent_ratio`` is the mean of seconds a day
    over the last ``recent`` days divided by that over the days before them, NULL without any
    listening before. Members without usage are silent throughout; repeated members count once.
    """
    if not 0 < recent < days <= 63:
        raise ValueError("the window has 2 to 63 days, and fewer of them are recent")
    used = (usage_days.withColumn("ago", F.datediff(date_lit(last_day), decode_yyyymmdd("date", None)))
            .where(F.col("ago").between(0, days - 1)))
    seconds = lambda which: F.coalesce(F.sum(F.when(which, F.col("total_secs"))), F.lit(0.0))
    # A member's active days are the bits of one number: today is the last digit.
    habits = used.groupBy("msno").agg(
        F.bit_or(F.expr("shiftleft(1L, ago)")).alias("active"), F.min("ago").alias("last_silence"),
        seconds(F.col("ago") < recent).alias("late"), seconds(F.col("ago") >= recent).alias("early"))
    calendar = F.lpad(F.bin(F.coalesce("active", F.lit(0).cast("long"))), days, "0")
    silences = F.transform(F.split(calendar, "1"), F.length)
    return (members.select("msno").distinct().join(habits, "msno", "left")
            .select("msno", F.coalesce(F.bit_count("active"), F.lit(0)).cast("int").alias("active_days"),
                    F.array_max(silences).cast("int").alias("longest_silence"),
                    F.coalesce("last_silence", F.lit(days)).cast("int").alias("last_silence"),
                    F.try_divide(F.col("late") / recent, F.col("early") / (days - recent)).alias("recent_ratio")))


# ---------------------------------------------------------------- queries

def membership_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long memberships last per sign-up channel, those still running counted fairly."""
    return survival(histories.membership_spells(spark, tables_dir), read_table(spark, tables_dir, "members"))


def listening_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening habits in March 2017 of every member of either cohort."""
    members = read_table(spark, tables_dir, "train_cohort").union(read_table(spark, tables_dir, "score_cohort"))
    return listening_habits(members, histories.usage_days(read_table(spark, tables_dir, "user_logs")))


# ---------------------------------------------------------------- statements

MEMBERSHIP_SURVIVAL_SQL = f"""
WITH spells AS ({histories.MEMBERSHIP_SPELLS_SQL}),
lengths AS (
  SELECT m.registered_via, date_diff('day', end_date, {AS_OF_DATE}) > 30 AS ended,
         CAST(date_diff('day', start_date, least(end_date, {AS_OF_DATE})) // 30 AS INTEGER) AS months
  FROM spells s LEFT JOIN members m ON s.msno = m.msno WHERE start_date <= {AS_OF_DATE}),
counts AS (SELECT registered_via, months, count(*) AS n, count(*) FILTER (ended) AS ended FROM lengths GROUP BY ALL),
risks AS (SELECT *, CAST(sum(n) OVER (PARTITION BY registered_via ORDER BY months DESC) AS BIGINT) AS at_risk FROM counts)
SELECT registered_via, months, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY registered_via ORDER BY months) AS survival
FROM risks"""

LISTENING_TREND_SQL = f"""
WITH cohort AS (SELECT msno FROM train_cohort UNION SELECT msno FROM score_cohort),
days AS (
  SELECT msno, {date_or_null('date')} AS day, total_secs FROM ({histories.CLEAN_USAGE_DAYS_SQL})
  WHERE date BETWEEN 20170301 AND 20170331),
stops AS (
  SELECT msno, day FROM days
  UNION ALL SELECT msno, unnest([DATE '2017-02-28', DATE '2017-04-01']) FROM cohort),
gaps AS (
  SELECT msno, day, date_diff('day', lag(day) OVER (PARTITION BY msno ORDER BY day), day) - 1 AS silent FROM stops),
silences AS (
  SELECT msno, CAST(max(silent) AS INTEGER) AS longest_silence,
         CAST(max(silent) FILTER (day = DATE '2017-04-01') AS INTEGER) AS last_silence
  FROM gaps GROUP BY msno),
totals AS (
  SELECT msno, count(*) AS n, COALESCE(sum(total_secs) FILTER (day > DATE '2017-03-24'), 0) AS late,
         COALESCE(sum(total_secs) FILTER (day <= DATE '2017-03-24'), 0) AS early
  FROM days GROUP BY msno)
SELECT c.msno, CAST(COALESCE(n, 0) AS INTEGER) AS active_days, longest_silence, last_silence,
       CASE WHEN early > 0 THEN (late / 7) / (early / 24) END AS recent_ratio
FROM cohort c JOIN silences s ON c.msno = s.msno LEFT JOIN totals t ON c.msno = t.msno"""
