"""Cohort reports: churn rate by sign-up channel and by activity segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table


def _rate(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.col("is_churn")).cast("long").alias("churners"),
        F.avg(F.col("is_churn").cast("double")).alias("churn_rate"))


def churn_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training members, churners and churn rate per sign-up channel (NULL for
    members without a profile or channel)."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    members = read_table(spark, tables_dir, "members").select("msno", "registered_via")
    return _rate(cohort.join(members, "msno", "left"), "registered_via")


def member_activity_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training members split by whether they have any payment row, any usage
    row, both or neither, with the churn rate of each segment."""
    cohort = read_table(spark, tables_dir, "train_cohort")
    paying = (read_table(spark, tables_dir, "transactions").groupBy("msno")
              .agg(F.lit(True).alias("pays")))
    listening = (read_table(spark, tables_dir, "user_logs").groupBy("msno")
                 .agg(F.lit(True).alias("listens")))
    pays = F.coalesce(F.col("pays"), F.lit(False))
    listens = F.coalesce(F.col("listens"), F.lit(False))
    segment = (F.when(pays & listens, "payments_and_usage").when(pays, "payments_only")
               .when(listens, "usage_only").otherwise("neither"))
    joined = (cohort.join(paying, "msno", "left").join(listening, "msno", "left")
              .withColumn("segment", segment))
    return _rate(joined, "segment")


CHURN_RATE_BY_CHANNEL_SQL = """
SELECT m.registered_via, count(*) AS members, CAST(sum(c.is_churn) AS BIGINT) AS churners,
       avg(CAST(c.is_churn AS DOUBLE)) AS churn_rate
FROM train_cohort c LEFT JOIN members m ON c.msno = m.msno
GROUP BY m.registered_via"""

MEMBER_ACTIVITY_SEGMENTS_SQL = """
SELECT segment, count(*) AS members, CAST(sum(is_churn) AS BIGINT) AS churners,
       avg(CAST(is_churn AS DOUBLE)) AS churn_rate
FROM (SELECT c.is_churn,
             CASE WHEN c.msno IN (SELECT msno FROM transactions)
                   AND c.msno IN (SELECT msno FROM user_logs) THEN 'payments_and_usage'
                  WHEN c.msno IN (SELECT msno FROM transactions) THEN 'payments_only'
                  WHEN c.msno IN (SELECT msno FROM user_logs) THEN 'usage_only'
                  ELSE 'neither' END AS segment
      FROM train_cohort c)
GROUP BY segment"""
