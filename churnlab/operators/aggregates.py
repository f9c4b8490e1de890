"""Per-member aggregates of payments and usage.

Each fact table is reduced in one fused ``groupBy`` (recency, frequency and
totals together) with map-side partial aggregation, so a member holding a
large share of the rows costs one partial row per map task. The per-member
result is then left-joined to a cohort; counts are coalesced to 0 after the
join, sums stay NULL when nothing was summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import AS_OF
from churnlab.functions import dates, encoding

# Count caps of the builds: 15 for the linear and compact payments counts, 25
# for the forest and wide ones and for usage rows.
TRANSACTION_CAP = 15
TRANSACTION_CAP_FOREST = 25
USAGE_CAP = 25

USAGE_SUM_COLUMNS = ("num_25", "num_50", "num_985", "num_unq", "total_secs")


def transaction_aggregates(transactions: DataFrame, key: str = "msno") -> DataFrame:
    """Per member: latest date, dated-row count, paid and cancellation sums."""
    return transactions.groupBy(key).agg(
        F.max("transaction_date").alias("transaction_date"),
        F.count("transaction_date").alias("trans_count"),
        F.sum("actual_amount_paid").cast("long").alias("actual_amount_paid"),
        F.sum("is_cancel").cast("long").alias("is_cancel"),
    )


def usage_aggregates(user_logs: DataFrame, key: str = "msno",
                     sum_columns=USAGE_SUM_COLUMNS) -> DataFrame:
    """Per member: latest day, dated-row count, and sums with NaN skipped."""
    sums = []
    for c in sum_columns:
        if c == "total_secs":
            sums.append(F.sum(encoding.nan_to_null(c)).alias(c))
        else:
            sums.append(F.sum(c).cast("long").alias(c))
    return user_logs.groupBy(key).agg(
        F.max("date").alias("date"),
        F.count("date").alias("ulogs_count"),
        *sums,
    )


def merged(parts: DataFrame, latest: str, key: str = "msno") -> DataFrame:
    """One row per key from aggregates of several parts of a table: the largest ``latest``, and
    the sums of all other columns."""
    return parts.groupBy(key).agg(F.max(latest).alias(latest), *[
        F.sum(c).alias(c) for c in parts.columns if c not in (key, latest)])


def transaction_summary(cohort: DataFrame, transactions: DataFrame, as_of: str = AS_OF,
                        cap: int = TRANSACTION_CAP) -> DataFrame:
    """Cohort rows with payment recency, frequency and totals."""
    return with_transactions(cohort, transaction_aggregates(transactions), as_of, cap)


def with_transactions(cohort: DataFrame, agg: DataFrame, as_of: str = AS_OF,
                      cap: int = TRANSACTION_CAP) -> DataFrame:
    """The same from ``transaction_aggregates``."""
    trans_count = F.coalesce(F.col("trans_count"), F.lit(0)).cast("long")
    last = dates.decode_yyyymmdd("transaction_date", as_of)
    return (cohort.join(agg, "msno", "left")
            .select("msno", "is_churn", "transaction_date",
                    last.alias("last_tdate"),
                    dates.days_since(last, as_of).alias("days_since_last_trans"),
                    trans_count.alias("trans_count"),
                    encoding.capped_count(trans_count, cap).alias("tcount"),
                    (trans_count > 0).alias("has_trans"),
                    "actual_amount_paid", "is_cancel"))


def usage_summary(cohort: DataFrame, user_logs: DataFrame, as_of: str = AS_OF,
                  cap: int = USAGE_CAP) -> DataFrame:
    """Cohort rows with listening recency, frequency and totals."""
    return with_usage(cohort, usage_aggregates(user_logs), as_of, cap)


def with_usage(cohort: DataFrame, agg: DataFrame, as_of: str = AS_OF, cap: int = USAGE_CAP) -> DataFrame:
    """The same from ``usage_aggregates``."""
    count = F.coalesce(F.col("ulogs_count"), F.lit(0)).cast("long")
    last = dates.decode_yyyymmdd("date", as_of)
    return (cohort.join(agg, "msno", "left")
            .select("msno", "is_churn", "date",
                    last.alias("last_udate"),
                    dates.days_since(last, as_of).alias("days_since_last_log"),
                    count.alias("ulogs_count"),
                    encoding.capped_count(count, cap).alias("lcount"),
                    *USAGE_SUM_COLUMNS))
