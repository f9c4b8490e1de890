"""Operations over a built matrix: dedupe, preview, sentinel fill, category
levels, complete cases, coverage counts and the model design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import latest, quantiles
from churnlab.plans import matrices, normalise
from churnlab.plans.sqltext import LAST_DAY_ROWS, USAGE_AGG, nan_null
from churnlab.sources.tables import read_table

FOREST_PREDICTORS = ("bd", "gender", "months_since_reg", "days_since_last_trans",
                     "payment_plan_days", "actual_amount_paid", "lcount", "num_985",
                     "num_unq", "total_secs")

# The level given to a missing gender before a forest is fitted.
UNKNOWN_GENDER = "unknown"


def dedupe_rows(df: DataFrame, key: str = "msno") -> DataFrame:
    """One row per key: the first by the other columns in order, ascending,
    NULL after any value."""
    return latest.first_row_by(df, key, [c for c in df.columns if c != key])


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member of the training matrix, chosen deterministically."""
    return dedupe_rows(matrices.train_matrix_linear(spark, tables_dir))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column in order (a top-n sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First five rows of the training matrix in a fixed order."""
    return preview(matrices.train_matrix_linear(spark, tables_dir), n)


def fill_missing(df: DataFrame, columns, value: int = -1) -> DataFrame:
    """Every NULL in ``columns`` becomes ``value`` (``value``.0 in floating columns)."""
    return df.fillna(value, subset=list(columns))


def fill_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix with every missing feature value set to -1."""
    m = matrices.train_matrix_linear(spark, tables_dir)
    return fill_missing(m, normalise.features_of(m))


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up channel of the forest matrix coded as levels by sorted value."""
    return quantiles.dense_levels(matrices.train_matrix_forest(spark, tables_dir),
                                  "registered_via")


def complete_forest_rows(forest_matrix: DataFrame) -> DataFrame:
    """Rows with the label and all ten predictors present (NaN as missing),
    after a missing gender becomes its own level."""
    m = forest_matrix.withColumn("gender", F.coalesce(F.col("gender"), F.lit(UNKNOWN_GENDER)))
    m = m.withColumn("total_secs", F.nanvl(F.col("total_secs"), F.lit(None).cast("double")))
    return m.select("msno", "is_churn", *FOREST_PREDICTORS).dropna(
        subset=["is_churn", *FOREST_PREDICTORS])


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest training rows with label and every model predictor present."""
    return complete_forest_rows(matrices.train_matrix_forest(spark, tables_dir))


def matrix_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the training matrix covers the cohort, in one row of counts."""
    m = matrices.train_matrix_linear(spark, tables_dir)
    paying = (read_table(spark, tables_dir, "transactions").groupBy("msno")
              .agg(F.lit(True).alias("has_tx")))
    listening = (read_table(spark, tables_dir, "user_logs").groupBy("msno")
                 .agg(F.lit(True).alias("has_log")))
    has_tx = F.coalesce(F.col("has_tx"), F.lit(False))
    has_log = F.coalesce(F.col("has_log"), F.lit(False))
    per_member = (m.join(paying, "msno", "left").join(listening, "msno", "left")
                  .groupBy("msno").agg(
                      F.count(F.lit(1)).alias("n"),
                      F.max((F.col("is_churn") == 1).cast("int")).alias("churner"),
                      F.max((~has_tx).cast("int")).alias("no_tx"),
                      F.max((has_tx & has_log).cast("int")).alias("both"),
                      F.count_if(F.col("lcount") == 0).alias("lcount_zero"),
                      F.count_if(F.col("months_since_reg") < 0).alias("negative_months")))
    return per_member.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("members"),
        F.sum("churner").cast("long").alias("churners"),
        F.sum(F.col("n") * F.col("no_tx")).cast("long").alias("rows_without_transaction"),
        F.sum("lcount_zero").cast("long").alias("rows_lcount_zero"),
        F.sum("negative_months").cast("long").alias("rows_negative_months"),
        F.sum(F.col("n") * F.col("both")).cast("long").alias("rows_with_both"),
        F.count_if(F.col("n") > 1).cast("long").alias("members_with_ties"))


def design_rows(normalised: DataFrame, label: str = "is_churn", key: str = "msno") -> DataFrame:
    """``key``, numeric label and the ordered feature vector (as an array)."""
    feats = [c for c in normalised.columns if c not in (label, key)]
    return normalised.select(
        key, F.col(label).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised training matrix split into label and feature vector."""
    return design_rows(normalise.normalize_train(spark, tables_dir))


# ---------------------------------------------------------------- statements

_M = matrices.TRAIN_MATRIX_LINEAR_SQL
_LINEAR_REST = [c for c in matrices.LINEAR.columns if c != "msno"]

DEDUPE_BY_KEY_SQL = f"""
SELECT * FROM ({_M}) QUALIFY row_number() OVER (PARTITION BY msno ORDER BY
  {', '.join(f'{c} ASC NULLS LAST' for c in _LINEAR_REST)}) = 1"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({_M}) ORDER BY
  {', '.join(f'{c} ASC NULLS LAST' for c in matrices.LINEAR.columns)} LIMIT 5"""

FILL_SENTINEL_SQL = f"""
SELECT msno, is_churn, {', '.join(
    f'COALESCE({c}, -1.0) AS {c}' if c == 'total_secs' else f'COALESCE({c}, -1) AS {c}'
    for c in normalise.LINEAR_FEATURES)}
FROM ({_M})"""

CATEGORY_LEVELS_SQL = f"""
SELECT registered_via, CAST(dense_rank() OVER (ORDER BY registered_via) AS INTEGER) AS level,
       rows
FROM (SELECT registered_via, count(*) AS rows FROM ({matrices.TRAIN_MATRIX_FOREST_SQL})
      WHERE registered_via IS NOT NULL GROUP BY registered_via)"""

COMPLETE_CASES_SQL = f"""
SELECT msno, is_churn, bd, gender, months_since_reg, days_since_last_trans, payment_plan_days,
       actual_amount_paid, lcount, num_985, num_unq, total_secs
FROM (SELECT * REPLACE (COALESCE(gender, 'unknown') AS gender,
                        {nan_null('total_secs')} AS total_secs)
      FROM ({matrices.TRAIN_MATRIX_FOREST_SQL}))
WHERE is_churn IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in FOREST_PREDICTORS)}"""

MATRIX_COVERAGE_SQL = f"""
WITH m AS ({_M}),
     t AS (SELECT DISTINCT msno FROM transactions),
     u AS (SELECT DISTINCT msno FROM user_logs),
     k AS (SELECT msno, count(*) AS n FROM m GROUP BY msno)
SELECT count(*) AS rows,
       count(DISTINCT m.msno) AS members,
       count(DISTINCT CASE WHEN m.is_churn = 1 THEN m.msno END) AS churners,
       count(*) FILTER (WHERE m.msno NOT IN (SELECT msno FROM t)) AS rows_without_transaction,
       count(*) FILTER (WHERE m.lcount = 0) AS rows_lcount_zero,
       count(*) FILTER (WHERE m.months_since_reg < 0) AS rows_negative_months,
       count(*) FILTER (WHERE m.msno IN (SELECT msno FROM t) AND m.msno IN (SELECT msno FROM u))
         AS rows_with_both,
       (SELECT count(*) FROM k WHERE n > 1) AS members_with_ties
FROM m"""


# ---------------------------------------------------------------- projections and assembly

def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training matrix's model inputs: every column but the key and label."""
    m = matrices.train_matrix_linear(spark, tables_dir)
    return m.select(*normalise.features_of(m))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide scoring matrix without its placeholder label."""
    return matrices.score_matrix_wide(spark, tables_dir).drop("is_churn")


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-member payment aggregates under feature names: the latest date as
    ``last_transaction_date``, dated rows as ``trans_count``, sums as
    ``total_paid`` and ``cancellations``."""
    from churnlab.operators import aggregates

    agg = aggregates.transaction_aggregates(read_table(spark, tables_dir, "transactions"))
    return agg.withColumnsRenamed({"transaction_date": "last_transaction_date",
                                   "actual_amount_paid": "total_paid",
                                   "is_cancel": "cancellations"})


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training cohort left-joined to all three feature blocks, every
    block column kept: member profile, last-day payment rows and usage
    aggregates (one row per member and last-day payment)."""
    from churnlab.operators import blocks
    from churnlab.sources.tables import load_tables

    return matrices.join_blocks(load_tables(spark, tables_dir)).select("msno", "is_churn", *blocks.MEMBER_COLUMNS[1:], *blocks.PAYMENT_COLUMNS,
                         "date", "ulogs_count", "num_25", "num_50", "num_985", "num_unq",
                         "total_secs")


SELECT_COLUMNS_SQL = f"SELECT {', '.join(normalise.LINEAR_FEATURES)} FROM ({_M})"

DROP_COLUMNS_SQL = f"""
SELECT {', '.join(c for c in matrices.WIDE.columns if c != 'is_churn')}
FROM ({matrices.SCORE_MATRIX_WIDE_SQL})"""

RENAME_COLUMNS_SQL = """
SELECT msno, max(transaction_date) AS last_transaction_date, count(transaction_date) AS trans_count,
       CAST(sum(actual_amount_paid) AS BIGINT) AS total_paid,
       CAST(sum(is_cancel) AS BIGINT) AS cancellations
FROM transactions GROUP BY msno"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT c.msno, c.is_churn, m.bd, m.gender, m.registered_via, m.registration_init_time,
       t.payment_method_id, t.payment_plan_days, t.plan_list_price, t.actual_amount_paid,
       t.is_auto_renew, t.transaction_date, t.membership_expire_date, t.is_cancel,
       u.date, u.ulogs_count, u.num_25, u.num_50, u.num_985, u.num_unq, u.total_secs
FROM train_cohort c
LEFT JOIN members m ON c.msno = m.msno
LEFT JOIN ({LAST_DAY_ROWS}) t ON c.msno = t.msno
LEFT JOIN ({USAGE_AGG}) u ON c.msno = u.msno"""
