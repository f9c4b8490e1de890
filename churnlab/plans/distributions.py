"""How features are distributed: churn across a feature's range, and drift between two cohorts.

Both jobs reduce their matrix to one histogram of all features, so rows that share a value are
counted before the shuffle. Ranks come from running totals over ranges of the values; no task
holds a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.quantiles import running_totals
from churnlab.plans import matrices
from churnlab.plans.sqltext import nan_null
from churnlab.sources.tables import load_tables

BANDS = 10
BANDED_FEATURES = ("bd", "months_since_reg", "days_since_last_trans", "payment_plan_days", "is_auto_renew",
                   "is_cancel", "actual_amount_paid", "days2texp", "lcount", "num_25", "num_50", "num_985",
                   "num_unq", "total_secs")
COMPARED_FEATURES = ("bd", "gen_male", "gen_female", "gen_unk", "months_since_reg", "reg_via_unk",
                     "days_since_last_trans", "payment_plan_days", "actual_amount_paid", "lcount", "num_unq",
                     "total_secs")


def long_form(matrix: DataFrame, features: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per row and feature: ``feature``, ``value`` (NaN becomes NULL) and the columns to keep.

    Seconds are rounded to thousandths, so that the order in which they were summed doesn't
    tell equal sums apart.
    """
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in features}
    if "total_secs" in value:
        value["total_secs"] = F.round(value["total_secs"], 3)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in value.items()])
    return matrix.select(*keep, F.inline(pairs))


def churn_bands(matrix: DataFrame, features: tuple[str, ...] = BANDED_FEATURES, bands: int = BANDS) -> DataFrame:
    """Rows, churners and churn rate of each feature's bands of about equally many rows.

    Equal values share a band, so a band may be larger than the others and the next ones absent.
    Missing values are a band of their own, NULL. Rows without a label count as rows alone.
    """
    histogram = (long_form(matrix, features, "is_churn").groupBy("feature", "value")
                 .agg(F.count("*").alias("rows"), F.count("value").alias("filled"),
                      F.coalesce(F.sum("is_churn"), F.lit(0)).alias("churners")))
    band = F.when(F.col("value").isNotNull(), F.expr(f"int(1 + {bands} * filled_before div filled_all)"))
    return (running_totals(histogram, "feature", "value", ("filled",)).groupBy("feature", band.alias("band"))
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.sum("rows").alias("rows"), F.sum("churners").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


def drift(train: DataFrame, score: DataFrame, features: tuple[str, ...] = COMPARED_FEATURES) -> DataFrame:
    """Share of missing values and mean of each feature in two matrices, and the largest
    ``distance`` between the shares of their values that lie at or below any one value.

    What a matrix without rows, or without values of a feature, can't tell is NULL.
    """
    rows = (long_form(train, features).withColumn("trained", F.lit(1))
            .unionByName(long_form(score, features).withColumn("trained", F.lit(0))))
    histogram = rows.groupBy("feature", "value").agg(F.sum("trained").alias("train_rows"),
                                                     F.sum(1 - F.col("trained")).alias("score_rows"))
    sides = ("train", "score")
    filled = {f"{s}_filled": F.when(F.col("value").isNotNull(), F.col(f"{s}_rows")).otherwise(0) for s in sides}
    ranked = running_totals(histogram.withColumns(filled), "feature", "value", tuple(filled))
    share = {s: F.try_divide(F.col(f"{s}_filled_before") + F.col(f"{s}_filled"), F.col(f"{s}_filled_all")) for s in sides}
    total = {s: F.sum(f"{s}_rows") for s in sides}
    return ranked.groupBy("feature").agg(
        *[F.try_divide(total[s] - F.sum(f"{s}_filled"), total[s]).alias(f"{s}_missing") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(f"{s}_filled")), F.sum(f"{s}_filled")).alias(f"{s}_mean") for s in sides],
        F.max(F.when(F.col("value").isNotNull(), F.abs(share["train"] - share["score"]))).alias("distance"))


# ---------------------------------------------------------------- queries

def churn_by_feature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn across the range of every numeric feature of the forest training matrix."""
    return churn_bands(matrices.train_matrix_forest(spark, tables_dir))


def cohort_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the scoring members' features lie from the training members', one row per member each."""
    train, score = (matrices.build_matrix(load_tables(spark, tables_dir, cohort), matrices.WIDE)
                    for cohort in ("train_cohort", "score_cohort"))
    return drift(train, score)


# ---------------------------------------------------------------- statements

def _values(features: tuple[str, ...], source: str, *keep: str) -> str:
    value = {c: f"CAST({c} AS DOUBLE)" for c in features} | {"total_secs": f"round({nan_null('total_secs')}, 3)"}
    return "\n  UNION ALL ".join(f"SELECT {', '.join([*keep, ''])}'{c}' AS feature, {value[c]} AS value FROM {source}"
                                 for c in features)


CHURN_BY_FEATURE_BAND_SQL = f"""
WITH matrix AS ({matrices.TRAIN_MATRIX_FOREST_SQL}),
long AS ({_values(BANDED_FEATURES, 'matrix', 'is_churn')}),
banded AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN CAST(1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                                                  // count(value) OVER (PARTITION BY feature) AS INTEGER) END AS band
  FROM long)
SELECT feature, band, min(value) AS min_value, max(value) AS max_value, count(*) AS rows,
       CAST(sum(is_churn) AS BIGINT) AS churners, sum(is_churn) / count(*) AS churn_rate
FROM banded GROUP BY feature, band"""

COHORT_DRIFT_SQL = f"""
WITH train AS ({matrices.SCORE_MATRIX_WIDE_SQL.replace('score_cohort', 'train_cohort')}),
score AS ({matrices.SCORE_MATRIX_WIDE_SQL}),
long AS ({_values(COMPARED_FEATURES, 'train', '1 AS trained')}
  UNION ALL {_values(COMPARED_FEATURES, 'score', '0 AS trained')}),
shares AS (
  SELECT feature, abs(count(value) FILTER (trained = 1) OVER upto / count(value) FILTER (trained = 1) OVER whole
                      - count(value) FILTER (trained = 0) OVER upto / count(value) FILTER (trained = 0) OVER whole) AS distance
  FROM long WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)),
distances AS (SELECT feature, max(distance) AS distance FROM shares GROUP BY feature)
SELECT feature, count(*) FILTER (trained = 1 AND value IS NULL) / count(*) FILTER (trained = 1) AS train_missing,
       count(*) FILTER (trained = 0 AND value IS NULL) / count(*) FILTER (trained = 0) AS score_missing,
       avg(value) FILTER (trained = 1) AS train_mean, avg(value) FILTER (trained = 0) AS score_mean,
       any_value(distance) AS distance
FROM long LEFT JOIN distances USING (feature) GROUP BY feature"""
