"""Profiles and normalisation of the feature matrices.

Jobs take ``(spark, tables_dir)``; the ``*_job`` entry points take a saved
matrix (CSV) path and an output path instead. The ``*_SQL`` constants state
in DuckDB, over the same tables, what the jobs return on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import normalize, profile
from churnlab.operators.normalize import NormaliserFit
from churnlab.plans import matrices
from churnlab.plans.sqltext import nan_null
from churnlab.session import materialize, work_path
from churnlab.sources import committed, csvio
from churnlab.sources.tables import load_tables, read_table

LINEAR_FEATURES = [c for c in matrices.LINEAR.columns if c not in ("msno", "is_churn")]
WIDE_FEATURES = [c for c in matrices.WIDE.columns if c not in ("msno", "is_churn")]

# Linear features built for the scoring cohort, one row per member: the rows a
# model fitted on the training matrix scores.
SCORING_LINEAR = matrices.MatrixPreset(
    "scoring_linear", "score_cohort",
    tuple(c for c in matrices.LINEAR.columns if c != "is_churn"), True)


def features_of(df: DataFrame, exclude=("msno", "is_churn")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


# ---------------------------------------------------------------- profiles

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every training-matrix column but the key."""
    m = matrices.train_matrix_linear(spark, tables_dir)
    return profile.column_profile(m, features_of(m, exclude=("msno",)))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in every column of the forest training matrix."""
    return profile.missing_counts(matrices.train_matrix_forest(spark, tables_dir))


def continuous_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training-matrix features are continuous and get normalised."""
    m = matrices.train_matrix_linear(spark, tables_dir)
    return profile.continuous_columns(m, features_of(m))


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-log profile at scale: exact counts, approximate distincts and medians."""
    logs = read_table(spark, tables_dir, "user_logs")
    return profile.column_profile_approx(logs, text_columns=("msno",))


def sigma_clip(spark: SparkSession, tables_dir: str, nstds: float = 2.0) -> DataFrame:
    """Seconds played per usage row clamped to mean +- 2 sample sds."""
    logs = read_table(spark, tables_dir, "user_logs").select("msno", "date", "total_secs")
    return normalize.sigma_clip(logs, "total_secs", nstds)


# ---------------------------------------------------------------- normalisation

def _linear_fit(spark, tables_dir):
    m = materialize(matrices.train_matrix_linear(spark, tables_dir), "train-matrix")
    return m, normalize.fit(m, LINEAR_FEATURES)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous training-matrix columns z-scored; gaps stay missing."""
    m, f = _linear_fit(spark, tables_dir)
    return normalize.transform(m, f, impute=False, clip=False, indicators=False)


def missing_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix with a 0/1 gap indicator per continuous column with gaps."""
    m, f = _linear_fit(spark, tables_dir)
    return normalize.transform(m, f, standardize=False)


def impute_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised training matrix with missing z-scores set to 0."""
    m, f = _linear_fit(spark, tables_dir)
    return normalize.transform(m, f, clip=False, indicators=False)


def normalize_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix z-scored, gap-flagged, zero-filled and clipped."""
    m, f = _linear_fit(spark, tables_dir)
    return normalize.transform(m, f)


def normalize_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide scoring matrix normalised by its own statistics, key kept."""
    m = materialize(matrices.score_matrix_wide(spark, tables_dir).drop("is_churn"), "score-matrix")
    return normalize.transform(m, normalize.fit(m, features_of(m)))


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training matrix's features for the scoring cohort, one row per member."""
    return matrices.build_matrix(load_tables(spark, tables_dir, "score_cohort"), SCORING_LINEAR)


def normalize_with_training_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring members normalised with the training matrix's fit, saved and loaded again."""
    _, f = _linear_fit(spark, tables_dir)
    path = work_path(spark, "training-fit")
    f.save(spark, path)
    return normalize.transform(scoring_features(spark, tables_dir), NormaliserFit.load(spark, path))


# ---------------------------------------------------------------- entry points

def normalize_matrix_job(spark: SparkSession, matrix_path: str, output_path: str,
                         label: str | None = "is_churn", key: str | None = "msno",
                         fit_path: str | None = None, fit_output: str | None = None,
                         drop_label: bool = False) -> DataFrame:
    """Normalise a saved matrix CSV and write it as CSV (label first, no index).

    With ``fit_path`` the saved fit is applied instead of fitting on this
    matrix; with ``fit_output`` the fit is saved for reuse.
    """
    m = csvio.read_matrix_csv(spark, matrix_path)
    if drop_label and label in m.columns:
        m = m.drop(label)
    feats = features_of(m, exclude=tuple(c for c in (key, label) if c))
    fitted = NormaliserFit.load(spark, committed.resolve(spark, fit_path)) if fit_path else normalize.fit(m, feats)
    if fit_output:
        committed.save(spark, fit_output, lambda to: fitted.save(spark, to))
    out = normalize.transform(m, fitted)
    if label in out.columns:
        out = out.select(label, *[c for c in out.columns if c != label])
    csvio.write_csv(out, output_path)
    return out


# ---------------------------------------------------------------- statements

_M = matrices.TRAIN_MATRIX_LINEAR_SQL
_PICKED = ["bd", "months_since_reg", "days_since_last_trans", "payment_plan_days",
           "actual_amount_paid", "lcount", "num_unq", "total_secs"]
_GAPS = ["payment_plan_days", "actual_amount_paid", "num_unq", "total_secs"]


def _profile_sql(matrix_sql: str, columns) -> str:
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
            f"avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, max({x}) AS max, "
            f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS \"distinct\" "
            f"FROM m")
    return f"WITH m AS ({matrix_sql})\n" + "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql(_M, ["is_churn"] + LINEAR_FEATURES)

MISSING_COUNTS_SQL = f"WITH m AS ({matrices.TRAIN_MATRIX_FOREST_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM m"
    for c in matrices.FOREST.columns)

CONTINUOUS_COLUMNS_SQL = f"WITH m AS ({_M})\n" + "\nUNION ALL ".join(
    f"SELECT column_name, distinct_values, max_value, "
    f"COALESCE(distinct_values > 2 AND max_value > 1, FALSE) AS picked FROM ("
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values, max(CAST({c} AS DOUBLE)) AS max_value FROM m)"
    for c in LINEAR_FEATURES)

SIGMA_CLIP_SQL = f"""
WITH u AS (SELECT msno, date, total_secs, {nan_null('total_secs')} AS x FROM user_logs),
     s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM u)
SELECT msno, date, total_secs,
       CASE WHEN x < m - 2 * sd THEN m - 2 * sd WHEN x > m + 2 * sd THEN m + 2 * sd ELSE x END
         AS clipped
FROM u, s"""


def _normalise_sql(matrix_sql: str, keep: list[str], features: list[str], picked: list[str],
                   gaps: list[str], fit_sql: str | None = None, stage: str = "clip") -> str:
    """Statement for the normaliser applied to ``matrix_sql`` rows, with
    statistics from ``fit_sql`` rows (the same rows when None)."""
    fit_sql = fit_sql or matrix_sql
    stats = ", ".join(
        f"avg(CAST({c} AS DOUBLE)) AS mu_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS sd_{c}"
        for c in picked)
    z_cols = []
    for c in features:
        z_cols.append(f"(CAST(m.{c} AS DOUBLE) - mu_{c}) / sd_{c} AS {c}" if c in picked
                      else f"m.{c} AS {c}")
    miss = [f"CASE WHEN m.{c} IS NULL THEN 1 ELSE 0 END AS {c}_missing" for c in gaps]
    z_sql = (f"SELECT {', '.join([f'm.{k}' for k in keep] + z_cols + miss)} "
             f"FROM m, s")
    if stage == "z":
        return f"WITH m AS ({matrix_sql}), f0 AS ({fit_sql}), s AS (SELECT {stats} FROM f0)\n{z_sql}"
    filled = ", ".join([*keep] + [f"COALESCE({c}, 0.0) AS {c}" if c in picked else c
                                  for c in features] + [f"{c}_missing" for c in gaps])
    if stage == "fill":
        return (f"WITH m AS ({matrix_sql}), f0 AS ({fit_sql}), s AS (SELECT {stats} FROM f0), "
                f"z AS ({z_sql})\nSELECT {filled} FROM z")
    # Clip bounds from the filled z-scores of the fitting rows.
    fit_z = _normalise_sql(fit_sql, [], features, picked, gaps, stage="fill")
    bstats = ", ".join(f"avg({c}) AS bm_{c}, stddev_samp({c}) AS bs_{c}" for c in picked)
    clipped = ", ".join(
        [*keep] + [f"CASE WHEN {c} < bm_{c} - 2 * bs_{c} THEN bm_{c} - 2 * bs_{c} "
                   f"WHEN {c} > bm_{c} + 2 * bs_{c} THEN bm_{c} + 2 * bs_{c} ELSE {c} END AS {c}"
                   if c in picked else c for c in features] + [f"{c}_missing" for c in gaps])
    return (f"WITH m AS ({matrix_sql}), f0 AS ({fit_sql}), s AS (SELECT {stats} FROM f0), "
            f"z AS ({z_sql}), f AS (SELECT {filled} FROM z), "
            f"b AS (SELECT {bstats} FROM ({fit_z}))\nSELECT {clipped} FROM f, b")


STANDARDIZE_SQL = _normalise_sql(_M, ["msno", "is_churn"], LINEAR_FEATURES, _PICKED, [], stage="z")

MISSING_INDICATORS_SQL = f"""
SELECT *, {', '.join(f'CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS {c}_missing' for c in _GAPS)}
FROM ({_M})"""

IMPUTE_STANDARDIZED_SQL = _normalise_sql(_M, ["msno", "is_churn"], LINEAR_FEATURES, _PICKED, [],
                                         stage="fill")

NORMALIZE_TRAIN_SQL = _normalise_sql(_M, ["msno", "is_churn"], LINEAR_FEATURES, _PICKED, _GAPS)

NORMALIZE_SCORE_SQL = _normalise_sql(
    matrices.SCORE_MATRIX_WIDE_SQL, ["msno"], WIDE_FEATURES, _PICKED, _GAPS)

NORMALIZE_WITH_TRAINING_FIT_SQL = _normalise_sql(
    matrices._matrix_sql("score_cohort", SCORING_LINEAR.columns, True), ["msno"],
    LINEAR_FEATURES, _PICKED, _GAPS, fit_sql=_M)

