"""Profiles, normaliser and matrix operations against their statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlab.operators import normalize
from churnlab.plans import matrix_ops, normalise
from compare import assert_matches_sql

CASES = [
    (normalise.column_profile, normalise.COLUMN_PROFILE_SQL),
    (normalise.missing_counts, normalise.MISSING_COUNTS_SQL),
    (normalise.continuous_columns, normalise.CONTINUOUS_COLUMNS_SQL),
    (normalise.sigma_clip, normalise.SIGMA_CLIP_SQL),
    (normalise.standardize, normalise.STANDARDIZE_SQL),
    (normalise.missing_indicators, normalise.MISSING_INDICATORS_SQL),
    (normalise.impute_standardized, normalise.IMPUTE_STANDARDIZED_SQL),
    (normalise.normalize_train, normalise.NORMALIZE_TRAIN_SQL),
    (normalise.normalize_score, normalise.NORMALIZE_SCORE_SQL),
    (normalise.normalize_with_training_fit, normalise.NORMALIZE_WITH_TRAINING_FIT_SQL),
    (matrix_ops.dedupe_by_key, matrix_ops.DEDUPE_BY_KEY_SQL),
    (matrix_ops.preview_rows, matrix_ops.PREVIEW_ROWS_SQL),
    (matrix_ops.fill_sentinel, matrix_ops.FILL_SENTINEL_SQL),
    (matrix_ops.category_levels, matrix_ops.CATEGORY_LEVELS_SQL),
    (matrix_ops.complete_cases, matrix_ops.COMPLETE_CASES_SQL),
    (matrix_ops.matrix_coverage, matrix_ops.MATRIX_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_worked_example(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in
                                [2, 2, 2, 2, 2, 2, 2, 4, 30, None]], "x double")
    f = normalize.fit(df, ["x"])
    cf = f.column("x")
    assert cf.picked and f.indicators == ["x"]
    assert cf.mean == pytest.approx(5.333333, abs=1e-6)
    assert cf.sd == pytest.approx(9.273618, abs=1e-6)
    assert cf.clip_high == pytest.approx(1.885618, abs=1e-6)
    out = {r["x_raw"]: (r["x"], r["x_missing"]) for r in
           normalize.transform(df.withColumn("x_raw", F.col("x")), f).collect()}
    assert out[2.0][0] == pytest.approx(-0.359443, abs=1e-6)
    assert out[4.0][0] == pytest.approx(-0.143777, abs=1e-6)
    assert out[30.0][0] == pytest.approx(1.885618, abs=1e-6)
    assert out[None] == (0.0, 1)


@pytest.mark.parametrize("values,picked", [
    ([0, 1, None], False), ([30, None], False), ([7, 30], False),
    ([0.1, 0.5, 0.9], False), ([7, 30, None], True)])
def test_continuous_rule(spark, values, picked):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    assert normalize.fit(df, ["x"]).column("x").picked is picked


def test_fit_round_trips_through_storage(spark, tmp_dir):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (9.0,)], "x double")
    f = normalize.fit(df, ["x"])
    f.save(spark, f"{tmp_dir}/fit")
    assert normalize.NormaliserFit.load(spark, f"{tmp_dir}/fit") == f


def test_design_matrix_has_fixed_length_vectors_without_gaps(spark, sf_small):
    rows = matrix_ops.design_matrix(spark, sf_small).collect()
    lengths = {len(r["features"]) for r in rows}
    assert lengths == {15}
    assert all(v is not None for r in rows for v in r["features"])


PROJECTIONS = [(matrix_ops.select_columns, matrix_ops.SELECT_COLUMNS_SQL),
               (matrix_ops.drop_columns, matrix_ops.DROP_COLUMNS_SQL),
               (matrix_ops.rename_columns, matrix_ops.RENAME_COLUMNS_SQL),
               (matrix_ops.assemble_features, matrix_ops.ASSEMBLE_FEATURES_SQL)]


@pytest.mark.parametrize("job,sql", PROJECTIONS, ids=[c[0].__name__ for c in PROJECTIONS])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_projection_matches_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)
