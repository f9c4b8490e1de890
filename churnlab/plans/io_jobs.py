"""Jobs that write tables and read them back: stage tables and CSV sinks.

Their output goes below the session's checkpoint folder (``spark.checkpoint.dir``),
one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans import build, matrices
from churnlab.session import work_path
from churnlab.sources import csvio, schemas
from churnlab.sources.tables import load_tables


def stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the training build's stages and count each written table's rows."""
    b = build.StagedBuild(spark, load_tables(spark, tables_dir), work_path(spark, "stages"))
    b.run()
    return b.row_counts()


def csv_sink_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrix written as a folder of CSV files, read back."""
    path = work_path(spark, "train_matrix_csv")
    csvio.write_csv(matrices.train_matrix_linear(spark, tables_dir), path)
    return csvio.read_csv(spark, path, schemas.LINEAR_MATRIX)


def csv_sink_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide scoring matrix written as exactly one CSV file, read back."""
    path = work_path(spark, "score_matrix_csv")
    csvio.write_csv(matrices.score_matrix_wide(spark, tables_dir), path, single_file=True)
    return csvio.read_csv(spark, path, schemas.WIDE_MATRIX)


STAGE_TABLES_SQL = f"""
SELECT 'train' AS stage, count(*) AS row_count FROM train_cohort
UNION ALL SELECT 'mems', count(*) FROM train_cohort
UNION ALL SELECT 'trans_max_date', count(*) FROM train_cohort
UNION ALL SELECT 'trans_count', count(*) FROM train_cohort
UNION ALL SELECT 'trans_sum', count(*) FROM train_cohort
UNION ALL SELECT 'trans_last', count(*) FROM ({matrices.TRAIN_MATRIX_LINEAR_SQL})
UNION ALL SELECT 'ulogs_max_date', count(*) FROM train_cohort
UNION ALL SELECT 'ulogs_count', count(*) FROM train_cohort
UNION ALL SELECT 'ulogs_sum', count(*) FROM train_cohort
UNION ALL SELECT 'model', count(*) FROM ({matrices.TRAIN_MATRIX_LINEAR_SQL})"""

CSV_SINK_SHARDED_SQL = matrices.TRAIN_MATRIX_LINEAR_SQL
CSV_SINK_SINGLE_SQL = matrices.SCORE_MATRIX_WIDE_SQL
