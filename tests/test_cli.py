"""The command-line jobs end to end on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.__main__ import main
from churnlab.sources import committed, csvio, schemas


def test_build_normalise_fit_and_score(spark, sf_small, tmp_dir):
    t = sf_small
    common = ["--members", f"{t}/members.parquet", "--transactions", f"{t}/transactions.parquet",
              "--user-logs", f"{t}/user_logs.parquet"]
    main(["build-matrix", "--preset", "linear", "--cohort", f"{t}/train_cohort.parquet", *common,
          "--output", f"{tmp_dir}/linear"])
    main(["build-matrix", "--preset", "compact", "--cohort", f"{t}/score_cohort.parquet", *common,
          "--output", f"{tmp_dir}/compact"])
    linear = csvio.read_matrix_csv(spark, f"{tmp_dir}/linear/matrix_csv")
    assert linear.columns[0] == "is_churn" and "msno" not in linear.columns
    for stage in ("train", "mems", "trans_max_date", "trans_count", "trans_sum", "trans_last",
                  "ulogs_max_date", "ulogs_count", "ulogs_sum", "model"):
        assert committed.latest_committed(spark, f"{tmp_dir}/linear/{stage}")
    for stage in ("base", "model_mem", "model_trans", "model"):
        assert committed.latest_committed(spark, f"{tmp_dir}/compact/{stage}")
    compact = csvio.read_csv(spark, f"{tmp_dir}/compact/matrix_csv", schemas.COMPACT_MATRIX)
    assert compact.count() == compact.select("msno").distinct().count()

    main(["normalise", "--matrix", f"{tmp_dir}/linear/matrix_csv", "--output", f"{tmp_dir}/norm",
          "--fit-output", f"{tmp_dir}/fit"])
    norm = csvio.read_matrix_csv(spark, f"{tmp_dir}/norm")
    assert norm.columns[0] == "is_churn" and norm.columns[-1].endswith("_missing")
    assert norm.count() == linear.count()

    main(["lasso", "--matrix", f"{tmp_dir}/norm", "--output", f"{tmp_dir}/lasso"])
    curve = csvio.read_matrix_csv(spark, f"{tmp_dir}/lasso/cv_curve")
    assert curve.count() == 100

    main(["score", "--tables", t, "--output", f"{tmp_dir}/score"])
    sub = csvio.read_matrix_csv(spark, f"{tmp_dir}/score/submission",
                                types={"is_churn": T.DoubleType()})
    assert sub.columns == ["msno", "is_churn"]
    cohort = spark.read.parquet(f"{t}/score_cohort.parquet")
    assert sub.count() == cohort.count() == sub.select("msno").distinct().count()
    bad = sub.where((F.col("is_churn") <= 0) | (F.col("is_churn") >= 1)).count()
    assert bad == 0
