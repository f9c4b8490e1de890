"""A made-up table set in which one member holds a third of all payment and
usage rows (many on its last day, with exact repeats), checked against the
statements, with adaptive skew splitting forced on."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from churnlab.operators import latest
from churnlab.plans import features, matrices
from churnlab.sources import schemas
from compare import assert_matches_sql


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("hot"))
    ids = [f"m{i:03d}" for i in range(60)]
    cohort = [(m, rng.randint(0, 1)) for m in ids[:40]] + [("HOT", 1)]
    members = [(m, 1, rng.choice([None, 0, 30, 80]), rng.choice([None, "male", "female", "Male"]),
                rng.choice([None, 3, 7, 9, 16]), rng.choice([20150101, 20170231, None, 20170405]))
               for m in ids] + [("HOT", 1, 40, "female", 7, 20160101)]
    tx = []
    for m in ids:
        for _ in range(rng.randint(0, 4)):
            tx.append((m, 41, 30, 149, rng.choice([0, 149, None]), 1,
                       rng.choice([20170301, 20170315, None, 20170402]), 20170430, 0))
    hot_last = ("HOT", 38, 30, 99, 99, 1, 20170330, 20170429, 0)
    hot = [hot_last] * 150 + [("HOT", 40, 7, 10, 10, 0, 20170330, 20170406, 1)] * 50
    hot += [("HOT", 41, 30, 149, 149, 1, 20170101 + (i % 28), 20170201, 0) for i in range(200)]
    tx += hot
    logs = []
    for m in ids:
        for d in range(rng.randint(0, 5)):
            logs.append((m, 20170301 + d, 1, 2, 0, 3, 0, 4, rng.choice([10.5, float("nan"), None])))
    logs += [("HOT", 20170301 + (i % 31), 1, 1, 1, 1, 1, 1, 2.25) for i in range(len(logs) // 2 + 1)]
    for name, rows, schema in [("train_cohort", cohort, schemas.COHORT),
                               ("score_cohort", cohort, schemas.COHORT),
                               ("members", members, schemas.MEMBERS),
                               ("transactions", tx, schemas.TRANSACTIONS),
                               ("user_logs", logs, schemas.USER_LOGS)]:
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def skew_split(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [(features.latest_records, features.LATEST_RECORDS_SQL),
         (features.cohort_events, features.COHORT_EVENTS_SQL),
         (features.last_transaction_features, features.LAST_TRANSACTION_FEATURES_SQL),
         (features.usage_summary, features.USAGE_SUMMARY_SQL),
         (matrices.train_matrix_linear, matrices.TRAIN_MATRIX_LINEAR_SQL),
         (matrices.train_matrix_forest, matrices.TRAIN_MATRIX_FOREST_SQL),
         (matrices.score_matrix_wide, matrices.SCORE_MATRIX_WIDE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_member_results_are_whole(spark, hot_tables, skew_split, job, sql):
    assert_matches_sql(job(spark, hot_tables), sql, hot_tables)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_heavy_members_are_split(spark, hot_tables, monkeypatch, job, sql):
    monkeypatch.setattr(latest, "HEAVY_ROWS", 20)
    assert_matches_sql(job(spark, hot_tables), sql, hot_tables)


def set_conf(spark, request, name, value):
    old = spark.conf.get(name)
    request.addfinalizer(lambda: spark.conf.set(name, old))
    spark.conf.set(name, value)


def test_no_task_gets_all_rows_of_a_heavy_member(spark, hot_tables, monkeypatch, request):
    monkeypatch.setattr(latest, "HEAVY_ROWS", 20)
    # Small partitions stay apart, so that it shows how rows are dealt.
    for name, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        set_conf(spark, request, name, value)
    matrix = matrices.train_matrix_linear(spark, hot_tables)
    # Rows were counted in a job before; here they are read for the second time.
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^\n]*/transactions", plan)) == 1
    tasks = matrix.where("msno = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 and max(r["count"] for r in tasks) < 100


def test_hot_member_keeps_every_last_day_row(spark, hot_tables):
    rows = matrices.train_matrix_linear(spark, hot_tables).where("msno = 'HOT'").count()
    assert rows == 200
