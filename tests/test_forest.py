"""Forest laws: complete cases only, fit beats the mean, importances, out-of-bag."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest


TWO_SESSIONS = """
from churnlab.models import forest
from churnlab.session import local_session
found = []
for cores in (2, 4):
    spark = local_session(cores=cores, shuffle_partitions=cores)
    rows = [(f"m{i % 90}", int(i * 37 % 100 < 30), *[(i * k % 50) if c != "gender" else "male" for k, c in enumerate(forest.PREDICTORS, 7)]) for i in range(600)]
    df = spark.createDataFrame(rows, ["msno", "is_churn", *forest.PREDICTORS]).repartition(cores)
    found.append([(p, round(v, 12)) for p, v in forest.permutation_importance(df, num_trees=5)])
    spark.stop()
assert found[0] == found[1], found
"""


def test_same_importance_on_two_and_four_cores():
    """In a process of its own, as a session's cores can't be changed."""
    subprocess.run([sys.executable, "-c", TWO_SESSIONS], check=True, cwd=Path(__file__).parents[1])
