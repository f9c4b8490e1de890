"""Hard negatives against a search of all rows, on made-up vectors with ties, gaps and repeated rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnlab.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, row string"


def plain(rows, scale=256):
    rows = [(i, np.floor(scale * np.array(v, float)).astype(int), l) for i, v, l in rows
            if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = Counter()
    for k, (i, a, l) in enumerate(rows):
        if i is None or i % 10:
            continue
        scored = sorted((-int(a[: len(v)] @ v[: len(a)]), j is None, j or 0, n, m) for n, (j, v, m) in enumerate(rows) if n != k)
        for s, none, j, _, _ in [x for x in scored if x[4] == l][:5]:
            near = [x for x in scored if x[4] != l and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out.update((i, None if none else j, rank, None if x[1] else x[2], -s, -x[0]) for rank, x in enumerate(near, 1))
    return out


def mined(spark, rows) -> Counter:
    df = spark.createDataFrame([(i, v, l, 0.0, "x") for i, v, l in rows], SCHEMA)
    return Counter(tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect())


def test_negatives_match_a_full_search(spark, monkeypatch):
    r = np.random.default_rng(3)
    rows = [(i, np.float32(r.normal(size=12) / 4).tolist(), int(r.integers(4))) for i in range(600)]
    rows += [(1000 + i, r.integers(-1, 2, 12).astype(float).tolist(), i % 3) for i in range(200)]  # ties
    rows += [rows[10]] * 3 + [(1, None, 1), (2, rows[0][1], None), (3, [float("nan")] * 12, 1), (4, [None] * 12, 1), (None, rows[20][1], 2),
                              (2000, [0.0] * 12, 1), (2010, [0.5, 0.5], 0), (2020, [], 0)]
    exact = plain(rows)
    assert len(exact) > 500 and mined(spark, rows) == exact
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    assert mined(spark, rows) == exact


def test_few_or_no_rows(spark):
    assert not mined(spark, [])
    assert not mined(spark, [(0, [1.0], 1), (1, [1.0], 1)])
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)]) == {(0, 1, 1, 2, 65536, 32768): 1}
