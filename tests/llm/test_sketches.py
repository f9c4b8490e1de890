"""Sketches against the sets of word runs that they stand for, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnlab.llm import sketches

SCHEMA = "doc_id long, text string, sketch int, source string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("abcdefgh") * r.randrange(1, 9) for _ in range(n))


def runs(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_containment_and_counts(spark):
    long = prose(1, 4000)
    pairs = [(None, ""), ("", "a"), ("A  b", "a b"), ("é x\n", "é y"), (prose(2, 60), prose(2, 60)[:200] + " zz"), (long, long.upper()),
             (long, long[: len(long) // 2]), (long, long[: len(long) // 2] + " " + prose(3, 2000)), (long, prose(4, 20_000))]
    df = spark.createDataFrame(pairs, "a string, b string").select("*", *[sketches.sketch(F.col(c)).alias("s" + c) for c in "ab"])
    a, b = F.col("sa"), F.col("sb")
    out = df.select("*", sketches.resemblance(a, b).alias("like"), sketches.containment(b, a).alias("inside"),
                    sketches.distinct_shingles(a).alias("n"), (sketches.as_text(a) == sketches.as_text(b)).alias("equal")).collect()
    assert len(out) == len(pairs)
    for r in out:
        x, y = runs(r.a), runs(r.b)
        small = len(x | y) <= sketches.SKETCH_SIZE
        assert abs(r.like - (len(x & y) / len(x | y) if x | y else 1)) < (1e-9 if small else 0.15)
        assert abs(r.inside - (len(x & y) / len(y) if y else 1)) < (1e-9 if small else 0.25)
        assert abs(r.n - len(x)) <= (0 if len(x) < sketches.SKETCH_SIZE else 0.3 * len(x))
        assert r.equal == (x == y)


def test_merged_groups_are_sketches_of_all_their_texts(spark):
    rows = [(i, prose(i, 40), 0, "hot" if i % 3 else None) for i in range(60)] + [(99, None, 0, "empty"), (None, prose(1, 40), 0, "hot")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sketches.fingerprints(docs)
    assert found.count() == len(rows)
    named = found.join(docs.select("doc_id", "source"), found.doc_id.eqNullSafe(docs.doc_id)).select("source", "sketch")
    merged = {r.source: r.sketch for r in sketches.merge_groups(named, "source").collect()}
    each = {}
    for r in named.collect():
        each.setdefault(r.source, set()).update(r.sketch)
    # The smallest hashes of a group are among the smallest of its texts.
    assert merged == {k: sorted(v)[: sketches.SKETCH_SIZE] for k, v in each.items()}
    assert sketches.merge_groups(sketches.fingerprints(docs.limit(0)).withColumn("source", F.lit("x")), "source").count() == 0
