"""Shared steps of the text operators: a clean two-column view of a document
table, Arrow batches cut to a bounded size, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import materialize


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so no other column can clash; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of ``column`` (one row at least),
    so that a task's memory follows its longest text, not the number of rows in a batch."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a[i]``-``b[i]`` reduced to one link per node, (node, smallest node of its
    component): the same components from at most as many links as there are nodes."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = index[: len(a)], index[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for side in (label[i], label[j], i, j):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def spread_groups(rows: DataFrame, most: int) -> DataFrame:
    """Deal ``rows`` (key: long, item: long, asks: boolean, ...) so that each row that asks meets
    every row of its key that doesn't, in tasks that hold at most about ``most`` of the latter.

    Keys with more stored rows than that are split: a stored row goes to one part, an asking
    row to all. The result is partitioned by ``key`` and sorted with stored rows first.
    """
    large = (rows.where("not asks").groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > most)
             .select("key", F.ceil(F.col("n") / most).cast("int").alias("parts")))
    part = (F.when(F.col("parts").isNull(), F.array(F.lit(0)))
            .when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1))
            .otherwise(F.array(F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))))
    return (rows.join(large, "key", "left").withColumn("part", F.explode(part))
            .withColumn("key", F.when(F.col("part") == 0, F.col("key")).otherwise(F.xxhash64("key", "part")))
            .drop("part", "parts").repartition("key").sortWithinPartitions("key", "asks"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long, undirected), where the
    component is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger, then its
    smaller, neighbours to the smallest node around it. Each step is an aggregation and
    a join, so a node with very many links is pre-aggregated and its join can be split;
    the links are written to the shared work folder after each turn, which bounds the
    plan and survives lost executors.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select("v", "m").where("v <> m").union(low.select("u", "m")).distinct()
        links = materialize(small.toDF("u", "v"), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()) if before and before[0] else spark.createDataFrame([], "node long, component long")
