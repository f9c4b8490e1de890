"""Removal of lines that many documents share, from levelled sorted runs of line hashes.

A run is a Parquet folder of (h1, h2, n_docs), one row per line key, sorted by hash. Every
new batch of documents adds one run of level 0; when a level has ``fanout`` runs they are
merged into one run of the next level, so the number of runs grows with the logarithm of
the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text
from churnlab.session import work_path

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def key_hashes(text: Column) -> Column:
    """128 bits of each line's key, so that no two keys meet even among 10^12; null for an empty key.

    The key is the line without blanks at its ends, A-Z in lower case and other letters as
    they are. Each step is a pass of its own, so that its result is made once for each line.
    """
    trimmed = F.transform(lines(text), lambda x: F.btrim(x, F.lit(BLANKS)))
    # lower() works on bytes where all characters are ASCII, and changes other letters elsewhere.
    keys = F.transform(trimmed, lambda x: F.when(F.octet_length(x) == F.length(x), F.lower(x)).otherwise(F.translate(x, UPPER, LOWER)))
    return F.transform(keys, lambda x: F.when(x != "", F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(F.lit(1), x).alias("h2"))))


@dataclass
class LineRuns:
    """The runs written so far, by level, below one work folder."""

    spark: SparkSession
    min_docs: int
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long, n_docs long").parquet(*paths)

    def totals(self) -> DataFrame:
        """Documents per line key over all runs."""
        return self._read([p for level in self.levels for p in level]).groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"))

    def shared(self) -> DataFrame:
        """Keys (h1, h2) that at least ``min_docs`` documents hold."""
        return self.totals().where(F.col("n_docs") >= self.min_docs).select("h1", "h2")

    def _write(self, run: DataFrame, level: int) -> None:
        path = work_path(self.spark, f"line-run-{level}")
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged = self._read(self.levels[level]).groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._write(merged, level + 1)

    def add(self, docs: DataFrame) -> None:
        """Count a batch of documents (text), one for each line key and document.

        Keys that earlier runs already have in ``min_docs`` documents are settled: the batch
        is merge-anti-joined with them and adds a run of the others.
        """
        held = F.array_distinct(key_hashes(F.col("text")))
        run = (docs.select(F.explode(held).alias("k")).where("k is not null")
               .groupBy(F.col("k.h1").alias("h1"), F.col("k.h2").alias("h2")).agg(F.count("*").alias("n_docs")))
        if self.levels:
            run = run.join(self.shared().hint("merge"), ["h1", "h2"], "left_anti")
        self._write(run, 0)


def drop_shared_lines(batches: list[DataFrame], min_docs: int = 10, fanout: int = 4) -> DataFrame:
    """Drop every line whose key at least ``min_docs`` documents of all ``batches`` hold.

    Returns doc_id, text (the kept lines, joined by line feeds), n_lines and n_dropped, one
    row for each input row. Lines end at line feeds alone; keys ignore blanks at the ends and
    the case of A-Z; lines with an empty key always stay. A null or empty text is one empty
    line. Each row counts as a document, repeated rows and ids included. Other columns are
    ignored, and an empty table gives no rows.

    The lines of a document are counted and found again by hash; texts move once, and only
    to meet the numbers of their dropped lines.
    """
    batches = [id_and_text(b) for b in batches]
    runs = LineRuns(batches[0].sparkSession, min_docs, fanout)
    for batch in batches:
        runs.add(batch)
    docs = reduce(DataFrame.union, batches).withColumn("h", F.xxhash64("text"))
    found = (docs.select("doc_id", "h", F.posexplode(key_hashes(F.col("text"))).alias("i", "k"))
             .where("k is not null").select("doc_id", "h", "i", "k.h1", "k.h2")
             .join(runs.shared(), ["h1", "h2"], "left_semi")
             .groupBy("doc_id", "h").agg(F.collect_set("i").alias("dropped")))
    out = docs.alias("d").join(
        found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.h") == F.col("f.h")), "left")
    every = lines(F.col("text"))
    out = out.select("d.doc_id", every.alias("every"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    # Positions differ, so array_except() keeps all others, in order and in linear time.
    kept = F.array_except(F.sequence(F.lit(0), F.size("every") - 1), F.col("dropped"))
    return out.select(
        "doc_id",
        F.when(F.size("dropped") == 0, F.array_join("every", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col("every"), i)), "\n")).alias("text"),
        F.size("every").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
