"""Restart-safe table writes without deleting anything.

A write to ``path`` goes to a fresh attempt folder ``path/_attempts/<stamp>``.
Once Spark has committed that job, a one-line commit record naming the
attempt is written (itself a committed Spark write) below ``path/_commits``.
A stopped or failed write leaves an attempt without a record, which readers
ignore. Readers take the newest recorded attempt, so a new write replaces the
old contents as one step, and no reader ever sees a partial output. Nothing
is removed: superseded attempts stay until the owner of the folder cleans it
up.

Records are read with Spark's text source, so this works on any Hadoop file
system the session can reach.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPTS = "_attempts"
COMMITS = "_commits"


def new_attempt(path: str) -> str:
    """A fresh attempt folder below ``path``; names sort by creation time."""
    now = time.time_ns() // 1000
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now // 1_000_000)) + f"{now % 1_000_000:06d}"
    return f"{path.rstrip('/')}/{ATTEMPTS}/{stamp}-{uuid.uuid4().hex[:8]}"


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """Committed attempt folders of ``path``, oldest first."""
    base = path.rstrip("/")
    try:
        records = (spark.read.option("recursiveFileLookup", "true")
                   .text(f"{base}/{COMMITS}").collect())
    except AnalysisException:
        return []
    names = sorted({r["value"].strip() for r in records if r["value"].strip()})
    return [f"{base}/{ATTEMPTS}/{n}" for n in names]


def committed_children(spark: SparkSession, parent: str) -> dict[str, str]:
    """``{child name: newest committed attempt}`` for every committed
    ``parent/<child>`` (for example one folder per streaming micro-batch)."""
    base = parent.rstrip("/")
    try:
        records = (spark.read.option("recursiveFileLookup", "true")
                   .text(f"{base}/*/{COMMITS}")
                   .select("value", F.col("_metadata.file_path").alias("file")).collect())
    except AnalysisException:
        return {}
    latest: dict[str, str] = {}
    for r in records:
        name = r["value"].strip()
        child = r["file"].split(f"/{COMMITS}/", 1)[0].rsplit("/", 1)[-1]
        if name and name > latest.get(child, ""):
            latest[child] = name
    return {child: f"{base}/{child}/{ATTEMPTS}/{name}" for child, name in latest.items()}


def _record(spark: SparkSession, path: str, attempt: str) -> None:
    name = attempt.rsplit("/", 1)[-1]
    (spark.createDataFrame([(name,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{path.rstrip('/')}/{COMMITS}/{name}"))


def save(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new attempt folder of ``path`` (a saved model, for example) and
    commit it; returns the folder."""
    attempt = new_attempt(path)
    write(attempt)
    _record(spark, path, attempt)
    return attempt


def latest_committed(spark: SparkSession, path: str) -> str | None:
    attempts = committed_attempts(spark, path)
    return attempts[-1] if attempts else None


def resolve(spark: SparkSession, path: str) -> str:
    """The folder holding the current contents of ``path``: its newest
    committed attempt, or ``path`` itself when it was written otherwise."""
    return latest_committed(spark, path) or path


def _save(df: DataFrame, folder: str, fmt: str, options: dict | None, single_file: bool, partition_by=()) -> None:
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)


def write(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
          single_file: bool = False, partition_by=()) -> str:
    """Write ``df`` as a new committed attempt of ``path``; returns the attempt folder.

    ``single_file`` gathers the rows into one task for exactly one output
    file; upstream work stays parallel (a shuffle, not a coalesce).
    """
    attempt = new_attempt(path)
    _save(df, attempt, fmt, options, single_file, partition_by)
    _record(df.sparkSession, path, attempt)
    return attempt


def publish(df: DataFrame, path: str, fmt: str, options: dict | None = None, single_file: bool = False) -> str:
    """Write ``df`` so that any program finds its files directly in ``path``; returns ``path``.

    The rows are first written whole below ``path``. Then part files of an earlier write move to a
    ``_replaced`` folder beside them, which readers skip, and the new ones take their place.
    Nothing is deleted, and other files in ``path`` stay. ``_SUCCESS`` leaves first and arrives last,
    so it is there only while the files are one whole write.
    """
    spark, base = df.sparkSession, path.rstrip("/")
    attempt = new_attempt(base)
    _save(df, attempt, fmt, options, single_file)
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(base).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, target: str, last: bool) -> None:
        names = [f.getPath().getName() for f in files.listStatus(hadoop.Path(source)) if f.isFile()]
        names = [n for n in names if n.startswith("part-") or n == "_SUCCESS"]
        if names:
            files.mkdirs(hadoop.Path(target))
        for name in sorted(names, key=lambda n: (n == "_SUCCESS") == last):
            if not files.rename(hadoop.Path(f"{source}/{name}"), hadoop.Path(f"{target}/{name}")):
                raise OSError(f"could not move {source}/{name} to {target}")

    move(base, f"{base}/_replaced/{attempt.rsplit('/', 1)[-1]}", last=False)
    move(attempt, base, last=True)
    return path


def read(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
         options: dict | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(resolve(spark, path))
