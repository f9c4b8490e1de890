"""Results over a growing table, kept up to date from its new files alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources import committed
from churnlab.sources.tables import files_of


def up_to_date(df: DataFrame, path: str, reduce: Callable[[DataFrame], DataFrame],
               merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce(df)``, stored below ``path`` with the list of files that it covers.

    When ``df`` has gained files since, only these are reduced, and ``merge`` makes one result of the
    stored and the new rows together. If a covered file has changed or gone, all is reduced again.
    Result and list are committed as one, so a stopped run leaves the old state.
    """
    spark, now = df.sparkSession, files_of(df)
    last = committed.latest_committed(spark, path)
    covered = spark.read.parquet(f"{last}/files") if last else now.limit(0)
    kept = last is not None and covered.exceptAll(now).isEmpty()
    if kept:
        new = [r["file_path"] for r in now.exceptAll(covered).collect()]
        if not new:
            return spark.read.parquet(f"{last}/rows")
        added = reduce(df.where(F.col("_metadata.file_path").isin(new)))
        rows = merge(spark.read.parquet(f"{last}/rows").unionByName(added))
    else:
        rows = reduce(df)

    def write(to: str) -> None:
        rows.write.parquet(f"{to}/rows")
        now.write.parquet(f"{to}/files")

    return spark.read.parquet(f"{committed.save(spark, path, write)}/rows")
