"""Per-member usage features kept current while usage logs arrive.

A Structured Streaming aggregation keyed by member (state in the query's
checkpoint, no watermark, so late rows of earlier days are still counted and
no row is dropped for lateness). Each micro-batch's updated members are
written by ``foreachBatch`` as that batch's own committed folder, so a batch
replayed after a failure replaces its earlier attempt instead of adding to
it. The current table is, per member, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions import encoding
from churnlab.operators import aggregates, latest
from churnlab.sources import committed, schemas

STREAM_SUM_COLUMNS = ("num_25", "num_50", "num_985", "num_unq", "total_secs")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def usage_state(logs: DataFrame) -> DataFrame:
    """The per-member aggregation (works on a stream or a batch)."""
    sums = [F.sum(encoding.nan_to_null(c)).alias(c) if c == "total_secs"
            else F.sum(c).cast("long").alias(c) for c in STREAM_SUM_COLUMNS]
    return logs.groupBy("msno").agg(F.max("date").alias("date"),
                                    F.count("date").alias("ulogs_count"), *sums)


def _finish(state: DataFrame) -> DataFrame:
    return state.select("msno", "date", "ulogs_count",
                        encoding.capped_count("ulogs_count", aggregates.USAGE_CAP).alias("lcount"),
                        *STREAM_SUM_COLUMNS)


def run_usage_stream(spark: SparkSession, source_path: str, output_path: str,
                     checkpoint_path: str, max_files_per_trigger: int = 1,
                     use_rocksdb: bool = True) -> None:
    """Process every file now in ``source_path`` (Parquet usage logs), then stop.

    Started again with the same checkpoint it resumes after the last
    committed micro-batch; files that arrived since are picked up.
    """
    if use_rocksdb and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) \
            in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    logs = (spark.readStream.schema(schemas.USER_LOGS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path))
    batches = f"{output_path.rstrip('/')}/batches"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        committed.write(df.withColumn("batch", F.lit(batch_id)), f"{batches}/{batch_id:012d}")

    query = (usage_state(logs).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def current_usage(spark: SparkSession, output_path: str) -> DataFrame:
    """Per member, the newest aggregate written by the stream."""
    folders = committed.committed_children(spark, f"{output_path.rstrip('/')}/batches")
    if not folders:
        return spark.createDataFrame([], _finish(usage_state(
            spark.createDataFrame([], schemas.USER_LOGS))).schema)
    updates = spark.read.parquet(*folders.values())
    newest = latest.latest_rows(updates, "msno", "batch").drop("batch")
    return _finish(newest)
