"""Each member's latest-day payment rows, kept current while payments arrive.

Every micro-batch keeps, per member, only its own latest-day rows (a rank
window: a row on a member's overall latest day is always on that member's
latest day within its batch). ``foreachBatch`` writes those candidates as the
batch's own committed folder, so a replayed batch replaces its earlier
attempt. The current table is the latest-day rows over all candidates, which
equals the batch result over the whole table: rows on an earlier day never
come back, rows on a later day replace a member's rows, rows on the same day
are added, exact repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import latest
from churnlab.sources import committed, schemas


def run_payment_stream(spark: SparkSession, source_path: str, output_path: str,
                       checkpoint_path: str, max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``source_path`` (Parquet payments), then stop;
    started again with the same checkpoint it resumes where it stopped."""
    payments = (spark.readStream.schema(schemas.TRANSACTIONS)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path))
    batches = f"{output_path.rstrip('/')}/batches"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        candidates = latest.latest_rows(df, "msno", "transaction_date")
        committed.write(candidates, f"{batches}/{batch_id:012d}")

    query = (payments.writeStream.option("checkpointLocation", checkpoint_path)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def current_payments(spark: SparkSession, output_path: str) -> DataFrame:
    """Per member, its payment rows on its latest day, over all batches."""
    folders = committed.committed_children(spark, f"{output_path.rstrip('/')}/batches")
    if not folders:
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    candidates = spark.read.schema(schemas.TRANSACTIONS).parquet(*folders.values())
    return latest.latest_rows(candidates, "msno", "transaction_date").select(
        *[F.col(c) for c in schemas.TRANSACTIONS.fieldNames()])
