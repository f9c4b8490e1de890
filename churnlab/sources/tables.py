"""Typed readers for the raw Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.sources import schemas


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    Columns the file has beyond the schema are pruned at the scan; a cast to
    the column's own type is removed by the optimiser.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table (``<tables_dir>/<name>.parquet``) with declared types."""
    schema = schema or schemas.RAW_TABLES[name]
    return typed(spark.read.parquet(table_path(tables_dir, name)), schema)


@dataclass(frozen=True)
class ChurnTables:
    """The raw inputs of a feature build."""

    cohort: DataFrame
    members: DataFrame
    transactions: DataFrame
    user_logs: DataFrame


def load_tables(spark: SparkSession, tables_dir: str, cohort: str = "train_cohort") -> ChurnTables:
    """Load a cohort and the three fact tables from one folder."""
    return ChurnTables(
        cohort=read_table(spark, tables_dir, cohort),
        members=read_table(spark, tables_dir, "members"),
        transactions=read_table(spark, tables_dir, "transactions"),
        user_logs=read_table(spark, tables_dir, "user_logs"),
    )


def load_paths(spark: SparkSession, cohort_path: str, members_path: str,
               transactions_path: str, user_logs_path: str) -> ChurnTables:
    """Load the inputs from four explicit Parquet paths."""
    return ChurnTables(
        cohort=typed(spark.read.parquet(cohort_path), schemas.COHORT),
        members=typed(spark.read.parquet(members_path), schemas.MEMBERS),
        transactions=typed(spark.read.parquet(transactions_path), schemas.TRANSACTIONS),
        user_logs=typed(spark.read.parquet(user_logs_path), schemas.USER_LOGS),
    )


def files_of(df: DataFrame) -> DataFrame:
    """file_path, modificationTime and length of the files behind ``df``."""
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return spark.createDataFrame([], "file_path string, modificationTime timestamp, length long")
    return (spark.read.format("binaryFile").load(files)
            .select(F.col("_metadata.file_path").alias("file_path"), "modificationTime", "length"))


def state_of(df: DataFrame) -> int:
    """A number that changes with the files behind ``df``: their paths, sizes and times."""
    state = F.sum(F.xxhash64("file_path", "modificationTime", "length").cast("decimal(38,0)"))
    return int(files_of(df).agg(state).first()[0] or 0)


def files_state(tables: ChurnTables) -> tuple[int, ...]:
    return tuple(state_of(df) for df in (tables.cohort, tables.members, tables.transactions, tables.user_logs))
