"""Column profiles: statistics of many columns in one aggregation pass.

Each profile computes all of its statistics in a single ``agg`` (partial
aggregation on every partition), then turns the one wide result row into a
row per column with ``inline``, JVM-side. Only that one row of statistics is
ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str) -> Column:
    """NULL test that also counts floating NaN as missing."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_floating(df, c) else col.isNull()


def _unpivot(wide: DataFrame, columns, stats: list[str], types: dict[str, str],
             common: tuple[str, ...] = ()) -> DataFrame:
    """One row of ``<stat>__<i>`` values to one row per column; ``common``
    columns of the wide row are repeated on every output row."""
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(k).cast("long").alias(k) for k in common],
                     *[F.col(f"{s}__{i}").cast(types[s]).alias(s) for s in stats])
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def distinct_with_null(c: str) -> Column:
    """Distinct values, NULL counted as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def column_profile(df: DataFrame, columns=None) -> DataFrame:
    """rows, non_null, mean, std (sample), min, max and distinct per column."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(F.col(c)).alias(f"non_null__{i}"),
                 F.avg(x).alias(f"mean__{i}"),
                 F.stddev_samp(x).alias(f"std__{i}"),
                 F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}"),
                 distinct_with_null(c).alias(f"distinct__{i}")]
    wide = df.agg(*aggs)
    stats = ["non_null", "mean", "std", "min", "max", "distinct"]
    types = {"non_null": "long", "mean": "double", "std": "double", "min": "double",
             "max": "double", "distinct": "long"}
    return _unpivot(wide, columns, stats, types, common=("rows",))


def missing_counts(df: DataFrame, columns=None) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(missing(df, c)).alias(f"missing__{i}")
                    for i, c in enumerate(columns)])
    return _unpivot(wide, columns, ["missing"], {"missing": "long"})


def continuous_columns(df: DataFrame, columns) -> DataFrame:
    """Which columns count as continuous: more than two distinct values (NULL
    counted as one) and a maximum above 1."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [distinct_with_null(c).alias(f"distinct_values__{i}"),
                 F.max(F.col(c).cast("double")).alias(f"max_value__{i}")]
    wide = df.agg(*aggs)
    long_form = _unpivot(wide, columns, ["distinct_values", "max_value"],
                         {"distinct_values": "long", "max_value": "double"})
    picked = F.coalesce((F.col("distinct_values") > 2) & (F.col("max_value") > 1), F.lit(False))
    return long_form.withColumn("picked", picked)


def column_profile_approx(df: DataFrame, columns=None, text_columns=(),
                          rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Exact row and missing counts, approximate distinct counts (HyperLogLog++,
    relative standard deviation ``rsd``) and approximate medians (rank error
    about 1/``accuracy``), in one pass with bounded memory per task."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        value = F.when(~missing(df, c), F.col(c))
        aggs += [F.count_if(missing(df, c)).alias(f"nulls__{i}"),
                 F.approx_count_distinct(value, rsd).alias(f"approx_distinct__{i}")]
        if c in text_columns:
            aggs.append(F.lit(None).cast("double").alias(f"approx_median__{i}"))
        else:
            aggs.append(F.percentile_approx(value.cast("double"), 0.5, accuracy)
                        .alias(f"approx_median__{i}"))
    wide = df.agg(*aggs)
    stats = ["nulls", "approx_distinct", "approx_median"]
    types = {"nulls": "long", "approx_distinct": "long", "approx_median": "double"}
    return _unpivot(wide, columns, stats, types, common=("rows",))
