"""Latest rows per key.

All rows on a key's latest value (``latest_rows``) are found by a partial
aggregate of the maximum per key and an inner join back on (key, value): a
hot key costs one partial row per task in the aggregate, and in the join the
skewed side can be split by adaptive execution, since each (key, value) meets
a single maximum row. One row per key (``latest_row``, ``first_row_by``) is a
``row_number() == 1`` window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so each map task ships at most one
row per key. ``join_rows`` attaches a key's rows, all or the latest, to a table
with one row per key; it counts rows first and splits keys with very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import materialize

# A key with more rows than this is split over several tasks of a join. In large
# tables the limit rises so that fewer than MOST_HEAVY keys can be above it.
HEAVY_ROWS = 100_000
MOST_HEAVY = 10_000


def _order(columns) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in columns]


def latest_maximum(df: DataFrame, key: str = "msno", order_col: str = "transaction_date",
                   alias: str = "_latest") -> DataFrame:
    """One row per key: its largest non-NULL ``order_col`` (NULL if none)."""
    return df.groupBy(key).agg(F.max(order_col).alias(alias))


def latest_rows(df: DataFrame, key: str = "msno", order_col: str = "transaction_date") -> DataFrame:
    """All rows whose ``order_col`` equals the key's largest non-NULL value.

    Ties and exact repeats are all kept. When every value of a key is NULL,
    all of its rows are returned (the join matches NULL to NULL).
    """
    top = latest_maximum(df, key, order_col).withColumnRenamed(key, "_key")
    cond = (df[key] == top["_key"]) & df[order_col].eqNullSafe(top["_latest"])
    return df.join(top, cond, "inner").drop("_key", "_latest")


def latest_row(df: DataFrame, key: str = "msno", order_col: str = "transaction_date",
               tie_break=()) -> DataFrame:
    """One row per key: the latest, ties broken by ``tie_break`` (ascending,
    NULL after any value). Rows equal in every tie-break column are
    interchangeable for the caller."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last(), *_order(tie_break))
    return (df.withColumn("_row", F.row_number().over(w))
            .where(F.col("_row") == 1).drop("_row"))


def first_row_by(df: DataFrame, key: str, order_columns) -> DataFrame:
    """One row per key: the first when ordered by ``order_columns`` ascending,
    NULL after any value. Deterministic whatever the input order."""
    w = Window.partitionBy(key).orderBy(*_order(order_columns))
    return (df.withColumn("_row", F.row_number().over(w))
            .where(F.col("_row") == 1).drop("_row"))


def join_rows(base: DataFrame, df: DataFrame, key: str = "msno", order_col: str | None = None) -> DataFrame:
    """``base`` (one row per key) left-joined to the rows of ``df``: all rows of a key, or with
    ``order_col`` those on its largest value, ties and repeats kept.

    Rows are counted per key first, from the key and ``order_col`` alone. The rows of a heavy key are
    then dealt over numbered parts, and its ``base`` row goes to each part, so no task gets more
    than about one limit of them; rows that aren't wanted leave before the shuffle. The heavy keys
    are fewer than MOST_HEAVY whatever the table holds, so their list is broadcast. ``df`` is read
    twice in all.
    """
    groups = df.groupBy(*[c for c in (key, order_col) if c]).agg(F.count(F.lit(1)).alias("n"))
    latest = F.struct(F.col(order_col) if order_col else F.lit(None).cast("int"), "n").alias("last")
    counts = groups.groupBy(key).agg(F.max(latest).alias("last"), F.sum("n").alias("_rows"))
    counts = materialize(counts.select(key, F.col("last")[order_col or "col1"].alias("_latest"),
                                       F.col("last.n").alias("_wanted"), "_rows"), "row-counts")
    total, most = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    limit = max(HEAVY_ROWS, (total or 0) // MOST_HEAVY)
    parts = F.ceil(F.col("_wanted") / limit).cast("int").alias("_parts")

    left = base.join(counts.select(key, "_latest", parts), key, "left")
    right = df.withColumnRenamed(key, "_key").withColumn("_found", F.lit(True))
    same = (F.col(key) == F.col("_key")) & (F.col("_latest").eqNullSafe(F.col(order_col)) if order_col else F.lit(True))
    if (most or 0) > limit:
        heavy = counts.where(F.col("_rows") > limit).select(
            F.col(key).alias("_heavy"), F.col("_latest").alias("_heavy_latest"), parts.alias("_heavy_parts"))
        part = F.coalesce(F.monotonically_increasing_id() % F.col("_heavy_parts"), F.lit(0)).cast("int")
        right = right.join(F.broadcast(heavy), F.col("_key") == F.col("_heavy"), "left")
        if order_col:
            right = right.where(F.col("_heavy").isNull() | F.col(order_col).eqNullSafe(F.col("_heavy_latest")))
        right = right.withColumn("_part_of_rows", part).drop("_heavy", "_heavy_latest", "_heavy_parts")
        left = left.withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
        same &= F.col("_part") == F.col("_part_of_rows")
    joined = left.join(right, same, "left")
    # A part that got no rows says nothing; a key without any rows has one part.
    return (joined.where(F.col("_found") | (F.coalesce("_parts", F.lit(1)) == 1))
            .drop("_key", "_found", "_latest", "_parts", "_part", "_part_of_rows"))
