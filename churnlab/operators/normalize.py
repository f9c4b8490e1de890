"""Feature normaliser: pick continuous columns, z-score, flag gaps, fill, clip.

Fitting is one aggregation pass over the matrix (min, max, count, mean and
sample sd per feature), plus a small second pass for columns whose value
count the first leaves open; only rows of statistics reach the driver. Transforming is one ``select`` of
column expressions, so it is a narrow, codegen'd map with no shuffle, and the
fitted statistics can be saved and applied to any other cohort.

Order of steps for a picked column ``c`` (a feature with more than two
distinct values, NULL counted as one, and a maximum above 1):

1. ``z = (x - mean) / sd`` over the non-NULL values (sample sd);
2. ``c_missing`` = 1 where ``x`` is NULL, appended after all original
   columns, for picked columns that have a gap;
3. NULL ``z`` becomes 0 (mean imputation);
4. ``z`` is clamped to ``m +- nstds * s``, where ``m`` and ``s`` are the mean
   and sample sd of the filled ``z``. With ``k`` observed values in ``n``
   rows the filled ``z`` has mean 0 and sd ``sqrt((k - 1) / (n - 1))``, so the
   bounds need no second pass.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



@dataclass
class ColumnFit:
    name: str
    distinct_values: int
    max_value: float | None
    count: int
    nulls: int
    mean: float | None
    sd: float | None
    picked: bool
    clip_low: float | None = None
    clip_high: float | None = None

    @property
    def has_gaps(self) -> bool:
        return self.nulls > 0


@dataclass
class NormaliserFit:
    """Fitted statistics; JSON-serialisable so a training fit can be reused."""

    rows: int
    nstds: float
    columns: list[ColumnFit] = field(default_factory=list)

    @property
    def picked(self) -> list[str]:
        return [c.name for c in self.columns if c.picked]

    @property
    def indicators(self) -> list[str]:
        return [c.name for c in self.columns if c.picked and c.has_gaps]

    def column(self, name: str) -> ColumnFit:
        return next(c for c in self.columns if c.name == name)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "NormaliserFit":
        raw = json.loads(text)
        cols = [ColumnFit(**c) for c in raw.pop("columns")]
        return NormaliserFit(columns=cols, **raw)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fit as a one-line text table (any Hadoop file system)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NormaliserFit":
        return NormaliserFit.from_json(spark.read.text(path).first()["value"])


def fit(df: DataFrame, features, nstds: float = 2.0) -> NormaliserFit:
    """Fit picked columns, means, sds, gaps and clip bounds.

    The rule "more than two distinct values, NULL counted as one" needs no
    distinct count: with a NULL it holds exactly when min < max; without one,
    exactly when some value lies strictly between min and max. So the fit is
    one plain aggregation (no per-column distinct expansion), plus a second
    one only for columns that the first leaves undecided. ``distinct_values``
    is therefore recorded as a lower bound capped at 3.
    """
    features = list(features)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"mx{i}"),
                 F.count(F.col(c)).alias(f"n{i}"), F.avg(x).alias(f"mu{i}"),
                 F.stddev_samp(x).alias(f"sd{i}")]
    stats = df.agg(*aggs).first()
    rows = int(stats["rows"])
    undecided = [i for i, c in enumerate(features)
                 if stats[f"n{i}"] == rows and stats[f"lo{i}"] is not None
                 and stats[f"lo{i}"] < stats[f"mx{i}"]]
    inner = {}
    if undecided:
        checks = [F.max(((F.col(features[i]).cast("double") > F.lit(stats[f"lo{i}"]))
                         & (F.col(features[i]).cast("double") < F.lit(stats[f"mx{i}"])))
                        .cast("int")).alias(f"b{i}") for i in undecided]
        found = df.agg(*checks).first()
        inner = {i: bool(found[f"b{i}"]) for i in undecided}
    fitted = []
    for i, c in enumerate(features):
        lo, mx, n = stats[f"lo{i}"], stats[f"mx{i}"], int(stats[f"n{i}"])
        has_null = n < rows
        if lo is None:
            distinct = 1 if rows else 0
        elif lo == mx:
            distinct = 1 + int(has_null)
        else:
            distinct = 3 if (has_null or inner.get(i)) else 2
        picked = distinct > 2 and mx is not None and mx > 1
        cf = ColumnFit(name=c, distinct_values=distinct, max_value=mx, count=n, nulls=rows - n,
                       mean=stats[f"mu{i}"], sd=stats[f"sd{i}"], picked=picked)
        if picked:
            spread = math.sqrt((n - 1) / (rows - 1)) if rows > 1 and n > 1 else 0.0
            cf.clip_low, cf.clip_high = -nstds * spread, nstds * spread
        fitted.append(cf)
    return NormaliserFit(rows=rows, nstds=nstds, columns=fitted)


def standardized(cf: ColumnFit, column: str | None = None) -> Column:
    """``(x - mean) / sd``; NULL stays NULL (and a column without spread is NULL)."""
    x = F.col(column or cf.name).cast("double")
    if not cf.sd:
        return F.lit(None).cast("double")
    return (x - F.lit(cf.mean)) / F.lit(cf.sd)


def transform(df: DataFrame, fitted: NormaliserFit, impute: bool = True, clip: bool = True,
              indicators: bool = True, standardize: bool = True) -> DataFrame:
    """Apply a fit. Columns not in the fit pass through unchanged, in place;
    indicator columns are appended after all of them."""
    out = []
    for name in df.columns:
        try:
            cf = fitted.column(name)
        except StopIteration:
            out.append(F.col(name))
            continue
        if not cf.picked or not standardize:
            out.append(F.col(name))
            continue
        z = standardized(cf)
        if impute:
            z = F.coalesce(z, F.lit(0.0))
        if clip:
            lo, hi = F.lit(cf.clip_low), F.lit(cf.clip_high)
            z = F.when(z < lo, lo).when(z > hi, hi).otherwise(z)
        out.append(z.alias(name))
    if indicators:
        out += [F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in fitted.indicators]
    return df.select(*out)


def sigma_clip(df: DataFrame, column: str, nstds: float = 2.0,
               output: str = "clipped") -> DataFrame:
    """Clamp ``column`` to mean +- nstds sample sds of its non-NULL values
    (NaN as NULL), bounds computed once on the unclipped values."""
    x = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    s = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    if s["m"] is None:
        return df.withColumn(output, x)
    sd = s["s"] or 0.0
    lo, hi = F.lit(s["m"] - nstds * sd), F.lit(s["m"] + nstds * sd)
    return df.withColumn(output, F.when(x < lo, lo).when(x > hi, hi).otherwise(x))
