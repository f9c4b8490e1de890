"""CSV scans and sinks with typed, by-name column binding.

Reading: columns are found by header name (never by position), missing-value
markers become NULL, and each column is cast to its declared type; integers
written as ``28.0`` read as 28. Text is kept exactly as written inside the
quotes: blanks, case, Unicode and line breaks survive, a quoted ``NA`` is text
and a quoted empty field is empty text, not NULL. To tell them apart, quoted
fields get a mark before Spark parses them.

Writing: a header row, no row index, NULL as an unquoted empty field, text in
quotes. The files lie in the output folder itself, where any program can read
them; rewriting a path replaces them.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.sources import committed, schemas

# Unquoted tokens that mean "missing" in a CSV field, besides an empty field.
MISSING_MARKERS = ("NA", "NaN")

# First character of a quoted field's text once it is marked.
QUOTED = "\x01"
# A quoted field: quotes inside it are doubled (RFC 4180). Matches begin at the start of a
# field, as each takes a whole quoted field with it.
QUOTED_FIELD = r'(^|,)"([^"]*+(?:""[^"]*+)*+")'

PARSE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",  # line breaks inside text stay as they are
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
    "encoding": "UTF-8",
}


def _known_types() -> dict[str, T.DataType]:
    known: dict[str, T.DataType] = {}
    for schema in (schemas.MEMBERS, schemas.TRANSACTIONS, schemas.USER_LOGS, schemas.COHORT,
                   schemas.FOREST_MATRIX, schemas.LINEAR_MATRIX, schemas.WIDE_MATRIX,
                   schemas.COMPACT_MATRIX):
        for f in schema.fields:
            known.setdefault(f.name, f.dataType)
    return known


def typed_text(c: str, data_type: T.DataType) -> Column:
    """A marked text column cast to ``data_type``; unquoted missing markers and unparsable
    numbers become NULL."""
    raw = F.col(f"`{c}`")
    quoted = raw.startswith(QUOTED)
    text = F.when(quoted, F.expr(f"substring(`{c}`, 2)")).when(~raw.isin(*MISSING_MARKERS), raw)
    if isinstance(data_type, T.StringType):
        return text.alias(c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        return text.try_cast("double").try_cast(data_type).alias(c)
    return text.try_cast(data_type).alias(c)


def _records(lines: DataFrame) -> DataFrame:
    """The records (``value``) of text ``lines``: each line, or several where a quoted text has line breaks.

    A break is inside quotes if the file has an odd number of quotes before it. Only files with
    such breaks are put together: quotes are summed over each block of a file, and over the
    blocks before it, so no task reads more than a block.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("at"), quotes.alias("quotes"))
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("sum"), F.count_if(F.col("quotes") % 2 == 1).alias("odd"))
    broken = blocks.where("odd > 0").select("file").distinct()
    if broken.isEmpty():
        return lines.select("value")
    # A few numbers for each block of these files.
    order = Window.partitionBy("file").orderBy("block")
    before = blocks.join(broken, "file", "left_semi").select(
        F.col("file").alias("f"), F.col("block").alias("b"), (F.sum("sum").over(order) - F.col("sum")).alias("before"))
    own = Window.partitionBy("file", "block").orderBy("at")
    parts = lines.join(before, (F.col("file") == F.col("f")) & (F.col("block") == F.col("b")))
    parts = parts.withColumn("starts", (F.col("before") + F.sum("quotes").over(own) - F.col("quotes")) % 2 == 0)
    # A record goes by the place of its first line; one that began in an earlier block has that of the block.
    first = F.max(F.when(F.col("starts"), F.struct("block", "at"))).over(own)
    parts = parts.withColumn("first", first)
    # Blocks that begin inside a record, and the record that is open at the end of each block.
    last = parts.groupBy("file", "block").agg(F.max("first").alias("last"))
    earlier = last.select(F.col("file").alias("f2"), F.col("block").alias("b2"),
                          F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    parts = parts.drop("f", "b").join(earlier, (F.col("file") == F.col("f2")) & (F.col("block") == F.col("b2")))
    whole = (parts.groupBy("file", F.coalesce("first", "open").alias("record"))
             .agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
             .select(F.array_join(F.transform("lines", lambda x: x.value), "\n").alias("value")))
    return lines.join(broken, "file", "left_anti").select("value").union(whole)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, quoted ones behind a QUOTED mark, under the names of the header. A column
    without a name is called after its place, ``_c0`` for the first. Records equal to the
    header are headers."""
    lines = spark.read.option("lineSep", "\n").text(committed.resolve(spark, path))
    first = lines.where(F.col("_metadata.file_block_start") == 0).first()
    header = first["value"].removesuffix("\r").removeprefix("\ufeff") if first else ""
    names = [name or f"_c{i}" for i, name in enumerate(next(csv.reader([header]), []))]
    text = F.regexp_replace("value", r"\r\z|\A\x{FEFF}", "")
    records = _records(lines).select(text.alias("value")).where((F.col("value") != header) & (F.col("value") != ""))
    marked = F.regexp_replace("value", QUOTED_FIELD, f'$1"{QUOTED}$2')
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    fields = records.select(F.from_csv(marked, schema.simpleString()[7:-1].replace(":", " "), PARSE_OPTIONS).alias("row"))
    return fields.select(*[F.col(f"row.c{i}").alias(name) for i, name in enumerate(names)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file or folder with a header into ``schema``'s columns,
    bound by header name; extra columns are dropped."""
    raw = read_csv_raw(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[typed_text(f.name, f.dataType) for f in schema.fields])


def read_matrix_csv(spark: SparkSession, path: str, types: dict | None = None) -> DataFrame:
    """Read a saved feature matrix. A leading column with an empty header is
    a row index and is left out; any other leading column is data. Known
    matrix columns get their matrix types, others are read as doubles."""
    raw = read_csv_raw(spark, path)
    columns = raw.columns
    if columns and columns[0] == "_c0":
        columns = columns[1:]
    known = dict(_known_types(), **(types or {}))
    return raw.select(*[typed_text(c, known.get(c, T.DoubleType())) for c in columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV files with a header and no index directly in ``path``, in place of those
    of an earlier write; returns ``path``."""
    return committed.publish(df, path, fmt="csv", options=WRITE_OPTIONS, single_file=single_file)
