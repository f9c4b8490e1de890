"""Document fingerprints: the smallest hashes of a text's shingles, as column expressions.

A sketch is an ascending array of up to ``size`` different 64-bit hashes. It can be merged with
sketches of other texts without the texts, and tells how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest different hashes of the runs of ``shingle_words`` words of ``text``,
    letters in lower case. A text with fewer words has one run, a null or blank one has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    # Each word is hashed once; a run's hash is that of its words' hashes.
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        # An index expression for each place keeps arrays of single runs from being made.
        full = F.transform(F.sequence(F.lit(0), F.size(h) - shingle_words),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle_words)]))
        return (F.when(F.size(h) >= shingle_words, full).when(F.size(h) > 0, F.array(F.xxhash64(h)))
                .otherwise(F.array().cast("array<long>")))

    # Handing the hashes over as an element makes Spark compute them once for all their uses.
    found = F.flatten(F.transform(F.array(hashed), runs))
    return F.slice(F.sort_array(F.array_distinct(found)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' runs together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def _shared(a: Column, b: Column, size: int) -> Column:
    """The share of the smallest hashes of both texts together that is in both; null without any."""
    common, all_hashes = F.array_intersect(a, b), merged(a, b, size)
    # A hash of both texts that is not above the last of the smallest is one of these.
    low = F.filter(common, lambda h: h <= F.element_at(all_hashes, -1))
    return F.size(low) / F.nullif(F.size(all_hashes), F.lit(0))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the runs of either text that are in both (0 to 1); exact for texts whose
    runs all fit their sketches. Two texts without words are equal: 1."""
    return F.coalesce(_shared(a, b, size), F.lit(1.0))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different runs: exact below ``size``, else from where the largest
    hash of the sketch stands in the range of all hashes."""
    part = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / part)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the runs of ``a`` that ``b`` has too (0 to 1); 1 where ``a`` has none."""
    common = _shared(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """doc_id and sketch of every row of ``docs``. Repeated rows and null ids stay; other columns
    are ignored; texts without words have an empty sketch."""
    return id_and_text(docs).select("doc_id", sketch(F.col("text"), shingle_words, size).alias("sketch"))


def merge_groups(sketches: DataFrame, group: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``group`` and the sketch of all texts of each group, from rows with their sketches.

    A group may hold any share of the rows: each task first reduces its part to different
    hashes, and ranks them before they are sent on. Null is a group; one without words
    has an empty sketch.
    """
    hashes = sketches.select(F.col(group).alias("of"), F.explode_outer("sketch").alias("hash")).distinct()
    lowest = F.row_number().over(Window.partitionBy("of").orderBy(F.col("hash").asc_nulls_last()))
    return (hashes.withColumn("place", lowest).where(F.col("place") <= size)
            .groupBy(F.col("of").alias(group)).agg(F.sort_array(F.collect_list("hash")).alias("sketch")))
