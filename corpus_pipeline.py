"""A training corpus from raw documents: each stage keeps the columns of ``documents`` and
works on what the stage before has kept; the last writes token files and describes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm import byte_cnn, contamination, mixing, queries, simhash
from churnlab.session import work_path


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network doesn't reject."""
    net = byte_cnn.fit_quality(docs, queries.table(spark, sf_dir, "labels"))
    return byte_cnn.keep_quality(docs, net, queries.LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture asks for them."""
    return mixing.mix(docs, queries.toxic_or_clean(queries.table(spark, sf_dir, "labels")), queries.MIXTURE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus: position, size and checksum of each document's ids."""
    return queries.written_tokens(spark, docs)


STAGES = [
    ("quality", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixture", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
