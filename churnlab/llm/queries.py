"""The text operators applied to the tables of one folder, with production parameters.

Each function takes (spark, tables_dir) and reads ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import byte_cnn, contamination, line_runs, mixing, personal_data, simhash, token_counts, token_files, vectors
from churnlab.session import work_path

#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.3
#: Shares of the tokens by domain.
MIXTURE = {"clean": 0.95, "toxic": 0.05}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, size and checksum of every document's ids, read back from the written files."""
    return written_tokens(spark, table(spark, tables_dir, "documents"))


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new work folder, and describe what they hold."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_digests(token_files.read_token_files(spark, path))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents share, dropped from each; the files come in batches."""
    files = sorted(table(spark, tables_dir, "documents").inputFiles())
    size = -(-len(files) // 4)
    batches = [spark.read.parquet(*files[i:i + size]) for i in range(0, len(files), size)]
    out = line_runs.drop_shared_lines(batches, min_docs=10)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints over four-word shingles are within four bits."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding vectors with a cosine of 0.95 or more."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document, over the pieces of a 32,000-piece vocabulary."""
    pieces = token_counts.piece_scores(_tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), pieces)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents")
    net = byte_cnn.fit_quality(docs, table(spark, tables_dir, "labels"))
    return byte_cnn.score_quality(docs, net).select(
        "doc_id", byte_cnn.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def toxic_or_clean(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document; a null label gives none."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents for a mixture with five per cent of its tokens from toxic text."""
    return mixing.mixture_rates(table(spark, tables_dir, "documents"),
                                toxic_or_clean(table(spark, tables_dir, "labels")), MIXTURE)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items inside documents, with up to one edit for every ten characters."""
    return contamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: numbers by kind, and where it stands."""
    found = personal_data.personal_data(table(spark, tables_dir, "documents"))
    kinds = list(personal_data.PATTERNS)
    base = F.concat(*[personal_data.span_list(F.col(k), k) for k in kinds])
    every = F.concat(*[personal_data.all_spans(k) for k in kinds])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"))
