"""Corpus operators applied to the tables of a dataset folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.decontamination import detect_contamination
from forgepulse.llm.language import identify_languages, learn_dictionaries
from forgepulse.llm.licenses import scan_licenses
from forgepulse.llm.mixing import plan_mix
from forgepulse.llm.repeats import remove_duplicate_substrings
from forgepulse.llm.simhash import cluster_near_duplicates
from forgepulse.llm.token_counts import count_tokens
from forgepulse.llm.token_store import read_token_store, write_token_store
from forgepulse.sources.scratch import create_scratch_folder

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `conversations` table from a dataset folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the production tokenizer's path in `folder`, which defaults to `TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE_NAME}"
        )
    return os.path.join(folder, TOKENIZER_FILE_NAME)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remainder."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits in the context window."""
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(), CONTEXT_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, learn_dictionaries(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "rejected"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's offset and token id checksum."""
    return compute_stored_token_checksums(read_corpus_table(spark, data_dir))


def compute_stored_token_checksums(
    docs: DataFrame, folder: str | None = None
) -> DataFrame:
    """Write `docs` to a token store (scratch by default), read it back and checksum the ids."""
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "token-store")
    write_token_store(docs, folder, tokenizer_file(), END_OF_DOCUMENT)
    stored = read_token_store(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(read_corpus_table(spark, data_dir), benchmark)


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")
