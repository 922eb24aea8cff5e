"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset folder. Every stage but
the last returns rows of `docs` and preserves its schema, regardless of column names. Null text is
treated as empty, duplicate rows and null ids are allowed, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.decontamination import drop_contaminated
from forgepulse.llm.language import drop_unidentified, learn_dictionaries
from forgepulse.llm.mixing import mix_sources
from forgepulse.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    compute_stored_token_checksums,
)
from forgepulse.llm.simhash import drop_near_duplicates
from forgepulse.llm.working import checkpoint_to_scratch
from forgepulse.session import session_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    Language dictionaries are learned from rows with a `lang` label. If no rows are labeled, all
    documents are dropped.
    """
    return drop_unidentified(docs, learn_dictionaries(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster; empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table; empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights; null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all rows to a token store, then read back each row's position and checksum."""
    return compute_stored_token_checksums(docs, store_dir)


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, checkpointing to Parquet between stages.

    The token store is written to `store_dir` if given; otherwise it is temporary and lasts until
    the application ends.
    """
    *selection_stages, (_, encoding_stage) = PIPELINE_STAGES
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in selection_stages:
        checkpoint = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return encoding_stage(spark, docs, sf_dir, store_dir)


def main() -> None:
    """Prepare a dataset folder's documents as a token store, and print its size."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store_dir", help="new folder for the token store")
    args = parser.parse_args()
    with session_scope() as spark:
        checksums = run(spark, args.data_dir, args.store_dir)
        checksums.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
