"""Tests for the output of each corpus pipeline stage, including edge cases and empty input."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forgepulse.llm.token_store import read_token_store
from forgepulse.sources.scratch import materialize
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import normalize_rows, rows
from tests.work import collect_execution_metrics

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 60, lang), lang, "wide")
    for n, lang in enumerate(["aa", "bb"] * 15)
]
RARE_SOURCE_DOC = (50, generate_text(50, 60), "aa", "a rare source")
DUPLICATE_DOC = (60, CLEAN_DOCS[0][1].upper(), "aa", "wide")
CONTAMINATED_DOC = (70, f"{generate_text(70, 40)} {BENCHMARK_ITEM}", "aa", "wide")
DOCUMENTS = [
    *CLEAN_DOCS,
    RARE_SOURCE_DOC,
    DUPLICATE_DOC,
    CONTAMINATED_DOC,
    *edge_case_rows(),
]


@pytest.fixture
def dataset(spark, tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_documents(spark, DOCUMENTS).toArrow(), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, dataset, library_ids):
    docs_df = make_documents(spark, DOCUMENTS)
    id_counts = [Counter(row[0] for row in DOCUMENTS)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, dataset), name)
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    dropped = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped == [
        [1000, 1001, 1002, 1003, 1004],
        [DUPLICATE_DOC[0], 1006],
        [CONTAMINATED_DOC[0]],
    ]
    assert id_counts[4][RARE_SOURCE_DOC[0]] == 3

    def compute_checksum(text: str) -> int:
        return zlib.crc32(np.array([*library_ids(text), 2], "<u4").tobytes())

    result_df = corpus_pipeline.run(spark, dataset, store_dir=f"{dataset}/tokens")
    expected = normalize_rows(
        (row.doc_id, compute_checksum(row.text)) for row in docs_df.collect()
    )
    assert rows(result_df.select("doc_id", "ids_crc32")) == expected
    assert read_token_store(spark, f"{dataset}/tokens").count() == len(expected)


@pytest.mark.parametrize("name", ["simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_text_only_once(spark, dataset, nothing_broadcast, name):
    # Use random hex digits so shuffle compression can't shrink the text.
    texts = [np.random.default_rng(n).bytes(25_000).hex() for n in range(20)]
    docs_df = materialize(make_documents(spark, list(enumerate(texts))), "texts")
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    metrics = collect_execution_metrics(
        spark, lambda: materialize(stage(spark, docs_df, dataset), name)
    )
    assert metrics["shuffled_bytes"] < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_empty_input_returns_no_rows(spark, dataset, name):
    assert (
        rows(
            dict(corpus_pipeline.PIPELINE_STAGES)[name](
                spark, make_documents(spark, []), dataset
            )
        )
        == []
    )
