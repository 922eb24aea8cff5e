"""Tests for prefix token counts, verified by encoding each prefix with the reference tokenizer."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.llm.encoding import Encoder
from forgepulse.llm.prefix_counts import PrefixCounter
from forgepulse.llm.queries import read_corpus_table, token_counts
from forgepulse.llm.token_counts import (
    chars_within_budget,
    count_tokens,
    tokens_in_prefix,
)
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import normalize_rows, rows

# Fragments that exercise edge cases in the pre-tokenizer pattern and BPE merges.
FRAGMENTS = (
    *("a", "the", "ll", "re", "v", "e", "s", "'", "aaaa", "=====", "1", "23", "!"),
    *(
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\0",
        "é",
        "漢",
        "😀",
        "<|",
        "<|endoftext|>",
    ),
)
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter(json.loads(Path(vocabulary).read_text(encoding="utf-8")))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(Path(vocabulary).read_text(encoding="utf-8"))


def prefix_token_counts(text: str, library_ids) -> list[int]:
    return [len(library_ids(text[:end])) for end in range(1, len(text) + 1)]


@given(texts=st.lists(TEXT, max_size=5))
@settings(deadline=None, max_examples=300)
def test_prefix_counts_match_reference_tokenizer(counter, library_ids, texts):
    tables = counter.tables(pa.array(texts, pa.string()))
    assert tables.to_pylist() == [
        prefix_token_counts(text, library_ids) for text in texts
    ]


def test_prefix_counts_handle_large_batches_and_long_words(counter, library_ids):
    texts = [
        generate_text(n, 12, lang) for n in range(30) for lang in ("aa", "bb", "cc")
    ]
    texts += [char * n for char in "a=." for n in range(1, 30)] + [
        "ab" * 200,
        "=" * 300,
    ]
    tables = counter.tables(pa.array(texts))
    assert tables.to_pylist() == [
        prefix_token_counts(text, library_ids) for text in texts
    ]


@given(texts=st.lists(TEXT, max_size=5))
@settings(deadline=None, max_examples=300)
def test_encoding_distinct_pretokens_matches_reference_tokenizer(
    encoder, library_ids, texts
):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        *map(library_ids, texts)
    ]


def test_counts_edge_case_rows_without_truncation(spark, vocabulary, library_ids):
    docs = [*edge_case_rows(), (1, "q" * 100_000), (2, " a" * 1024), (3, " a" * 1025)]
    counts = [(n, len((t or "").encode()), len(library_ids(t))) for n, t in docs]
    result_df = count_tokens(make_documents(spark, docs), vocabulary).drop(
        "chars_within_limit"
    )
    assert rows(result_df) == normalize_rows((*row, row[2] > 1024) for row in counts)
    assert rows(count_tokens(make_documents(spark, []), vocabulary)) == []


def test_token_budget_lookups_use_stored_prefix_counts(spark, vocabulary, library_ids):
    # Prefix counts aren't monotonic: the first text's count drops once its long word is complete.
    docs = [
        (1, "an internationally known"),
        (2, generate_text(1, 30, "bb")),
        (3, ""),
        (4, "😀😀"),
    ]
    prefix_counts = F.col("prefix_counts")
    counts_df = count_tokens(
        make_documents(spark, docs), vocabulary, limit=2, keep_prefix_counts=True
    )
    lookup_cols = chars_within_budget(prefix_counts, F.lit(1)), tokens_in_prefix(
        prefix_counts, F.lit(9)
    )

    def get_max_prefix_length(text: str, budget: int) -> int:
        return max(
            n for n in range(len(text) + 1) if len(library_ids(text[:n])) <= budget
        )

    expected = [
        (
            n,
            get_max_prefix_length(t, 2),
            get_max_prefix_length(t, 1),
            len(library_ids(t[:9])),
        )
        for n, t in docs
    ]
    assert (
        rows(counts_df.select("doc_id", "chars_within_limit", *lookup_cols)) == expected
    )


def test_rejects_non_byte_level_tokenizers(spark, vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, []),
            str(Path(vocabulary).with_name("word_bpe_49k.json")),
        )


def test_query_counts_match_reference_tokenizer(spark, small, library_ids):
    docs = rows(read_corpus_table(spark, small).select("doc_id", "text"))
    expected = [(doc_id, len(library_ids(text))) for doc_id, text in docs]
    assert rows(token_counts(spark, small).select("doc_id", "n_tokens")) == expected
