"""Tests for suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.anchors import split_into_chunks
from forgepulse.llm.batches import flatten_bytes
from forgepulse.llm.queries import read_corpus_table, repeated_passages
from forgepulse.llm.repeats import remove_duplicate_substrings
from forgepulse.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import normalize_rows, rows

SMALL_ALPHABET_DOCS = st.lists(
    st.text("ab\0ÿ", max_size=40).map(str.encode), max_size=6
)


def reference_substring_dedup(docs: list[tuple], length: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, kept bytes) per document."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        deduped = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                sum(flag for flag, _ in groupby(removal_mask)),
                deduped,
            )
        )
    return normalize_rows(results)


def run_substring_dedup(spark, docs: list[tuple], *args: int) -> list[tuple]:
    result_df = remove_duplicate_substrings(make_documents(spark, docs), *args)
    return rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@given(SMALL_ALPHABET_DOCS)
@settings(deadline=None, max_examples=200)
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    expected = [
        start + pos
        for text, start in zip(texts, offsets)
        for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@given(SMALL_ALPHABET_DOCS, st.integers(0, 9))
@settings(deadline=None)
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(texts, slack):
    window_size, positions, anchors = 10, [], {}
    for chunks in split_into_chunks(pa.array(texts, pa.binary()), window_size, slack):
        for row, start, size, anchor, _, periodic in zip(*chunks.values()):
            starts = range(start, start + size - window_size + 1)
            windows = {texts[row][pos : pos + window_size] for pos in starts}
            assert len(starts) <= slack + 1 and (
                periodic or len(windows) == len(starts)
            )
            assert all(
                anchors.setdefault(content, anchor) == anchor for content in windows
            )
            positions += [(row, pos) for pos in starts]
    assert positions == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window_size + 1)
    ]


def test_dedup_matches_brute_force_for_duplicates_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 80)
    original = generate_text(2, 300)
    at_threshold = generate_text(3, 60)[:200]
    below_threshold = generate_text(4, 60)[:199]
    texts = [
        *(
            f"{generate_text(10 + n, 30)} {passage} {generate_text(20 + n, 30, 'cc')}"
            for n in range(3)
        ),
        *(original, original, original[:900] + "#" + original[901:]),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(
            "z" * 200,
            "y" * 201,
            "ab" * 40_000,
            f"{generate_text(5, 40)}|{generate_text(5, 40)}",
        ),
        # Two halves of one string: a match must not span document boundaries.
        *(
            generate_text(6, 40)[:150],
            generate_text(6, 40)[150:300],
            generate_text(6, 40)[:300],
        ),
        # The match ends in the middle of a two-byte UTF-8 character.
        *(generate_text(7, 40) + "é", generate_text(7, 40) + "è"),
    ]
    docs = [*enumerate(texts), *edge_case_rows()]
    assert run_substring_dedup(spark, docs) == reference_substring_dedup(docs, 200)


def test_splitting_skewed_buckets_preserves_all_matches(spark, hot_keys_everywhere):
    rng = random.Random(2)
    shared_text = generate_text(1, 9)
    noise = ["".join(rng.choices("ab", k=30)) for _ in range(300)]
    docs = [(n, noise[n] + shared_text + noise[-n - 1]) for n in range(150)]
    assert run_substring_dedup(spark, docs, 40, 2) == reference_substring_dedup(
        docs, 40
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_rejects_non_positive_length(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents(spark, []), 0)


def test_query_returns_hash_of_deduplicated_text(spark, small):
    docs = rows(read_corpus_table(spark, small).select("doc_id", "text"))
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in reference_substring_dedup(docs, 200)
    ]
    assert rows(repeated_passages(spark, small)) == expected
