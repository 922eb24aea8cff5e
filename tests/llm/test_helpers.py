"""Tests for batching, binary search and prefix sums."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from forgepulse.llm.batches import rebatch_by_group, rebatch_by_size
from forgepulse.llm.expressions import count_below, case_folded_words, shingle_hashes
from forgepulse.llm.working import with_prefix_sums
from tests.support import rows


def test_rebatch_by_group_never_splits_a_key():
    keys = [1] * 7 + [2, 3, 3] + [4] * 12 + [5]
    batches = [
        pa.record_batch({"k": keys[offset : offset + 5]})
        for offset in range(0, len(keys), 5)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_group(batches, "k", 4)]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == 5 and len(rebatched) > 2


def test_rebatch_by_size_preserves_rows():
    texts = ["a" * n for n in (0, 3, 50, 2, 2, 0, 9)]
    rebatched = [
        batch["t"].to_pylist()
        for batch in rebatch_by_size([pa.record_batch({"t": texts})], "t", 10)
    ]
    assert sum(rebatched, []) == texts and len(rebatched) == 2


def test_binary_search_counts_smaller_elements(spark):
    cases = [
        (sorted(n // 2 for n in range(size)), v)
        for size in range(18)
        for v in range(-1, 11)
    ]
    df = spark.createDataFrame(cases, "items array<int>, value int")
    result = df.select("*", count_below(F.col("items"), F.col("value"))).collect()
    assert all(
        count == sum(item < value for item in items) for items, value, count in result
    )


def test_word_tokenization_ignores_case_and_punctuation_and_splits_unspaced_scripts(
    spark,
):
    words = case_folded_words(F.lit("Straße, x-2 漢字!"))
    shingle_counts = [
        F.size(shingle_hashes(case_folded_words(F.lit(t)), 3))
        for t in ("", "a b", "a b c d")
    ]
    row = spark.range(1).select(words, F.array(*shingle_counts)).first()
    assert tuple(row) == (["STRASSE", "X", "2", "漢", "字"], [0, 1, 2])


def test_prefix_sums_span_range_partitions_of_a_large_group(spark, no_coalescing):
    rng = random.Random(1)
    records = [
        ("hot" if n % 3 else f"g{n % 7}", n, rng.randrange(9)) for n in range(400)
    ]
    df = spark.createDataFrame(records, "name string, place int, value long")
    totals, expected = Counter(), []
    for name, position, value in records:
        expected.append((name, position, value, totals[name]))
        totals[name] += value
    assert rows(
        with_prefix_sums(df, ["name"], ["place"], before=F.col("value"))
    ) == sorted(expected)
