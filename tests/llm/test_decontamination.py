"""Tests for decontamination: injected benchmark items, hard negatives and index guarantees."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from forgepulse.llm.decontamination import (
    drop_contaminated,
    detect_contamination,
    weighted_jaccard,
)
from forgepulse.llm.queries import benchmark_leaks, read_corpus_table
from forgepulse.llm.window_simhash import (
    block_error_masks,
    block_keys,
    with_window_simhash,
)
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import rows


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def test_window_simhash_is_bitwise_majority(spark):
    rng = random.Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(70)]
    df = spark.createDataFrame(
        [(hashes[-n:],) for n in range(1, 63)], "hashes array<long>"
    )
    for window, simhash in with_window_simhash(df, F.col("hashes"), step=2).collect():
        votes = (
            sum(1 if h >> bit & 1 else -1 for h in window[::2]) for bit in range(64)
        )
        assert simhash % 2**64 == sum((n > 0) << bit for bit, n in enumerate(votes))


@pytest.mark.parametrize("radius", [3, 7])
def test_fingerprints_within_hamming_radius_always_match_on_a_block(spark, radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    ]
    df = spark.createDataFrame(
        [(mask - (mask >> 63 << 64),) for mask in flip_masks], "flip long"
    )
    fingerprint = F.xxhash64("flip")
    keys = df.select(
        block_keys(fingerprint), block_keys(fingerprint.bitwiseXOR(F.col("flip")))
    ).collect()
    error_masks = set(block_error_masks(radius))
    assert all(any(a ^ b in error_masks for a, b in zip(*pair)) for pair in keys)


def test_weighted_jaccard_uses_shingle_counts(spark):
    rng = random.Random(1)
    pairs = [
        [rng.choices(range(4), k=rng.randint(1, 12)) for _ in "ab"] for _ in range(100)
    ]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    for a, b, similarity in df.select(
        "*", weighted_jaccard(F.col("a"), F.col("b"))
    ).collect():
        assert (
            similarity
            == (Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total()
        )


def test_detects_exact_copies_at_every_length_and_offset_across_multiple_scans(spark):
    items = {size: generate_text(size, size, "bb") for size in [*range(5, 100), 400]}
    docs = [
        (
            size * 100 + offset,
            f"{generate_text(size, offset)} {text} {generate_text(-size, offset % 3)}",
        )
        for size, text in items.items()
        for offset in range(20)
    ]
    result = detect_contamination(
        make_documents(spark, docs),
        make_benchmark(spark, items.items()),
        index_rows=70_000,
    )
    assert rows(result) == [(doc_id, True, [doc_id // 100], 1.0) for doc_id, _ in docs]


def test_detects_near_duplicates_without_false_positives(spark):
    item = generate_text(1, 120, "bb")
    other_item = generate_text(2, 20)
    words = item.split()
    cases = {
        "shouted": ("!! ".join(words).upper(), [1]),
        "edited": (" ".join([*words[:90], "new", *words[91:]]), [1]),
        "cut short at both ends": (" ".join(words[4:-4]), [1]),
        "two items, far in": (
            f"{generate_text(3, 15_000)} {other_item}\n{item}",
            [1, 2],
        ),
        "the second half of a very long item": (
            generate_text(7, 3001).split(" ", 1400)[-1],
            [7],
        ),
        "just a short item": ("Yes, it is", [3]),
        "a short item in passing": (f"{generate_text(4, 30)} yes it is", []),
        "same words in reverse": (" ".join(words[::-1]), []),
        "a brief quote": (
            f"{generate_text(5, 200)} {' '.join(words[:15])} {generate_text(6, 200)}",
            [],
        ),
    }
    items = [
        (1, item),
        (9, item),
        (2, other_item),
        (3, "Yes it is."),
        (4, None),
        (5, "..."),
        (None, ""),
    ]
    items += [(7, generate_text(7, 3001))]
    docs = enumerate(text for text, _ in cases.values())
    result = rows(
        detect_contamination(make_documents(spark, docs), make_benchmark(spark, items))
    )
    assert {name: row[2] for name, row in zip(cases, result)} == {
        n: v[1] for n, v in cases.items()
    }
    assert result[1][3] == pytest.approx(111 / 121)


def apply_random_edits(words: list[str], rng: random.Random) -> list[str]:
    """Replace, insert or delete a few words, optionally truncate one end, and add surrounding text."""
    words, (num_removed, replacement) = words.copy(), rng.choice(
        [(1, ["new"]), (0, ["new"]), (1, [])]
    )
    for _ in range(rng.randint(0, 1 + len(words) // 60)):
        index = rng.randrange(len(words))
        words[index : index + num_removed] = replacement
    num_truncated = rng.randint(0, len(words) // 5)
    prefix, suffix = (
        generate_text(rng.randrange(10**6), rng.randrange(30)).split() for _ in "ab"
    )
    head = words[: len(words) - num_truncated]
    tail = words[num_truncated:]
    return rng.choice(
        [prefix + words + suffix, tail + suffix, prefix + head, prefix + head + suffix]
    )


def best_similarity(item_words: list[str], doc_words: list[str]) -> float:
    """Return the item's highest similarity to any passage that splits no run of shared shingles."""
    item_shingles, doc_shingles = (
        [*zip(*(words[offset:] for offset in range(5)))]
        for words in (item_words, doc_words)
    )
    item_counts = Counter(item_shingles)
    is_shared = [False, *(shingle in item_counts for shingle in doc_shingles), False]
    boundaries = [
        index
        for index, (previous, current) in enumerate(pairwise(is_shared))
        if previous != current
    ]
    passages = (
        Counter(doc_shingles[start:end]) for start, end in combinations(boundaries, 2)
    )
    return max(
        (
            (item_counts & passage).total() / (item_counts | passage).total()
            for passage in passages
        ),
        default=0,
    )


def test_detection_of_edited_copies_matches_brute_force(spark):
    rng = random.Random(1)
    items = {
        size: generate_text(size, size, "bb").split()
        for size in [*range(9, 70), 100, 150, 220]
    }
    pairs = [
        (item, apply_random_edits(item, rng))
        for item in items.values()
        for _ in range(25)
    ]
    expected = {n for n, pair in enumerate(pairs) if best_similarity(*pair) >= 0.8}
    docs = make_documents(spark, enumerate(" ".join(words) for _, words in pairs))
    result = detect_contamination(
        docs, make_benchmark(spark, ((n, " ".join(item)) for n, item in items.items()))
    )
    flagged = {row[0] for row in rows(result.filter("contaminated"))}
    assert (len(flagged), flagged) == (len(expected), expected)
    assert 500 < len(expected) < len(pairs) - 300


def test_drops_contaminated_rows_and_preserves_edge_case_rows(spark):
    item = generate_text(1, 30)
    contaminated_rows = [(None, item), (1007, f"{item} more"), (5, item), (5, item)]
    docs = make_documents(spark, edge_case_rows() + contaminated_rows)
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(None, item)]))
    assert rows(clean_df) == rows(make_documents(spark, edge_case_rows()))


def test_handles_empty_benchmark_or_corpus(spark):
    docs = [(1, generate_text(1, 30))]
    assert rows(
        detect_contamination(make_documents(spark, docs), make_benchmark(spark, []))
    ) == [(1, False, [], 0.0)]
    assert (
        rows(
            detect_contamination(make_documents(spark, []), make_benchmark(spark, docs))
        )
        == []
    )


def test_benchmark_leaks_finds_documents_containing_an_item(spark, medium):
    def read_normalized(table: str) -> list[tuple]:
        texts = rows(read_corpus_table(spark, medium, table))
        return [
            (row[0], re.sub(r"[\W_]+", " ", f" {row[1].upper()} ")) for row in texts
        ]

    items = read_normalized("benchmark")
    expected = [
        (n, [i for i, item in items if item in text])
        for n, text in read_normalized("documents")
    ]
    assert rows(benchmark_leaks(spark, medium).select("doc_id", "item_ids")) == expected
    assert sum(bool(item_ids) for _, item_ids in expected) > 10
