"""Tests for SimHash fingerprints, the Gray-code index and clustering against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forgepulse.llm.gray_index import GrayIndex, gray_rank
from forgepulse.llm.queries import near_duplicates, read_corpus_table
from forgepulse.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import normalize_rows, rows


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + 4]).encode(), 42) for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_simhash_clusters(docs: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    distinct = {value for _, value in doc_fingerprints}
    components = connected_components(distinct, near_pairs(distinct))

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                n
                for n, v in doc_fingerprints
                if v in components[value] and n is not None
            ),
            default=None,
        )

    return normalize_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in doc_fingerprints
    )


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints around a few cluster centres, skewed towards one cluster."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(20)]
    sampled_centres = rng.choices(centres, [30] + [1] * 19, k=700)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in sampled_centres
    )
    return sorted({centre ^ mask for centre, mask in zip(sampled_centres, flip_masks)})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 257, 700])
def test_index_matches_brute_force_pairs_within_each_bucket(size):
    fingerprints = make_clustered_fingerprints(size)[:size]
    index = GrayIndex(
        np.array(fingerprints, np.uint64),
        np.array([v % 3 for v in fingerprints], np.int64),
    )
    pair_indices = index.later_neighbours(np.arange(len(fingerprints)), 4)
    actual = sorted(
        map(
            sorted,
            zip(*(index.fingerprints[indices].tolist() for indices in pair_indices)),
        )
    )
    assert actual == [[a, b] for a, b in near_pairs(fingerprints) if a % 3 == b % 3]


def test_splitting_skewed_buckets_preserves_connected_components(
    spark, hot_keys_everywhere
):
    fingerprints = (
        np.array(make_clustered_fingerprints(1), np.uint64).view(np.int64).tolist()
    )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = find_near_duplicate_edges(df, max_distance=4, bucket_size=64).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs(fingerprints)
    )


def test_clusters_match_brute_force_for_duplicates_edits_and_edge_cases(
    spark, hot_keys_everywhere
):
    words = generate_text(1, 1500).split()
    edit_chain = [" ".join(words[4 * n :]) for n in range(25)]
    texts = [
        *edit_chain,
        *[generate_text(2, 50)] * 6,
        generate_text(2, 50).upper(),
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    docs = [*enumerate(texts), *edge_case_rows()]
    expected = reference_simhash_clusters(docs)
    assert len({row[1] for row in expected if row[2] == 0}) > 5
    assert rows(cluster_near_duplicates(make_documents(spark, docs))) == expected


def test_dedup_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    docs = [
        (None, text),
        (7, text, "bb"),
        (7, text, "aa"),
        (9, text),
        (4, None),
        (3, ""),
    ]
    docs += [(None, other_text), (None, other_text)]
    deduped_df = drop_near_duplicates(make_documents(spark, docs))
    assert rows(deduped_df) == rows(
        make_documents(spark, [(7, text, "aa"), (3, ""), (None, other_text)])
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_near_duplicates(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, small):
    docs = rows(read_corpus_table(spark, small).select("doc_id", "text"))
    assert rows(near_duplicates(spark, small)) == reference_simhash_clusters(docs)
