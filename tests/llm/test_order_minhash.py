"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to changes."""

from __future__ import annotations

import struct
from collections import Counter

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.llm.order_minhash import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import normalize_rows, rows


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's xxhash64 over multiple values."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest


def reference_order_minhash(text: str | None) -> str:
    words = (text or "").replace("漢字", "漢 字").encode().split()
    bigrams = list(zip(words, words[1:])) or [words] * len(words)
    kmers = [chained_hash(*bigram) for bigram in bigrams]
    occurrences = Counter()
    elements = []
    for position, kmer in enumerate(kmers):
        prefix = kmer >> 30 << 30
        occurrence_hash = chained_hash(
            struct.pack("<Q", prefix), struct.pack("<i", occurrences[prefix])
        )
        elements.append((occurrence_hash >> 30 << 30, position))
        occurrences[prefix] += 1
    slots = []
    for slot in range(64):
        rotation = ((slot << 58) + (1 << 63)) % 2**64
        smallest = sorted(
            elements, key=lambda element: (element[0] - rotation) % 2**64
        )[:2]
        in_text_order = [
            kmers[position] for position in sorted(pos for _, pos in smallest)
        ]
        slots.append(
            chained_hash(*(struct.pack("<Q", n) for n in (rotation, *in_text_order)))
        )
    return "".join(f"{slot >> 32:08x}" for slot in slots)


def test_fingerprints_match_reference_implementation(spark):
    docs = [
        (1, generate_text(1, 200)),
        (2, "a b " * 300),
        (3, "two words"),
        *edge_case_rows(),
    ]
    result_df = fingerprint_documents(make_documents(spark, docs))
    assert rows(result_df) == normalize_rows(
        (doc_id, reference_order_minhash(text)) for doc_id, text in docs
    )
    assert not uses_python_udf(result_df)


def test_similarity_reflects_edits_order_and_repetition(spark):
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    original = f"{first} {second}"
    variants = {
        "same": original,
        "one word": f"{first} new {second}",
        "swapped": f"{second} {first}",
        "repeated": " ".join([original] * 4),
        "unrelated": generate_text(3, 800),
        "null": None,
    }
    df = spark.createDataFrame(list(variants.items()), "name string, text string")
    similarity = fingerprint_similarity(
        fingerprint(F.lit(original)), fingerprint(F.col("text"))
    )
    scores = dict(df.select("name", similarity).collect())
    assert scores["same"] == 1 and scores["one word"] > 0.9
    # Both variants have nearly the same set of k-mers as the original.
    assert 0.3 < scores["swapped"] < 0.7 and scores["repeated"] < 0.3
    assert scores["unrelated"] == scores["null"] == 0


def test_empty_input_returns_no_rows(spark):
    assert rows(fingerprint_documents(make_documents(spark, []))) == []
