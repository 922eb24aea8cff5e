"""Near-duplicate clustering with SimHash.

Fingerprints are deduplicated before any comparison. Two fingerprints within Hamming distance r
must agree on at least one of any r + 1 disjoint bit masks, so the masked bits serve as bucket
keys. An oversized bucket is split again on the bits that still vary within it. Each bucket is
searched with a Gray-order index and emits one edge per fingerprint instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.graph.components import label_connected_components
from forgepulse.llm.batches import rebatch_by_group
from forgepulse.llm.expressions import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    indices,
    let,
    text_or_empty,
)
from forgepulse.llm.gray_index import GrayIndex
from forgepulse.llm.working import checkpoint_to_scratch
from forgepulse.operators.joins import find_hot_keys, salted_join, compute_salt_counts

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Maximum number of fingerprints compared with each other in one index.
BUCKET_SIZE = 8192

_SHINGLE_BATCH_SIZE = 1 << 15
_ROWS_PER_INDEX = 1 << 14


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingle hashes, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each document's `fingerprint` as 16 hex digits and its cluster as `component_id`.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits. A
    cluster is a connected component, identified by its minimum `doc_id` (null if all are null).
    Empty and null texts have fingerprint 0 and are clustered like any other text.
    """
    return _assign_clusters(docs, shingle_words, max_distance, bucket_size).select(
        "key.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each `cluster_near_duplicates` cluster."""
    clustered = _assign_clusters(docs, shingle_words, max_distance, BUCKET_SIZE)
    canonical_keys = clustered.filter(F.col("key") == F.col("first.key")).select("key")
    keyed = docs.select(
        document_key().cast(DOCUMENT_KEY_SCHEMA).alias("key"),
        F.struct("*").alias("row"),
    )
    # Break ties between rows with the same id and text using the remaining columns.
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = keyed.withColumn("turn", row_number).filter("turn = 1")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct `fingerprint` values.

    The edges form the same connected components as all pairs within `max_distance` would.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("bucket_size must be at least 2 ** max_distance")

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", _ROWS_PER_INDEX):
            unsigned = batch["fingerprint"].to_numpy().view(np.uint64)
            edges = GrayIndex(unsigned, batch["bucket"].to_numpy()).spanning_links(
                max_distance
            )
            yield pa.record_batch(
                [endpoints.view(np.int64) for endpoints in edges], ["a", "b"]
            )

    members = _assign_buckets(fingerprints, max_distance + 1, bucket_size)
    sorted_members = members.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_members.mapInArrow(search_buckets, "a long, b long")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and cluster's canonical document (`first`)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = F.arrow_udf(compute_fingerprints, "long")(
        text_or_empty().cast("binary")
    )
    fingerprinted = checkpoint_to_scratch(
        docs.select(document_key(), fingerprint).toDF("key", "fingerprint"), "simhash"
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    first_by_fingerprint = fingerprinted.rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct = checkpoint_to_scratch(first_by_fingerprint, "distinct-simhash").rows

    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    labels = label_connected_components(edges).toDF("fingerprint", "label")
    labelled = checkpoint_to_scratch(
        distinct.join(labels, "fingerprint"), "linked-simhash"
    )
    first_by_label = labelled.rows.groupBy("label").agg(
        F.min("first").alias("first_linked")
    )
    label_salts = find_hot_keys(labelled.rows, "label", labelled.size)
    connected = salted_join(
        labelled.rows.drop("first"), first_by_label, "label", label_salts
    )
    clusters = distinct.join(connected, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    fingerprint_salts = find_hot_keys(
        fingerprinted.rows, "fingerprint", fingerprinted.size
    )
    return salted_join(fingerprinted.rows, clusters, "fingerprint", fingerprint_salts)


def _assign_buckets(
    fingerprints: DataFrame, n_masks: int, bucket_size: int
) -> DataFrame:
    """Assign each `fingerprint` to several buckets so every near-duplicate pair shares one."""
    bit_values = np.int64(1) << np.arange(64)
    initial_masks = F.lit([int(bit_values[i::n_masks].sum()) for i in range(n_masks)])
    pending = fingerprints.withColumns({"bucket": F.lit(0), "masks": initial_masks})
    finished = []
    while True:
        masked = pending.select(
            "bucket", "fingerprint", F.explode("masks").alias("mask")
        )
        bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = masked.select(bucket.alias("bucket"), "fingerprint")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = members.groupBy("bucket").agg(
            F.count("*").alias("count"), varying_bits.alias("varying")
        )
        masks = _split_bits_round_robin(F.col("varying"), n_masks).alias("masks")
        oversized = checkpoint_to_scratch(
            sizes.filter(F.col("count") > bucket_size).select("*", masks),
            "full-buckets",
        )
        if not oversized.size:
            return reduce(DataFrame.union, [*finished, members])

        bucket_salts = compute_salt_counts(oversized.rows, "bucket")
        with_masks = salted_join(
            members,
            oversized.rows.select("bucket", "masks"),
            "bucket",
            bucket_salts,
            "left",
        )
        members = checkpoint_to_scratch(with_masks, "bucket-members").rows
        finished.append(members.filter("masks IS NULL").select("bucket", "fingerprint"))
        pending = members.filter("masks IS NOT NULL")


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_masks` disjoint masks."""

    def build_mask(values: Column, mask_index: int) -> Column:
        mask_bits = F.filter(values, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    one = F.lit(1).cast("long")
    bit_values = F.transform(
        indices(F.lit(64)), lambda shift: F.call_function("shiftleft", one, shift)
    )
    set_bits = F.filter(bit_values, lambda bit: bits.bitwiseAND(bit) != 0)
    return let(
        set_bits,
        lambda values: F.array(*(build_mask(values, i) for i in range(n_masks))),
    )
