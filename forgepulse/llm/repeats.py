"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Instead, `anchors` splits texts
into chunks so that identical windows land in the same bucket. Each bucket gets its own suffix
array, in which identical windows are adjacent.

The first stage shuffles only hashes. It drops chunks that cannot match and deduplicates identical
chunks into a single variant. A bucket that is still oversized, such as one at the boundary of a
passage shared by many documents, is split again with longer anchors, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.anchors import split_into_chunks
from forgepulse.llm.batches import (
    rebatch_by_group,
    rebatch_by_size,
    flatten_bytes,
    runs,
)
from forgepulse.llm.expressions import document_key, let, text_or_empty
from forgepulse.llm.suffix_array import build_suffix_arrays
from forgepulse.llm.working import checkpoint_to_scratch
from forgepulse.operators.joins import (
    Salts,
    find_hot_keys,
    salted_join,
    compute_salt_counts,
)

MIN_BYTES = 200

# Maximum number of distinct chunks in one suffix array.
CHUNKS_PER_BUCKET = 32

# Anchor slack is divided by this factor when an oversized bucket is split again.
_SLACK_REDUCTION = 12
_CHUNKING_BATCH_BYTES = 4 << 20
_SORT_BATCH_BYTES = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_pieces: int = CHUNKS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including overlapping ones and those within one document or in a duplicate row.
    Nothing is removed from texts that are empty, null or shorter than `min_bytes`.

    Returns each document's `n_bytes`, `n_removed`, the maximal removed `spans` (zero-based byte
    offsets `start` and `end`, end exclusive) and the `kept` bytes. Span boundaries can split a
    multi-byte character, so `kept` may not be valid UTF-8.
    """
    if min_bytes < 1 or bucket_pieces < 1:
        raise ValueError("min_bytes and bucket_pieces must be positive")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    duplicates = _find_duplicate_spans(
        texts, min_bytes, 2 * min_bytes // 3, bucket_pieces
    )
    spans = _merged(F.sort_array(F.collect_set(F.struct("start", "end"))))
    spans_by_doc = checkpoint_to_scratch(
        duplicates.groupBy("key").agg(spans.alias("spans")), "repeated-spans"
    ).rows

    spans, n_bytes = F.coalesce("spans", F.array()), F.length("data")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + (span.end - span.start)
    )
    return texts.join(spans_by_doc, "key", "left").select(
        "key.doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
        let(F.col("data"), lambda data: _remove_spans(data, spans)).alias("kept"),
    )


def find_duplicate_windows(
    chunks: pa.Array, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start and end of each run of windows duplicated within a bucket.

    Chunks in the same bucket must be contiguous.
    """
    data, offsets = flatten_bytes(chunks)
    chunk_ids = np.arange(len(chunks)).repeat(np.diff(offsets))
    suffixes = build_suffix_arrays(
        data, np.append(offsets[runs(buckets)[0]], len(data))
    )
    suffixes = suffixes[suffixes + window <= offsets[chunk_ids[suffixes] + 1]]

    prefixes = sliding_window_view(data, window)[suffixes].view(f"S{window}").ravel()
    matches_next = prefixes[1:] == prefixes[:-1]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[1:][matches_next]] = is_duplicate[
        suffixes[:-1][matches_next]
    ] = True

    run_starts, lengths = runs(np.where(is_duplicate, chunk_ids, -1))
    run_starts, lengths = (
        run_starts[is_duplicate[run_starts]],
        lengths[is_duplicate[run_starts]],
    )
    starts = run_starts - offsets[chunk_ids[run_starts]]
    return chunk_ids[run_starts], starts, starts + lengths + window - 1


def _find_duplicate_spans(
    texts: DataFrame, window: int, slack: int, bucket_pieces: int
) -> DataFrame:
    """Find runs of duplicate windows (`key`, `start`, `end`) in `texts` (`key`, `data`)."""
    with checkpoint_to_scratch(_chunk_texts(texts, window, slack), "pieces") as chunks:
        buckets = chunks.groupBy("anchor").agg(
            F.count("*").alias("count"), F.bool_or("periodic").alias("periodic")
        )
        with checkpoint_to_scratch(
            buckets.filter("count > 1 OR periodic"), "anchors"
        ) as anchors:
            anchor_salts = compute_salt_counts(anchors, "anchor")
            candidates = checkpoint_to_scratch(
                salted_join(chunks, anchors, "anchor", anchor_salts, "left_semi"),
                "shared",
            )

    variants = candidates.rows.groupBy("anchor", "digest").agg(
        (F.count("*") > 1).alias("copied"),
        F.min(F.struct("key", "start", "size")).alias("place"),
    )
    variants = checkpoint_to_scratch(
        variants.select(_variant_struct(), "place.*"), "variants"
    ).rows
    matches = variants.filter("variant.copied").select("variant", F.lit(0), "size")
    if slack:
        # Copied variants are already full duplicates. Include them only so others can match them.
        unresolved = checkpoint_to_scratch(
            _attach_variant_bytes(
                _find_unresolved_variants(variants, anchor_salts), texts
            ),
            "compared",
        ).rows
        is_oversized = F.col("count") > bucket_pieces
        partial_matches = _search_with_suffix_arrays(
            unresolved.filter(~is_oversized), window
        )
        oversized = unresolved.filter(is_oversized).select(
            F.col("variant").alias("key"), "data"
        )
        if not oversized.isEmpty():
            rechunked_matches = _find_duplicate_spans(
                oversized, window, slack // _SLACK_REDUCTION, bucket_pieces
            )
            partial_matches = partial_matches.union(rechunked_matches)
        matches = matches.union(partial_matches.filter("NOT variant.copied"))

    matches = matches.toDF("variant", "first", "last").withColumn(
        "digest", F.col("variant.digest")
    )
    digest_salts = find_hot_keys(
        candidates.rows, "digest", candidates.size if anchor_salts else 0
    )
    spans = salted_join(candidates.rows, matches, "digest", digest_salts).filter(
        "anchor = variant.anchor"
    )
    return spans.selectExpr("key", "start + first AS start", "start + last AS end")


def _variant_struct() -> Column:
    return F.struct("anchor", "digest", "copied").alias("variant")


def _find_unresolved_variants(variants: DataFrame, anchor_salts: Salts) -> DataFrame:
    """Return the variants and variant `count` of buckets where some variant occurs only once."""
    variants = variants.withColumn("anchor", F.col("variant.anchor"))
    buckets = variants.groupBy("anchor").agg(
        F.count("*").alias("count"), F.bool_and("variant.copied").alias("decided")
    )
    return salted_join(variants, buckets.filter("NOT decided"), "anchor", anchor_salts)


def _chunk_texts(texts: DataFrame, window: int, slack: int) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", _CHUNKING_BATCH_BYTES):
            if parts := [
                pa.record_batch(p)
                for p in split_into_chunks(batch["data"], window, slack)
            ]:
                chunks = pa.concat_batches(parts)
                yield chunks.set_column(0, "key", batch["key"].take(chunks["row"]))

    key_type = texts.schema["key"].dataType.simpleString()
    columns = "start int, size int, anchor long, digest long, periodic boolean"
    return texts.mapInArrow(chunk_batches, f"key {key_type}, {columns}")


def _attach_variant_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `variant` with its bucket's `count` and its bytes as `data`."""

    def extract_chunk(data: Column, chunk: Column) -> Column:
        content = F.substring(data, chunk.start + 1, chunk.size)
        return chunk.withField("data", content).dropFields("start", "size")

    chunk_ref = F.struct("variant", "count", "start", "size")
    refs_by_key = variants.groupBy("key").agg(F.collect_list(chunk_ref).alias("pieces"))
    chunks = let(
        F.col("data"),
        lambda data: F.transform("pieces", lambda ref: extract_chunk(data, ref)),
    )
    # Duplicate input rows emit the same chunks again, so deduplicate after the join.
    extracted = texts.join(refs_by_key, "key").select(F.inline(chunks))
    return extracted.distinct()


def _search_with_suffix_arrays(variants: DataFrame, window: int) -> DataFrame:
    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, "anchor", _SORT_BATCH_BYTES // (2 * window) + 1
        ):
            rows, starts, ends = find_duplicate_windows(
                batch["data"], batch["anchor"].to_numpy(), window
            )
            spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
            yield pa.record_batch({"variant": batch["variant"].take(rows), **spans})

    # Batch buckets of similar size together, since suffix-sorting them takes about as many steps.
    buckets = variants.withColumn("anchor", F.col("variant.anchor")).repartition(
        "anchor"
    )
    sorted_buckets = buckets.sortWithinPartitions("count", "anchor")
    variant_type = variants.schema["variant"].dataType.simpleString()
    return sorted_buckets.mapInArrow(
        search_buckets, f"variant {variant_type}, start int, end int"
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans`, which must be sorted and not nested."""

    def merge_spans(items: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(items, i - 1).end < F.get(items, i).start, F.lit(True)
            )

        first_spans = F.filter(items, lambda _, i: has_gap_before(i))
        last_spans = F.filter(items, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last.end),
        )

    return let(spans, merge_spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(data))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    return F.array_join(parts, "").cast("binary")
