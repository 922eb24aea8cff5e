"""Minimizer-based chunking: identical windows always fall in chunks with the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings that are `slack` bytes
shorter than the window. It depends only on the window's bytes and is shared by about `slack` / 2
consecutive windows. A chunk spans one such run, so each window belongs to exactly one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from forgepulse.llm.batches import flatten_bytes, concat_ranges, runs

# Number of windows of a text hashed at a time, sized so the arrays fit in the CPU cache.
SEGMENT_SIZE = 1 << 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_into_chunks(
    texts: pa.Array, window: int, slack: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of chunks with their `row`, `start`, `size`, `anchor` and content `digest`.

    A chunk has at most `slack` + 1 windows, even in highly repetitive text. Only chunks flagged
    as `periodic` can contain duplicate windows.
    """
    data, offsets = flatten_bytes(texts)
    rows, seg_starts, counts = _split_ranges(
        offsets[:-1], np.diff(offsets) - window + 1, SEGMENT_SIZE
    )
    for i, n in zip(*runs(seg_starts // SEGMENT_SIZE)):
        base = seg_starts[i]
        starts = seg_starts[i : i + n] - base
        stops = (seg_starts + counts)[i : i + n] - base
        buffer = data[base : base + stops[-1] + window - 1]
        anchors = _sliding_minimum(_substring_hashes(buffer, window - slack), slack + 1)

        bounds = np.unique(np.concatenate([runs(anchors)[0], starts, stops]))
        seg_idx = np.searchsorted(starts, bounds[:-1], side="right") - 1
        within_text = bounds[:-1] < stops[seg_idx]
        run_idx, chunk_starts, n_windows = _split_ranges(
            bounds[:-1], np.diff(bounds) * within_text, slack + 1
        )
        chunk_rows, sizes, raw = (
            rows[i + seg_idx[run_idx]],
            n_windows + window - 1,
            buffer.tobytes(),
        )
        chunks = [
            raw[a:b]
            for a, b in zip(chunk_starts.tolist(), (chunk_starts + sizes).tolist())
        ]
        # If a chunk has duplicate windows, the bytes shared by all its windows recur later in it.
        periodic = [
            chunk.rfind(chunk[-window:window]) > len(chunk) - window for chunk in chunks
        ]
        yield {
            "row": chunk_rows,
            "start": (base + chunk_starts - offsets[chunk_rows]).astype(np.int32),
            "size": sizes.astype(np.int32),
            "anchor": anchors[chunk_starts].view(np.int64),
            "digest": np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(
                np.int64
            ),
            "periodic": np.array(periodic),
        }


def _split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into parts of at most `max_length`; return range indices, starts and lengths."""
    n_parts = -(-np.maximum(lengths, 0) // max_length)
    range_idx = np.arange(len(starts)).repeat(n_parts)
    offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_length
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(lengths[range_idx] - offsets, max_length),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by combining the hashes of two shorter substrings."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = words.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= np.uint64(_HASH_MULTIPLIER)
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
