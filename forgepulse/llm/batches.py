"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range `[start, start + length)`, one range after the other."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    shifts += np.arange(len(shifts))
    return shifts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of equal values."""
    edge = np.ones(len(values) + 1, bool)
    edge[1:-1] = values[1:] != values[:-1]
    (edges,) = edge.nonzero()
    return edges[:-1], edges[1:] - edges[:-1]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and each value's offsets in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `size` bytes in `column`; no row is split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, count in zip(*runs(starts // size)):
            yield batch.slice(first, count)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `rows`, in which no run of equal `key` is split."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts, _ = runs(held[key].to_numpy())
        cuts = starts[runs(starts // rows)[0]]
        for first, stop in zip(cuts, cuts[1:]):
            yield held.slice(first, stop - first)
        held = held.slice(cuts.max(initial=0))
    if held is not None and held.num_rows:
        yield held
