"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed verbatim. The high bits are unary-coded: value `i` sets
the bit at `high + i`. To find the `i`-th set bit quickly, the position of every 256th set bit is
stored as a 32-bit sample.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_EVERY = 256

# Header fields: value count, low bits per value, and size of the high-bit vector in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano(Sequence):
    """A read-only sequence of up to 2**30 non-decreasing, unsigned 64-bit integers."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: Sequence[int]) -> EliasFano:
        """Encode `values`, allowing duplicates. Raise `ValueError` if not in ascending order."""
        values = np.asarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must ascend")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)
        low = _unpack_bits(values.view(np.uint8)).reshape(-1, 64)[:, :low_bits]
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_bits.max(initial=-1) + 1, np.uint8)
        high[set_bits] = 1
        samples = set_bits[::SAMPLE_EVERY].astype("<u4")
        return cls(len(values), low_bits, _pack_bits(low), _pack_bits(high), samples)

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence produced by `to_bytes`."""
        size, low_bits, high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read(-(-size * low_bits // 8)), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(4 * -(-size // SAMPLE_EVERY)), "<u4")
        return cls(size, low_bits, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, all little-endian."""
        header = struct.pack(_HEADER_FORMAT, self.size, self.low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `[start, stop)`, using the nearest samples to seek."""
        if not 0 <= start < stop <= self.size:
            raise IndexError(f"no values {start} to {stop} among {self.size}")
        (start_sample, offset), end_sample = divmod(start, SAMPLE_EVERY), -(
            -stop // SAMPLE_EVERY
        )
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = np.flatnonzero(_unpack_bit_range(self.high, start_bit, end_bit))[
            offset : offset + stop - start
        ]
        high = (start_bit + set_bits - np.arange(start, stop)).astype(np.uint64)

        low = np.zeros((stop - start, 64), np.uint8)
        unpacked = _unpack_bit_range(
            self.low, start * self.low_bits, stop * self.low_bits
        )
        low[:, : self.low_bits] = unpacked.reshape(stop - start, self.low_bits)
        return high << np.uint64(self.low_bits) | _pack_bits(low).view("<u8")

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def __len__(self) -> int:
        return self.size


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bit_range(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return _unpack_bits(packed[begin // 8 : -(-end // 8)])[begin % 8 :][: end - begin]
