"""Aggregation helpers shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name and coalescing a null sum to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the given bit set; `bit_or` combines masks into a bitset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
