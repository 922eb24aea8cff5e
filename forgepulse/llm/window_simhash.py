"""SimHash over windows of a hash array, with block keys for Hamming distance lookups.

A tree of bitwise full adders counts all 64 bit positions at once. A window therefore costs a few
hundred machine instructions in generated code, without exploding into one row per bit.
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import evaluate_once

# One less than a power of two, so the most significant bit of a count indicates a majority.
# A larger width would make the generated method too long for the JVM to compile.
MAX_WIDTH = 31

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def with_window_simhash(windows: DataFrame, hashes: Column, step: int) -> DataFrame:
    """Add `simhash`, the bitwise majority of every `step`th hash, using at most `MAX_WIDTH`."""
    input_cols = windows.columns
    aliases = (f"votes_{i}" for i in count())
    windows = windows.withColumn("voters", evaluate_once(hashes))

    # Pad short windows with alternating all-zero and all-one values, so ties resolve to 0.
    terms = [
        (1, f"nvl(get(voters, {n * step}), {-(n % 2)}L)") for n in range(MAX_WIDTH)
    ]
    majority = (MAX_WIDTH + 1) // 2
    while True:
        columns = [(weight, next(aliases), term) for weight, term in terms]
        windows = windows.selectExpr(
            *input_cols, *(f"{term} AS {name}" for _, name, term in columns)
        )
        by_weight: dict[int, list[str]] = {}
        for weight, name, _ in columns:
            by_weight.setdefault(weight, []).append(name)
        if majority in by_weight:
            return windows.select(
                *input_cols,
                evaluate_once(F.col(by_weight[majority][0])).alias("simhash"),
            )
        terms = [
            term
            for weight, operands in by_weight.items()
            for term in _added(weight, operands)
        ]


def block_keys(simhash: Column) -> Column:
    """Split a fingerprint into an array of blocks, each tagged with its block index."""
    parts = (
        F.shiftrightunsigned(simhash, block * BLOCK_BITS) for block in range(BLOCKS)
    )
    values = (part.bitwiseAND((1 << BLOCK_BITS) - 1) for part in parts)
    return F.array(
        *(value + (block << BLOCK_BITS) for block, value in enumerate(values))
    )


def block_error_masks(radius: int) -> list[int]:
    """Return the possible XOR masks for the closest block of two fingerprints within `radius`.

    At least one block differs in at most `radius // BLOCKS` bits (Norouzi, Punjani and Fleet,
    2012), so indexing each block with each mask applied finds every fingerprint in range.
    """
    distances = range(radius // BLOCKS + 1)
    flips = (
        bits
        for distance in distances
        for bits in combinations(range(BLOCK_BITS), distance)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]


def _added(weight: int, operands: list[str]) -> list[tuple[int, str]]:
    """Reduce every three `operands` to a sum bit at `weight` and a carry at twice the weight."""
    terms = [
        (weight, leftover) for leftover in operands[len(operands) - len(operands) % 3 :]
    ]
    for a, b, c in zip(operands[::3], operands[1::3], operands[2::3]):
        terms += [
            (weight, f"{a} ^ {b} ^ {c}"),
            (2 * weight, f"({a} & {b}) | ({c} & ({a} | {b}))"),
        ]
    return terms
