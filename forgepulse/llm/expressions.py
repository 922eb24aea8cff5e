"""Shared column expressions for text and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts written without spaces between words: Thai, Lao, kana and Chinese characters.
UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"

# Schema of `document_key` when read back from storage. Joining with stored keys casts to this
# type, which reshuffles rows already grouped by key unless they were cast beforehand.
DOCUMENT_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct(document_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a projected `value` so the optimizer won't inline it into downstream filters."""
    return F.explode(F.array(value))


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def segment_unspaced_scripts(text: Column) -> Column:
    """Pad each character of an unspaced script with spaces so it becomes a separate word."""
    return F.regexp_replace(text, f"[{UNSPACED_SCRIPTS}]", " $0 ")


def case_folded_words(text: Column) -> Column:
    """Tokenize into uppercase words: alphanumeric runs and single characters of unspaced scripts.

    Uppercasing also folds letters that change length when capitalised, such as the German sharp s.
    """
    return F.regexp_extract_all(
        F.upper(segment_unspaced_scripts(text)), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash each shingle of `size` words. Shorter input yields one shingle; empty input, none."""

    def hash_shingles(tokens: Column) -> Column:
        count = F.least(F.size(tokens), F.greatest(F.size(tokens) - size + 1, F.lit(1)))
        return F.transform(
            indices(count), lambda i: F.xxhash64(F.slice(tokens, i + 1, size))
        )

    return let(words, hash_shingles)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""

    def advance(count: Column, power: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    powers = F.sequence(F.log2(F.size(sorted_values) + 1).cast("int"), F.lit(0))
    return F.aggregate(powers, F.lit(0), advance)
