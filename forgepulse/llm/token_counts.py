"""Token counts for documents and all their prefixes."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import rebatch_by_size
from forgepulse.llm.expressions import document_id, text_or_empty
from forgepulse.llm.prefix_counts import PrefixCounter

# Bytes of text per batch. A task needs about 40 times this much memory.
BATCH_BYTES = 2 << 20

_REPORT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 1024,
    keep_prefix_counts: bool = False,
) -> DataFrame:
    """Return each document's `n_bytes`, `n_tokens`, `over_limit` and `chars_within_limit`.

    `tokenizer_file` is a byte-level BPE file from the tokenizers library. Counts match that
    library's when no special tokens are added; a special token inside a text counts as one token.
    `chars_within_limit` is the length in code points of the longest prefix with at most `limit`
    tokens. All counts are 0 for an empty or null text.

    `keep_prefix_counts` adds `prefix_counts`, the token counts of the first 1, 2, ... code points,
    which `tokens_in_prefix` and `chars_within_budget` can query without a tokenizer.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    counter = PrefixCounter(config)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
            prefix_counts = counter.tables(batch["text"])
            n_tokens, chars_within_limit = _summarize_prefix_counts(
                prefix_counts, limit
            )
            report = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": n_tokens,
                "over_limit": n_tokens > limit,
                "chars_within_limit": chars_within_limit,
            }
            if keep_prefix_counts:
                report["prefix_counts"] = prefix_counts
            yield pa.record_batch(report)

    schema = (
        f"{_REPORT_SCHEMA}, prefix_counts array<int>"
        if keep_prefix_counts
        else _REPORT_SCHEMA
    )
    return docs.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        count_batch_tokens, schema
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to `n_chars` code points."""
    return F.coalesce(
        F.get(prefix_counts, F.least(n_chars, F.size(prefix_counts)) - 1), F.lit(0)
    )


def chars_within_budget(prefix_counts: Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens.

    Prefix counts are not monotonic, so this can be past where the budget is first exceeded.
    """
    valid_lengths = F.transform(
        prefix_counts, lambda count, i: F.when(count <= budget, i + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def _summarize_prefix_counts(
    prefix_counts: pa.ListArray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.concatenate([[0], prefix_counts.values.to_numpy()])
    offsets = prefix_counts.offsets.to_numpy()
    starts, ends = offsets[:-1], offsets[1:]
    valid_positions = np.flatnonzero(counts <= max(limit, 0))
    last_valid = valid_positions[
        np.searchsorted(valid_positions, ends, side="right") - 1
    ]
    return np.where(ends > starts, counts[ends], 0), np.maximum(last_valid - starts, 0)
