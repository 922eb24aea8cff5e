"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of an encoding leaves the encoding of the shorter prefix. So if `last[i]` is
the last token of the first `i` bytes, `count[i] = count[i - length(last[i])] + 1`, and `last[i]` is
derived from the earlier entries. Each one-byte step is vectorised across all pre-tokens in a batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from forgepulse.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges
from forgepulse.llm.pretokens import (
    PreTokenizer,
    PreTokenizedTexts,
    byte_level_alphabet,
    is_byte_level,
)

_NONE = -1
_NUM_BYTE_TOKENS = 256

# Below this many remaining pre-tokens, a scalar loop is faster than a vectorised step.
_SMALL_BATCH_THRESHOLD = 64


class PrefixCounter:
    """Prefix token counter for a byte-level BPE tokenizer. Other tokenizers raise `ValueError`.

    Token IDs are assigned in merge order, after the 256 single-byte tokens.
    """

    def __init__(self, config: dict) -> None:
        model = config["model"]
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            not is_byte_level(config)
            or model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        vocab = list(byte_level_alphabet()) + [left + right for left, right in merges]
        token_to_id = {token: token_id for token_id, token in enumerate(vocab)}
        merge_pairs = np.array(
            [[token_to_id[part] for part in pair] for pair in merges], int
        ).reshape(-1, 2)
        merged_ids = np.arange(_NUM_BYTE_TOKENS, len(vocab))
        if (
            len(token_to_id) < len(vocab)
            or (merge_pairs.max(axis=1) >= merged_ids).any()
        ):
            raise ValueError(
                "each token must be made by one merge, after the merges of its parts"
            )

        self._splitter = PreTokenizer(config)
        self._lengths = np.array([len(token) for token in vocab])
        self._right_parts = np.concatenate(
            [np.full(_NUM_BYTE_TOKENS, _NONE), merge_pairs[:, 1]]
        )
        self._merges = pd.Index(merge_pairs[:, 0] * len(vocab) + merge_pairs[:, 1])
        self._merged = dict(zip(map(tuple, merge_pairs.tolist()), merged_ids.tolist()))

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of the first 1, 2, ... code points of each text."""
        batch = self._splitter.split(texts)
        totals = self._running_totals(batch)
        if len(batch.unsettled):
            self._recount_unsettled(batch, totals)
        start_totals = totals[batch.text_edges[:-1]].repeat(np.diff(batch.text_edges))
        return pa.ListArray.from_arrays(
            batch.text_edges.astype(np.int32), totals[1:] - start_totals
        )

    def _running_totals(self, batch: PreTokenizedTexts) -> np.ndarray:
        """Count the tokens before each position, using the full texts' pre-token boundaries."""
        pretokens = batch.between(batch.edges).dictionary_encode()
        data, offsets = flatten_bytes(pretokens.dictionary)
        counts = self._count_prefixes(data, offsets)
        dict_indices = pretokens.indices.to_numpy()
        lengths = np.diff(offsets)[dict_indices]

        tokens_per_pretoken = counts[offsets[1:] - 1][dict_indices]
        tokens_per_pretoken[np.searchsorted(batch.edges, batch.specials[:, 0])] = 1
        boundary_totals = lengths_to_offsets(tokens_per_pretoken).astype(np.int32)
        byte_totals = np.zeros(len(batch.data) + 1, np.int32)
        byte_totals[1:] = counts[
            concat_ranges(offsets[dict_indices], lengths)
        ] + boundary_totals[:-1].repeat(lengths)
        totals = byte_totals[batch.byte_offsets]
        totals[batch.edges] = boundary_totals
        return totals

    def _recount_unsettled(self, batch: PreTokenizedTexts, totals: np.ndarray) -> None:
        """Correct `totals` in place for prefixes that split differently from their full text.

        Only the last two pre-tokens of such a prefix can change, so only those are recounted.
        """
        ends = batch.unsettled
        text_starts = batch.text_edges[np.searchsorted(batch.text_edges, ends) - 1]
        second_last_idx = np.maximum(np.searchsorted(batch.edges, ends) - 2, 0)
        starts = np.maximum(batch.edges[second_last_idx], text_starts)
        spans = zip(batch.byte_offsets[starts], batch.byte_offsets[ends])
        suffixes = self._splitter.split(
            pa.array([batch.data[a:b].tobytes() for a, b in spans])
        )
        totals[ends] = totals[starts] + np.diff(
            self._running_totals(suffixes)[suffixes.text_edges]
        )

    def _count_prefixes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of the prefix ending at each byte of each pre-token."""
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        for step in range(1, np.diff(offsets).max(initial=0)):
            has_more_bytes = starts + step < stops
            starts = starts[has_more_bytes]
            stops = stops[has_more_bytes]
            if len(starts) < _SMALL_BATCH_THRESHOLD:
                for start, stop in zip(starts, stops):
                    self._finish(
                        last_tokens[start:stop].data, counts[start:stop].data, step
                    )
                break
            active_ends = ends = starts + step
            while len(active_ends):
                tokens = last_tokens[active_ends]
                merged = self._absorb(
                    last_tokens[active_ends - self._lengths[tokens]], tokens
                )
                active_ends = active_ends[merged != _NONE]
                merged = merged[merged != _NONE]
                last_tokens[active_ends] = merged
                active_ends = active_ends[self._lengths[merged] <= step]
            last_lengths = self._lengths[last_tokens[ends]]
            counts[ends] = np.where(
                last_lengths <= step, counts[ends - last_lengths] + 1, 1
            )
        return counts

    def _absorb(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token each `right` first merges into after text ending in `left`, or `_NONE`.

        As merges are applied, that text ends in successively longer suffixes of `left`. The first
        suffix whose merge with `right` ranks before its own next merge is selected.
        """
        merged = np.full(len(left), _NONE)
        pending = np.arange(len(left))
        next_merge_id = len(self._lengths)
        while len(pending):
            merge_rank = self._merges.get_indexer(
                left * len(self._lengths) + right[pending]
            )
            can_merge = (merge_rank != _NONE) & (
                merge_rank + _NUM_BYTE_TOKENS < next_merge_id
            )
            merged[pending[can_merge]] = merge_rank[can_merge] + _NUM_BYTE_TOKENS
            can_split = left >= _NUM_BYTE_TOKENS
            pending = pending[can_split]
            next_merge_id = left[can_split]
            left = self._right_parts[next_merge_id]
        return merged

    def _finish(self, last_tokens: memoryview, counts: memoryview, start: int) -> None:
        """Apply the same recurrence to the remaining bytes of one long pre-token in a scalar loop."""
        lengths = self._lengths.data
        right_parts = self._right_parts.data
        for end in range(start, len(last_tokens)):
            next_token = last_tokens[end]
            while next_token != _NONE:
                token = next_token
                next_token = _NONE
                next_merge_id = len(lengths)
                left = (
                    last_tokens[end - lengths[token]]
                    if lengths[token] <= end
                    else _NONE
                )
                while left != _NONE:
                    if (
                        merged := self._merged.get((left, token), next_merge_id)
                    ) < next_merge_id:
                        next_token = merged
                    left, next_merge_id = right_parts[left], left
            last_tokens[end] = token
            counts[end] = (
                counts[end - lengths[token]] + 1 if lengths[token] <= end else 1
            )
