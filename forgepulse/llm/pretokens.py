"""Batched pre-tokenization for byte-level BPE tokenizers.

Tokens never cross pre-token boundaries, and most pre-tokens in a batch are duplicates. Processing
only the distinct ones keeps counting and encoding cheap.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from forgepulse.llm.batches import flatten_bytes, concat_ranges

# English contractions that the byte-level split pattern treats as single pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _SPACE = range(5)


def is_byte_level(config: dict) -> bool:
    """Check whether a tokenizer config uses the plain byte-level split implemented here."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )


def byte_level_alphabet() -> str:
    """Return each byte's vocabulary character: itself if printable, else the next placeholder."""
    alphabet = sorted(ByteLevel.alphabet())
    placeholders = (char for char in alphabet if ord(char) >= 256)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    )


@dataclass(frozen=True)
class PreTokenizedTexts:
    """A batch of concatenated texts split into pre-tokens. Positions are code point offsets."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_edges: np.ndarray
    edges: np.ndarray
    # Start and end positions of special tokens, each of which is a single pre-token.
    specials: np.ndarray
    # End positions of prefixes that split differently on their own than within the full text.
    unsettled: np.ndarray

    def between(self, boundaries: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive `boundaries`, which must be ascending."""
        offsets = pa.py_buffer(self.byte_offsets[boundaries])
        data = pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(boundaries) - 1, offsets, data)


class PreTokenizer:
    """Byte-level pre-tokenizer built from a parsed tokenizer config."""

    def __init__(self, config: dict) -> None:
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = (
            re.compile("|".join(map(re.escape, added_tokens))) if added_tokens else None
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> PreTokenizedTexts:
        """Split `texts` into pre-tokens. The input must not contain nulls."""
        data, text_offsets = flatten_bytes(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_boundaries = np.searchsorted(byte_offsets, text_offsets)
        joined_text = data.tobytes().decode()
        special_matches = self._special.finditer(joined_text) if self._special else ()
        special_spans = np.array(
            [match.span() for match in special_matches], np.int64
        ).reshape(-1, 2)
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_classes = self._classify(code_points)

        # Split rules never cross a hard boundary: the start or end of a text or special token.
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_boundaries] = is_hard_boundary[special_spans] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run; a space attaches to the next pre-token.
        is_space = char_classes == _SPACE
        last_space_idx = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        unstable_ends = [last_space_idx[~is_boundary[last_space_idx]] + 1]
        is_boundary[last_space_idx], is_boundary[last_space_idx + 1] = (
            True,
            code_points[last_space_idx] != ord(" "),
        )

        apostrophe_idx = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophe_idx
            for offset, char in enumerate(contraction[1:], 1):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(char)]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
            unstable_ends += [starts + offset for offset in range(2, len(contraction))]

        special_interior_idx = concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
        is_boundary[special_interior_idx] = False
        all_unstable_ends = np.concatenate([*unstable_ends, special_interior_idx])
        return PreTokenizedTexts(
            data,
            byte_offsets,
            text_boundaries,
            np.flatnonzero(is_boundary),
            special_spans,
            all_unstable_ends,
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing `tokenizers` on cache misses to match its Unicode version."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        char_classes = self._kinds.take(code_points)
        unseen_idx = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.flatnonzero(np.bincount(code_points[unseen_idx])):
            self._kinds[code_point] = _SPACE
            for char_class, probe_char in (
                (_LETTER, "a"),
                (_DIGIT, "1"),
                (_SYMBOL, "!"),
            ):
                if (
                    len(pre_tokenizer.pre_tokenize_str(probe_char + chr(code_point)))
                    == 1
                ):
                    self._kinds[code_point] = char_class
        char_classes[unseen_idx] = self._kinds[code_points[unseen_idx]]
        return char_classes
