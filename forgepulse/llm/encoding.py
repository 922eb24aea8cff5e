"""Batch encoding of text to token ids with the `tokenizers` library."""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forgepulse.llm.pretokens import PreTokenizer, byte_level_alphabet, is_byte_level

# Size limit for the cache of pre-tokens and their ids. The cache is cleared when it exceeds this.
CACHE_BYTES = 16 << 20


class Encoder:
    """Encodes text like `tokenizers`, without adding special tokens, truncating or padding.

    For byte-level tokenizers, ids are cached so the model runs once per distinct pre-token rather
    than once per occurrence. This produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._splitter = PreTokenizer(config) if is_byte_level(config) else None
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = byte_level_alphabet()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offsets into them."""
        if self._splitter is None:
            ids = _to_arrow_id_lists(map(self._text_ids, texts.to_pylist()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        split = self._splitter.split(texts)
        ids = self._recall(split.between(split.edges))
        first_pretokens = np.searchsorted(split.edges, split.text_edges)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_pretokens]

    def _recall(self, pretokens: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, pretokens]).dictionary_encode()
        self._known = encoded.dictionary
        cache_misses = (
            self._known[n_cached:]
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        new_ids = _to_arrow_id_lists(map(self._pretoken_ids, cache_misses))
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pretoken_ids(self, pretoken: bytes) -> list[int]:
        if pretoken in self._added:
            return [self._added[pretoken]]
        byte_level_text, _ = codecs.charmap_decode(pretoken, None, self._spellings)
        return [token.id for token in self._tokenize(byte_level_text)]


def _to_arrow_id_lists(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(
        np.array(offsets, np.int64), np.array(ids, np.uint32)
    )
