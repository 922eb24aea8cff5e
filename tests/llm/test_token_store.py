"""Round-trip tests for Elias-Fano encoding and the token store."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgepulse.llm import token_store
from forgepulse.llm.elias_fano import EliasFano
from forgepulse.llm.queries import read_corpus_table, token_ids
from forgepulse.llm.token_shards import ShardReader
from forgepulse.llm.token_store import (
    read_manifest,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import normalize_rows, rows

END_TOKEN_ID = 2


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
@settings(deadline=None)
def test_elias_fano_serialization_round_trips(values):
    assert (
        list(EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))) == values
    )


def test_select_spans_sample_boundaries_and_encoded_size_is_near_optimal():
    values = np.random.default_rng(1).integers(1, 2048, 10_000).cumsum()
    encoded = EliasFano.encode(values)
    for start, stop in ((0, 10_000), (255, 257), (256, 512), (9_999, 10_000)):
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < np.log2(1024) + 2.2


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, vocabulary, library_ids, no_coalescing, monkeypatch
):
    monkeypatch.setattr(token_store, "BATCH_BYTES", 500)
    monkeypatch.setattr(token_store, "BATCH_TOKENS", 100)
    boundary_docs = [(-(2**63), "least <|endoftext|>"), (2**63 - 1, "greatest")]
    docs = [
        *((n * 7 % 60, generate_text(n, 20)) for n in range(60)),
        *edge_case_rows(),
        *boundary_docs,
    ]
    store_dir = str(tmp_path / "a store")
    write_token_store(
        make_documents(spark, docs),
        store_dir,
        vocabulary,
        END_TOKEN_ID,
        shard_tokens=400,
    )

    stored = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    expected = normalize_rows(
        (doc_id, pack_token_ids([*library_ids(text), END_TOKEN_ID]))
        for doc_id, text in docs
    )
    assert (
        normalize_rows((row.doc_id, bytes(row.token_ids)) for row in stored) == expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert read_manifest(spark, store_dir).count() > 6


def test_shard_is_flat_array_with_random_access(
    spark, tmp_path, vocabulary, library_ids
):
    docs = [(5, "five"), (9, "nine nine"), (9, "nine nine"), (3, None)]
    write_token_store(
        make_documents(spark, docs), str(tmp_path), vocabulary, END_TOKEN_ID
    )
    (ids_file,) = tmp_path.glob("shards/*.ids")
    doc9_tokens = [*library_ids("nine nine"), END_TOKEN_ID]
    assert np.fromfile(ids_file, "<u2").tolist() == [
        END_TOKEN_ID,
        *library_ids("five"),
        END_TOKEN_ID,
        *doc9_tokens,
        *doc9_tokens,
    ]
    shard = ShardReader(ids_file.with_suffix("").as_uri())
    assert (shard.positions(9), len(shard.positions(4))) == (range(2, 4), 0)
    assert shard.tokens(3, 4).tolist() == doc9_tokens

    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "shards/00000000-000000-unfinished.ids").write_bytes(b"\1")
    assert read_token_store(spark, str(tmp_path)).count() == 4
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, docs), str(tmp_path), vocabulary, END_TOKEN_ID
        )


def test_supports_other_tokenizers_and_32_bit_token_ids(spark, tmp_path, vocabulary):
    tokenizer_path = str(Path(vocabulary).with_name("word_bpe_49k.json"))
    docs = [(1, "Mixed  Case, it's"), (2, ""), (3, generate_text(1, 30, "bb"))]
    write_token_store(
        make_documents(spark, docs), str(tmp_path), tokenizer_path, end_id=70_000
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (n, pack_token_ids([*encode(t, add_special_tokens=False).ids, 70_000]))
        for n, t in docs
    ]
    assert (
        rows(read_token_store(spark, str(tmp_path)).select("doc_id", "token_ids"))
        == expected
    )


def test_empty_input_writes_empty_store(spark, tmp_path, vocabulary):
    write_token_store(
        make_documents(spark, []), str(tmp_path), vocabulary, END_TOKEN_ID
    )
    assert rows(read_token_store(spark, str(tmp_path))) == []


def test_query_returns_offsets_and_checksums(spark, small, library_ids):
    expected, offset = [], 0
    for doc_id, text in rows(read_corpus_table(spark, small).select("doc_id", "text")):
        ids = [*library_ids(text), END_TOKEN_ID]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert rows(token_ids(spark, small)) == expected
