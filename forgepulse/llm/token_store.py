"""Binary storage for a tokenized corpus: shards in ascending `doc_id` order, plus a manifest.

Each task attempt writes shards under unique names, and Spark commits manifest rows only for
successful attempts. A lost executor can leave orphaned files, but never corrupts the store.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm.batches import rebatch_by_size
from forgepulse.llm.encoding import Encoder
from forgepulse.llm.expressions import document_id, text_or_empty
from forgepulse.llm.token_shards import ShardReader, ShardWriter
from forgepulse.llm.working import checkpoint_to_scratch, with_prefix_sums
from forgepulse.session import get_parallelism
from forgepulse.sources.filesystem import Location

# Batch sizes: bytes of text when encoding, and token ids when reading.
BATCH_BYTES = 4 << 20
BATCH_TOKENS = 1 << 20

# A shard's index is built in memory, so the number of documents per shard is also capped.
MAX_DOCS_PER_SHARD = 1 << 19

MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, start long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Encode every document, append `end_id`, and write shards of about `shard_tokens` ids.

    An empty or null text is encoded as just `end_id`. Duplicate rows are preserved, rows that
    share an id are ordered deterministically, and null ids come last. An empty table produces a
    store with no shards. `folder` must be on a filesystem that both Spark and Arrow can access
    from every executor. Raises `FileExistsError` if it already contains a manifest.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    shard_folder = Location(spark, f"{folder}/shards")
    shard_folder.make_folder()
    shards_uri = shard_folder.uri()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_size(batches, "text", BATCH_BYTES)
        encoder = None
        for shard_index, first_batch in enumerate(batches):
            encoder = encoder or Encoder(tokenizer_json)
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            shard = ShardWriter(f"{shards_uri}/{name}", id_bytes)
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.encode(batch["text"])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                shard.append(batch["doc_id"], np.diff(offsets) + 1, terminated_ids)
                if shard.n_tokens >= shard_tokens or shard.n_docs >= MAX_DOCS_PER_SHARD:
                    break
            shard.finish()
            yield pa.record_batch(
                {
                    "shard": [name],
                    "n_docs": [shard.n_docs],
                    "n_tokens": [shard.n_tokens],
                }
            )

    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(
        write_shards, "shard string, n_docs long, n_tokens long"
    )
    with checkpoint_to_scratch(shards, "token-shards") as written_shards:
        manifest = with_prefix_sums(
            written_shards, [], ["shard"], start=F.col("n_tokens")
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's name, document count, token count and global token offset (`start`)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    shards_uri = Location(spark, f"{folder}/shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                ShardReader(f"{shards_uri}/{entry['shard']}"), entry["start"]
            )

    shards = read_manifest(spark, folder).repartition(get_parallelism(spark), "shard")
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return shards.mapInArrow(read_shards, schema)


def _iter_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(shard):
        target_offset = shard.boundaries[start] + BATCH_TOKENS
        stop = bisect_left(shard.boundaries, target_offset, start + 1, len(shard))
        boundaries = shard.boundaries.select(start, stop + 1).astype(np.int64)
        offsets = pa.py_buffer(4 * (boundaries - boundaries[0]))
        data = pa.py_buffer(shard.tokens(start, stop).astype("<u4"))
        ids = pa.Array.from_buffers(
            pa.large_binary(), stop - start, [None, offsets, data]
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(start, stop),
                "start": shard_start + boundaries[:-1],
                "n_tokens": np.diff(boundaries),
                "token_ids": ids.cast(pa.binary()),
            }
        )
        start = stop
