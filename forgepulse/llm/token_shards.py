"""Reader and writer for the two files that make up a token shard.

`NAME.ids` holds the documents' concatenated token ids as little-endian unsigned integers, so a
trainer can memory-map it. `NAME.idx` holds a header and two Elias-Fano sequences: the document
boundaries in that array, and the ascending document ids relative to the first. Documents with a
null id come last.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, bisect_right
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from forgepulse.llm.batches import lengths_to_offsets
from forgepulse.llm.elias_fano import EliasFano

# Header fields: magic bytes, bytes per token id, and the first document id.
_HEADER_FORMAT = "<8sBq"
_MAGIC = b"TOKIDX01"


class ShardWriter:
    """Streams documents, in ascending id order, to the shard at `base_uri` (no extension)."""

    def __init__(self, base_uri: str, id_bytes: int) -> None:
        self._store, self._path = _resolve_filesystem(base_uri)
        self._id_bytes = id_bytes
        self._ids = self._store.open_output_stream(f"{self._path}.ids")
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents given their `lengths` and concatenated `token_ids`."""
        self._ids.write(token_ids.astype(f"<u{self._id_bytes}").tobytes())
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_docs += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Close the token id file and write the index."""
        self._ids.close()
        doc_ids = np.concatenate(self._doc_ids)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        with self._store.open_output_stream(f"{self._path}.idx") as index:
            index.write(struct.pack(_HEADER_FORMAT, _MAGIC, self._id_bytes, first_id))
            index.write(
                EliasFano.encode(
                    lengths_to_offsets(np.concatenate(self._lengths))
                ).to_bytes()
            )
            index.write(
                EliasFano.encode((doc_ids - first_id).view(np.uint64)).to_bytes()
            )


class ShardReader:
    """Provides random access by document position to the shard at `base_uri` (no extension)."""

    def __init__(self, base_uri: str) -> None:
        self._store, self._path = _resolve_filesystem(base_uri)
        with self._store.open_input_stream(f"{self._path}.idx") as index:
            header = index.read(struct.calcsize(_HEADER_FORMAT))
            magic, self._id_bytes, self._first_id = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{base_uri}.idx is not a token index")
            self.boundaries = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def positions(self, doc_id: int) -> range:
        """Return the positions of the documents with this id."""
        relative_id = doc_id - self._first_id
        return range(
            bisect_left(self._doc_ids, relative_id),
            bisect_right(self._doc_ids, relative_id),
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents at positions `[start, stop)`."""
        non_null_stop = min(stop, len(self._doc_ids))
        if non_null_stop <= start:
            return pa.nulls(stop - start, pa.int64())
        ids = self._doc_ids.select(start, non_null_stop).view(np.int64) + self._first_id
        return pa.concat_arrays(
            [pa.array(ids), pa.nulls(stop - non_null_stop, pa.int64())]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at positions `[start, stop)`."""
        begin = self.boundaries[start]
        end = self.boundaries[stop]
        with self._store.open_input_file(f"{self._path}.ids") as ids_file:
            data = ids_file.read_at(
                (end - begin) * self._id_bytes, begin * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", count=end - begin)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"file:/+(.*)", uri):
        return LocalFileSystem(), "/" + unquote(local_match[1])
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
