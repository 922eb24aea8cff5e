"""Distributed integrity check for gzip files."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from forgepulse.session import get_parallelism

_CHUNK_BYTES = 1 << 20


def find_corrupt_gzip_files(df: DataFrame, folder_uri: str) -> DataFrame:
    """Return the `file_name` and `problem` of each empty, truncated or corrupt file listed in `df`.

    Storage access errors fail the task instead, so valid files are never reported as corrupt.
    """

    def check_file(fs: FileSystem, path: str) -> str | None:
        if fs.get_file_info(path).size == 0:
            return "the file is empty"
        with fs.open_input_stream(path, compression=None) as stream, gzip.open(
            stream
        ) as gzip_file:
            try:
                while gzip_file.read(_CHUNK_BYTES):
                    continue
            except (EOFError, gzip.BadGzipFile, zlib.error) as error:
                return str(error)
        return None

    def check_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
        for batch in batches:
            paths = (f"{folder}/{name}" for name in batch["file_name"])
            yield batch.assign(problem=[check_file(fs, path) for path in paths])

    names_df = df.select("file_name").repartition(
        get_parallelism(df.sparkSession), "file_name"
    )
    return names_df.mapInPandas(
        check_partition, "file_name string, problem string"
    ).dropna()
