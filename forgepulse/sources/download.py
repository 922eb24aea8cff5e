"""Distributed download of files from the archive host to shared storage."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

TIMEOUT_SECONDS = 60


def download_files(
    files_df: DataFrame, base_url: str, folder_uri: str, connections: int
) -> DataFrame:
    """Download each `file_name` to `folder_uri`; the returned `error` is null on success.

    File names are split into `connections` partitions to limit the load on the host. A retried
    task skips files that were already downloaded.
    """

    def download_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
        fs.create_dir(folder)
        for batch in batches:
            errors = [
                fetch_file(f"{base_url.rstrip('/')}/{name}", fs, f"{folder}/{name}")
                for name in batch["file_name"]
            ]
            yield batch.assign(error=errors)

    names_df = files_df.select("file_name").repartition(connections, "file_name")
    return names_df.mapInPandas(download_partition, "file_name string, error string")


def fetch_file(url: str, fs: FileSystem, target_path: str) -> str | None:
    """Download a file unless it exists; return an error message on failure, otherwise None.

    The data goes to a temporary file, which is renamed to `target_path` only when complete.
    """
    if fs.get_file_info(target_path).is_file:
        return None
    temp_path = f"{target_path}.{uuid.uuid4().hex}.part"
    try:
        with (
            urlopen(url, timeout=TIMEOUT_SECONDS) as response,
            fs.open_output_stream(temp_path) as out,
        ):
            shutil.copyfileobj(response, out)
            content_length = response.headers.get("Content-Length", "")
            if content_length.isdigit() and out.tell() != int(content_length):
                raise OSError(f"received {out.tell()} of {content_length} bytes")
        fs.move(temp_path, target_path)
    except (OSError, HTTPException) as error:
        if fs.get_file_info(temp_path).type != FileType.NotFound:
            fs.delete_file(temp_path)
        return f"{type(error).__name__}: {error}"
    return None
