"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def timestamp_folder_name() -> str:
    """Return the current UTC timestamp as a folder name that sorts chronologically."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


def new_run_partition(table_path: str) -> str:
    """Return a new `run=TIME` partition path, so a report never overwrites earlier runs."""
    return f"{table_path}/run={timestamp_folder_name()}"


class Location:
    """A file or folder path on a Hadoop filesystem. The path need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI, as Spark reports it for scanned files."""
        qualified_path = self._store.makeQualified(self._path).toString()
        return self._jvm.org.apache.hadoop.fs.Path(qualified_path).toUri().toString()

    def children(self) -> list[str]:
        """List file and subfolder names non-recursively; empty if the folder is missing."""
        return [entry.getPath().getName() for entry in self._entries()]

    def file_sizes(self) -> dict[str, int]:
        """Map top-level file names to sizes in bytes; empty if the folder is missing."""
        files = (entry for entry in self._entries() if entry.isFile())
        return {entry.getPath().getName(): entry.getLen() for entry in files}

    def make_folder(self) -> None:
        """Create this folder and its parents if they don't exist."""
        self._store.mkdirs(self._path)

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target`, which may be on another filesystem."""
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._store, self._path, target._store, target._path, False, self._settings
        )

    def move_to(self, target: Location) -> None:
        """Move this file or folder within its filesystem. `target` must not exist."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it is missing."""
        if not self.exists():
            return ""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._store.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _entries(self) -> Iterator:
        return iter(self._store.listStatus(self._path) if self.exists() else ())


class ManagedFolder(Location):
    """A new, uniquely named folder under `parent`. The library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._store.deleteOnExit(self._path)
