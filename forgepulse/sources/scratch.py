"""Temporary tables in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs and give the planner accurate
size statistics. They are deleted when the application exits.
"""

from __future__ import annotations

import atexit
import tempfile
from functools import cache, cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchTable:
    """A DataFrame materialized once to shared storage.

    As a context manager, it returns the materialized DataFrame and deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, prefix: str) -> None:
        spark = rows.sparkSession
        self._folder = _new_folder(spark, prefix)
        rows.write.mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def discard(self) -> None:
        """Free the storage early; `rows` can't be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `rows` to shared storage and return a DataFrame that reads them back."""
    return ScratchTable(rows, prefix).rows


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return _new_folder(spark, prefix).path


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="forgepulse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()


def _new_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_root(spark), prefix)
    folder.remove_at_exit()
    return folder
