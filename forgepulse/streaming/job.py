"""Base class and helpers for starting, running and resuming streaming jobs.

Archive files can arrive weeks late and every event must still be counted, so no job sets a
watermark and state never expires. Spark's state store therefore holds only state bounded by the
number of calendar periods. State that grows with event volume is kept in a `BatchLog` on shared
storage. Each micro-batch scans only the affected dates, shuffles only the rows matching its keys,
and writes only the changed rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.session import temporary_settings
from forgepulse.sources.stored_table import StoredTable


class StreamJob(ABC):
    """Base class for jobs that turn a stream of raw events into stored tables.

    Tables and checkpoints are stored under `folder`. A job restarted on the same folder resumes
    without losing or double-counting events; batch boundaries and arrival order never change its
    result. `settings` apply to the job's own queries only.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start and keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def single_folder_table(self, name: str, schema: str) -> StoredTable:
        """Return an unpartitioned table under the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, by_date=False)

    def carried_over(
        self, name: str, schema: str, batch_id: int
    ) -> tuple[DataFrame, StoredTable]:
        """Return the previous batch's state and the table to write this batch's state to.

        Intended for small state. Batches alternate between two tables, so a replay starts from
        the same state as its first attempt.
        """
        tables = [self.single_folder_table(f"{name}_{i}", schema) for i in range(2)]
        previous_table = tables[(batch_id - 1) % 2]
        current_table = tables[batch_id % 2]
        return previous_table.read(), current_table

    def start(
        self, raw_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval`, or with `availableNow` if it is unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(self.spark, self.settings):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(raw_df).items()
            ]

    def run(
        self,
        raw_df: DataFrame,
        interval: str | None = None,
        chore: Callable[[], object] | None = None,
    ) -> None:
        """Start the job and await termination. If one of its queries fails, all are stopped.

        The optional `chore` callback is invoked about once a minute while the job runs.
        """
        queries = self.start(raw_df, interval)
        try:
            for poll_count in count(1):
                if all([query.awaitTermination(timeout=1) for query in queries]):
                    break
                if chore and poll_count % 60 == 0:
                    chore()
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.run(raw_df)
        return self.result()


def append_to(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for a Parquet file sink, whose metadata log makes appends exactly-once."""
    return df.writeStream.format("parquet").option("path", path)


def for_each_batch(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each batch's new or updated rows and its ID.

    `batch_fn` must be idempotent, because the last batch may be replayed after a restart.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming queries disable adaptive query execution, which the batch logic relies on.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            batch_fn(batch_df, batch_id)

    return df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
