"""Persistent state for the event batches that a job has ingested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.joins import filter_by_keys
from forgepulse.periods import collect_distinct_dates, on_dates
from forgepulse.sources.stored_table import read_partitions, read_or_empty


def just(batch_id: int) -> range:
    """Return a range containing only `batch_id`."""
    return range(batch_id, batch_id + 1)


class BatchLog:
    """A table of rows with a `date` column, partitioned by batch id starting at 0.

    Writes are idempotent: replaying a batch overwrites its partition. Lookbacks scan only the data
    for the requested dates: an index at `PATH_dates` maps dates to batches, and rows within a
    batch are sorted by date to enable Parquet data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, batch bigint"

    def write(self, df: DataFrame, batch_id: int, *secondary_sort_columns: str) -> None:
        """Write a batch sorted by date and index its dates, overwriting any previous attempt."""
        sorted_df = df.sortWithinPartitions("date", *secondary_sort_columns)
        sorted_df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        dates = self.read([batch_id]).select("date").distinct()
        dates.write.mode("overwrite").parquet(f"{self.path}_dates/batch={batch_id}")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` column."""
        if batch_ids is None:
            return read_or_empty(self.spark, self.path, self._schema)
        return read_partitions(
            self.spark, self.path, self._schema, [f"batch={n}" for n in batch_ids]
        )

    def touched_by(self, batch_ids: range) -> Column:
        """Return a predicate matching the dates present in the given batches."""
        entries = self._index().filter(
            F.col("batch").between(batch_ids.start, batch_ids.stop - 1)
        )
        return on_dates(collect_distinct_dates(entries))

    def look_back(self, date_filter: Column, before: int) -> DataFrame:
        """Read the rows matching `date_filter` from batches with an id less than `before`."""
        batch_ids = (
            self._index()
            .filter(date_filter & (F.col("batch") < before))
            .select("batch")
            .distinct()
        )
        return self.read(batch_id for (batch_id,) in batch_ids.collect()).filter(
            date_filter
        )

    def history(self, batch_ids: range, *keys: str) -> DataFrame:
        """Read the given batches, plus earlier rows that match them on date and `keys`."""
        if batch_ids.start == 0:
            return self.read(batch_ids)
        df = self.look_back(self.touched_by(batch_ids), before=batch_ids.stop)
        return filter_by_keys(df, self.read(batch_ids), ["date", *keys]) if keys else df

    def _index(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.path}_dates", "date date, batch bigint"
        )
