"""Streaming jobs that append events to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.operators.cleaning import CLEAN_SCHEMA, clean_events, deduplicate_events
from forgepulse.operators.joins import filter_by_keys, null_safe_join
from forgepulse.periods import collect_distinct_dates, on_dates
from forgepulse.sources.batch_log import BatchLog
from forgepulse.sources.scratch import ScratchTable
from forgepulse.sources.stored_table import read_or_empty
from forgepulse.streaming.job import StreamJob, append_to, for_each_batch


class IngestEvents(StreamJob):
    """Append cleaned events, with their source file name, to the `events` table."""

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "events": append_to(
                clean_events(raw_df, "file_name"), f"{self.folder}/events"
            )
        }

    def result(self) -> DataFrame:
        schema = f"file_name string, {CLEAN_SCHEMA}"
        return read_or_empty(self.spark, f"{self.folder}/events", schema)


class DeduplicateEvents(StreamJob):
    """Append cleaned events to `events`, dropping duplicates no matter how late they arrive.

    Duplicates match on `event_id` and every cleaned column; rows with a null ID are always kept.
    Since the key includes the date, the output table is the only state needed: each batch is
    anti-joined against the events stored for its dates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._passed = BatchLog(
            spark, f"{folder}/events", f"event_id bigint, {CLEAN_SCHEMA}"
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "events": for_each_batch(clean_events(raw_df, "event_id"), self._append)
        }

    def result(self) -> DataFrame:
        return self._passed.read().drop("batch")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._passed.write(deduplicate_events(batch_df), batch_id)
            return
        with ScratchTable(batch_df, "arrived-events") as df:
            prior_df = self._passed.look_back(
                on_dates(collect_distinct_dates(df)), before=batch_id
            )
            seen_df = filter_by_keys(
                prior_df.filter("event_id IS NOT NULL"), df, df.columns
            )
            new_df = null_safe_join(
                deduplicate_events(df), seen_df, df.columns, "left_anti"
            )
            self._passed.write(new_df, batch_id)
