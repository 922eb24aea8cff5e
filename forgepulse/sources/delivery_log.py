"""A log of the files a job has ingested, used to process each file exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.joins import lookup_join
from forgepulse.sources.filesystem import Location
from forgepulse.sources.stored_table import read_or_empty

log = logging.getLogger(__name__)


class DeliveryLog:
    """Tracks the file names and row counts of raw event deliveries, numbered from 0.

    A delivery is committed by its `recorded` marker, which is written last; the next attempt
    reuses the ID of an uncommitted delivery. A `published` marker tracks the latest delivery in
    the job's output, so a job interrupted between the two knows what is left to publish.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def apply(
        self,
        raw_df: DataFrame,
        write_delivery: Callable[[DataFrame, int], None],
        publish: Callable[[range], None],
    ) -> range:
        """Ingest the new files in `raw_df` and return the delivery IDs published by this call.

        `write_delivery` persists a delivery's rows under its ID, and `publish` updates the job's
        output from stored deliveries. Both must be idempotent, as a restart may call them again.
        """
        self._record(self.unseen(raw_df), write_delivery)
        pending_ids = range(self._marked("published"), self._marked("recorded"))
        if pending_ids:
            publish(pending_ids)
            self._mark("published", pending_ids[-1])
            log.info(
                "applied the new files, as delivery %d of %s",
                pending_ids[-1],
                self.path,
            )
        return pending_ids

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `file_name` is not in any committed delivery."""
        if not self._marked("recorded"):
            return df
        seen_files_df = self.recorded().select("file_name")
        return lookup_join(
            df, seen_files_df, "file_name", seen_files_df.count(), "left_anti"
        )

    def recorded(self) -> DataFrame:
        """Return each committed `file_name` with its row `count` and `delivery` ID."""
        return self._files().filter(F.col("delivery") < self._marked("recorded"))

    def _record(
        self, new_df: DataFrame, write_delivery: Callable[[DataFrame, int], None]
    ) -> None:
        delivery_id = self._marked("recorded")
        row_counts_df = new_df.groupBy("file_name").count()
        row_counts_df.write.mode("overwrite").parquet(
            f"{self.path}/files/delivery={delivery_id}"
        )
        if self._files().filter(F.col("delivery") == delivery_id).isEmpty():
            log.info("every file was applied before; nothing to record")
            return
        write_delivery(new_df, delivery_id)
        self._mark("recorded", delivery_id)

    def _files(self) -> DataFrame:
        schema = "file_name string, count bigint, delivery int"
        return read_or_empty(self.spark, f"{self.path}/files", schema)

    def _mark(self, stage: str, delivery_id: int) -> None:
        Location(self.spark, f"{self.path}/{stage}/{delivery_id}").write_text("")

    def _marked(self, stage: str) -> int:
        """Return the number of deliveries that have reached `stage`."""
        markers = Location(self.spark, f"{self.path}/{stage}").children()
        return max(map(int, markers), default=-1) + 1
