"""Apply late-arriving hourly files to stored rollups by full refresh, upsert or backfill.

Each strategy skips already processed files and is safe to rerun after an interruption at any point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.jobs.publish import publish_rollups
from forgepulse.operators.cleaning import CLEAN_SCHEMA, clean_events
from forgepulse.plans.incremental import IncrementalRollup
from forgepulse.plans.rollups import Rollup, compute_rollups
from forgepulse.sources.delivery_log import DeliveryLog
from forgepulse.sources.formats import ALL_FORMATS, OutputFormat
from forgepulse.sources.raw_folder import RawFolder, exclude_corrupt_files
from forgepulse.sources.scratch import materialize
from forgepulse.sources.stored_table import read_or_empty


class FullRefresh:
    """Stores cleaned events from new files under `root` and republishes both rollups in full."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Sequence[OutputFormat] = ALL_FORMATS,
    ) -> None:
        self.spark = spark
        self.root = root
        self.formats = formats
        self.deliveries = DeliveryLog(spark, f"{root}/landed")
        self._events = f"{root}/landed/events"

    def refresh(self, raw_events: DataFrame) -> range:
        """Rebuild from all landed events if there are new files; return the applied deliveries."""
        return self.deliveries.apply(raw_events, self._land, self._publish)

    def _land(self, raw_events: DataFrame, delivery_no: int) -> None:
        clean_events(raw_events).write.mode("overwrite").parquet(
            f"{self._events}/delivery={delivery_no}"
        )

    def _publish(self, pending_deliveries: range) -> None:
        events = read_or_empty(
            self.spark, self._events, f"{CLEAN_SCHEMA}, delivery int"
        )
        publish_rollups(
            compute_rollups(events.filter(F.col("delivery") < pending_deliveries.stop)),
            self.root,
            self.formats,
        )


class LateFileUpdate:
    """Incrementally updates one date-partitioned rollup under `root` from new files."""

    def __init__(self, spark: SparkSession, root: str, rollup: Rollup) -> None:
        self.stored = IncrementalRollup(spark, root, rollup)
        self.deliveries = DeliveryLog(spark, f"{root}/{rollup.name}_deliveries")

    def merge(self, raw_events: DataFrame) -> range:
        """Upsert the rows changed by new files; return the applied deliveries."""
        return self.deliveries.apply(raw_events, self._remember, self.stored.upsert)

    def backfill(self, raw_events: DataFrame) -> range:
        """Rebuild the date partitions with events in new files; return the applied deliveries."""
        return self.deliveries.apply(raw_events, self._remember, self.stored.rebuild)

    def _remember(self, raw_events: DataFrame, delivery_no: int) -> None:
        self.stored.remember(
            self.stored.rollup.shares(clean_events(raw_events)), delivery_no
        )


def filter_unprocessed_files(folder: RawFolder, delivery_log: DeliveryLog) -> RawFolder:
    """Restrict the folder to files not yet recorded in the delivery log."""
    return folder.just(
        {row.file_name for row in delivery_log.unseen(folder.listing()).collect()}
    )


def read_new_events(
    folder: RawFolder, delivery_log: DeliveryLog, broken_list: str | None = None
) -> DataFrame:
    """Read raw events from unprocessed files, parsing them once. No other file is opened.

    If `broken_list` is set, corrupt files are recorded there and left for a later run.
    """
    new_files, _ = exclude_corrupt_files(
        filter_unprocessed_files(folder, delivery_log), broken_list
    )
    return materialize(new_files.events(), "new-events")
