"""Update and read the current rollups under an output root, whichever job last wrote them.

A full rebuild publishes both rollups to `ROOT/parquet`. Incremental deliveries, batch or streaming,
all update the same date-partitioned tables in `ROOT/NAME`. A marker file indicates which is newer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgepulse.jobs.publish import get_incremental_marker, require_published
from forgepulse.operators.cleaning import clean_events
from forgepulse.plans.incremental import IncrementalRollup
from forgepulse.plans.rollups import ROLLUPS, Rollup
from forgepulse.session import run_concurrently
from forgepulse.sources.delivery_log import DeliveryLog
from forgepulse.sources.formats import Roots


class IncrementalRollups:
    """Both date-partitioned rollups, with one log of processed files shared by all jobs.

    Each public method ingests the raw events of unprocessed files and returns the delivery numbers.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.deliveries = DeliveryLog(spark, f"{root}/deliveries")
        self._stored = [IncrementalRollup(spark, root, rollup) for rollup in ROLLUPS]

    def load(self, raw_events: DataFrame) -> range:
        """Rebuild every date partition with events in the new files. Suited to bulk loads."""
        return self._apply(raw_events, IncrementalRollup.rebuild)

    def merge(self, raw_events: DataFrame) -> range:
        """Upsert the rows changed by the new files. Suited to late-arriving files."""
        return self._apply(raw_events, IncrementalRollup.upsert)

    def revise(self, raw_events: DataFrame) -> range:
        """Append the rows changed by the new files. Suited to streaming micro-batches."""
        return self._apply(raw_events, IncrementalRollup.revise)

    def _apply(
        self, raw_events: DataFrame, update: Callable[[IncrementalRollup, range], None]
    ) -> range:
        def save_state(new_events: DataFrame, delivery_no: int) -> None:
            events = clean_events(new_events)
            self._for_both(
                lambda table: table.remember(table.rollup.shares(events), delivery_no)
            )

        def publish(pending_deliveries: range) -> None:
            self._for_both(lambda table: update(table, pending_deliveries))
            get_incremental_marker(self.spark, self.root).write_text("")

        return self.deliveries.apply(raw_events, save_state, publish)

    def _for_both(self, action: Callable[[IncrementalRollup], None]) -> None:
        run_concurrently(self.spark, action, self._stored)


def read_current_rollup(spark: SparkSession, root: Roots, rollup: Rollup) -> DataFrame:
    """Read a rollup's latest version under `root`; raise `RollupUnavailable` if no job has run."""
    if isinstance(root, str) and get_incremental_marker(spark, root).exists():
        return IncrementalRollup(spark, root, rollup).read()
    return require_published(spark, root, rollup)
