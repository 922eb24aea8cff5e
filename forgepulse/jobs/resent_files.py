"""Recompute rollups when an hourly file is redelivered with more rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.cleaning import CLEAN_SCHEMA, clean_events
from forgepulse.operators.joins import lookup_join, filter_by_keys
from forgepulse.periods import collect_distinct_dates, on_dates
from forgepulse.plans.rollups import ROLLUPS, Rollup, computed_together
from forgepulse.session import run_concurrently
from forgepulse.sources.batch_log import BatchLog
from forgepulse.sources.delivery_log import DeliveryLog
from forgepulse.sources.scratch import ScratchTable
from forgepulse.sources.stored_table import StoredTable, read_or_empty


class _FileVersionLog(DeliveryLog):
    """Delivery log that reprocesses a file when a new version has more rows than the stored one."""

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of each file's largest version, if larger than the stored version.

        Ties on row count go to the earliest delivery.
        """
        stored_counts = (
            self.recorded().groupBy("file_name").agg(F.max("count").alias("held_rows"))
        )
        largest_delivery = F.min_by(
            "delivery_no", F.struct(-F.col("count"), "delivery_no")
        )
        larger_versions = (
            df.groupBy("file_name", "delivery_no")
            .count()
            .groupBy("file_name")
            .agg(F.max("count").alias("most_rows"), largest_delivery.alias("fullest"))
            .join(stored_counts, "file_name", "left")
            .filter(F.col("most_rows") > F.zeroifnull("held_rows"))
        )
        selected = ScratchTable(
            larger_versions.select("file_name", "fullest"), "fuller-copies"
        )
        joined = lookup_join(df, selected.rows, "file_name", selected.size)
        return joined.filter("delivery_no = fullest")


class ReplaceableRollups:
    """Maintains both rollups over the largest version of each file, stored by date under `root`.

    Events cannot be retracted from aggregates alone, so the cleaned events of every accepted
    version are retained. Replacing a file recomputes only the dates on which any of its versions
    has events.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.tables = {
            r: StoredTable(spark, f"{root}/{r.name}", r.schema) for r in ROLLUPS
        }
        self._copies = _FileVersionLog(spark, f"{root}/copies")
        self._events = BatchLog(
            spark, f"{root}/copies/events", f"file_name string, {CLEAN_SCHEMA}"
        )
        self._file_dates = f"{root}/copies/file_dates"

    def apply(self, raw: DataFrame) -> range:
        """Ingest new files and larger file versions from `raw`. Safe to rerun if interrupted.

        If `raw` has a `delivery_no` column, it may contain multiple versions of a file.
        """
        versioned = (
            raw
            if "delivery_no" in raw.columns
            else raw.withColumn("delivery_no", F.lit(0))
        )
        return self._copies.apply(versioned, self._keep, self._recompute)

    def read(self) -> dict[Rollup, DataFrame]:
        """Read both rollups from storage."""
        return {rollup: table.read() for rollup, table in self.tables.items()}

    def _keep(self, raw: DataFrame, batch_id: int) -> None:
        self._events.write(clean_events(raw, "file_name"), batch_id)
        dates = self._events.read([batch_id]).select("file_name", "date").distinct()
        dates.write.mode("overwrite").parquet(f"{self._file_dates}/delivery={batch_id}")

    def _recompute(self, pending: range) -> None:
        latest = (
            self._copies.recorded()
            .groupBy("file_name")
            .agg(F.max("delivery").alias("batch"))
        )
        file_dates = read_or_empty(
            self.spark, self._file_dates, "file_name string, date date"
        )
        updated_files = latest.filter(F.col("batch") >= pending.start)
        dates = collect_distinct_dates(
            file_dates.join(updated_files, "file_name", "left_semi")
        )
        events = self._events.look_back(on_dates(dates), before=pending.stop)
        latest = latest.withColumn("batch", F.col("batch").cast("long"))
        with computed_together(
            filter_by_keys(events, latest, ["file_name", "batch"])
        ) as results:
            tables = self.tables
            run_concurrently(
                self.spark,
                lambda r: tables[r].replace_dates(results[r], dates),
                ROLLUPS,
            )
