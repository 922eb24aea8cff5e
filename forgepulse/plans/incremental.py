"""Incremental maintenance of a stored rollup from sequentially numbered event batches."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.operators.joins import null_safe_join
from forgepulse.periods import collect_distinct_dates
from forgepulse.plans.rollups import COUNTERPART, Rollup
from forgepulse.sources.batch_log import BatchLog
from forgepulse.sources.filesystem import Location
from forgepulse.sources.revised_table import MergeOnReadTable
from forgepulse.sources.stored_table import StoredTable, read_or_empty, apply_changes


def compute_increments(rollup: Rollup, partials: BatchLog, batches: range) -> DataFrame:
    """Compute the metric increments that `batches` add to the rollup, per key and counterpart.

    Rows from earlier batches are shuffled only if they have a matching key and counterpart.
    """
    if batches == range(1):
        return partials.read(batches).drop("batch")
    is_prior_batch = F.col("batch") < batches.start
    increments = (
        (m.merged() - m.merged(is_prior_batch)).alias(m.name) for m in rollup.metrics
    )
    history = partials.history(batches, *rollup.entity, COUNTERPART)
    return history.groupBy(*rollup.keys, COUNTERPART).agg(*increments)


class IncrementalRollup:
    """A rollup stored in `ROOT/NAME`, partitioned by date.

    Daily distinct counts are not additive across batches, so partial aggregates are kept in
    `NAME_partials`. Any row can be recomputed from them without rereading the raw events, which
    also makes every step idempotent. The rows changed by each upsert are written to `NAME_changes`
    as a change feed for downstream tables.
    """

    def __init__(self, spark: SparkSession, root: str, rollup: Rollup) -> None:
        self.rollup = rollup
        self.table = StoredTable(spark, f"{root}/{rollup.name}", rollup.schema)
        self._revised = MergeOnReadTable(self.table, rollup.keys)
        self._partials = BatchLog(
            spark, f"{self.table.path}_partials", rollup.partials_schema
        )

    def read(self) -> DataFrame:
        """Read the current rows, including revisions not yet compacted into `table`."""
        return self._revised.read()

    def remember(self, contributions: DataFrame, batch_id: int) -> None:
        """Store a batch's partial aggregates, given the output of `Rollup.shares` on its events."""
        self._partials.write(self.rollup.merge(contributions), batch_id)

    def revise(self, batches: range) -> None:
        """Append the rows changed by the stored `batches`. Suited to many small batches."""
        if batches.start == 0 or self._begun(batches).exists():
            self.rebuild(batches)
            return
        self._revised.fold(before=batches.start)
        rollup, partials = self.rollup, self._partials
        lookup_args = partials.touched_by(batches), partials.read(batches)
        existing_df = self._revised.look_up(
            *lookup_args, by=rollup.keys, before=batches.start
        )
        increments = compute_increments(rollup, partials, batches).withColumn(
            "gain", rollup.activity()
        )
        merged_df = (
            increments.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*rollup.keys)
            .agg(
                *sum_columns([*rollup.metric_names, "gain"]),
                F.every(F.isnotnull("gain")).alias("new"),
            )
        )
        self._revised.revise(
            merged_df.filter("new OR gain > 0").drop("new", "gain"), batches.start
        )

    def upsert(self, batches: range) -> None:
        """Upsert the rows changed by the stored `batches`, writing each date partition once."""
        if batches.start:
            self._compare(batches).write.mode("overwrite").parquet(
                self._changes_path(batches)
            )
        if batches.start == 0 or self._begun(batches).exists():
            self.rebuild(batches)
            return
        self._begin(batches)
        changes = self.changes(batches).drop("change_kind")
        existing_df = self.table.read_dates(collect_distinct_dates(changes))
        self.table.overwrite_dates(
            apply_changes(existing_df, changes, self.rollup.keys)
        )

    def rebuild(self, batches: range) -> None:
        """Recompute and overwrite the date partitions in which the stored `batches` have events."""
        self._begin(batches)
        partials = self._partials.history(batches)
        merged_df = self.rollup.merge(partials) if batches.stop > 1 else partials
        self.table.overwrite_dates(self.rollup.finish(merged_df))

    def changes(self, batches: range) -> DataFrame:
        """Return the rows upserted for `batches`, with `change_kind` 'inserted' or 'updated'."""
        if batches.start == 0:
            return self._compare(batches)
        schema = f"{self.rollup.schema}, change_kind string"
        return read_or_empty(self.table.spark, self._changes_path(batches), schema)

    def read_with_change_kind(self, batches: range) -> DataFrame:
        """Read the table, labelling rows as 'inserted', 'updated' or 'unchanged' by `batches`."""
        change_kinds = self.changes(batches).select(*self.rollup.keys, "change_kind")
        labelled_df = null_safe_join(
            self.read(), change_kinds, self.rollup.keys, "left"
        )
        return labelled_df.fillna({"change_kind": "unchanged"})

    def read_with_rebuilt(self, batches: range) -> DataFrame:
        """Read the table, with `rebuilt` set to true for the dates affected by `batches`."""
        return self.read().withColumn("rebuilt", self._partials.touched_by(batches))

    def _compare(self, batches: range) -> DataFrame:
        """Find rows inserted or updated by `batches`, computing old and new state in one pass."""
        keys = self.rollup.keys
        metrics = self.rollup.metrics
        is_prior_batch = F.col("batch") < batches.start
        prior_activity = reduce(
            operator.add, (metric.merged(is_prior_batch) for metric in metrics)
        )
        # Metrics never decrease, so a row has changed if and only if their sum has increased.
        change_kind = F.when(~F.col("existed"), "inserted").when(
            self.rollup.activity() > F.col("earlier_activity"), "updated"
        )
        return (
            self._partials.history(batches, self.rollup.id_column)
            .groupBy(*keys, COUNTERPART)
            .agg(
                *(metric.merged() for metric in metrics),
                prior_activity.alias("earlier_activity"),
                F.bool_or(is_prior_batch).alias("existed"),
            )
            .groupBy(*keys)
            .agg(
                *sum_columns([*self.rollup.metric_names, "earlier_activity"]),
                F.bool_or("existed").alias("existed"),
            )
            .select(*keys, *self.rollup.metric_names, change_kind.alias("change_kind"))
            .filter(F.col("change_kind").isNotNull())
        )

    def _begin(self, batches: range) -> None:
        self._begun(batches).write_text("")
        self._revised.fold(at_least=1)

    def _begun(self, batches: range) -> Location:
        """Return the location of the marker file recording that a write attempt started.

        An interrupted attempt may have lost date partitions, so a retry must rebuild them.
        """
        return Location(self.table.spark, f"{self.table.path}_begun/{batches.start}")

    def _changes_path(self, batches: range) -> str:
        return f"{self.table.path}_changes/from_batch={batches.start}"
