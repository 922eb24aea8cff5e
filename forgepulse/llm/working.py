"""Scratch tables and prefix sums for jobs whose shuffles are as large as the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgepulse.session import temporary_settings
from forgepulse.sources.scratch import ScratchTable

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_to_scratch(df: DataFrame, label: str) -> ScratchTable:
    """Write `df` to the shared checkpoint folder and clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return ScratchTable(df, label)


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `values`, computed within each group.

    Rows are range-partitioned, so a group of any size is summed across many tasks and only the
    per-partition totals go through a single task. `group_cols` must not contain nulls. `df` is
    evaluated twice: once to sample the range boundaries and once to shuffle the rows.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    checkpointed = checkpoint_to_scratch(partitioned, "ranges").rows
    keys = [*group_cols, "range"]

    totals = checkpointed.groupBy(*keys).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("range")
    offsets = totals.withColumns(
        {name: _exclusive_prefix_sum(F.col(name), group_window) for name in values}
    )

    partition_window = Window.partitionBy(*keys).orderBy(*order_cols)
    sums = {
        name: F.col(name) + _exclusive_prefix_sum(value, partition_window)
        for name, value in values.items()
    }
    return checkpointed.join(offsets, keys).withColumns(sums).drop("range")


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
