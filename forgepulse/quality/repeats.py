"""Audits of how duplicate events and redelivered files affect the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.event_kinds import ISSUE_OPENED, PR_OPENED
from forgepulse.operators.cleaning import clean_events, deduplicate_with_counts, flatten
from forgepulse.operators.joins import filter_by_keys

_COUNTED_PER_ROW = {"issues": ISSUE_OPENED, "prs": PR_OPENED}


def measure_duplicate_inflation(raw_events: DataFrame) -> DataFrame:
    """Return the rollups' daily issue and pull request counts, and how many are duplicates.

    Stars and forks are distinct counts, so duplicates can't inflate them.
    """
    opened_events = clean_events(raw_events, "event_id").filter(
        (ISSUE_OPENED | PR_OPENED).matches()
    )
    aggregations = (
        F.sum(F.when(kind.matches(), row_count).otherwise(0)).alias(f"{name}_{suffix}")
        for name, kind in _COUNTED_PER_ROW.items()
        for suffix, row_count in (
            ("counted", F.col("copies")),
            ("repeated", F.col("copies") - 1),
        )
    )
    return deduplicate_with_counts(opened_events).groupBy("date").agg(*aggregations)


def compare_redelivered_files(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """For each file in both deliveries, count the rows in each and the rows added or removed.

    The jobs skip file names they have already ingested, so `rows_added` never reach the rollups.
    """
    old_events = filter_by_keys(
        original, redelivered.select("file_name").distinct(), ["file_name"]
    )
    old_events, new_events = (
        flatten(df, "file_name", "event_id") for df in (old_events, redelivered)
    )
    count_diff = F.col("second_rows") - F.col("first_rows")
    return (
        old_events.withColumn("first_rows", F.lit(1))
        .unionByName(
            new_events.withColumn("second_rows", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*old_events.columns)
        .agg(*sum_columns(["first_rows", "second_rows"]))
        .groupBy("file_name")
        .agg(
            *sum_columns(["first_rows", "second_rows"]),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_withdrawn"),
        )
        .filter("first_rows > 0 AND second_rows > 0")
    )
