"""Name history (SCD Type 2) for repositories and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.dates import utc_date
from forgepulse.operators.joins import salted_join, compute_salt_counts
from forgepulse.sources.scratch import materialize


def build_name_history(
    events: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Return one row per name version with `version_no`, `valid_from` and `valid_to`.

    `valid_to` is null for the current version, and timestamp ties resolve to the greatest name.
    Most ids have a single name and need only an aggregation, so only renamed ids are sorted.
    """
    observations = (
        events.select(id_column, name_column, "event_time")
        .toDF("entity_id", "name", "since")
        .filter("entity_id IS NOT NULL AND name IS NOT NULL")
    )
    summary = materialize(_summarize_names_by_id(observations), "names")
    unchanged = summary.filter("names = 1").select(
        "entity_id", F.lit(1), "name", "since", F.lit(None)
    )
    renamed = summary.filter("names > 1")
    salt_counts = compute_salt_counts(renamed, "entity_id")
    # Deduplicate before salting, since duplicate events would all get the same salt.
    deduplicated = observations.groupBy("entity_id", "since").agg(
        F.max("name").alias("name")
    )
    renamed_events = salted_join(
        deduplicated, renamed.select("entity_id"), "entity_id", salt_counts, "left_semi"
    )
    history = _build_name_intervals(renamed_events).union(unchanged)
    return history.toDF(id_column, "version_no", name_column, "valid_from", "valid_to")


def _summarize_names_by_id(observations: DataFrame) -> DataFrame:
    """Return each id's distinct name count, greatest name, first timestamp and row count."""
    first_seen = F.min("since").alias("since")
    return (
        observations.groupBy("entity_id", "name")
        .agg(first_seen, F.count("*").alias("count"))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("names"),
            F.max("name").alias("name"),
            first_seen,
            *sum_columns(["count"]),
        )
    )


def _build_name_intervals(observations: DataFrame) -> DataFrame:
    """Build name intervals per day, then merge them across days using one summary row per day.

    This avoids sorting all of an id's events in one task, even if every event changes its name.
    """
    intervals = materialize(_build_daily_intervals(observations), "name-runs")
    position = F.col("place")
    return (
        intervals.join(_summarize_day_boundaries(intervals), ["entity_id", "day"])
        .filter(position > F.col("continued"))
        .select(
            "entity_id",
            (F.col("earlier_runs") + position - F.col("continued"))
            .cast("int")
            .alias("version_no"),
            "name",
            F.col("since").alias("valid_from"),
            F.coalesce("until", "next_change").alias("valid_to"),
        )
    )


def _build_daily_intervals(observations: DataFrame) -> DataFrame:
    """Return each day's name intervals, numbered by `place`; `until` is null for the last one."""
    day_window = Window.partitionBy("entity_id", "day").orderBy("since")
    return (
        observations.withColumn("day", utc_date(F.col("since")))
        .withColumn("previous", F.lag("name").over(day_window))
        .filter(~F.col("name").eqNullSafe(F.col("previous")))
        .withColumns(
            {
                "place": F.row_number().over(day_window),
                "until": F.lead("since").over(day_window),
            }
        )
    )


def _summarize_day_boundaries(intervals: DataFrame) -> DataFrame:
    """Return one row per id and day with the columns needed to merge intervals across days.

    `continued` is 1 if the day starts with the previous name and 0 otherwise. `earlier_runs`
    counts the versions started on earlier days, and `next_change` is the first rename on a later day.
    """
    asc_window = Window.partitionBy("entity_id").orderBy("day")
    desc_window = Window.partitionBy("entity_id").orderBy(F.desc("day"))
    preceding_rows = Window.unboundedPreceding, -1
    is_first = F.col("place") == 1
    is_continuation = F.col("first_name").eqNullSafe(
        F.lag("last_name").over(asc_window)
    )
    first_change = F.when(F.col("continued") == 1, F.col("until")).otherwise(
        F.col("since")
    )
    prior_versions = F.sum(F.col("runs") - F.col("continued")).over(
        asc_window.rowsBetween(*preceding_rows)
    )
    return (
        intervals.groupBy("entity_id", "day")
        .agg(
            F.count("*").alias("runs"),
            F.min("since").alias("since"),
            F.min("until").alias("until"),
            F.max(F.when(is_first, F.col("name"))).alias("first_name"),
            F.max(F.when(F.col("until").isNull(), F.col("name"))).alias("last_name"),
        )
        .withColumn("continued", is_continuation.cast("int"))
        .select(
            "entity_id",
            "day",
            "continued",
            F.coalesce(prior_versions, F.lit(0)).alias("earlier_runs"),
            F.min(first_change)
            .over(desc_window.rowsBetween(*preceding_rows))
            .alias("next_change"),
        )
    )
