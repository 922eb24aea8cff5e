"""Completeness checks for the hourly archive files expected in a period.

Events and listings are reduced to one row per file first, so the window functions process at
most 24 rows per day of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.file_names import (
    format_hourly_file_name,
    parse_hourly_file_date,
)
from forgepulse.operators.ranking import with_row_number
from forgepulse.periods import Period

HOURS_PER_DAY = 24


def expected_hours(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per UTC hour of the period: `date`, `hour_of_day`, `file_name`."""
    return _expand_to_hours(
        spark.range(1, numPartitions=1).select(F.explode(period.dates()).alias("date"))
    )


def build_manifest(landed_files: DataFrame, base_url: str) -> DataFrame:
    """List every hour and its `url` for each month with at least one landed hourly file."""
    month = F.trunc(parse_hourly_file_date(F.col("file_name")), "month")
    months = landed_files.select(month.alias("month")).dropna().distinct()
    days = months.select(
        F.explode(F.sequence("month", F.last_day("month"))).alias("date")
    )
    return _expand_to_hours(days).withColumn(
        "url", F.concat(F.lit(base_url.rstrip("/") + "/"), "file_name")
    )


def find_gaps(
    landed_files: DataFrame, raw_events: DataFrame, period: Period
) -> DataFrame:
    """Return each hour that has no data, with the `reason` and the length of its gap."""
    reason = (
        F.when(F.col("size_bytes").isNull(), "no_file")
        .when(F.col("size_bytes") == 0, "empty_file")
        .when(F.col("raw_rows").isNull(), "no_rows")
    )
    missing_hours = (
        _hourly_file_stats(landed_files, raw_events, period)
        .select("date", "hour_of_day", "file_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    # Gaps and islands: hour index minus row number is constant across consecutive missing hours.
    gap_id = F.unix_date("date") * HOURS_PER_DAY + F.col("hour_of_day") - F.col("place")
    return (
        with_row_number(missing_hours, ["date", "hour_of_day"], "place")
        .withColumn(
            "gap_hours", F.count("*").over(Window.partitionBy(gap_id)).cast("int")
        )
        .drop("place")
    )


def summary(
    landed_files: DataFrame, raw_events: DataFrame, period: Period
) -> DataFrame:
    """Compare available and expected files per day, plus a grand total row with a null date."""
    is_available = F.col("size_bytes").isNotNull()
    return (
        _hourly_file_stats(landed_files, raw_events, period)
        .withColumn("available_bytes", F.col("size_bytes"))
        .withColumn("raw_rows", F.when(is_available, F.col("raw_rows")))
        .rollup("date")
        .agg(
            F.count("*").alias("expected_files"),
            F.count_if(is_available).alias("available_files"),
            *sum_columns(["available_bytes", "raw_rows"]),
        )
        .withColumn("coverage", F.col("available_files") / F.col("expected_files"))
    )


def find_undersized_files(
    raw_events: DataFrame, period: Period, min_ratio: float = 0.5
) -> DataFrame:
    """Return files with fewer rows than `min_ratio` times the median for their hour of the day.

    These may be truncated, but a resumed download would skip them because they already exist.
    """
    median = F.median("raw_rows").over(Window.partitionBy("hour_of_day"))
    return (
        _count_rows_per_file(raw_events)
        .join(expected_hours(raw_events.sparkSession, period), "file_name")
        .select("file_name", "hour_of_day", "raw_rows", median.alias("median_rows"))
        .filter(F.col("raw_rows") < min_ratio * F.col("median_rows"))
    )


def _expand_to_hours(days: DataFrame) -> DataFrame:
    """Explode dates into hourly rows, using hour numbers rather than timestamps to be DST-safe."""
    hours = days.withColumn("hour_of_day", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
    return hours.withColumn(
        "file_name", format_hourly_file_name(F.col("date"), F.col("hour_of_day"))
    )


def _count_rows_per_file(raw_events: DataFrame) -> DataFrame:
    return raw_events.groupBy("file_name").agg(F.count("*").alias("raw_rows"))


def _hourly_file_stats(
    landed_files: DataFrame, raw_events: DataFrame, period: Period
) -> DataFrame:
    """Return each expected hour with its `size_bytes` and `raw_rows`, null where missing."""
    return (
        expected_hours(raw_events.sparkSession, period)
        .join(landed_files.select("file_name", "size_bytes"), "file_name", "left")
        .join(_count_rows_per_file(raw_events), "file_name", "left")
    )
