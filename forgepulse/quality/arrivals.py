"""Row counts and late-arrival metrics for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.dates import written_date
from forgepulse.functions.file_names import parse_hourly_file_date
from forgepulse.operators.cleaning import clean_events


def count_rows_by_outcome(raw_events: DataFrame) -> DataFrame:
    """Count rows per file: total, missing type, invalid date, valid, and valid with a null id."""
    has_type = F.col("type").isNotNull()
    has_date = F.col("date").isNotNull()
    is_valid = has_type & has_date
    return (
        raw_events.withColumn("date", written_date(F.col("created_at")))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~has_type).alias("no_type"),
            F.count_if(has_type & ~has_date).alias("bad_date"),
            F.count_if(is_valid).alias("parsed_rows"),
            F.count_if(is_valid & F.col("actor.id").isNull()).alias("null_user_ids"),
            F.count_if(is_valid & F.col("repo.id").isNull()).alias("null_repo_ids"),
        )
    )


def summarize_lateness(raw_events: DataFrame) -> DataFrame:
    """Count clean events and their source files per event date and `days_late`.

    `days_late` is negative for an event dated after its file, and null if the file name is not
    in the hourly format. File names are parsed once per file and date, not once per event.
    """
    days_late = F.datediff(parse_hourly_file_date(F.col("file_name")), "date")
    return (
        clean_events(raw_events, "file_name")
        .groupBy("date", "file_name")
        .count()
        .groupBy("date", days_late.alias("days_late"))
        .agg(F.sum("count").alias("event_count"), F.count("*").alias("file_count"))
    )
