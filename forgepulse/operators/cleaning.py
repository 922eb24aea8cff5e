"""Convert nested raw events to flat, typed rows, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.dates import instant, written_date

CLEAN_SCHEMA = (
    "event_type string, user_id bigint, user_login string, repo_id bigint, repo_name string, "
    "date date, action string"
)

_FLAT_FIELDS = (
    "type AS event_type",
    "try_cast(actor.id AS bigint) AS user_id",
    "actor.login AS user_login",
    "try_cast(repo.id AS bigint) AS repo_id",
    "repo.name AS repo_name",
    "payload.action AS action",
    "created_at",
)


def flatten(raw_events: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Flatten raw events to `extra_cols` and seven event fields; a null struct yields nulls."""
    return raw_events.select(*extra_cols, *map(F.expr, _FLAT_FIELDS))


def clean_events(raw_events: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return events with a type and a valid date, as `extra_cols` followed by `CLEAN_SCHEMA`.

    `date` is the day as written in `created_at`. Strings are unchanged, and duplicates and null
    ids are kept.
    """
    return _filter_valid_events(
        flatten(raw_events, *extra_cols), "date", written_date(F.col("created_at"))
    )


def clean_timestamped_events(raw_events: DataFrame) -> DataFrame:
    """Return events with a type and a valid timestamp, with `event_time` instead of `date`."""
    return _filter_valid_events(
        flatten(raw_events), "event_time", instant(F.col("created_at"))
    )


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording each one's number of occurrences in `copies`.

    Rows are duplicates if they have an `event_id` and match in every column. Identical rows
    without an id may be distinct events, so they pass through and are not shuffled.
    """
    has_event_id = F.col("event_id").isNotNull()
    deduped = (
        events.filter(has_event_id)
        .groupBy(*events.columns)
        .agg(F.count("*").alias("copies"))
    )
    return deduped.unionByName(
        events.filter(~has_event_id).withColumn("copies", F.lit(1))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove duplicate events, as defined by `deduplicate_with_counts`."""
    return deduplicate_with_counts(events).drop("copies")


def _filter_valid_events(
    flat_df: DataFrame, time_col: str, time_expr: Column
) -> DataFrame:
    leading_cols = [
        name for name in flat_df.columns if name not in ("action", "created_at")
    ]
    # The explode blocks predicate pushdown, which would parse the string again for every filter.
    events = flat_df.select(
        *leading_cols, F.explode(F.array(time_expr)).alias(time_col), "action"
    )
    return events.filter(f"event_type IS NOT NULL AND {time_col} IS NOT NULL")
