"""Extract user-repository edges from events. Edges are keyed by id, never by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.event_kinds import STAR


def user_repo_events(events: DataFrame) -> DataFrame:
    """Return events that have both a user id and a repository id."""
    return events.filter(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull())


def star_events(events: DataFrame) -> DataFrame:
    """Return star events that have both ids, including duplicates."""
    return user_repo_events(events).filter(STAR.matches())


def first_stars(events: DataFrame) -> DataFrame:
    """Return the earliest star `date` for each `user_id` and `repo_id` pair."""
    return (
        star_events(events)
        .groupBy("user_id", "repo_id")
        .agg(F.min("date").alias("date"))
    )
