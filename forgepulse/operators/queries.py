"""Queries that clean and deduplicate the events in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.cleaning import clean_events, deduplicate_with_counts
from forgepulse.sources.dataset import read_table


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events to seven typed columns, dropping those without a type or a valid date."""
    return clean_events(read_table(spark, data_dir, "raw_events"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned events and count how often each occurs in the feed."""
    return deduplicate_with_counts(
        clean_events(read_table(spark, data_dir, "raw_events"), "event_id")
    )
