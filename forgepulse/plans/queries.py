"""Rollup queries over a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.periods import Period
from forgepulse.plans import regroup
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.sources.dataset import read_clean_events, read_events_in


def repo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars, forks, opened issues and opened pull requests per day and repository."""
    return REPO_DAILY.compute(read_clean_events(spark, data_dir))


def user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starred projects, opened issues and opened pull requests per day and user."""
    return USER_DAILY.compute(read_clean_events(spark, data_dir))


def rollup_point_lookup(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 1, 30),
    repo_id: int = 70001,
) -> DataFrame:
    """Return one repository's metrics for one day, with one row per repository name.

    The id and date filters are pushed down to the scan.
    """
    events = read_events_in(spark, data_dir, Period(day, day))
    return REPO_DAILY.compute(events).filter(F.col("repo_id") == repo_id)


def repo_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily repository metrics by week and month."""
    return regroup.aggregate_by_period(repo_daily(spark, data_dir))


def owner_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily repository metrics by owner."""
    return regroup.aggregate_by_owner(
        REPO_DAILY.partials(read_clean_events(spark, data_dir))
    )


def repo_totals_current_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's totals across renames, labelled with its latest name."""
    return regroup.aggregate_by_repository(
        REPO_DAILY.partials(read_clean_events(spark, data_dir))
    )
