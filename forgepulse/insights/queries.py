"""Exact analytical queries over a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.file_names import is_input_file
from forgepulse.insights import funnel, names, stars, upkeep, users
from forgepulse.operators.cleaning import clean_events, deduplicate_events
from forgepulse.periods import DEFAULT_MONTH, DEFAULT_WEEK, Period
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.sources.dataset import (
    read_clean_events,
    read_events_in,
    read_table,
    read_timed_events,
)


def trending_repos(
    spark: SparkSession, data_dir: str, week: Period = DEFAULT_WEEK, n: int = 20
) -> DataFrame:
    """Return the top `n` repositories by week-over-week star gain in `week`."""
    rollup = REPO_DAILY.only("num_stars")
    both_weeks = Period(week.previous().start, week.end)
    events = read_events_in(spark, data_dir, both_weeks).filter(rollup.counts_event())
    return stars.get_trending_repos(rollup.partials(events), week, n)


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's star history, counting each stargazer once."""
    return stars.compute_star_growth(read_clean_events(spark, data_dir))


def star_spikes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 8)
) -> DataFrame:
    """Return the days when a repository's stars spiked above the previous week's daily mean."""
    return stars.detect_star_spikes(read_clean_events(spark, data_dir), since)


def star_fork_pr_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's stargazers who go on to fork it and then open a pull request."""
    return funnel.compute_star_fork_pr_funnel(read_timed_events(spark, data_dir))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's name history, which explains rollup rows split by renames."""
    return names.build_name_history(
        read_timed_events(spark, data_dir), *REPO_DAILY.entity
    )


def user_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's login history, which explains user rollup rows split by renames."""
    return names.build_name_history(
        read_timed_events(spark, data_dir), *USER_DAILY.entity
    )


def repo_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opened and closed issues and pull requests, and backlog change, per repository."""
    return upkeep.compute_backlog(_read_deduplicated_events(spark, data_dir))


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's bus factor, based on pull request authorship."""
    return upkeep.compute_bus_factor(_read_deduplicated_events(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days."""
    return users.compute_activity_streaks(read_clean_events(spark, data_dir))


def active_users_rolling(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Count daily active, weekly active and new users for each day of the month."""
    return users.compute_rolling_active_users(read_clean_events(spark, data_dir), month)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for cohorts of users first seen in the same week."""
    return users.compute_retention_cohorts(read_clean_events(spark, data_dir))


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's activity that comes from bot accounts."""
    return users.compute_bot_share(read_clean_events(spark, data_dir))


def event_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by day, type and action, including events outside the four metrics."""
    return users.compute_event_breakdown(read_clean_events(spark, data_dir))


def _read_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_events(
        clean_events(read_table(spark, data_dir, "raw_events"), "event_id")
    )


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to close for each opened issue and pull request."""
    lines = read_table(spark, data_dir, "archive_lines")
    return upkeep.compute_closing_times(lines.filter(is_input_file(lines["file_name"])))
