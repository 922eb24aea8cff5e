"""Entry points that run each streaming job over all available data in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.sources.dataset import stream_tables
from forgepulse.sources.scratch import create_scratch_folder
from forgepulse.streaming.events import DeduplicateEvents
from forgepulse.streaming.rollups import (
    FinalizeDailyTotals,
    LiveRollup,
    LiveStarRanking,
)
from forgepulse.streaming.sessions import UserSessions
from forgepulse.streaming.windows import HourlyTrend, StarBursts


def stream_repo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily repository rollup."""
    job = LiveRollup(spark, create_scratch_folder(spark, "live-repos"), REPO_DAILY)
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily user rollup."""
    job = LiveRollup(spark, create_scratch_folder(spark, "live-users"), USER_DAILY)
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's star ranking."""
    job = LiveStarRanking(spark, create_scratch_folder(spark, "live-ranking"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the site-wide hourly trend."""
    job = HourlyTrend(spark, create_scratch_folder(spark, "hourly-trend"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw and backfill events, since the feed redelivers events and whole files."""
    job = DeduplicateEvents(spark, create_scratch_folder(spark, "unique-events"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events", "backfill_events"))


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily totals after a one-day grace period and count late events."""
    job = FinalizeDailyTotals(spark, create_scratch_folder(spark, "day-close"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the hours in which many users star the same repository."""
    job = StarBursts(spark, create_scratch_folder(spark, "star-bursts"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into activity sessions."""
    job = UserSessions(spark, create_scratch_folder(spark, "user-sessions"))
    return job.catch_up(stream_tables(spark, data_dir, "raw_events"))
