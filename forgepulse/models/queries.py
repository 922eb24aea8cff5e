"""Queries that train and apply the models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.graph.network import BipartiteGraph
from forgepulse.models.bots import score_bots
from forgepulse.models.fake_stars import score_fake_stars
from forgepulse.models.forecast import forecast_activity
from forgepulse.models.recommend import MIN_SHARED, NEIGHBOURS, recommend
from forgepulse.models.segments import segment_users
from forgepulse.periods import DEFAULT_WEEK, Period
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.sources.dataset import read_clean_events, read_table


def repo_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_WEEK.start,
    neighbours: int = NEIGHBOURS,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Recommend ten repositories per user, based on stars before `as_of`."""
    events = read_clean_events(spark, data_dir).filter(F.col("date") < as_of)
    return recommend(
        BipartiteGraph.of_stars(events), neighbours=neighbours, min_shared=min_shared
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by their star, issue and contribution activity."""
    events = read_clean_events(spark, data_dir)
    return segment_users(USER_DAILY.partials(events, grouped_by=["user_id"]))


def repo_activity_forecast(
    spark: SparkSession, data_dir: str, week: Period = DEFAULT_WEEK
) -> DataFrame:
    """Return each repository's predicted and actual activity for `week`."""
    events = read_clean_events(spark, data_dir)
    return forecast_activity(
        REPO_DAILY.partials(events, grouped_by=["date", "repo_id"]), week
    )


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user for bot-like behaviour to detect unmarked bots."""
    return score_bots(read_table(spark, data_dir, "raw_events"))


def fake_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories for coordinated or purchased stars."""
    return score_fake_stars(read_clean_events(spark, data_dir))
