"""Aggregations of the daily repository rollup to coarser grains.

These are sums of daily distinct counts: a user who stars on two days, or stars two of an
owner's repositories, counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.plans.rollups import REPO_DAILY

GRAINS = ("week", "month")


def aggregate_by_period(repo_daily: DataFrame) -> DataFrame:
    """Sum each repository's metrics and count `active_days` per week (from Monday) and month."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        repo_daily.select(F.inline(F.array(*periods)), "*")
        .groupBy("grain", "period_start", *REPO_DAILY.entity)
        .agg(F.count("*").alias("active_days"), *sum_columns(REPO_DAILY.metric_names))
    )


def aggregate_by_owner(repo_daily: DataFrame) -> DataFrame:
    """Aggregate daily metrics by owner.

    The owner is the part of the repository name before the first slash, or null if it has none.
    """
    repo_name = F.col("repo_name")
    owner = F.when(repo_name.contains("/"), F.substring_index(repo_name, "/", 1))
    return repo_daily.groupBy("date", owner.alias("owner_name")).agg(
        F.count_distinct("repo_id").alias("num_repos"),
        *sum_columns(REPO_DAILY.metric_names),
    )


def aggregate_by_repository(repo_daily: DataFrame) -> DataFrame:
    """Return each repository's totals across renames, labelled with its latest name.

    Ties on the latest date are broken by taking the lexicographically greatest name.
    """
    repo_name = F.col("repo_name")
    latest = F.max(F.when(repo_name.isNotNull(), F.struct("last_seen", "repo_name")))
    return (
        repo_daily.filter(F.col("repo_id").isNotNull())
        .groupBy(*REPO_DAILY.entity)
        .agg(F.max("date").alias("last_seen"), *sum_columns(REPO_DAILY.metric_names))
        .groupBy("repo_id")
        .agg(
            latest["repo_name"].alias("current_name"),
            F.count(repo_name).alias("name_count"),
            *sum_columns(REPO_DAILY.metric_names),
        )
    )
