"""Star growth, star spikes and trending repositories.

Events are aggregated to one row per repository and date before any window function runs, so a
window partition holds at most one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.links import first_stars, star_events
from forgepulse.operators.ranking import top_n
from forgepulse.periods import Period

DAYS_PER_WEEK = 7


def compute_star_growth(events: DataFrame) -> DataFrame:
    """Count new stargazers per repository and date, with rolling 7-day and cumulative totals."""
    return (
        first_stars(events)
        .groupBy("repo_id", "date")
        .agg(F.count("*").alias("new_stargazers"))
        .withColumns(
            {
                "last_7_days": _rolling_sum("new_stargazers", 1 - DAYS_PER_WEEK, 0),
                "total_stargazers": _rolling_sum(
                    "new_stargazers", Window.unboundedPreceding, 0
                ),
            }
        )
    )


def detect_star_spikes(
    events: DataFrame, since: date, min_stars: int = 5, factor: int = 3
) -> DataFrame:
    """Return each repository's star spikes on or after `since`.

    A spike is a day with at least `min_stars` and `factor` times the previous week's daily mean.
    """
    stars = F.col("stars")
    return (
        star_events(events)
        .filter(F.col("date") >= F.date_sub(F.lit(since), DAYS_PER_WEEK))
        .groupBy("repo_id", "date")
        .agg(F.count_distinct("user_id").alias("stars"))
        .withColumn(
            "prior_stars",
            F.coalesce(_rolling_sum("stars", -DAYS_PER_WEEK, -1), F.lit(0)),
        )
        .filter(F.col("date") >= since)
        .filter(
            (stars >= min_stars)
            & (DAYS_PER_WEEK * stars >= factor * F.col("prior_stars"))
        )
    )


def get_trending_repos(repo_daily: DataFrame, recent: Period, n: int) -> DataFrame:
    """Return the top `n` repositories by star gain over the previous period, ignoring renames."""
    previous = recent.previous()

    def sum_stars(period: Period) -> Column:
        return F.sum(F.when(period.holds(), F.col("num_stars")).otherwise(0))

    gains = (
        repo_daily.filter(
            F.col("repo_id").isNotNull() & Period(previous.start, recent.end).holds()
        )
        .groupBy("repo_id")
        .agg(
            sum_stars(recent).alias("recent_stars"),
            sum_stars(previous).alias("previous_stars"),
        )
        .withColumn("gain", F.col("recent_stars") - F.col("previous_stars"))
    )
    return top_n(gains.filter(F.col("gain") > 0), "gain", ["repo_id"], n)


def _rolling_sum(column: str, start: int, end: int) -> Column:
    window = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )
    return F.sum(column).over(window)
