"""Stargazer-to-contributor conversion funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.event_kinds import FORK, PR_OPENED, STAR, EventKind
from forgepulse.operators.links import user_repo_events


def compute_star_fork_pr_funnel(events: DataFrame) -> DataFrame:
    """Count users per starred repository who starred, then forked, then opened a pull request.

    Each step must occur at or after the user first completed the previous one. Only the first star
    and the last pull request matter, so before the window shuffle, events are pre-aggregated to
    one row per user and repository, plus one row for each second that has a fork.
    """
    funnel_keys = ["repo_id", "user_id"]
    star_at, fork_at, pr_at = map(F.col, ("star_at", "fork_at", "pr_at"))
    return (
        user_repo_events(events)
        .filter((STAR | FORK | PR_OPENED).matches())
        .groupBy(*funnel_keys, _event_time_if(FORK).alias("fork_at"))
        .agg(
            F.min(_event_time_if(STAR)).alias("star_at"),
            F.max(_event_time_if(PR_OPENED)).alias("pr_at"),
        )
        .withColumn("star_at", F.min(star_at).over(Window.partitionBy(*funnel_keys)))
        .filter(star_at.isNotNull())
        .groupBy(*funnel_keys)
        .agg(
            F.min(F.when(fork_at >= star_at, fork_at)).alias("fork_at"),
            F.max(pr_at).alias("pr_at"),
        )
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("starred"),
            F.count(fork_at).alias("then_forked"),
            F.count_if(pr_at >= fork_at).alias("then_opened_pr"),
        )
    )


def _event_time_if(kind: EventKind) -> Column:
    return F.when(kind.matches(), F.col("event_time"))
