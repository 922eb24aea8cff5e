"""Reconciliation of the repository and user rollups."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def reconcile(repo_daily: DataFrame, user_daily: DataFrame) -> DataFrame:
    """Compare daily star, issue and pull request totals between the two rollups.

    Issue and pull request totals must match. Stars may differ by `star_gap`, since null ids and
    renames affect each rollup's distinct counts differently.
    """
    return (
        _daily_totals(repo_daily, "repo", "num_stars")
        .join(_daily_totals(user_daily, "user", "num_starred_projects"), "date", "full")
        .fillna(0)
        .select(
            "date",
            "repo_stars",
            "user_stars",
            (F.col("repo_stars") - F.col("user_stars")).alias("star_gap"),
            "repo_issues",
            "user_issues",
            "repo_prs",
            "user_prs",
        )
    )


def report_mismatches(reconciled: DataFrame) -> list[date]:
    """Log and return the dates whose issue or pull request totals differ between the rollups."""
    mismatches = reconciled.filter("repo_issues != user_issues OR repo_prs != user_prs")
    rows = sorted(mismatches.collect())
    for row in rows:
        log.error("the rollups disagree on %s: %s", row.date, row.asDict())
    return [row.date for row in rows]


def _daily_totals(rollup: DataFrame, prefix: str, stars_column: str) -> DataFrame:
    return rollup.groupBy("date").agg(
        F.sum(stars_column).alias(f"{prefix}_stars"),
        F.sum("num_issues_created").alias(f"{prefix}_issues"),
        F.sum("num_prs_created").alias(f"{prefix}_prs"),
    )
