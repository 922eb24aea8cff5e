"""Format dashboard panels for display: apply column labels, sort rows and drop id columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display labels, keyed by column name.
SUMMARY_LABELS = {
    "total_stars": "Total Stars",
    "total_forks": "Total Forks",
    "issues_created": "Issues Created",
    "prs_created": "PRs Created",
}
REPO_LABELS = {
    "num_stars": "Stars",
    "num_forks": "Forks",
    "num_issues_created": "Issues Created",
    "num_prs_created": "PRs Created",
}
USER_LABELS = {
    "num_starred_projects": "Stars Given",
    "num_issues_created": "Issues Opened",
    "num_prs_created": "PRs Opened",
    "total_activity": "Total",
}


def summary(totals: DataFrame) -> DataFrame:
    """Format the totals as strings with thousands separators."""
    formatted = (
        F.format_number(name, 0).alias(label) for name, label in SUMMARY_LABELS.items()
    )
    return totals.select(*formatted)


def format_repo_ranking(top_repos: DataFrame, metric: str) -> DataFrame:
    """Format a repository ranking with the repository name and the given metric."""
    labels = {"repo_name": "Repository", metric: REPO_LABELS[metric]}
    return _format_panel(top_repos, "rank_no", labels)


def format_user_ranking(top_users: DataFrame) -> DataFrame:
    """Format the user ranking with the login, the three metrics and their total."""
    return _format_panel(top_users, "rank_no", {"user_login": "User", **USER_LABELS})


def format_trend(daily_totals: DataFrame) -> DataFrame:
    """Format the daily totals, sorted by date."""
    return _format_panel(daily_totals, "date", {"date": "Date", **REPO_LABELS})


def _format_panel(
    panel: DataFrame, sort_column: str, labels: dict[str, str]
) -> DataFrame:
    return panel.orderBy(sort_column).select(*labels).withColumnsRenamed(labels)
