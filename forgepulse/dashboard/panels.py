"""Dashboard panel aggregations over rollup rows already filtered to a period.

Daily distinct counts are summed, so a user who stars on two days counts twice. Because the
aggregations are additive, they accept either partial aggregates or the final rollup. Rows with a
null id or name are included in the totals and the trend, but excluded from rankings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.operators.ranking import top_n, top_n_per_group
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY, Rollup

DEFAULT_TOP_N = 20

TOTAL_COLUMN_NAMES = {
    "num_stars": "total_stars",
    "num_forks": "total_forks",
    "num_issues_created": "issues_created",
    "num_prs_created": "prs_created",
}


def date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the min and max date, both null for empty input."""
    return df.agg(F.min("date").alias("date_min"), F.max("date").alias("date_max"))


def get_date_bound_literals(df: DataFrame) -> list[Column]:
    """Return the min and max date as literals, so filters on them can skip files at scan time."""
    bounds = df.agg(F.min("date").cast("string"), F.max("date").cast("string")).first()
    return [F.lit(bound).cast("date") for bound in bounds]


def compute_totals(repo_daily: DataFrame) -> DataFrame:
    """Return one row with the four site-wide totals, all zero for empty input."""
    return repo_daily.agg(*sum_columns(TOTAL_COLUMN_NAMES)).withColumnsRenamed(
        TOTAL_COLUMN_NAMES
    )


def compute_daily_totals(repo_daily: DataFrame) -> DataFrame:
    """Return the four site-wide totals for each date present in the input."""
    return repo_daily.groupBy("date").agg(*sum_columns(REPO_DAILY.metric_names))


def top_repos(repo_daily: DataFrame, metric: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` repositories by total `metric`, breaking ties by lowest id, then name."""
    totals = _aggregate_by_entity(repo_daily, REPO_DAILY.only(metric))
    return top_n(totals, metric, REPO_DAILY.entity, n)


def top_users(user_daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` users by combined stars given, issues opened and pull requests opened."""
    totals = _aggregate_by_entity(user_daily, USER_DAILY).withColumn(
        "total_activity", USER_DAILY.activity()
    )
    return top_n(totals, "total_activity", USER_DAILY.entity, n)


def get_top_repos_per_metric(
    repo_daily: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute all four repository rankings in one pass, in long format (`metric`, `amount`)."""
    unpivoted = _unpivot_metrics(_aggregate_by_entity(repo_daily, REPO_DAILY))
    return top_n_per_group(
        unpivoted, ["metric"], [F.desc("amount"), *REPO_DAILY.entity], n
    )


def get_daily_top_repos(repo_daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` repositories per date and metric, excluding zero counts.

    Requires the final rollup, not partial aggregates.
    """
    unpivoted = _unpivot_metrics(repo_daily.filter(REPO_DAILY.is_identified())).filter(
        F.col("amount") > 0
    )
    return top_n_per_group(
        unpivoted, ["date", "metric"], [F.desc("amount"), *REPO_DAILY.entity], n
    )


def _aggregate_by_entity(df: DataFrame, rollup: Rollup) -> DataFrame:
    identified = df.filter(rollup.is_identified())
    return identified.groupBy(*rollup.entity).agg(*sum_columns(rollup.metric_names))


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    id_columns = [name for name in df.columns if name not in REPO_DAILY.metric_names]
    return df.unpivot(id_columns, list(REPO_DAILY.metric_names), "metric", "amount")
