"""Dashboard queries that run on a dataset folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dashboard import display, panels, requests
from forgepulse.dashboard.panels import DEFAULT_TOP_N
from forgepulse.dashboard.report import DashboardReport
from forgepulse.jobs.current import IncrementalRollups
from forgepulse.jobs.publish import publish_rollups
from forgepulse.periods import DEFAULT_PERIOD, Period, collect_distinct_dates
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY, compute_rollups
from forgepulse.sources.dataset import (
    read_clean_events,
    read_events_in,
    read_table,
    stream_tables,
)
from forgepulse.sources.formats import PARQUET
from forgepulse.sources.scratch import materialize, create_scratch_folder
from forgepulse.streaming.rollups import LiveDashboard


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both rollups as Parquet and compute every panel from the stored files."""
    root = create_scratch_folder(spark, "dashboard")
    publish_rollups(
        compute_rollups(read_clean_events(spark, data_dir)), root, [PARQUET]
    )
    return DashboardReport(spark, root).cells()


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup's min and max date.

    The clean events cover the same dates, so the rollup does not need to be built.
    """
    return panels.date_bounds(read_clean_events(spark, data_dir))


def kpi_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return total stars, forks, opened issues and opened pull requests in the period."""
    metric_events = read_events_in(spark, data_dir, period).filter(
        REPO_DAILY.counts_event()
    )
    return panels.compute_totals(REPO_DAILY.partials(metric_events, grouped_by=[]))


def daily_trend(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the four site-wide metrics for each day with events in the period, sorted by date."""
    partials = REPO_DAILY.partials(
        read_events_in(spark, data_dir, period), grouped_by=["date"]
    )
    return panels.compute_daily_totals(partials).orderBy("date")


def top_repos_by_stars(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `n` repositories by stars in the period."""
    return _top_repos(read_events_in(spark, data_dir, period), "num_stars", n)


def top_repos_by_forks(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `n` repositories by forks in the period."""
    return _top_repos(read_events_in(spark, data_dir, period), "num_forks", n)


def top_repos_by_issues(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `n` repositories by issues opened in the period."""
    return _top_repos(read_events_in(spark, data_dir, period), "num_issues_created", n)


def top_repos_by_prs(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `n` repositories by pull requests opened in the period."""
    return _top_repos(read_events_in(spark, data_dir, period), "num_prs_created", n)


def top_users_by_activity(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the period's top `n` users by stars given plus issues and pull requests opened."""
    events = read_events_in(spark, data_dir, period).filter(USER_DAILY.is_identified())
    return panels.top_users(
        USER_DAILY.partials(events, grouped_by=USER_DAILY.entity), n
    )


def daily_top_repos(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` repositories per day for each of the four metrics."""
    events = read_clean_events(spark, data_dir).filter(REPO_DAILY.counts_event())
    return panels.get_daily_top_repos(REPO_DAILY.compute(events), n)


def kpis_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary totals for each stored dashboard request."""
    partials = REPO_DAILY.partials(
        read_clean_events(spark, data_dir), grouped_by=["date"]
    )
    return requests.compute_totals_per_request(
        partials, read_table(spark, data_dir, "dashboard_requests")
    )


def top_repos_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by stars for each stored request, using its date range and `top_n`."""
    events = read_clean_events(spark, data_dir)
    star_rollup = REPO_DAILY.only("num_stars")
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    return requests.compute_ranking_per_request(
        star_rollup.compute(events),
        star_rollup,
        requests_df,
        collect_distinct_dates(events),
    )


def dashboard_current_rollups(
    spark: SparkSession, data_dir: str, merged_before: str = "2024-01-16"
) -> DataFrame:
    """Run batch, merge and streaming jobs on one output root, and return the report after each.

    The merge processes late-arriving files whose names sort before `merged_before`; the stream
    processes the rest.
    """
    root = create_scratch_folder(spark, "current-rollups")
    rollups = IncrementalRollups(spark, root)
    stream_job = LiveDashboard(spark, f"{root}/stream", root)
    late_events = read_table(spark, data_dir, "backfill_events")
    stages = {
        "batch": (rollups.load, read_table(spark, data_dir, "raw_events")),
        "merge": (
            rollups.merge,
            late_events.filter(late_events["file_name"] < merged_before),
        ),
        "stream": (stream_job.run, stream_tables(spark, data_dir, "backfill_events")),
    }
    reports = []
    for stage, (update_rollups, raw_events) in stages.items():
        update_rollups(raw_events)
        cells = (
            DashboardReport(spark, root).cells().selectExpr(f"'{stage}' AS stage", "*")
        )
        reports.append(materialize(cells, "report"))
    return reduce(DataFrame.union, reports)


def kpi_totals_display(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the summary totals with display labels and thousands separators."""
    return display.summary(kpi_totals(spark, data_dir, period))


def top_users_display(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top users' logins and metrics with display labels, sorted by rank."""
    return display.format_user_ranking(
        top_users_by_activity(spark, data_dir, period, n)
    )


def daily_trend_display(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the daily trend with display labels, sorted by date."""
    return display.format_trend(daily_trend(spark, data_dir, period))


def _top_repos(events: DataFrame, metric: str, n: int) -> DataFrame:
    rollup = REPO_DAILY.only(metric)
    partials = rollup.partials(
        events.filter(rollup.is_identified()), grouped_by=rollup.entity
    )
    return panels.top_repos(partials, metric, n)
