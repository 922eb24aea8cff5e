"""Tests for dashboard date ranges, tie-breaking and null key handling."""

from __future__ import annotations

from datetime import date

import pytest

from forgepulse.dashboard import panels
from forgepulse.dashboard.report import DashboardReport
from forgepulse.jobs.publish import RollupUnavailable, publish_rollups
from forgepulse.plans.rollups import REPO_DAILY, compute_rollups
from forgepulse.quality.reconciliation import reconcile, report_mismatches
from forgepulse.sources.formats import PARQUET
from tests.support import clean_frame, event, rows

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    events = [event("star", user, 10) for user in range(1_200)]
    events += [
        event("star", 1, 10, "2024-01-06"),
        event("issue", 1, None, "2024-01-06"),
    ]
    root = str(tmp_path_factory.mktemp("published"))
    publish_rollups(compute_rollups(clean_frame(spark, events)), root, [PARQUET])
    return root


def cells(cells_df, panel: str, *columns: str) -> list[tuple]:
    return rows(cells_df.filter(cells_df.panel == panel).select(*columns))


def test_single_date_bound_aggregates_over_full_range(spark, published):
    cells_df = DashboardReport(spark, published, start=NEXT_DAY, top_n=5).cells()
    assert dict(cells(cells_df, "summary", "metric", "shown")) == {
        "Total Stars": "1,201",
        "Total Forks": "0",
        "Issues Created": "1",
        "PRs Created": "0",
    }
    assert cells(
        cells_df.filter("metric = 'Total'"), "top_users", "row_no", "label", "amount"
    ) == [
        (1, "user1", 3),
        (2, "user0", 1),
        (3, "user2", 1),
        (4, "user3", 1),
        (5, "user4", 1),
    ]


def test_null_repo_counts_in_trend_but_is_not_ranked(spark, published):
    issues_df = (
        DashboardReport(spark, published, NEXT_DAY, NEXT_DAY)
        .cells()
        .filter("metric = 'Issues Created'")
    )
    assert cells(issues_df, "trend", "label", "amount") == [("2024-01-06", 1)]
    assert cells(issues_df, "top_repos", "label", "amount") == [("org/repo10", 0)]


def test_reversed_date_range_shows_zeros_and_empty_panels(spark, published):
    report = DashboardReport(spark, published, NEXT_DAY, DAY)
    assert rows(report.cells().select("panel", "amount")) == [("summary", 0)] * 4
    assert report.render().count("(no rows)") == 6


def test_report_rejects_invalid_top_n_and_unreadable_rollups(
    spark, published, tmp_path
):
    with pytest.raises(ValueError, match="steps of 5"):
        DashboardReport(spark, published, top_n=7)
    with pytest.raises(RollupUnavailable, match="run the rollup job first"):
        DashboardReport(spark, str(tmp_path))
    # A deliberately corrupted file.
    (tmp_path / "parquet/repo_aggregates").mkdir(parents=True)
    (tmp_path / "parquet/repo_aggregates/part-0.parquet").write_text(
        "not Parquet at all"
    )
    with pytest.raises(RollupUnavailable):
        DashboardReport(spark, str(tmp_path))


def test_ties_break_by_ascending_id_then_name_code_point(spark):
    repos = [(2, "a"), (1, "🌱"), (1, "￮"), (1, "a"), (1, "Z"), (1, "")]
    events_df = clean_frame(
        spark, [event("push", 1, repo, name=name) for repo, name in repos]
    )
    ranking_df = panels.top_repos(REPO_DAILY.compute(events_df), "num_stars")
    assert [row[1:3] for row in rows(ranking_df)] == repos[::-1]


def test_outlier_date_only_widens_default_range(spark, tmp_path):
    events = [event("star", 1, 10), event("star", 1, 10, "0001-01-01T00:00:00Z")]
    publish_rollups(
        compute_rollups(clean_frame(spark, events)), str(tmp_path), [PARQUET]
    )
    stars_df = DashboardReport(spark, str(tmp_path)).cells().filter("metric = 'Stars'")
    assert cells(stars_df, "trend", "row_no", "label") == [
        (1, "0001-01-01"),
        (2, "2024-01-05"),
    ]


def test_reconciliation_reports_rollup_mismatches(spark, caplog):
    counts_ddl = "num_issues_created long, num_prs_created long"
    repo_rows = [(DAY, 3, 1, 1), (NEXT_DAY, 0, 0, 1)]
    reconciled_df = reconcile(
        spark.createDataFrame(repo_rows, f"date date, num_stars long, {counts_ddl}"),
        spark.createDataFrame(
            [(DAY, 2, 1, 1)], f"date date, num_starred_projects long, {counts_ddl}"
        ),
    )
    assert report_mismatches(reconciled_df) == [NEXT_DAY]
    assert "disagree on 2024-01-06" in caplog.text
