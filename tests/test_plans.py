"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest

from forgepulse.catalog import QUERIES
from forgepulse.insights.users import compute_event_breakdown
from forgepulse.periods import Period
from forgepulse.session import temporary_settings
from forgepulse.sources.dataset import write_dataset
from forgepulse.sources.raw_folder import RawFolder
from tests.support import event, rows, write_raw_files
from tests.work import collect_execution_metrics


@pytest.fixture
def plan(spark, small, capsys):
    def explain_query(name: str) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, small).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", ["repo_daily", "user_daily"])
def test_rollup_uses_two_shuffles_and_no_expand(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == 2
    assert "Expand" not in plan_text


def test_event_breakdown_does_not_duplicate_users_per_grain(spark):
    event_exprs = [
        "DATE '2024-01-05' AS date",
        "'PushEvent' AS event_type",
        "string(NULL) AS action",
    ]
    breakdown_df = compute_event_breakdown(
        spark.range(20_000).selectExpr("id AS user_id", *event_exprs)
    )

    def assert_totals() -> None:
        assert [row[-2:] for row in rows(breakdown_df)] == [(20_000, 20_000)] * 4

    assert collect_execution_metrics(spark, assert_totals)["made"] < 4 * 20_000


def test_repository_rollup_prunes_login_and_file_name_columns(plan):
    read_schema = re.search(r"ReadSchema: (.*)", plan("repo_daily")).group(1)
    assert "login" not in read_schema and "file_name" not in read_schema


def test_date_is_parsed_once_across_filters(plan):
    assert plan("kpi_totals").count("RLIKE") == 1


def test_event_type_filter_is_pushed_down(plan):
    assert "EqualTo(type,WatchEvent)" in plan("repo_star_growth")


def test_point_lookup_filter_is_pushed_down(plan):
    assert "EqualTo(repo.id,70001)" in plan("rollup_point_lookup")


def test_date_range_prunes_partitions(spark, small):
    files = QUERIES["repo_daily_in_range"](spark, small).inputFiles()
    partitions = {path.split("/")[-2] for path in files}
    assert partitions == {f"date=2024-01-{day:02}" for day in range(5, 21)}


def test_date_range_skips_parquet_pages_in_loaded_dataset(spark, tmp_path):
    timestamps = [f"2024-01-{day:02}T10:00:00Z" for day in range(1, 31)]
    stars = [
        event("star", user, 10, ts)
        for user in range(20)
        for ts in [*timestamps, "never"]
    ]
    raw_dir = write_raw_files(tmp_path / "raw", {"2024-01-05-10.json.gz": stars})
    # Use small pages so Parquet statistics allow skipping by date, as they do in large files.
    small_page_conf = {
        "parquet.page.row.count.limit": "20",
        "parquet.page.size.row.check.min": "1",
    }
    with temporary_settings(spark, small_page_conf):
        write_dataset(RawFolder(spark, raw_dir), str(tmp_path))

    totals_df = QUERIES["kpi_totals"](
        spark, str(tmp_path), Period.parse("2024-01-05..2024-01-06")
    )
    assert 40 <= collect_execution_metrics(spark, totals_df.collect)["read"] <= 100
    assert rows(totals_df) == [(40, 0, 0, 0)]


@pytest.mark.parametrize(
    "name", ["top_repos_by_stars", "top_users_by_activity", "trending_repos"]
)
def test_ranking_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize(
    "name", ["daily_top_repos", "top_repos_per_request", "co_starred_repos"]
)
def test_per_group_ranking_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["kpis_per_request", "top_repos_per_request", "star_spikes"]
)
def test_date_range_queries_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan(name))
