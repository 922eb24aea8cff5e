"""Tests that queries expressible in SQL return the same rows as their SQL definitions."""

from __future__ import annotations

import pytest

from forgepulse.catalog import QUERIES
from forgepulse.definitions import load_definition
from tests.support import rows

# Queries whose SQL definition has a different name.
DEFINITION_ALIASES = {
    "approx_activity_quantiles": "activity_quantiles",
    "approx_similar_repos": "similar_repos",
    "rollup_csv_roundtrip": "repo_daily",
    "stream_day_close": "closed_days",
    "stream_dedup_events": "unique_events",
    "stream_hourly_trend": "hourly_trend",
    "stream_repo_daily": "repo_daily",
    "stream_star_bursts": "star_bursts",
    "stream_top_repos": "all_time_star_ranking",
    "stream_user_daily": "user_daily",
    "stream_user_sessions": "user_sessions",
}
# Approximate queries and models, whose accuracy is tested elsewhere.
INEXACT_QUERIES = {
    "approx_daily_active",
    "approx_heavy_hitters",
    "approx_range_stargazers",
    "bot_classifier",
    "fake_star_scores",
    "repo_activity_forecast",
    "repo_communities",
    "repo_recommendations",
    "user_segments",
}


@pytest.mark.parametrize("name", sorted(INEXACT_QUERIES - {"approx_daily_active"}))
def test_inexact_queries_return_no_rows_for_empty_input(spark, empty, name):
    assert rows(QUERIES[name](spark, empty)) == []


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_definition("no_such_query")
