"""Check that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgepulse.definitions import prepend_dependencies
from forgepulse.sketches import queries
from forgepulse.sketches.distinct import daily_active
from forgepulse.sketches.frequencies import heavy_hitters
from tests.support import rows, run_sql

DAILY_ACTIVE_SQL = """
-- uses: clean_events
SELECT date, count(*), count(DISTINCT user_id), count(DISTINCT repo_id)
FROM clean_events GROUP BY ROLLUP (date)
"""
STARGAZERS_SQL = """
-- uses: star_events
SELECT repo_id, count(DISTINCT (date, user_id)), count(DISTINCT user_id)
FROM star_events WHERE date BETWEEN '2024-01-05' AND '2024-01-20' GROUP BY repo_id
"""
EVENTS_PER_ID_SQL = """
-- uses: clean_events
SELECT kind, id, count(*), sum(count(*)) OVER (PARTITION BY kind)
FROM (SELECT unnest(['repo', 'user']) AS kind, unnest([repo_id, user_id]) AS id FROM clean_events)
WHERE id IS NOT NULL GROUP BY kind, id
"""


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, prepend_dependencies(statement))[1]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.approx_daily_active, DAILY_ACTIVE_SQL),
        (queries.approx_range_stargazers, STARGAZERS_SQL),
    ],
    ids=["active", "stargazers"],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, query, statement):
    for approx, exact in zip(
        rows(query(spark, data_dir)), run_exact_query(data_dir, statement), strict=True
    ):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    approx = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    exact = {row[:2]: row[2:] for row in run_exact_query(data_dir, EVENTS_PER_ID_SQL)}
    assert {
        key for key, (n, total) in exact.items() if n >= 0.005 * total
    } <= approx.keys()
    for key, (estimate, total) in approx.items():
        assert total == exact[key][1]
        assert exact[key][0] >= 0.004 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    events_df = spark.range(1_000_000).select(
        F.lit("2024-01-05").cast("date").alias("date"),
        F.when(row_id % 200 == 0, -1).otherwise(row_id).alias("user_id"),
        F.when(row_id < 3_990, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
        .alias("repo_id"),
    )
    assert rows(heavy_hitters(events_df)) == [
        ("repo", -3, pytest.approx(332_004, abs=1_000), 1_000_000),
        ("user", -1, pytest.approx(5_000, abs=1_000), 1_000_000),
    ]
    assert rows(daily_active(events_df))[0][2:] == pytest.approx(
        (995_001, 664_008), rel=0.05
    )
