"""Query tests with hand-computed expected rows, derived independently of the SQL definitions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from forgepulse.catalog import QUERIES
from tests.support import event, normalize_rows, rows, write_dataset


def day(day_num: int) -> date:
    return date(2024, 1, day_num)


def timestamp_on_day(day_num: int, time: str = "10:00:00Z") -> str:
    return f"{day(day_num)}T{time}"


def make_stars(repo, day_num: int, users) -> list[dict]:
    return [event("star", user, repo, timestamp_on_day(day_num)) for user in users]


def make_file_events(name: str, copies: int = 1) -> list[dict]:
    return [event("push", 1, 1, file_name=f"{name}.json.gz")] * copies


def make_landed_files(sizes: dict[str, int]) -> list[dict]:
    return [
        {"file_name": f"{name}.json.gz", "size_bytes": size}
        for name, size in sizes.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, events: list[dict] = (), **tables: list[dict]
    ) -> list[tuple]:
        return rows(
            QUERIES[name](
                spark, write_dataset(tmp_path, raw_events=[*events], **tables)
            )
        )

    return run_query


def test_manifest_lists_every_hour_of_months_with_landed_files(run):
    names = [
        "2024-01-31-23",
        "2024-02-29-0",
        "2024-03-01-05",
        "2024-04-31-1",
        "old/2024-05-01-1",
    ]
    actual = run(
        "hourly_manifest", landed_files=make_landed_files(dict.fromkeys(names, 1))
    )
    assert [row[0].month for row in actual] == [1] * 744 + [2] * 696
    name = "2024-01-01-5.json.gz"
    assert actual[5] == (day(1), 5, name, f"https://archive.example/{name}")


def test_missing_hours_gap_spans_midnight_regardless_of_reason(run):
    sizes = {
        f"{day(day_num)}-{hour}": 9 for day_num in range(1, 32) for hour in range(24)
    }
    events = [
        row
        for name in sizes
        if name != "2024-01-06-1"
        for row in make_file_events(name)
    ]
    del sizes["2024-01-05-23"], sizes["2024-01-31-23"]
    assert run(
        "missing_hours",
        events,
        landed_files=make_landed_files(sizes | {"2024-01-06-0": 0}),
    ) == [
        (day(5), 23, "2024-01-05-23.json.gz", "no_file", 3),
        (day(6), 0, "2024-01-06-0.json.gz", "empty_file", 3),
        (day(6), 1, "2024-01-06-1.json.gz", "no_rows", 3),
        (day(31), 23, "2024-01-31-23.json.gz", "no_file", 1),
    ]


def test_coverage_counts_empty_files_and_only_rows_from_landed_files(run):
    files = make_landed_files(
        {"2024-01-02-0": 70, "2024-01-02-1": 0, "2024-01-02-02": 5, "2024-02-01-0": 5}
    )
    events = make_file_events("2024-01-02-0", 3) + make_file_events("2024-01-02-9")
    empty_days = [
        (day(day_num), 24, 0, 0, 0, 0.0) for day_num in range(1, 32) if day_num != 2
    ]
    expected = [
        (None, 744, 2, 70, 3, 2 / 744),
        (day(2), 24, 2, 70, 3, 2 / 24),
        *empty_days,
    ]
    assert run("coverage_summary", events, landed_files=files) == normalize_rows(
        expected
    )


def test_thin_hours_flags_row_counts_strictly_below_half_the_median(run):
    counts = {
        "01-3": 2,
        "02-3": 4,
        "03-3": 7,
        "04-3": 9,
        "01-4": 2,
        "02-4": 4,
        "03-4": 4,
    }
    events = [
        row
        for name, n in counts.items()
        for row in make_file_events(f"2024-01-{name}", n)
    ]
    assert run("thin_hours", events) == [("2024-01-01-3.json.gz", 3, 2, 5.5)]


def test_parsed_row_counts_reconcile_without_double_counting(run):
    invalid_events = [
        event("star", None, 1, "bad", type=None),
        event("star", None, 1, "2024-02-30"),
    ]
    valid_events = [
        event("star", None, 1),
        event("star", 1, None, actor=None),
        event("star", 1, 1),
    ]
    assert run("parsed_row_counts", invalid_events + valid_events) == [
        ("2024-01-05-10.json.gz", 5, 1, 1, 3, 2, 1)
    ]


def test_lateness_is_computed_only_from_valid_hourly_file_names(run):
    names = [
        "2024-01-07-0",
        "2024-01-07-0",
        "2024-01-07-1",
        "2024-01-04-23",
        "2024-01-05-01",
    ]
    actual = run(
        "late_event_report", [row for name in names for row in make_file_events(name)]
    )
    assert actual == [(day(5), None, 1, 1), (day(5), -1, 1, 1), (day(5), 2, 3, 2)]


def test_duplicate_counts_ignore_null_event_ids(run):
    events = [event("issue", 1, 1, event_id=7)] * 3 + [event("pr", 1, 1)] * 2
    assert run("repeat_inflation_daily", events) == [(day(5), 3, 2, 2, 0)]


def test_resent_file_is_compared_row_by_row(run):
    a, b, c = (event("star", user, 1, file_name="both") for user in range(3))
    actual = run(
        "resent_file_audit",
        [a, a, b, *make_file_events("first")],
        backfill_events=[a, b, c, c],
    )
    assert actual == [("both", 3, 4, 2, 1)]


def test_weekly_rollup_spans_month_boundary(run):
    events = [
        *make_stars(1, 30, [5]),
        *make_stars(1, 31, [5]),
        event("push", 5, 1, "2024-02-01"),
    ]
    assert run("repo_period_rollup", events) == [
        ("month", day(1), 1, "org/repo1", 2, 2, 0, 0, 0),
        ("month", date(2024, 2, 1), 1, "org/repo1", 1, 0, 0, 0, 0),
        ("week", day(29), 1, "org/repo1", 3, 2, 0, 0, 0),
    ]


def test_owner_is_repo_name_prefix_before_first_slash(run):
    names = [
        (1, "a/x"),
        (2, "a/y/z"),
        (3, "A/x"),
        (4, "plain"),
        (None, None),
        (5, "/x"),
    ]
    actual = run(
        "owner_daily", [event("star", 9, repo, name=name) for repo, name in names]
    )
    assert [row[1:4] for row in actual] == [
        (None, 1, 2),
        ("", 1, 1),
        ("A", 1, 1),
        ("a", 2, 2),
    ]


def test_repo_totals_span_renames_and_use_latest_name(run):
    names = [(1, "z"), (2, "a"), (2, "B"), (3, None)]
    events = [
        event("star", 9, 1, timestamp_on_day(day_num), name=name)
        for day_num, name in names
    ]
    actual = run("repo_totals_current_name", [*events, event("push", 9, 2, name=None)])
    assert actual == [(1, "a", 3, 4, 0, 0, 0), (2, None, 0, 0, 0, 0, 0)]


REQUESTS = [
    {"request_id": 1, "start_date": day(3), "end_date": None, "top_n": 1},
    {"request_id": 2, "start_date": day(3), "end_date": day(3), "top_n": None},
    {"request_id": 3, "start_date": day(3), "end_date": day(2), "top_n": 5},
]
REQUESTED_STARS = (
    make_stars(7, 2, [1, 2]) + make_stars(8, 3, [1]) + make_stars(None, 3, [1])
)
REQUESTED_STARS += [event("pr", 1, 6, timestamp_on_day(3))]


def test_request_missing_either_date_defaults_to_full_range(run):
    assert run("kpis_per_request", REQUESTED_STARS, dashboard_requests=REQUESTS) == [
        (1, day(2), day(3), 4, 0, 0, 1),
        (2, day(3), day(3), 2, 0, 0, 1),
        (3, day(3), day(2), 0, 0, 0, 0),
    ]


def test_top_repos_are_ranked_per_request_including_zero_counts(run):
    assert run(
        "top_repos_per_request", REQUESTED_STARS, dashboard_requests=REQUESTS
    ) == [
        (1, 1, 7, "org/repo7", 2),
        (2, 1, 8, "org/repo8", 1),
        (2, 2, 6, "org/repo6", 0),
    ]


def test_daily_top_repos_exclude_zero_counts_and_break_ties_by_id(run):
    assert run("daily_top_repos", REQUESTED_STARS + make_stars(5, 3, [4])) == [
        (day(2), "num_stars", 1, 7, "org/repo7", 2),
        (day(3), "num_prs_created", 1, 6, "org/repo6", 1),
        (day(3), "num_stars", 1, 5, "org/repo5", 1),
        (day(3), "num_stars", 2, 8, "org/repo8", 1),
    ]


def test_date_bounds_ignore_invalid_events(run):
    events = [
        event("push", None, None, "2023-12-09"),
        event("star", 1, 1, timestamp_on_day(30), type=None),
    ]
    assert run("date_bounds", events + make_stars(1, 4, [1])) == [
        (date(2023, 12, 9), day(4))
    ]


def test_quantiles_are_not_interpolated(run):
    events = [event("issue", 1, repo) for repo in range(1, 12) for _ in range(repo)]
    actual = [row[2:] for row in run("approx_activity_quantiles", events)]
    assert actual[:4] == [(500, 11, 6), (900, 11, 10), (990, 11, 11), (999, 11, 11)]
    assert actual[4:] == [(per_mille, 1, 66) for per_mille in (500, 900, 990, 999)]


def test_distinct_users_are_counted_separately_at_each_grain(run):
    events = [
        event("push", 1, 1),
        event("push", None, 1),
        event("issue", 1, 1, timestamp_on_day(6)),
    ]
    assert run("event_mix_totals", events) == [
        ("action", day(5), "PushEvent", None, 2, 1),
        ("action", day(6), "IssuesEvent", "opened", 1, 1),
        ("all", None, None, None, 3, 1),
        ("day", day(5), None, None, 2, 1),
        ("day", day(6), None, None, 1, 1),
        ("type", day(5), "PushEvent", None, 2, 1),
        ("type", day(6), "IssuesEvent", None, 1, 1),
    ]


@pytest.mark.parametrize("query", ["repo_name_history", "user_login_history"])
def test_reverting_to_previous_name_creates_new_version(run, query):
    observations = [
        (timestamp_on_day(1), "a"),
        (timestamp_on_day(2), "a"),
        (timestamp_on_day(3, "02:00:00-08:00"), "b"),
        (timestamp_on_day(3), "a"),
        (timestamp_on_day(4), "a"),
    ]
    events = [
        event("push", 1, 1, timestamp, name=name, login=name)
        for timestamp, name in observations
    ]
    jan_1, jan_3, jan_4 = (datetime(2024, 1, day_num, 10) for day_num in (1, 3, 4))
    assert run(query, events) == [
        (1, 1, "a", jan_1, jan_3),
        (1, 2, "b", jan_3, jan_4),
        (1, 3, "a", jan_4, None),
    ]


def test_trending_repos_compares_two_full_weeks(run):
    rising_stars = (
        make_stars(1, 17, range(9))
        + make_stars(1, 18, [1])
        + make_stars(1, 25, [1, 2])
        + make_stars(1, 31, [1])
    )
    flat_stars = make_stars(2, 24, [1]) + make_stars(2, 25, [2])
    new_repo_stars = make_stars(3, 31, [1, 2, 2])
    assert run("trending_repos", rising_stars + flat_stars + new_repo_stars) == [
        (1, 1, 3, 1, 2),
        (2, 3, 2, 0, 2),
    ]


def test_star_growth_counts_each_stargazer_on_first_star_date(run):
    events = (
        make_stars(1, 1, [1, 2])
        + make_stars(1, 4, [1])
        + make_stars(1, 7, [3])
        + make_stars(1, 8, [4, None])
    )
    actual = run("repo_star_growth", events)
    assert actual == [(1, day(1), 2, 2, 2), (1, day(7), 1, 3, 3), (1, day(8), 1, 2, 4)]


def test_star_spike_requires_three_times_the_prior_week_mean(run):
    at_threshold = make_stars(1, 1, range(14)) + make_stars(1, 8, range(6))
    below_threshold = make_stars(2, 1, range(15)) + make_stars(2, 8, range(6))
    below_min_stars = make_stars(3, 9, range(4))
    assert run("star_spikes", at_threshold + below_threshold + below_min_stars) == [
        (1, day(8), 6, 14)
    ]


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(run):
    step_days_by_user = {1: (5, 5, 5), 2: (5, 4, 6), 3: (5, 7, 6)}
    events = [
        event(kind, user, 1, timestamp_on_day(day_num))
        for user, days in step_days_by_user.items()
        for kind, day_num in zip(("star", "fork", "pr"), days)
    ]
    assert run("star_fork_pr_funnel", [*events, event("fork", 1, 2)]) == [(1, 3, 2, 1)]


def test_bot_detection_requires_exact_login_suffix(run):
    logins = ["a[bot]", "b[BOT]", "c[bot] ", None]
    assert run(
        "bot_share_daily",
        [event("pr", user, 1, login=login) for user, login in enumerate(logins)],
    ) == [
        (day(5), "bot", 1, 1, 0, 1, 0.25),
        (day(5), "person", 2, 2, 0, 2, 0.5),
        (day(5), "unknown", 1, 1, 0, 1, 0.25),
    ]


def test_rolling_and_new_user_counts_account_for_prior_month_activity(run):
    december_events = [event("push", user, 1, "2023-12-26") for user in (1, 3)]
    actual = [
        row[1:]
        for row in run(
            "active_users_rolling", december_events + make_stars(1, 2, [1, 2, None])
        )
    ]
    assert actual == [(0, 2, 0), (2, 2, 1), *[(0, 2, 0)] * 6, *[(0, 0, 0)] * 23]


def test_cohort_retention_counts_users_returning_after_inactive_week(run):
    events = (
        make_stars(1, 1, [1])
        + make_stars(1, 7, [2])
        + make_stars(1, 8, [3])
        + make_stars(1, 15, [1])
    )
    assert run("user_retention_cohorts", events) == [
        (day(1), 0, 2, 2, 1.0),
        (day(1), 2, 2, 1, 0.5),
        (day(8), 0, 1, 1, 1.0),
    ]


def test_cumulative_backlog_can_be_negative(run):
    events = [
        event("issue", 1, 1, timestamp_on_day(1)),
        *[event("issue closed", 1, 1, timestamp_on_day(2))] * 2,
    ]
    assert run(
        "repo_backlog_daily", [*events, event("pr", 1, 1, timestamp_on_day(2))]
    ) == [
        (1, "issue", day(1), 1, 0, 1),
        (1, "issue", day(2), 0, 2, -1),
        (1, "pull_request", day(2), 1, 0, 1),
    ]


def test_bus_factor_requires_strict_majority_of_pull_requests(run):
    events = [event("pr", user, 1) for user in (1, 1, 2, 3)] + [
        event("pr", 4, 1, login="x[bot]")
    ]
    assert run("repo_bus_factor", events) == [(1, 4, 3, 2)]


def test_longest_streak_breaks_ties_by_earliest_start(run):
    events = [
        event("push", 1, 1, timestamp_on_day(day_num)) for day_num in (1, 3, 4, 4, 7, 8)
    ]
    assert run("user_activity_streaks", events) == [(1, 5, 2, day(3))]
