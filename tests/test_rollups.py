"""Tests for the aggregation rules of the daily repository and user rollups."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.functions.aggregates import sum_columns
from forgepulse.plans.rollups import REPO_DAILY, ROLLUPS, USER_DAILY, computed_together
from tests.support import KINDS, clean_frame, event, normalize_rows, rows

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)

EVENTS = [
    event("star", 1, 10),
    event("star", 1, 10),
    event("star", 2, 10),
    event("star", None, 10),
    event("fork", 1, 10),
    event("issue", 1, 10),
    event("issue", 1, 10),
    event("issue closed", 2, 10),
    event("pr", None, 20),
    event("pr closed", 2, 20),
    event("star", 1, 20),
    event("star", 1, 20, name="org/renamed"),
    event("push", 3, 30),
    event("star", 2, None, name=None),
    event("star", 1, 10, "2024-01-06T00:00:00Z"),
]


def test_repository_rollup(spark):
    assert rows(REPO_DAILY.compute(clean_frame(spark, EVENTS))) == [
        (DAY, None, None, 1, 0, 0, 0),
        (DAY, 10, "org/repo10", 2, 1, 2, 0),
        (DAY, 20, "org/renamed", 1, 0, 0, 0),
        (DAY, 20, "org/repo20", 1, 0, 0, 1),
        (DAY, 30, "org/repo30", 0, 0, 0, 0),
        (NEXT_DAY, 10, "org/repo10", 1, 0, 0, 0),
    ]


def test_user_rollup(spark):
    assert rows(USER_DAILY.compute(clean_frame(spark, EVENTS))) == [
        (DAY, None, "userNone", 1, 0, 1),
        (DAY, 1, "user1", 2, 2, 0),
        (DAY, 2, "user2", 1, 0, 0),
        (DAY, 3, "user3", 0, 0, 0),
        (NEXT_DAY, 1, "user1", 1, 0, 0),
    ]


def reference_rollup(
    events: list[dict], group_field: str, distinct_field: str, kinds: list[str]
) -> list[tuple]:
    groups = defaultdict(list)
    for row in events:
        key = date.fromisoformat(row["created_at"]), *row[group_field].values()
        groups[key].append(
            ((row["type"], row["payload"]["action"]), row[distinct_field]["id"])
        )

    def compute_metric(group_events: list[tuple], kind: str) -> int:
        ids = [
            entity_id
            for type_action, entity_id in group_events
            if type_action == KINDS[kind]
        ]
        return len(set(ids) - {None}) if kind in ("star", "fork") else len(ids)

    return normalize_rows(
        (*key, *(compute_metric(group, k) for k in kinds))
        for key, group in groups.items()
    )


IDS = st.sampled_from([None, 1, 2])
NAMES = st.sampled_from([None, "", "a"])
ANY_EVENT = st.builds(
    event,
    st.sampled_from(list(KINDS)),
    IDS,
    IDS,
    st.sampled_from(["2024-01-05", "2024-01-06"]),
    login=NAMES,
    name=NAMES,
)


@settings(max_examples=6, deadline=None, database=None)
@given(events=st.lists(ANY_EVENT, min_size=30, max_size=80))
def test_single_pass_rollups_match_reference_implementation(spark, events):
    repo_kinds = ["star", "fork", "issue", "pr"]
    user_kinds = ["star", "issue", "pr"]
    with computed_together(clean_frame(spark, events)) as tables:
        assert rows(tables[REPO_DAILY]) == reference_rollup(
            events, "repo", "actor", repo_kinds
        )
        assert rows(tables[USER_DAILY]) == reference_rollup(
            events, "actor", "repo", user_kinds
        )


@pytest.mark.parametrize("rollup", ROLLUPS, ids=lambda rollup: rollup.name)
def test_single_metric_matches_full_rollup_column(spark, rollup):
    events_df = clean_frame(spark, EVENTS)
    full_df = rollup.compute(events_df)
    for name in rollup.metric_names:
        assert rows(rollup.only(name).compute(events_df)) == rows(
            full_df.select(*rollup.keys, name)
        )


@pytest.mark.parametrize("grouped_by", [[], ["date"], ["repo_id", "repo_name"]])
def test_partial_aggregates_sum_to_rollup_totals(spark, grouped_by):
    events_df = clean_frame(spark, EVENTS)
    sum_exprs = sum_columns(REPO_DAILY.metric_names)
    actual_df = (
        REPO_DAILY.partials(events_df, grouped_by).groupBy(*grouped_by).agg(*sum_exprs)
    )
    assert rows(actual_df) == rows(
        REPO_DAILY.compute(events_df).groupBy(*grouped_by).agg(*sum_exprs)
    )
