"""Evaluate the models on held-out data and synthetic anomalies, and check for data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from forgepulse.graph.co_stars import rank_co_starred_repos
from forgepulse.graph.network import BipartiteGraph
from forgepulse.models import queries, segments
from forgepulse.models.bots import score_bots
from forgepulse.models.fake_stars import score_fake_stars
from forgepulse.models.recommend import recommend
from forgepulse.operators.joins import HOT_KEY_SETTING
from forgepulse.plans.rollups import USER_DAILY
from forgepulse.session import temporary_settings
from tests.awkward import make_edge_case_tables
from tests.support import (
    clean_frame,
    run_sql_definition,
    event,
    raw_frame,
    rows,
    write_dataset,
)
from tests.work import collect_execution_metrics

CUTOFF = date(2024, 1, 25)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    """The edge-case dataset with many additional events after the cutoff."""
    future_events = [
        event("star", n % 50, n % 7, "2024-01-26T00:00:00Z") for n in range(300)
    ]
    events = make_edge_case_tables()["raw_events"] + future_events
    return write_dataset(tmp_path_factory.mktemp("future"), raw_events=events)


def test_recommendations_beat_popularity_baseline_on_held_out_stars(spark, medium):
    train, held_out = defaultdict(set), set()
    for user, repo, day in run_sql_definition(medium, "first_stars"):
        if day < CUTOFF:
            train[user].add(repo)
        else:
            held_out.add((user, repo))
    counts = Counter(repo for repos in train.values() for repo in repos)
    popular = sorted(counts, key=lambda repo: (-counts[repo], repo))
    baseline = {
        (u, r) for u in train for r in [r for r in popular if r not in train[u]][:10]
    }

    actual = rows(queries.repo_recommendations(spark, medium))
    pairs = {(user, repo) for user, _, repo, _ in actual}
    assert [row[:2] for row in actual] == [
        (u, n) for u in sorted(train) for n in range(1, 11)
    ]
    assert len(pairs) == len(actual)
    assert all(repo in counts and repo not in train[user] for user, repo in pairs)
    assert all(a[3] >= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])
    assert len(pairs & held_out) > len(baseline & held_out) >= 100
    assert len({repo for _, repo in pairs}) > len({repo for _, repo in baseline})


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_recommends_remaining_repos_when_user_starred_almost_all(spark):
    edges = (
        [(1, repo) for repo in range(95)] + [(2, repo) for repo in range(92)] + [(3, 0)]
    )
    graph = BipartiteGraph(spark.createDataFrame(edges, "user_id long, repo_id long"))
    actual = rows(recommend(graph).select("user_id", "repo_id"))
    assert Counter(user for user, _ in actual) == {2: 3, 3: 10}
    assert actual[:3] == [(2, 92), (2, 93), (2, 94)]


@pytest.fixture(scope="module")
def random_stars(spark) -> BipartiteGraph:
    """A graph of 300 users who each star 10 to 50 of 1,000 repositories."""
    rng = random.Random(1)
    edges = [
        (u, r)
        for u in range(300)
        for r in rng.sample(range(1_000), rng.randint(10, 50))
    ]
    return BipartiteGraph(spark.createDataFrame(edges, "user_id long, repo_id long"))


def test_recommend_does_not_shuffle_individual_candidates(spark, random_stars):
    model_metrics = collect_execution_metrics(
        spark, lambda: rank_co_starred_repos(random_stars, 20).collect()
    )
    total_metrics = collect_execution_metrics(
        spark, lambda: recommend(random_stars, neighbours=20).collect()
    )
    assert (
        total_metrics["shuffled"] - model_metrics["shuffled"] < 10 * random_stars.size
    )


def test_hot_key_handling_does_not_change_recommendations(spark, random_stars):
    expected = rows(recommend(random_stars))
    with temporary_settings(spark, {HOT_KEY_SETTING: "600"}):
        assert len(expected) == 3_000 and rows(recommend(random_stars)) == expected


@pytest.mark.parametrize(
    "query", [queries.repo_recommendations, queries.repo_activity_forecast]
)
def test_events_after_cutoff_do_not_affect_predictions(
    spark, awkward, other_future, query
):
    before_df, after_df = (
        query(spark, data_dir).drop("actual") for data_dir in (awkward, other_future)
    )
    assert rows(before_df) == rows(after_df)


@pytest.mark.parametrize(
    "day, expected", [("2024-01-24", (1, 0, 1.0)), ("2023-06-01", (0, 0, 0.0))]
)
def test_forecast_handles_single_event(spark, tmp_path, day, expected):
    data_dir = write_dataset(tmp_path, raw_events=[event("star", 1, 10, day)])
    assert rows(queries.repo_activity_forecast(spark, data_dir)) == [(10, *expected)]


def issue_openers(spark, issue_counts: list[int]):
    events = [
        event("issue", user, 1) for user, n in enumerate(issue_counts) for _ in range(n)
    ]
    return USER_DAILY.compute(clean_frame(spark, events))


def test_few_distinct_points_each_get_a_segment(spark):
    segments_df = segments.segment_users(issue_openers(spark, [1, 1, 4, 2]))
    assert rows(segments_df.select("user_id", "segment")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 1),
    ]


def test_segmentation_recovers_from_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_fit", lambda *_: [[0.0, 1.0, 0.0], [50.0, 50.0, 50.0]]
    )
    segments_df = segments.segment_users(issue_openers(spark, [1, 2, 3, 4, 5, 6]))
    assert rows(segments_df.select("segment").distinct()) == [(n,) for n in range(5)]


def test_labelled_bots_score_higher_than_humans(spark, medium):
    actual = rows(queries.bot_classifier(spark, medium))
    events = run_sql_definition(medium, "normalize_events")
    counts = Counter(row[1] for row in events if row[1] is not None)
    bot_ids = {row[1] for row in events if (row[2] or "").endswith("[bot]")}
    assert [row[:3] for row in actual] == [
        (u, counts[u], u in bot_ids) for u in sorted(counts)
    ]
    bot_scores, human_scores = (
        np.array([r[3] for r in actual if r[2] == label]) for label in (True, False)
    )
    assert all(0 <= row[3] <= 1 for row in actual)
    assert (bot_scores[:, None] > human_scores).mean() > 0.95


def test_bots_with_identical_schedules_score_higher_than_humans(spark):
    rng = random.Random(1)
    format_time = "2024-01-{:02}T{:02}:00:00Z".format
    bot_events = [
        event("push", user, user, format_time(day, hour), login=f"fleet{user}[bot]")
        for user in range(25)
        for day in range(1, 6)
        for hour in range(0, 24, 6)
    ]
    human_events = [
        event(
            kind,
            user,
            rng.randrange(50),
            format_time(rng.randint(1, 28), rng.randrange(24)),
        )
        for user in range(100, 300)
        for kind in rng.choices(["push", "star", "pr"], k=rng.randint(1, 25))
    ]
    scores = np.array(
        [
            row[3]
            for row in rows(score_bots(raw_frame(spark, bot_events + human_events)))
        ]
    )
    assert (scores[:25, None] > scores[25:]).mean() > 0.99


def test_own_label_does_not_leak_into_bot_score(spark):
    def compute_scores(login: str) -> list[float]:
        events = [
            event(
                "push" if user % 3 else "star",
                user,
                n % 3,
                f"2024-01-{1 + user % 28:02}T{n:02}:00:00Z",
                login=login if user == 0 else f"u{user}" + "[bot]" * (user % 3 == 1),
            )
            for user in range(60)
            for n in range(1 + user % 7)
        ]
        return [row[3] for row in rows(score_bots(raw_frame(spark, events)))]

    unlabelled = compute_scores("someone")
    labelled = compute_scores("someone[bot]")
    assert labelled[0] == pytest.approx(unlabelled[0], rel=1e-6)
    assert labelled != pytest.approx(unlabelled, rel=1e-6)


def test_all_scores_are_zero_without_labelled_bots(spark):
    events = [event("push", 1, None, "2024-01-05", login=None), event("star", 2, 10)]
    assert rows(score_bots(raw_frame(spark, events))) == [
        (1, 1, False, 0.0),
        (2, 1, False, 0.0),
    ]


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("ring_count", [1, 8])
def test_flags_fake_star_rings_at_any_prevalence_but_not_organic_spike(
    spark, ring_count
):
    rng = random.Random(3)
    organic_stars = [
        event("star", user, repo, f"2024-01-{rng.randint(1, 31)}")
        for repo in range(150)
        for user in rng.sample(range(500), rng.randint(3, 40))
    ]
    pushes = [event("push", user, 0) for user in range(470)]
    spike_stars = [event("star", user, 500) for user in range(200)]
    ring_repos = range(600, 600 + 4 * ring_count)
    ring_stars = [
        event("star", repo // 4 * 100 + n, repo)
        for repo in ring_repos
        for n in range(12)
    ]
    scores_df = score_fake_stars(
        clean_frame(spark, organic_stars + pushes + spike_stars + ring_stars)
    )
    scores = dict(rows(scores_df.select("repo_id", "fake_score")))
    assert len(scores) == 151 + len(ring_repos)
    assert all(math.isfinite(score) and score >= 0 for score in scores.values())
    assert {repo for repo, score in scores.items() if score >= 3} == set(ring_repos)


def test_four_user_ring_scores_higher_than_organic_repos_of_any_size(spark):
    rng = random.Random(4)
    organic_stars = [
        event("star", user, repo, f"2024-01-{rng.randint(1, 31)}")
        for repo in range(300)
        for user in rng.sample(range(500), rng.choice([1, 1, 2, 3, 4, 8, 30]))
    ]
    pushes = [event("push", user, 0) for user in range(450)]
    ring_stars = [
        event("star", 900 + user, repo) for user in range(4) for repo in (600, 601, 602)
    ]
    scores_df = score_fake_stars(
        clean_frame(spark, organic_stars + pushes + ring_stars)
    )
    scores = [score for _, score in rows(scores_df.select("repo_id", "fake_score"))]
    assert min(scores[-3:]) > max(3, *scores[:-3])
