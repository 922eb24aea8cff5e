"""Tests for graph algorithms on adversarial inputs: hubs, long chains and planted communities."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.graph import co_stars, components, heavy_users, queries, similarity
from forgepulse.graph.communities import detect_communities
from forgepulse.graph.core import find_k_core
from forgepulse.graph.influence import compute_pagerank
from forgepulse.graph.network import BipartiteGraph
from forgepulse.session import temporary_settings
from tests.support import run_sql_definition, normalize_rows, rows
from tests.work import collect_execution_metrics


def make_network(spark, edges) -> BipartiteGraph:
    return BipartiteGraph(
        spark.createDataFrame(sorted(set(edges)), "user_id long, repo_id long")
    )


def make_skewed_links(seed: int, num_repos: int = 60) -> set[tuple[int, int]]:
    """Generate sparse edges, plus one user who stars every repo and five who star about half."""
    rng = random.Random(seed)
    edges = {(rng.randrange(10, 70), rng.randrange(num_repos)) for _ in range(150)}
    heavy_edges = product(range(6), range(num_repos))
    return edges | {
        (user, repo) for user, repo in heavy_edges if user == 0 or rng.random() < 0.5
    }


def stargazers(edges) -> dict[int, set[int]]:
    users_by_repo = defaultdict(set)
    for user, repo in edges:
        users_by_repo[repo].add(user)
    return users_by_repo


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize(
    "heavy_stars, few_voices, min_shared",
    [(1_000, 12, 2), (10, 12, 2), (10, 3, 1), (0, 6, 3)],
)
def test_co_stars_are_exact_for_any_heavy_user_threshold(
    spark, monkeypatch, heavy_stars, few_voices, min_shared
):
    monkeypatch.setattr(heavy_users, "FEW_VOICES", few_voices)
    edges = make_skewed_links(seed=heavy_stars)
    edges |= {(-1, repo) for user, repo in edges if user == 1}
    users = stargazers(edges)
    neighbors = defaultdict(list)
    for a, b in permutations(users, 2):
        if len(users[a] & users[b]) >= min_shared:
            neighbors[a].append((-len(users[a] & users[b]), b))
    expected = [
        (a, rank, b, -neg_shared)
        for a in neighbors
        for rank, (neg_shared, b) in enumerate(sorted(neighbors[a])[:3], start=1)
    ]
    result_df = co_stars.rank_co_starred_repos(
        make_network(spark, edges), 3, min_shared, heavy_stars
    )
    assert rows(result_df) == normalize_rows(expected)


@pytest.mark.parametrize("heavy_stars", [1_000, 10])
def test_co_stars_are_independent_of_popular_repo_threshold(
    spark, monkeypatch, heavy_stars
):
    graph = make_network(spark, make_skewed_links(seed=3))
    expected = rows(co_stars.rank_co_starred_repos(graph))
    monkeypatch.setattr(co_stars, "POPULAR_STARGAZERS", 6)
    assert (
        expected
        and rows(co_stars.rank_co_starred_repos(graph, heavy_stars=heavy_stars))
        == expected
    )


@pytest.mark.parametrize("further_stars", [0, 1_001])
def test_pairs_with_one_shared_user_are_not_shuffled_or_written(spark, further_stars):
    user_pairs = [(0, 1), *combinations(range(120), 2)]
    edges = [(user, repo) for repo, users in enumerate(user_pairs) for user in users]
    graph = make_network(spark, edges + [(-1, -repo) for repo in range(further_stars)])

    def run_co_stars() -> None:
        assert rows(co_stars.rank_co_starred_repos(graph)) == [
            (0, 1, 1, 2),
            (1, 1, 0, 2),
        ]

    metrics = collect_execution_metrics(spark, run_co_stars)
    num_pairs = 120 * math.comb(119, 2)
    assert metrics["shuffled"] + metrics["written"] < num_pairs / 4


def test_two_users_starring_all_repos_cause_no_quadratic_blowup(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id % 2 AS user_id", "id DIV 2 AS repo_id"
    )
    grouped = co_stars.rank_co_starred_repos(BipartiteGraph(edges_df), n=2).groupBy(
        "other_repo_id", "shared_users"
    )
    assert rows(grouped.count()) == [(0, 2, 99_999), (1, 2, 99_999), (2, 2, 2)]


def test_twenty_users_each_starring_a_quarter_of_repos_cause_no_quadratic_blowup(spark):
    adjacency = np.random.default_rng(1).random((40_000, 20)) < 0.25
    repos, users = np.nonzero(adjacency)
    edges_df = spark.createDataFrame(pa.table({"user_id": users, "repo_id": repos}))
    actual = set(rows(co_stars.rank_co_starred_repos(BipartiteGraph(edges_df))))
    assert len(actual) == 5 * (adjacency.sum(axis=1) >= 2).sum()
    for repo in np.flatnonzero(adjacency.sum(axis=1) >= 2)[::400]:
        shared_counts = adjacency[:, adjacency[repo]].sum(axis=1)
        shared_counts[repo] = 0
        top_ranked = enumerate(np.argsort(-shared_counts, kind="stable")[:5], start=1)
        assert {
            (repo, rank, other, shared_counts[other]) for rank, other in top_ranked
        } <= actual


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("threshold, min_stargazers", [(0.5, 5), (0.3, 2), (0.7, 3)])
def test_finds_all_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold, min_stargazers
):
    monkeypatch.setattr(similarity, "HEAVY_USER_STARS", 5)
    half_overlap_edges = [
        *product(range(100, 140), [100]),
        *product(range(100, 120), [101]),
    ]
    edges = make_skewed_links(seed=min_stargazers) | set(half_overlap_edges)
    users = {
        repo: ids
        for repo, ids in stargazers(edges).items()
        if len(ids) >= min_stargazers
    }
    pairs = (
        (
            a,
            b,
            len(users[a] & users[b]),
            len(users[a] & users[b]) / len(users[a] | users[b]),
        )
        for a, b in combinations(sorted(users), 2)
    )
    expected = normalize_rows(pair for pair in pairs if pair[3] >= threshold)
    result_df = similarity.similar_repos(
        make_network(spark, edges), threshold, min_stargazers
    )
    assert expected and rows(result_df) == expected


def test_three_users_starring_all_repos_generate_no_candidate_pairs(spark):
    edges_df = spark.range(500_000).selectExpr(
        "IF(id % 5 < 3, -(id % 5), id) AS user_id", "id DIV 5 AS repo_id"
    )
    assert rows(similarity.similar_repos(BipartiteGraph(edges_df))) == []


@pytest.mark.parametrize("everywhere", [4, 64, 200])
def test_pair_generation_scales_linearly_with_repos_for_any_hub_user_count(
    spark, everywhere
):
    def count_generated_rows(num_repos: int) -> tuple[int, int]:
        # Each repo has just enough exclusive stargazers to stay below the similarity threshold.
        degree = everywhere + everywhere // 2 + 1
        user_expr = f"IF(id % {degree} < {everywhere}, -(id % {degree}), id) AS user_id"
        graph = BipartiteGraph(
            spark.range(num_repos * degree).selectExpr(
                user_expr, f"id DIV {degree} AS repo_id"
            )
        )

        def run_co_stars() -> None:
            result_df = co_stars.rank_co_starred_repos(graph, n=1, heavy_stars=100)
            counts = rows(result_df.groupBy("other_repo_id", "shared_users").count())
            assert counts == [(0, everywhere, num_repos - 1), (1, everywhere, 1)]

        def run_similarity() -> None:
            assert rows(similarity.similar_repos(graph)) == []

        return (
            collect_execution_metrics(spark, run_co_stars)["made"],
            collect_execution_metrics(spark, run_similarity)["made"],
        )

    assert all(
        0 < doubled < 2.3 * baseline
        for baseline, doubled in zip(
            count_generated_rows(500), count_generated_rows(1_000)
        )
    )


@pytest.fixture
def few_edges_at_once(spark, monkeypatch):
    """Limit the edges a task processes at once to force many iterations, as on a large graph."""
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        yield


@pytest.mark.usefixtures("few_edges_at_once")
def test_long_chain_is_one_connected_component(spark):
    chain = [(user, repo) for user in range(300) for repo in (user + 5, user + 6)]
    result_df = components.find_repo_components(
        make_network(spark, [*chain, (1_000, 1), (1_001, 1)])
    )
    assert rows(result_df) == [
        (1, 1, 1, 2),
        *((repo, 5, 301, 300) for repo in range(5, 306)),
    ]


def test_k_core_prunes_entire_dangling_chain(spark):
    core_edges = list(product(range(2), range(2)))
    chain = [(user, repo) for user in range(2, 12) for repo in (user - 1, user)]
    assert rows(find_k_core(make_network(spark, core_edges + chain), min_links=2)) == [
        ("repo", 0, 2, 2),
        ("repo", 1, 2, 3),
        ("user", 0, 2, 2),
        ("user", 1, 2, 2),
    ]


def test_k_core_rewrites_do_not_grow_with_chain_length(spark):
    core_edges = list(product(range(-200, 2), range(-100, 2)))

    def count_written_rows(chain_length: int) -> int:
        chain = [
            (user, repo) for user in range(2, chain_length) for repo in (user - 1, user)
        ]
        graph = make_network(spark, core_edges + chain)

        def run_k_core() -> None:
            assert find_k_core(graph, min_links=2).count() == 202 + 102

        return collect_execution_metrics(spark, run_k_core)["written"]

    assert count_written_rows(12) - count_written_rows(6) < len(core_edges) / 10


def test_pagerank_weights_stars_from_low_degree_users_higher(spark):
    scores_df = compute_pagerank(
        make_network(spark, [(1, 1), (2, 2), (2, 3)]), iterations=1
    )
    assert rows(scores_df) == [(1, 1, 1.0), (2, 1, 0.575), (3, 1, 0.575)]


@pytest.mark.usefixtures("hot_keys_everywhere", "few_edges_at_once")
@pytest.mark.parametrize(
    "name", ["repo_influence_rank", "star_dense_core", "contribution_components"]
)
def test_salting_hot_keys_does_not_change_results(spark, awkward, name):
    assert rows(getattr(queries, name)(spark, awkward)) == run_sql_definition(
        awkward, name
    )


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_planted_communities_are_recovered_despite_a_hub(spark):
    rng = random.Random(1)
    edges = [
        (user, repo)
        for user, repo in product(range(160), range(40))
        if rng.random() < (0.5 if user % 4 == repo % 4 else 0.01)
    ]
    hub_edges = [(user, 100) for user in range(160)]
    isolated_edges = [(500, 200)]
    result_df = detect_communities(
        make_network(spark, edges + hub_edges + isolated_edges)
    )
    repos_by_community = defaultdict(set)
    for repo, community in rows(result_df.select("repo_id", "community_id")):
        repos_by_community[community] |= {repo} - {100}
    planted = [set(range(start, 40, 4)) for start in range(4)]
    assert sorted(filter(None, repos_by_community.values()), key=min) == [
        *planted,
        {200},
    ]


def make_four_communities(num_users: int, num_repos: int) -> list[tuple[int, int]]:
    rng = random.Random(2)
    pairs = product(range(num_users), range(num_repos))
    return [
        (u, r) for u, r in pairs if rng.random() < (0.6 if u % 4 == r % 4 else 0.02)
    ]


def test_community_iteration_shuffles_each_edge_once_per_side(spark):
    graph = make_network(spark, make_four_communities(400, 400))

    def count_shuffled_rows(tolerance: float) -> int:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return collect_execution_metrics(
                spark, lambda: detect_communities(graph, tolerance).collect()
            )["shuffled"]

    one_iteration = count_shuffled_rows(tolerance=1)
    baseline = count_shuffled_rows(tolerance=math.inf)
    assert 0 < one_iteration - baseline < 2.5 * graph.size


def test_communities_match_without_broadcast_and_leak_no_cached_rdds(spark, request):
    edges = make_four_communities(60, 24)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    expected = rows(detect_communities(make_network(spark, edges), tolerance=1))
    request.getfixturevalue("nothing_broadcast")
    request.getfixturevalue("hot_keys_everywhere")
    assert rows(detect_communities(make_network(spark, edges), tolerance=1)) == expected
    assert set(get_cached_rdds()) <= cached_before


def test_repo_communities_have_high_modularity(spark, medium):
    actual = rows(queries.repo_communities(spark, medium))
    community_by_repo = {repo: community_id for repo, _, community_id, _, _ in actual}
    volume = {community_id: num_stars for _, _, community_id, _, num_stars in actual}
    stars = run_sql_definition(medium, "first_stars")
    label_counts_by_user = defaultdict(Counter)
    for user, repo, _ in stars:
        label_counts_by_user[user][community_by_repo[repo]] += 1
    unnormalized_modularity = sum(
        max(
            n - counts.total() * volume[label] / len(stars)
            for label, n in counts.items()
        )
        for counts in label_counts_by_user.values()
    )
    assert sum(volume.values()) == len(stars)
    assert unnormalized_modularity / len(stars) > 0.5
