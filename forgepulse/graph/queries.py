"""Graph queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.event_kinds import PR_OPENED, has_bot_login
from forgepulse.graph.co_stars import rank_co_starred_repos
from forgepulse.graph.communities import detect_communities
from forgepulse.graph.components import find_repo_components
from forgepulse.graph.core import find_k_core
from forgepulse.graph.influence import compute_pagerank
from forgepulse.graph.network import REPO, USER, BipartiteGraph
from forgepulse.graph.similarity import similar_repos
from forgepulse.operators.links import user_repo_events
from forgepulse.sources.dataset import read_clean_events


def co_starred_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-starred repositories for each repository."""
    return rank_co_starred_repos(_load_star_graph(spark, data_dir))


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with similar stargazers, a sign of related projects or bought stars."""
    return similar_repos(_load_star_graph(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by PageRank on the star graph."""
    return compute_pagerank(_load_star_graph(spark, data_dir))


def star_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the star graph, which contains dense communities and star rings."""
    return find_k_core(_load_star_graph(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster starred repositories into communities by shared stargazers."""
    return detect_communities(_load_star_graph(spark, data_dir))


def contribution_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by non-bot pull request authors."""
    events = user_repo_events(read_clean_events(spark, data_dir))
    contributions = events.filter(PR_OPENED.matches() & ~has_bot_login())
    return find_repo_components(
        BipartiteGraph(contributions.select(USER, REPO).distinct())
    )


def _load_star_graph(spark: SparkSession, data_dir: str) -> BipartiteGraph:
    return BipartiteGraph.of_stars(read_clean_events(spark, data_dir))
