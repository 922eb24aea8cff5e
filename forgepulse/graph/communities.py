"""Community detection on the star graph by bipartite modularity optimization.

Label propagation alternates between users and repositories, assigning each node to the community
where its edge count most exceeds the count expected at random (Barber, 2007). On its own this
converges to many small communities, so communities are merged between iterations when that also
improves modularity (Liu and Murata, 2010). Labels propagate only along edges, so disconnected
repositories never share a community.

The edges are partitioned once per side and reused. Each propagation step shuffles one id and one
label per edge, and the merge step reuses the label counts from the repository step.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.network import (
    DEGREE_COLUMNS,
    OTHER_SIDE,
    REPO,
    USER,
    BipartiteGraph,
)
from forgepulse.operators.joins import (
    Join,
    fits_broadcast,
    get_hot_key_threshold,
    find_hot_keys,
    salted_join,
)
from forgepulse.sources.scratch import materialize

# Convergence threshold for the modularity improvement per iteration.
MODULARITY_TOLERANCE = 1e-3


def detect_communities(
    star_graph: BipartiteGraph, tolerance: float = MODULARITY_TOLERANCE
) -> DataFrame:
    """Return each starred repository's community, stargazer count and community size.

    Iterates until modularity improves by no more than `tolerance` and keeps the best labeling.
    `community_id` is the community's most starred repository, with ties broken by the lowest id.
    """
    graph = star_graph.with_degrees()
    with graph.attaching(USER) as user_join, graph.attaching(REPO) as repo_join:
        repos = _optimize_modularity(
            graph, {USER: user_join, REPO: repo_join}, tolerance
        )

    community_stats = repos.groupBy("label").agg(
        _argmax(REPO, by=F.col("degree")).alias("community_id"),
        F.count("*").alias("community_repos"),
        F.sum("degree").alias("community_stars"),
    )
    return _join_by_label(
        graph, repos, materialize(community_stats, "communities")
    ).select(
        REPO,
        F.col("degree").alias("stargazers"),
        *community_stats.drop("label").columns,
    )


def _optimize_modularity(
    graph: BipartiteGraph, edge_joins: Mapping[str, Join], tolerance: float
) -> DataFrame:
    """Return the best repository labeling found, starting from singleton communities."""
    initial_columns = {"label": F.col(REPO), "volume": F.col(DEGREE_COLUMNS[REPO])}

    def run_iteration(user_votes: DataFrame) -> tuple[DataFrame, DataFrame]:
        users = materialize(
            _get_memberships(user_votes).drop("gain"), "community-members"
        )
        return users, materialize(
            _propagate_labels(graph, edge_joins, users, USER), "community-votes"
        )

    users, votes = run_iteration(
        _select_best_labels(graph, graph.links.withColumns(initial_columns), USER)
    )
    best_modularity = _compute_modularity(graph, _get_memberships(votes))
    delta = math.inf
    while delta > tolerance:
        users, new_votes = run_iteration(
            _propagate_labels(
                graph, edge_joins, _merge_communities(graph, users, votes), REPO
            )
        )
        delta = (
            _compute_modularity(graph, _get_memberships(new_votes)) - best_modularity
        )
        if delta > 0:
            best_modularity = best_modularity + delta
            votes = new_votes
    return _get_memberships(votes)


def _compute_modularity(graph: BipartiteGraph, members: DataFrame) -> float:
    """Compute modularity from the gains of one side's `members` after their label update."""
    return (members.agg(F.sum("gain")).first()[0] or 0.0) / max(graph.size, 1)


def _propagate_labels(
    graph: BipartiteGraph, edge_joins: Mapping[str, Join], members: DataFrame, side: str
) -> DataFrame:
    """Propagate the labels of one side's `members` and return the other side's votes.

    Volumes are shuffled with the edges only when there are too many communities to broadcast.
    """
    labels = members.select(side, "label")
    volumes = _compute_volumes(members)
    if _can_broadcast(graph, volumes):
        return _select_best_labels(
            graph, edge_joins[side](labels), OTHER_SIDE[side], volumes
        )
    return _select_best_labels(
        graph,
        edge_joins[side](_join_by_label(graph, labels, volumes)),
        OTHER_SIDE[side],
    )


def _select_best_labels(
    graph: BipartiteGraph,
    messages: DataFrame,
    side: str,
    volumes: DataFrame | None = None,
) -> DataFrame:
    """Return each node's votes (edge `count` per candidate label `offered`) and its best `label`.

    `messages` holds the neighbor's `label` for each edge, plus its `volume` unless `volumes` is
    given. `gain` is null except on the row for the best label.
    """
    keys = [side, "label", *(["volume"] if volumes is None else [])]
    gain = F.col("count") - F.col("degree") * (F.col("volume") / graph.size)
    best_candidate = F.min(F.struct(-gain, "offered"))
    node_window = Window.partitionBy(side)

    def count_votes(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*df.columns).count()
        counts = (
            counts if volumes is None else counts.join(F.broadcast(volumes), "label")
        )
        return counts.withColumnRenamed("label", "offered")

    is_hub = F.lit(bool(graph.hubs(side))) & (
        F.col(DEGREE_COLUMNS[side]) > get_hot_key_threshold(messages)
    )
    votes = (
        count_votes(
            messages.filter(~is_hub).select(*keys).repartition(graph.tasks, side)
        )
        .withColumn("degree", F.sum("count").over(node_window))
        .withColumn("choice", best_candidate.over(node_window))
    )
    if graph.hubs(side):
        # A hub has too many messages for one task, so pre-aggregate them before the shuffle.
        hub_votes = count_votes(
            messages.filter(is_hub).select(
                *keys, F.col(DEGREE_COLUMNS[side]).alias("degree")
            )
        )
        hub_choices = hub_votes.groupBy(side).agg(best_candidate.alias("choice"))
        votes = votes.unionByName(hub_votes.join(F.broadcast(hub_choices), side))
    best_label = F.col("choice.offered")
    best_gain = F.when(F.col("offered") == best_label, gain).alias("gain")
    return votes.select(
        side, "degree", best_label.alias("label"), best_gain, "offered", "count"
    )


def _get_memberships(votes: DataFrame) -> DataFrame:
    """Return one row per node with its `degree`, `label` and `gain`."""
    return votes.filter(F.col("offered") == F.col("label")).drop("offered", "count")


def _merge_communities(
    graph: BipartiteGraph, users: DataFrame, votes: DataFrame
) -> DataFrame:
    """Merge each community's repositories into its best-scoring neighbor, if that one is larger.

    Inter-community edge counts come from the repositories' `votes` on the labels of `users`.
    """
    repos = _get_memberships(votes).drop("gain")
    label_columns = ("label", "offered")
    volumes = _compute_volumes(users.drop(USER).unionByName(repos.drop(REPO)))
    community_edges = (
        votes.filter(F.col("offered") != F.col("label"))
        .groupBy(
            F.least(*label_columns).alias("a"), F.greatest(*label_columns).alias("b")
        )
        .agg(F.sum("count").alias("count"))
    )
    if not _can_broadcast(graph, volumes):
        community_edges = materialize(community_edges, "community-links")
    enriched = community_edges
    for endpoint in ("a", "b"):
        lookup = volumes.select(
            F.col("label").alias(endpoint), F.struct("volume", "label")
        )
        enriched = _join_by_label(
            graph,
            community_edges,
            lookup.toDF(endpoint, f"{endpoint}_in"),
            key=endpoint,
            to=enriched,
        )

    a, b = F.col("a_in"), F.col("b_in")
    directions = (
        F.struct(src.alias("own"), dst.alias("other")) for src, dst in ((a, b), (b, a))
    )
    gain = F.col("count") - F.col("own.volume") * (
        F.col("other.volume") / (2 * graph.size)
    )
    merge_targets = (
        enriched.select(F.inline(F.array(*directions)), "count")
        .filter(gain > 0)
        .groupBy("own.label", "own.volume")
        .agg(_argmax("other", by=gain / F.sqrt("other.volume")).alias("other"))
        .filter(F.col("other") > F.struct("volume", "label"))
        .select("label", F.col("other.label").alias("target"))
    )
    repos_with_targets = _join_by_label(
        graph, repos, materialize(merge_targets, "community-moves"), "left"
    )
    merged = repos_with_targets.select(
        REPO, "degree", F.coalesce("target", "label").alias("label")
    )
    return materialize(merged, "merged-communities")


def _compute_volumes(members: DataFrame) -> DataFrame:
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    return materialize(volumes, "community-volumes")


def _can_broadcast(graph: BipartiteGraph, lookup: DataFrame) -> bool:
    """Return whether the materialized community `lookup` is small enough to broadcast."""
    return fits_broadcast(lookup, graph.size) or fits_broadcast(lookup, lookup.count())


def _join_by_label(
    graph: BipartiteGraph,
    df: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    key: str = "label",
    to: DataFrame | None = None,
) -> DataFrame:
    """Join a community `lookup` to `df`, or to `to`, a DataFrame derived from `df`.

    Both `df` and `lookup` should be materialized.
    """
    to = df if to is None else to
    if _can_broadcast(graph, lookup):
        return to.join(F.broadcast(lookup), key, how)
    return salted_join(to, lookup, key, find_hot_keys(df, key, graph.size), how)


def _argmax(column: str, by: Column) -> Column:
    """Return the value of `column` that maximizes `by`, breaking ties by the smallest value."""
    return F.min(F.struct(-by, column))[column]
