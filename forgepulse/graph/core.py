"""Compute the k-core of a graph by iteratively pruning low-degree nodes.

While pruning removes a large fraction of the edges, the remaining edges are checkpointed. After
that, pruning is incremental: each pass subtracts only the edges of the newly removed nodes (the
frontier), without shuffling or rewriting the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.graph.network import (
    DEGREE_COLUMNS,
    OTHER_SIDE,
    REPO,
    USER,
    BipartiteGraph,
)
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchTable

# Number of pruning rounds, alternating between sides, before the remaining edges are checkpointed.
PRUNE_ROUNDS_PER_CHECKPOINT = 4
# Checkpointing is worthwhile as long as at most this fraction of the edges remains.
CHECKPOINT_SIZE_RATIO = 0.8


def find_k_core(network: BipartiteGraph, min_links: int = 5) -> DataFrame:
    """Return the nodes of the largest subgraph in which every node has at least `min_links` edges.

    `core_stars` is a node's degree within the core and `all_stars` its degree in the full graph.
    """
    previous_size = network.size
    core = _prune_low_degree_nodes(network, min_links)
    while (
        not _compute_degrees(core, "links").filter(F.col("links") < min_links).isEmpty()
    ):
        prune = (
            _prune_low_degree_nodes
            if core.size <= CHECKPOINT_SIZE_RATIO * previous_size
            else _prune_incrementally
        )
        previous = core
        previous_size = core.size
        core = prune(core, min_links)
        previous.discard()
    return _compute_degrees(core, "core_stars").join(
        _compute_degrees(network, "all_stars"), ["entity_kind", "entity_id"]
    )


def _prune_low_degree_nodes(network: BipartiteGraph, min_links: int) -> BipartiteGraph:
    """Alternate between sides, dropping nodes with fewer than `min_links` remaining neighbors."""

    def find_retained_nodes(edges: DataFrame, side: str) -> DataFrame:
        return (
            edges.groupBy(side).count().filter(F.col("count") >= min_links).select(side)
        )

    edges, side = network.links, USER
    for _ in range(PRUNE_ROUNDS_PER_CHECKPOINT - 1):
        edges, side = (
            network.attach(find_retained_nodes(edges, side), side),
            OTHER_SIDE[side],
        )
    return network.part(
        network.attach(find_retained_nodes(edges, side), side, to=edges)
    )


def _prune_incrementally(network: BipartiteGraph, min_links: int) -> BipartiteGraph:
    """Prune to convergence, tracking only nodes that have `lost` edges or are below `min_links`."""

    def build_node_struct(side: str) -> Column:
        degree = F.col(DEGREE_COLUMNS[side]).alias("degree")
        return F.struct(F.lit(side).alias("side"), F.col(side).alias("id"), degree)

    annotated = network.with_degrees()
    directions = (
        F.struct(
            build_node_struct(src).alias("node"), build_node_struct(dst).alias("far")
        )
        for src, dst in OTHER_SIDE.items()
    )
    edges = annotated.links.select(F.inline(F.array(*directions)))
    is_low_degree = F.col("node.degree") - F.col("lost") < min_links
    initial_state = edges.selectExpr("node", "0L AS lost", "false AS subtracted")
    state = ScratchTable(
        initial_state.filter(is_low_degree).distinct(), "touched-nodes"
    )
    while frontier_size := (
        frontier := state.rows.filter(is_low_degree & ~F.col("subtracted"))
    ).count():
        removed_edges = lookup_join(
            edges, frontier.select("node"), "node", frontier_size
        )
        decrements = removed_edges.selectExpr(
            "far AS node", "1L AS lost", "false AS subtracted"
        )
        updates_by_node = (
            state.rows.withColumn("subtracted", is_low_degree)
            .union(decrements)
            .groupBy("node")
        )
        next_state = updates_by_node.agg(
            *sum_columns(["lost"]), F.max("subtracted").alias("subtracted")
        )
        previous = state
        state = ScratchTable(next_state, "touched-nodes")
        previous.discard()
    annotated.discard()

    remaining_edges = network.links
    for side in OTHER_SIDE:
        pruned_nodes = (
            state.rows.filter(is_low_degree & (F.col("node.side") == side))
            .select("node.id")
            .toDF(side)
        )
        remaining_edges = network.attach(
            pruned_nodes, side, "left_anti", to=remaining_edges
        )
    return network.part(remaining_edges)


def _compute_degrees(network: BipartiteGraph, output_column: str) -> DataFrame:
    users, repos = (
        network.degrees(side, output_column).select(
            F.lit(kind).alias("entity_kind"),
            F.col(side).alias("entity_id"),
            output_column,
        )
        for kind, side in (("user", USER), ("repo", REPO))
    )
    return users.unionByName(repos)
