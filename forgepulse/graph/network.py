"""A materialized bipartite graph of users and repositories, with skew-aware joins."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.joins import (
    Join,
    Salts,
    find_hot_keys,
    repeated_join,
    salted_join,
)
from forgepulse.operators.links import star_events
from forgepulse.session import estimate_task_count
from forgepulse.sources.scratch import ScratchTable

USER, REPO = "user_id", "repo_id"
OTHER_SIDE = {USER: REPO, REPO: USER}
DEGREE_COLUMNS = {USER: "user_degree", REPO: "repo_degree"}

# Additional columns for repository pairs.
OTHER, SHARED = "other_repo_id", "shared_users"


class BipartiteGraph:
    """A graph of distinct (`user_id`, `repo_id`) edges, with optional attribute columns.

    The edges are written to shared storage once, since every analysis reads them many times.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._table = ScratchTable(edges, "links")
        self._hubs: dict[str, Salts] = {}
        # Filtering null ids up front makes all scans identical, so Spark reuses their shuffles.
        self.links = self._table.rows.filter(
            f"{USER} IS NOT NULL AND {REPO} IS NOT NULL"
        )

    @classmethod
    def of_stars(cls, events: DataFrame) -> BipartiteGraph:
        """Build the graph of users and their starred repositories from clean events."""
        return cls(star_events(events).select(USER, REPO).distinct())

    @property
    def size(self) -> int:
        """The number of edges."""
        return self._table.size

    @property
    def tasks(self) -> int:
        """The estimated number of tasks for processing one row per edge."""
        return estimate_task_count(self.links.sparkSession, self.size)

    def degrees(self, side: str, output_column: str) -> DataFrame:
        """Return the degree of each user or repository in `output_column`."""
        return self.links.groupBy(side).agg(F.count("*").alias(output_column))

    def hubs(self, side: str) -> Salts:
        """Return salt counts for the hot keys of `side`: nodes with too many edges for one task."""
        if side not in self._hubs:
            self._hubs[side] = find_hot_keys(self.links, side, self.size)
        return self._hubs[side]

    def attach(
        self,
        node_attrs: DataFrame,
        side: str,
        how: str = "inner",
        to: DataFrame | None = None,
    ) -> DataFrame:
        """Join one side's `node_attrs` to the edges, or to `to`, a DataFrame derived from them.

        Hot keys are salted to spread their edges across tasks.
        """
        return salted_join(
            self.links if to is None else to, node_attrs, side, self.hubs(side), how
        )

    def attaching(self, side: str) -> AbstractContextManager[Join]:
        """Return a context manager for repeated joins on `side` without reshuffling the edges."""
        return repeated_join(self.links, side, self.hubs(side), self.tasks)

    def part(self, edges: DataFrame) -> BipartiteGraph:
        """Build a subgraph from `edges`, reusing the hot keys since a subset can't add new ones."""
        subgraph = BipartiteGraph(edges)
        subgraph._hubs = {side: self.hubs(side) for side in OTHER_SIDE}
        return subgraph

    def with_degrees(self) -> BipartiteGraph:
        """Return the graph with both endpoint degrees (`DEGREE_COLUMNS`) added to each edge."""
        edges = self.links
        for side, degree_column in DEGREE_COLUMNS.items():
            edges = self.attach(self.degrees(side, degree_column), side, to=edges)
        return self.part(edges)

    def discard(self) -> None:
        """Release the graph's scratch storage early."""
        self._table.discard()
