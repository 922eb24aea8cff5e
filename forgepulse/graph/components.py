"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration contracts every node into the minimum-hash node that any task finds it connected to
locally, which always covers its neighbors. This shrinks any graph by a constant factor, so even a
long chain takes a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.network import REPO, USER, BipartiteGraph
from forgepulse.operators.joins import find_hot_keys, salted_join
from forgepulse.sources.scratch import ScratchTable, materialize

# Number of Arrow batches a task processes together: one million edges by default.
BATCHES_AT_ONCE = 100

_ENDPOINT_COLUMNS = ("a", "b")


def find_repo_components(graph: BipartiteGraph) -> DataFrame:
    """Return each repository's connected component with its repository and user counts.

    `component_id` is the lowest repository id in the component.
    """
    # Link each user's repositories to one anchor to connect them without generating all pairs.
    anchors = graph.links.groupBy(USER).agg(F.min(REPO).alias("anchor"))
    anchor_edges = graph.attach(anchors, USER)
    labels = label_connected_components(
        anchor_edges.select(REPO, "anchor")
    ).withColumnRenamed("node", REPO)
    labeled_repos = materialize(
        anchor_edges.groupBy(REPO)
        .agg(F.count_if(F.col(REPO) == F.col("anchor")).alias("anchored_users"))
        .join(labels, REPO, "left")
        .withColumn("label", F.coalesce("label", REPO)),
        "component-members",
    )
    components = labeled_repos.groupBy("label").agg(
        F.min(REPO).alias("component_id"),
        F.count("*").alias("component_repos"),
        F.sum("anchored_users").alias("component_users"),
    )
    hot_keys = find_hot_keys(labeled_repos, "label", graph.size)
    return salted_join(
        labeled_repos.select(REPO, "label"), components, "label", hot_keys
    ).drop("label")


def label_connected_components(pairs: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` that has an edge to another node.

    `pairs` has two id columns. Each label is the id of an arbitrary node in its component.
    """
    edges, mappings = _materialize_edges(pairs), []
    while not mappings or edges.size:
        mappings.append(
            ScratchTable(
                _select_representatives(edges.rows, seed=len(mappings)), "leaders"
            )
        )
        previous = edges
        edges = _materialize_edges(_contract_edges(edges, mappings[-1].rows))
        previous.discard()

    labels = mappings.pop().rows
    for mapping in reversed(mappings):
        hot_keys = find_hot_keys(mapping.rows, "label", mapping.size)
        joined = salted_join(
            mapping.rows, labels.toDF("label", "last"), "label", hot_keys, "left"
        )
        labels = joined.select("node", F.coalesce("last", "label").alias("label"))
    return labels


def _materialize_edges(pairs: DataFrame) -> ScratchTable:
    canonical_edges = pairs.select(
        F.least(*pairs.columns), F.greatest(*pairs.columns)
    ).toDF(*_ENDPOINT_COLUMNS)
    return ScratchTable(canonical_edges.filter("a != b").distinct(), "edges")


def _contract_edges(edges: ScratchTable, representatives: DataFrame) -> DataFrame:
    pairs = edges.rows
    for endpoint in _ENDPOINT_COLUMNS:
        hot_keys = find_hot_keys(edges.rows, endpoint, edges.size)
        pairs = salted_join(
            pairs,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            hot_keys,
        )
    return pairs.drop(*_ENDPOINT_COLUMNS)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            a, b, a_hash, b_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            hashes, first_indices, endpoints = np.unique(
                np.concatenate([a_hash, b_hash]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                [nodes, nodes[parent], hashes[parent]], ["node", "label", "hash"]
            )

    # For a fixed seed, this hash is collision-free on 64-bit ids.
    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        }
    )
    local_labels = hashed.mapInArrow(
        label_local_components, "node bigint, label bigint, hash bigint"
    )
    return local_labels.groupBy("node").agg(F.min_by("label", "hash").alias("label"))
