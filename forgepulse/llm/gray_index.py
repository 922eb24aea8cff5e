"""A hierarchical index for Hamming search (based on Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Fingerprints are sorted by Gray rank, so adjacent ones tend to share many bits. Each node of a
binary tree over that order stores the bits common to all fingerprints in its subtree, excluding
those already stored by an ancestor. A search accumulates Hamming distance as it descends and
prunes a subtree as soon as the distance exceeds the radius.
"""

from __future__ import annotations

import numpy as np

# Fingerprints queried per batch. In the worst case, each matches every other one in its bucket.
QUERY_BATCH_SIZE = 256


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit value in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """An index of unsigned fingerprints, with each search restricted to the query's bucket."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        self._bucket_ends = np.searchsorted(
            buckets[order], buckets[order], side="right"
        )

        # Indexed by height: each node's first fingerprint and the mask of the bits it stores.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = self.fingerprints
        shared = ~np.zeros_like(self.fingerprints)
        while len(patterns) > 1:
            right = np.minimum(np.arange(1, len(patterns) + 1, 2), len(patterns) - 1)
            parent_shared = (
                shared[::2] & shared[right] & ~(patterns[::2] ^ patterns[right])
            )
            self._levels.append(
                (patterns, shared & ~parent_shared.repeat(2)[: len(shared)])
            )
            patterns, shared = patterns[::2], parent_shared

    def later_neighbours(
        self, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return same-bucket position pairs (i, j) within `radius`, for i in `queries` and j > i."""
        nodes = np.zeros_like(queries)
        distances = np.zeros(len(queries), np.uint8)
        for height, (patterns, masks) in reversed(list(enumerate(self._levels))):
            queries = queries.repeat(2)
            distances = distances.repeat(2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            in_bucket = nodes << height < self._bucket_ends[queries]
            in_range = in_bucket & (nodes >= (queries + 1) >> height)
            queries = queries[in_range]
            nodes = nodes[in_range]
            distances = distances[in_range]

            diff_bits = (self.fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            distances += np.bitwise_count(diff_bits)
            in_radius = distances <= radius
            queries = queries[in_radius]
            nodes = nodes[in_radius]
            distances = distances[in_radius]
        return queries[nodes > queries], nodes[nodes > queries]

    def spanning_links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Link each non-root fingerprint to the root of its connected component, using union-find.

        These edges give the same components as the full set of neighbour pairs within `radius`.
        """
        positions = np.arange(len(self.fingerprints))
        parent = positions.copy()
        for start in range(0, len(positions), QUERY_BATCH_SIZE):
            queries = positions[start : start + QUERY_BATCH_SIZE]
            edges = np.stack(self.later_neighbours(queries, radius))
            while (
                edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]
            ).size:
                np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
        non_root = parent != positions
        return self.fingerprints[non_root], self.fingerprints[parent[non_root]]
