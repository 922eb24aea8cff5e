"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

Phase 1 groups suffixes by their longest Lyndon prefix. Groups are processed in descending order:
each member's prefix is appended to that of its previous smaller suffix, which then sorts after
the rest of its own group. Phase 2 scans the array in ascending order. For each suffix, it inserts
the suffixes whose Lyndon prefix ends there into the next free slot of their groups.

Many short texts are sorted in one batch, so each step is vectorized across all of them.
"""

from __future__ import annotations

import numpy as np

from forgepulse.llm.batches import lengths_to_offsets, concat_ranges, runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text `data[offsets[t]:offsets[t + 1]]`.

    Each suffix array occupies the same slice as its text. The entries are positions in `data`.
    """
    offsets = np.unique(offsets)
    groups = _LyndonGroups(data, offsets)
    starts, ends = offsets[:-1], offsets[1:]
    while len(ends):
        ends = groups.close_below(ends)
        unfinished = ends > starts
        starts = starts[unfinished]
        ends = ends[unfinished]
    return _build_array_from_groups(
        groups.group, groups.prefix_end[: len(data)], offsets
    )


class _LyndonGroups:
    """Suffixes grouped by a growing prefix. A group's id is its first slot in the array."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n = len(data)
        text_ids = np.arange(len(offsets) - 1)
        keys = text_ids.repeat(np.diff(offsets)) * 256 + data
        order = np.argsort(keys, kind="stable")

        # The prefixes of the unprocessed suffixes partition each text and form a doubly linked
        # list. Position n is the start sentinel of every text; n + 1 + t is text t's end sentinel.
        self._nothing = n
        self._previous = np.arange(-1, n + len(text_ids))
        self._previous[offsets[:-1]] = self._nothing
        self.prefix_end = np.arange(1, n + 2)
        self.prefix_end[offsets[1:] - 1] = n + 1 + text_ids

        # Member lists are written once, at group creation; suffixes that move leave stale entries.
        self._listings = np.empty(2 * n, np.int64)
        self._listed = 0
        self._listing_start, self._listing_size = np.empty((2, n), np.int64)
        self.group, self._size = np.empty((2, n), np.int64)
        self._group_below = np.empty(n + 1, np.int64)
        self._make_groups(order, keys[order], np.arange(n))

    def close_below(self, slots: np.ndarray) -> np.ndarray:
        """Process each text's highest remaining group, ending at `slots`, and return their ids."""
        groups = self._group_below[slots]
        sizes = self._listing_size[groups]
        members = self._listings[concat_ranges(self._listing_start[groups], sizes)]
        members = members[self.group[members] == groups.repeat(sizes)]

        # Members that are consecutive in the text share their previous smaller suffix.
        previous = self._previous[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = previous[1:] != members[:-1]
        (boundaries,) = is_boundary.nonzero()
        prev_smaller = previous[boundaries[:-1]]
        ends = self.prefix_end[members[boundaries[1:] - 1]]
        self.prefix_end[prev_smaller], self._previous[ends] = ends, prev_smaller

        exists = prev_smaller != self._nothing
        self._raise(prev_smaller[exists], (boundaries[1:] - boundaries[:-1])[exists])
        return groups

    def _raise(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Split `suffixes` off the end of their groups, ordered by number of appended prefixes."""
        keys = self.group[suffixes] * self._nothing + n_appended
        order = keys.argsort(kind="stable")
        suffixes = suffixes[order]
        run_starts, n_moved = runs(self.group[suffixes])
        old_groups = self.group[suffixes[run_starts]]
        self._size[old_groups] -= n_moved
        ends = old_groups + self._size[old_groups]
        self._group_below[ends[ends > old_groups]] = old_groups[ends > old_groups]
        self._make_groups(suffixes, keys[order], concat_ranges(ends, n_moved))

    def _make_groups(
        self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray
    ) -> None:
        run_starts, sizes = runs(keys)
        groups = slots[run_starts]
        self.group[suffixes] = groups.repeat(sizes)
        self._size[groups] = self._listing_size[groups] = sizes
        self._group_below[groups + sizes] = groups
        self._listing_start[groups] = self._listed + run_starts
        self._listings[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _build_array_from_groups(
    group: np.ndarray, prefix_end: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    n = len(group)
    sorted_by_end = np.argsort(prefix_end, kind="stable")
    counts = np.bincount(prefix_end, minlength=n + len(offsets))
    run_starts = lengths_to_offsets(counts)
    suffix_array = np.empty(n, np.int64)
    next_free = np.arange(n)

    slots, stops = offsets[:-1], offsets[1:]
    current = n + 1 + np.arange(len(slots))
    while len(slots):
        induced = sorted_by_end[concat_ranges(run_starts[current], counts[current])]
        groups = group[induced]
        suffix_array[next_free[groups]] = induced
        next_free[groups] += 1
        unfinished = slots + 1 < stops
        slots = slots[unfinished] + 1
        stops = stops[unfinished]
        current = suffix_array[slots - 1]
    return suffix_array
