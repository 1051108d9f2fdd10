"""Front coding and loser-tree merging for sorted runs of fixed-width byte strings.

A run is a matrix with one string per row, plus ``lcp``: the length of each row's longest common
prefix (LCP) with the previous row. The merge follows Bingmann, Eberle and Sanders, "Engineering
Parallel String Sorting" (2017). It range-partitions the runs into many lanes of similar size, each
with its own tree, so that one vectorised numpy step plays one match in every tree.
"""

from __future__ import annotations

import numpy as np

from nextshelf.llm.ragged import lengths_to_offsets, sliding_windows

# Target number of strings per lane, unless the number of runs is larger.
LANE_STRINGS = 64
# Number of strings sampled per lane to choose the lane boundaries.
OVERSAMPLING = 12
# Sentinel LCP for an exhausted run, which loses every match.
EXHAUSTED = -1


def sort_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows bytewise."""
    return np.argsort(_to_sort_keys(strings))


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = _first_difference(strings[1:], strings[:-1])
    return lcp


def front_encode(strings: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Concatenate the rows, omitting the prefix that each shares with the previous row."""
    return strings[_suffix_mask(lcp, strings.shape[1])]


def front_decode(suffixes: np.ndarray, lcp: np.ndarray, width: int) -> np.ndarray:
    """Reconstruct the strings encoded by ``front_encode``."""
    strings = np.empty((len(lcp), width), np.uint8)
    strings[_suffix_mask(lcp, width)] = suffixes
    rows = np.arange(len(lcp))
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcp[rows - 1] <= column, rows - 1, 0)
        )
        strings[rows, column] = strings[source_rows, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merge order and merged LCP array of the sorted runs delimited by ``offsets``."""
    order, merged_lcp = np.empty((2, len(strings)), np.int64)
    if not len(strings):
        return order, merged_lcp
    starts, stops = _lanes(strings, offsets)
    lane_sizes = (stops - starts).sum(axis=1)
    lane_offsets = lengths_to_offsets(lane_sizes)[:-1]
    longest_first = np.argsort(-lane_sizes)
    trees = LoserTrees(strings, lcp, starts[longest_first], stops[longest_first])
    out_offsets = lane_offsets[longest_first]
    for step in range(lane_sizes.max()):
        n_lanes = np.count_nonzero(lane_sizes > step)
        (
            order[out_offsets[:n_lanes] + step],
            merged_lcp[out_offsets[:n_lanes] + step],
        ) = trees.pop(n_lanes)
    boundaries = lane_offsets[(lane_offsets > 0) & (lane_sizes > 0)]
    merged_lcp[boundaries] = _first_difference(
        strings[order[boundaries]], strings[order[boundaries - 1]]
    )
    return order, merged_lcp


class LoserTrees:
    """One LCP-aware loser tree per lane, over the run slices from ``starts`` to ``stops``.

    Each node stores the loser of its match and its LCP with the winner. Along the path to the root,
    the candidate and each stored loser both have an LCP relative to the last string popped. The
    one with the longer LCP is smaller. Bytes are compared only when the LCPs are equal, starting
    at that offset.
    """

    def __init__(
        self,
        strings: np.ndarray,
        lcp: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        (n_strings, self._width), (self._lanes, n_runs) = strings.shape, starts.shape
        self._bytes = np.concatenate(
            [strings.ravel(), np.zeros(2 * self._width, np.uint8)]
        )
        self._rests = sliding_windows(self._bytes, self._width)
        self._height = (n_runs - 1).bit_length()
        n_leaves = 1 << self._height

        self._next_common = np.append(lcp[1:], EXHAUSTED)
        self._next_common[stops[stops > starts] - 1] = EXHAUSTED
        self._leaf = n_leaves + np.searchsorted(
            stops.max(axis=0), np.arange(n_strings), "right"
        )

        # Node n is at n * lanes + lane, with children 2n and 2n + 1. Node 0 stores the winner.
        self._rows, self._shared = np.empty((2, n_leaves * self._lanes), np.int64)
        rows, row_lcp = np.full((2, n_leaves, self._lanes), EXHAUSTED)
        rows[:n_runs], row_lcp[:n_runs] = (
            starts.T,
            np.where(stops > starts, 0, EXHAUSTED).T,
        )
        while len(rows) > 1:
            nodes = np.arange(len(rows) // 2 * self._lanes, len(rows) * self._lanes)
            self._rows[nodes], self._shared[nodes] = (
                rows[1::2].ravel(),
                row_lcp[1::2].ravel(),
            )
            winners = self._play(nodes, rows[::2].ravel(), row_lcp[::2].ravel())
            rows, row_lcp = (values.reshape(-1, self._lanes) for values in winners)
        self._rows[: self._lanes], self._shared[: self._lanes] = rows[0], row_lcp[0]

    def pop(self, n_lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the smallest row from each of the first ``n_lanes`` lanes.

        Returns the row indices and each row's LCP with the previous row popped from its lane.
        """
        smallest = self._rows[:n_lanes].copy(), self._shared[:n_lanes].copy()
        rows = smallest[0] + 1
        lcp = self._next_common[smallest[0]]
        node = self._leaf[smallest[0]]
        lane = np.arange(n_lanes)
        for _ in range(self._height):
            node >>= 1
            rows, lcp = self._play(node * self._lanes + lane, rows, lcp)
        self._rows[:n_lanes], self._shared[:n_lanes] = rows, lcp
        return smallest

    def _play(
        self, nodes: np.ndarray, rows: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_rows = self._rows[nodes]
        node_lcp = self._shared[nodes]
        node_wins = node_lcp > lcp
        loser_lcp = np.minimum(node_lcp, lcp)
        tied = np.flatnonzero((node_lcp == lcp) & (lcp != EXHAUSTED))
        if len(tied):
            node_wins[tied], loser_lcp[tied] = self._compare(
                node_rows[tied], rows[tied], lcp[tied]
            )
        self._rows[nodes], self._shared[nodes] = (
            np.where(node_wins, rows, node_rows),
            loser_lcp,
        )
        return np.where(node_wins, node_rows, rows), np.maximum(node_lcp, lcp)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether ``left`` is smaller and the pair's LCP, skipping ``known_lcp`` bytes."""
        left = left * self._width + known_lcp
        right = right * self._width + known_lcp
        extra_lcp = _first_difference(self._rests[left], self._rests[right])
        is_smaller = self._bytes[left + extra_lcp] < self._bytes[right + extra_lcp]
        return is_smaller, np.minimum(known_lcp + extra_lcp, self._width)


def _lanes(strings: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each lane in each run."""
    keys = _to_sort_keys(strings)
    stride = max(LANE_STRINGS, len(offsets)) // OVERSAMPLING
    sample = np.random.default_rng(0).integers(len(keys), size=len(keys) // stride)
    splitters = np.sort(keys[sample])[OVERSAMPLING::OVERSAMPLING]
    splits = [
        lo + np.searchsorted(keys[lo:hi], splitters)
        for lo, hi in zip(offsets, offsets[1:])
    ]
    boundaries = np.column_stack([offsets[:-1], splits, offsets[1:]]).T
    return boundaries[:-1], boundaries[1:]


def _to_sort_keys(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def _first_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(first)), first], first, left.shape[1])


def _suffix_mask(lcp: np.ndarray, width: int) -> np.ndarray:
    return (~np.tri(width + 1, width, -1, bool)).take(lcp, axis=0)
