"""K-way merge of sorted runs of byte strings, using loser trees that track longest common prefixes (LCPs).

Each tree node stores the loser of its last comparison and that loser's LCP with the winner. On the path from a leaf to
the root, the LCP of both candidates with the last output string is therefore known. The longer LCP wins without
reading the strings; on a tie, the comparison starts after the common prefix. See Bingmann, Sanders and
Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).

A single tree would need one Python iteration per comparison. Instead, the runs are range-partitioned by shared
splitters into many short lanes, each with its own tree, and all trees advance together in one vectorized operation.
"""

from itertools import pairwise

import numpy as np

from storelens.llm.arrays import lengths_to_offsets, owners

MAX_LEAVES = 128
STRINGS_PER_LANE = 192
_SAMPLES_PER_LANE = 16
# Sentinel LCP for an exhausted run, which loses every comparison.
_EXHAUSTED = -1


class SortKeys:
    """Fixed-width sort keys, made unique by appending the row number so that every comparison terminates."""

    def __init__(self, rows: np.ndarray):
        self.count, self.width = rows.shape
        self._stride = self.width + 12
        keys = np.zeros((self.count, self._stride), np.uint8)
        keys[:, : self.width] = rows
        keys[:, self.width : self.width + 4] = (
            np.arange(self.count, dtype=">u4").view(np.uint8).reshape(-1, 4)
        )
        self._bytes = keys.ravel()
        self._words = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        self.sortable = self._bytes.view(f"S{self._stride}")

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each left string is smaller, and the pair's LCP, skipping the first `known_lcp` bytes."""
        pos = left * self._stride + known_lcp
        delta = (right - left) * self._stride
        diff_bits = self._words[pos] ^ self._words[pos + delta]
        unresolved = np.flatnonzero(diff_bits == 0)
        while len(unresolved):
            pos[unresolved] = next_pos = pos[unresolved] + 8
            diff_bits[unresolved] = next_diff = (
                self._words[next_pos] ^ self._words[next_pos + delta[unresolved]]
            )
            unresolved = unresolved[next_diff == 0]
        pos += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        return self._bytes[pos] < self._bytes[pos + delta], np.minimum(
            pos - left * self._stride, self.width
        )


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive sorted runs of `rows`, returning the sort order and each sorted row's LCP with its predecessor.

    `lcps` holds each row's LCP with its predecessor within its run. More than `MAX_LEAVES` runs take multiple passes.
    """
    order = np.arange(len(rows))
    while len(run_offsets) > 2:
        num_runs = len(run_offsets) - 1
        num_leaves = min(MAX_LEAVES, 1 << (num_runs - 1).bit_length())
        run_offsets = np.pad(run_offsets, (0, -num_runs % num_leaves), "edge")
        merge_order, lcps = _merge_groups(
            SortKeys(rows[order]), lcps, run_offsets, num_leaves
        )
        order = order[merge_order]
        run_offsets = run_offsets[::num_leaves]
    return order, lcps


def _find_lane_boundaries(keys: SortKeys, run_offsets: np.ndarray) -> np.ndarray:
    """Return each splitter's position in each run, with the run starts and ends as the outer boundaries."""
    sample = np.sort(
        keys.sortable[
            run_offsets[0] : run_offsets[-1] : STRINGS_PER_LANE // _SAMPLES_PER_LANE
        ]
    )
    splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    positions = [
        start + np.searchsorted(keys.sortable[start:end], splitters)
        for start, end in pairwise(run_offsets)
    ]
    return np.vstack([run_offsets[:-1], np.transpose(positions), run_offsets[1:]])


def _compare_pairs(
    keys: SortKeys,
    left: np.ndarray,
    left_lcp: np.ndarray,
    right: np.ndarray,
    right_lcp: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compare key pairs. Return the winners with their input LCPs, and the losers with their LCPs to the winners."""
    left_wins = left_lcp > right_lcp
    loser_lcp = np.minimum(left_lcp, right_lcp)
    tied = np.nonzero((left_lcp == right_lcp) & (loser_lcp != _EXHAUSTED))
    left_wins[tied], loser_lcp[tied] = keys.compare(
        left[tied], right[tied], loser_lcp[tied]
    )
    winner = np.where(left_wins, left, right)
    return winner, np.maximum(left_lcp, right_lcp), left + right - winner, loser_lcp


def _merge_groups(
    keys: SortKeys, lcps: np.ndarray, run_offsets: np.ndarray, num_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group of `num_leaves` consecutive runs into a single run."""
    group_starts = range(0, len(run_offsets) - 1, num_leaves)
    lane_bounds = [
        _find_lane_boundaries(keys, run_offsets[first : first + num_leaves + 1])
        for first in group_starts
    ]
    starts = np.vstack([bounds[:-1] for bounds in lane_bounds])
    ends = np.vstack([bounds[1:] for bounds in lane_bounds])
    sizes = (ends - starts).sum(axis=1)
    longest_first = np.argsort(-sizes)
    out_offsets = lengths_to_offsets(sizes)[longest_first]
    starts = starts[longest_first]
    ends = ends[longest_first]
    sizes = sizes[longest_first]

    sentinel = keys.count
    successors = np.arange(1, sentinel + 1)
    successors[ends[starts < ends] - 1] = sentinel
    lcps = np.append(lcps, _EXHAUSTED).astype(np.int16)
    leaf_nodes = num_leaves + owners(np.diff(run_offsets)) % num_leaves

    winner = np.where(starts < ends, starts, sentinel)
    winner_lcp = np.where(starts < ends, 0, np.int16(_EXHAUSTED))
    losers = np.empty_like(winner)
    loser_lcps = np.empty_like(winner_lcp)
    while half := winner.shape[1] // 2:
        (
            winner,
            winner_lcp,
            losers[:, half : 2 * half],
            loser_lcps[:, half : 2 * half],
        ) = _compare_pairs(
            keys,
            winner[:, ::2],
            winner_lcp[:, ::2],
            winner[:, 1::2],
            winner_lcp[:, 1::2],
        )
    winner = winner.ravel()
    winner_lcp = winner_lcp.ravel()
    losers = losers.ravel()
    loser_lcps = loser_lcps.ravel()

    order = np.empty(sentinel, np.int64)
    merged_lcps = np.empty(sentinel, np.int16)
    tree_offsets = np.arange(len(sizes)) * num_leaves
    for step in range(sizes[0]):
        num_active = np.count_nonzero(sizes > step)
        (
            order[out_offsets[:num_active] + step],
            merged_lcps[out_offsets[:num_active] + step],
        ) = (winner[:num_active], winner_lcp[:num_active])
        leaf = leaf_nodes[winner[:num_active]]
        winner = successors[winner[:num_active]]
        winner_lcp = lcps[winner]
        for level in range(1, num_leaves.bit_length()):
            node = tree_offsets[:num_active] + (leaf >> level)
            winner, winner_lcp, losers[node], loser_lcps[node] = _compare_pairs(
                keys, winner, winner_lcp, losers[node], loser_lcps[node]
            )

    # Fix up LCPs at lane boundaries: a lane's first string has not been compared with the previous lane's last.
    boundaries = np.setdiff1d(out_offsets[sizes > 0], run_offsets[::num_leaves])
    merged_lcps[boundaries] = keys.compare(
        order[boundaries - 1], order[boundaries], merged_lcps[boundaries]
    )[1]
    return order, merged_lcps
