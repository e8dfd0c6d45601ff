"""Align two tokenizations of the same bytes by merging their end offsets with Merge Path (Odeh et al., 2012).

The merge is a monotonic path through the grid of A's and B's end offsets. A binary search along a diagonal finds where
the path crosses it, so evenly spaced diagonals split the merge into independent, equal-sized partitions regardless of
skew in token or text length. All partitions are then advanced together with vectorized operations.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PIECE = 128


class TokenOverlaps(NamedTuple):
    """The index pairs (`a`, `b`) of tokens whose byte ranges overlap, in order, with each pair's `group` id.

    Attributes:
        links: for each group, the index of its last overlap, where both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray
    links: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each d in `diagonals`, count how many of the first d merged offsets come from A. A comes first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        takes_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[takes_a]], high[active[~takes_a]] = mid[takes_a] + 1, mid[~takes_a]
    return low


def compute_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_partition: int = STEPS_PER_PIECE
) -> TokenOverlaps:
    """Compute token overlaps from two strictly increasing arrays of end offsets that share the same final offset."""
    n_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_steps, steps_per_partition)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    # A advances first at a shared boundary, leaving one step where the two current tokens do not overlap.
    at_boundary = (a > 0) & (
        a_ends.take(a - 1, mode="clip") == b_ends.take(b, mode="clip")
    )

    shape = (steps_per_partition, len(diagonals))
    current_a = np.empty(shape, np.int32)
    local_group = np.empty(shape, np.int32)
    has_overlap = np.empty(shape, bool)
    n_closed_groups = np.zeros(len(diagonals), np.int32)
    for step in range(steps_per_partition):
        current_a[step], local_group[step], has_overlap[step] = (
            a,
            n_closed_groups,
            ~at_boundary,
        )
        a_end = a_ends.take(a, mode="clip")
        b_end = b_ends.take(b, mode="clip")
        at_boundary = a_end == b_end
        takes_a = a_end <= b_end
        n_closed_groups += at_boundary
        a += takes_a
        b += ~takes_a

    # Convert local group ids to global ones. A group left open by one partition is the first group of the next.
    group = local_group + (np.cumsum(n_closed_groups, dtype=np.int32) - n_closed_groups)
    steps = np.flatnonzero(has_overlap.T.ravel()[:n_steps])
    a = current_a.T.ravel()[steps]
    group = group.T.ravel()[steps]
    return TokenOverlaps(
        a, steps.astype(np.int32) - a, group, np.flatnonzero(np.diff(group, append=-1))
    )
