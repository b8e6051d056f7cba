"""Find the overlaps between two tokenizations of the same bytes, using merge-path partitioning.

Merging the two sorted lists of token end offsets traces a path through the grid of all token pairs.
A binary search along a diagonal of that grid finds where the path crosses it, so evenly spaced
diagonals split the merge into independent partitions of equal work (Odeh et al. 2012, "Merge path:
parallel merging made simple"). All partitions advance in lockstep, whether they come from one long
text or many short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 500


class Overlaps(NamedTuple):
    """The token indices `a` and `b` and the `group` index of each overlap, in order.

    A group ends at every token boundary shared by both tokenizations.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray

    def group_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each side, the first token index of each group, then the token count."""
        last_indices = np.flatnonzero(np.diff(self.group, append=-1))
        return np.append(0, self.a[last_indices] + 1), np.append(
            0, self.b[last_indices] + 1
        )


def find_diagonal_crossings(
    ends_a: np.ndarray, ends_b: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal `d`, count how many of the first `d` merged ends are from A (ties to A)."""
    low = np.maximum(diagonals - len(ends_b), 0)
    high = np.minimum(diagonals, len(ends_a))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_before = ends_a[middle] <= ends_b[diagonals[active] - middle - 1]
        low[active[is_before]] = middle[is_before] + 1
        high[active[~is_before]] = middle[~is_before]
    return low


def find_overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> Overlaps:
    """Find overlapping tokens by merging two lists of end offsets.

    Both lists must be positive and strictly increasing, and must end with the same offset.
    """
    n_steps = len(ends_a) + len(ends_b)
    diagonals = np.arange(0, n_steps, PIECE_STEPS)
    a = find_diagonal_crossings(ends_a, ends_b, diagonals)
    b = diagonals - a
    # The last partition overruns into this padding; the extra steps are discarded below.
    padding = np.full(PIECE_STEPS, np.iinfo(np.int64).max)
    offsets_a, offsets_b = (
        np.concatenate([[0], ends, padding]) for ends in (ends_a, ends_b)
    )

    tokens, groups = np.empty((2, PIECE_STEPS, len(diagonals)), np.int32)
    has_overlap = np.empty(tokens.shape, bool)
    start = np.maximum(offsets_a[a], offsets_b[b])
    n_closed_groups = np.zeros(len(diagonals), np.int32)
    for step in range(min(PIECE_STEPS, n_steps)):
        end_a, end_b = offsets_a[1:][a], offsets_b[1:][b]
        end = np.minimum(end_a, end_b)
        advance_a = end_a <= end_b
        tokens[step], groups[step], has_overlap[step] = a, n_closed_groups, start < end
        n_closed_groups += end_a == end_b
        a, b, start = a + advance_a, b + ~advance_a, end

    # Make group indices global: a group left open by one partition continues in the next.
    groups += np.cumsum(n_closed_groups, dtype=np.int32) - n_closed_groups
    steps = np.flatnonzero(has_overlap.T.ravel()[:n_steps])
    a = tokens.T.ravel()[steps].astype(np.int64)
    return Overlaps(a, steps - a, groups.T.ravel()[steps])
