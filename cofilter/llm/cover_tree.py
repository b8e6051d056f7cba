"""Cover trees over a bounded block of unit vectors, with dual-tree range search.

Level 0 has one node. The points of a node at level `l` lie within `2 / 2**l` of its centre, each
node has one parent, and sibling centres are further apart than that radius. See Beygelzimer,
Kakade and Langford (2006), "Cover trees for nearest neighbor".

A tree is stored as flat arrays: its points in depth-first order, and the first level at which each
point is a centre. A node is therefore a contiguous range of points that starts with its centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cofilter.llm.texts import concat_ranges

# At this level every node holds a single point.
LEAF_LEVEL = 10

# Exceeds the rounding error of a distance. Bounds within this tolerance are inconclusive.
DISTANCE_TOLERANCE = 1e-6

# At this ratio of nodes to points, pruning saves too little to justify descending another level.
_LEAF_RATIO_THRESHOLD = 0.9


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree, returning the depth-first order of `points` and their levels in it."""
    root = int(np.argmax(points @ points.sum(axis=0)))
    order = np.roll(np.arange(len(points)), -root)
    levels = np.full(len(points), LEAF_LEVEL, np.int32)
    levels[0] = 0
    for level in range(1, LEAF_LEVEL):
        starts = np.flatnonzero(levels < level)
        sizes = np.diff(starts, append=len(points))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            members = order[start : start + size]
            centres = _greedy_cover(points[members], 2 / 2**level)
            by_centre = np.argsort(centres, kind="stable")
            members[:] = members[by_centre]
            levels[start + 1 + np.flatnonzero(np.diff(centres[by_centre]))] = level
    return order, levels


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre, picking the first uncovered point as the next centre."""
    centres = np.empty(len(points), np.int64)
    uncovered = np.ones(len(points), bool)
    for centre, point in enumerate(points):
        if uncovered[centre]:
            covered = uncovered & (points @ point >= 1 - radius**2 / 2)
            centres[covered] = centre
            uncovered &= ~covered
    return centres


class Level(NamedTuple):
    """The nodes of one level, as point ranges from `starts` to `ends` with covering `radii`."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray

    def within(self, starts: np.ndarray, ends: np.ndarray) -> Level:
        """Return the nodes inside the given point ranges, which must be ancestor nodes."""
        first, last = np.searchsorted(self.starts, [starts, ends])
        indices = concat_ranges(first, last - first)
        return Level(self.starts[indices], self.ends[indices], self.radii[indices])

    def is_nearly_leaves(self) -> bool:
        """Return whether nearly all of these nodes are single points."""
        return (
            len(self.starts) >= _LEAF_RATIO_THRESHOLD * (self.ends - self.starts).sum()
        )


class CoverTree:
    """A cover tree loaded from flat arrays, with the actual covering radius of each node."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        self.points = points
        self.levels = []
        for level in range(LEAF_LEVEL + 1):
            starts = np.flatnonzero(levels <= level)
            covered = np.flatnonzero(levels > level)
            nodes = np.searchsorted(starts, covered) - 1
            distances = np.linalg.norm(points[covered] - points[starts[nodes]], axis=1)
            radii = np.zeros(len(starts))
            np.maximum.at(radii, nodes, distances)
            self.levels.append(Level(starts, np.append(starts[1:], len(points)), radii))


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Find node pairs that cover exactly the point pairs with cosine >= `min_cosine`, once each.

    Returns four rows: left start, left end, right start and right end. A node pair is pruned if
    its lower distance bound is out of range, accepted if its upper bound is in range, and
    otherwise expanded into the children of both nodes, down to the leaves.
    """
    max_distance = math.sqrt(max(2 - 2 * min_cosine, 0))
    matches = []
    stack = [(0, left.levels[0], right.levels[0])]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        if left_nodes.is_nearly_leaves() and right_nodes.is_nearly_leaves():
            matches.append(
                _find_close_leaf_pairs(
                    left.points, left_nodes, right.points, right_nodes, min_cosine
                )
            )
            continue
        i, j, cosines = _find_nodes_in_range(
            left.points,
            left_nodes,
            right.points,
            right_nodes,
            max_distance + DISTANCE_TOLERANCE,
        )
        pairs = np.stack(
            [
                left_nodes.starts[i],
                left_nodes.ends[i],
                right_nodes.starts[j],
                right_nodes.ends[j],
            ]
        )
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        all_in_range = (
            chord_distance(cosines) + left_nodes.radii[i] + right_nodes.radii[j]
            <= max_distance - DISTANCE_TOLERANCE
        )
        matches.append(
            pairs[:, np.where(is_leaf_pair, cosines >= min_cosine, all_in_range)]
        )

        for left_ranges, right_ranges in _group_pairs_by_node(
            pairs[:, ~is_leaf_pair & ~all_in_range]
        ):
            children = left.levels[level + 1].within(*left_ranges), right.levels[
                level + 1
            ].within(*right_ranges)
            stack.append((level + 1, *children))
    return np.hstack(matches)


def _find_close_leaf_pairs(
    left_points: np.ndarray,
    left_nodes: Level,
    right_points: np.ndarray,
    right_nodes: Level,
    min_cosine: float,
) -> np.ndarray:
    """Compare the points of these nodes by brute force and return the matches as leaf pairs.

    Single precision is only used to prefilter rows, with a margin of twice its worst-case error.
    """
    rows, columns = (
        concat_ranges(nodes.starts, nodes.ends - nodes.starts)
        for nodes in (left_nodes, right_nodes)
    )
    right_matrix = right_points[columns].T
    max_cosines = (
        left_points[rows].astype(np.float32) @ right_matrix.astype(np.float32)
    ).max(axis=1)
    rows = rows[max_cosines >= min_cosine - (len(right_matrix) + 4) * 2.0**-23]
    i, j = np.divmod(
        np.flatnonzero(left_points[rows] @ right_matrix >= min_cosine), len(columns)
    )
    return np.stack([rows[i], rows[i] + 1, columns[j], columns[j] + 1])


def _find_nodes_in_range(
    left_points: np.ndarray,
    left_nodes: Level,
    right_points: np.ndarray,
    right_nodes: Level,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of node pairs within `max_distance`, and the cosines of their centres.

    Unit vectors are at most `a + b` apart if `cosine + a * b + b * b / 2 >= 1 - a * a / 2`. With
    two extra columns, one matrix product computes the left-hand side for all pairs.
    """
    a = left_nodes.radii + max_distance
    b = right_nodes.radii
    left_matrix = np.column_stack([left_points[left_nodes.starts], a, np.ones(len(a))])
    right_matrix = np.column_stack([right_points[right_nodes.starts], b, b * b / 2])
    sums = left_matrix @ right_matrix.T
    i, j = np.divmod(np.flatnonzero(sums >= (1 - a * a / 2)[:, None]), len(b))
    return i, j, sums[i, j] - (a[i] + b[j] / 2) * b[j]


def _group_pairs_by_node(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group node pairs by their left node, or by their right node if the left is a single point.

    Single points are never the grouping key: there are many, and each group costs an iteration.
    """
    left_is_leaf = pairs[1] - pairs[0] == 1
    for group in _split_by_key(pairs[:, ~left_is_leaf], 0):
        yield group[:2, :1], group[2:]
    for group in _split_by_key(pairs[:, left_is_leaf], 2):
        yield group[:2], group[2:, :1]


def _split_by_key(pairs: np.ndarray, key_row: int) -> list[np.ndarray]:
    if not pairs.size:
        return []
    pairs = pairs[:, np.argsort(pairs[key_row], kind="stable")]
    return np.hsplit(pairs, np.flatnonzero(np.diff(pairs[key_row])) + 1)
