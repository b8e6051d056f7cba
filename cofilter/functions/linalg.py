"""Dense linear algebra on the bounded-size blocks of rows that Spark passes to a task.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BATCH_SIZE = 256

# Exceeds the rounding error of an angle computed from its cosine.
ANGLE_TOLERANCE = 1e-6


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_nearest_centroids(
    vectors: pa.Array, counts: pa.Array, centroids: np.ndarray
) -> pa.Array:
    """Return the `cell` index of each vector's nearest unit centroid, and the `angle` to it.

    Vector `i` only considers the first `counts[i]` centroids. A zero vector has angle 0 to all.
    """
    matrix = to_matrix(vectors)
    counts = counts.to_numpy()
    cells = []
    for start in range(0, len(matrix), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        dots = matrix[batch] @ centroids[: counts[batch].max()].T
        allowed = np.arange(dots.shape[1]) < counts[batch, None]
        cells.append(np.where(allowed, dots, -np.inf).argmax(axis=1))
    cells = np.concatenate(cells).astype(np.int32)
    angles = _angles(
        (matrix * centroids[cells]).sum(axis=1), np.linalg.norm(matrix, axis=1)
    )
    return pa.StructArray.from_arrays([cells, angles], ["cell", "angle"])


def find_candidate_cells(
    vectors: pa.Array,
    min_scores: pa.Array,
    groups: pa.Array,
    centroids: np.ndarray,
    bounds: dict,
) -> pa.Array:
    """Return, for each query, the cells of its group in which an item may reach its minimum score.

    `bounds` holds the columns of a table with one row per cell, sorted by `group`. Every item of a
    cell is within `angle` of its centroid and is no closer to any other centroid. Both constraints
    bound the query's projection onto the item's direction. An item's score is
    `offset + projection * norm`, so a cell's best score is bounded above by a linear function of
    the projection, with the cell's highest `offset` as its intercept and `slope` as its slope.
    """
    matrix = to_matrix(vectors)
    min_scores = min_scores.to_numpy()
    groups = groups.to_numpy()
    candidates = [None] * len(matrix)
    for group in np.unique(groups):
        rows = slice(*np.searchsorted(bounds["group"], [group, group + 1]))
        cell, angle, offset, slope = (
            bounds[k][rows] for k in ("cell", "angle", "offset", "slope")
        )
        query_indices = np.flatnonzero(groups == group)
        for batch in np.array_split(
            query_indices, len(query_indices) // QUERY_BATCH_SIZE + 1
        ):
            norms = np.linalg.norm(matrix[batch], axis=1, keepdims=True)
            dots = matrix[batch] @ centroids[cell].T
            cone_angles = _angles(dots, norms) - angle
            boundary_angles = np.pi / 2 - _angles(
                _boundary_distances(dots, centroids[cell]), norms
            )
            min_angles = np.maximum(cone_angles, boundary_angles) - ANGLE_TOLERANCE
            projections = norms * np.cos(np.clip(min_angles, 0, np.pi / 2))
            for query, mask in zip(
                batch, offset + projections * slope >= min_scores[batch, None]
            ):
                candidates[query] = cell[mask]
    return pa.array(candidates, pa.list_(pa.int32()))


def _boundary_distances(dots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Lower-bound each query's distance to the planes between its nearest and other centroids."""
    nearest = dots.argmax(axis=1)
    sq_norms = (centroids * centroids).sum(axis=1)
    sq_dists = np.abs(
        sq_norms[nearest, None] + sq_norms - 2 * centroids[nearest] @ centroids.T
    )
    return (dots.max(axis=1, keepdims=True) - dots) / (
        np.sqrt(sq_dists) + ANGLE_TOLERANCE
    )


def _angles(dots: np.ndarray, norms: np.ndarray) -> np.ndarray:
    cosines = np.divide(dots, norms, out=np.ones_like(dots), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def top_k_inner_products(queries: pa.Table, items: pa.Table) -> pa.Table:
    """Return each query's top `depth` items by `offset + dot product` that score at least `floor`.

    Ties are broken by ascending `item_id`.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(items):
        items = items.sort_by("item_id")
        query_vectors = to_matrix(queries["vector"])
        item_vectors = to_matrix(items["vector"])
        k = np.minimum(queries["depth"].to_numpy(), len(items))[:, None]
        min_scores = queries["floor"].to_numpy()[:, None]
        offsets = items["offset"].to_numpy()
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            scores = query_vectors[batch] @ item_vectors.T + offsets
            kth_scores = np.take_along_axis(
                np.sort(scores), len(items) - k[batch], axis=1
            )
            query, item = np.nonzero(
                scores >= np.maximum(kth_scores, min_scores[batch])
            )
            item = item[np.lexsort((item, -scores[query, item], query))]
            in_top_k = (
                np.arange(len(query)) - np.searchsorted(query, query)
                < k[batch][query, 0]
            )
            query, item = query[in_top_k], item[in_top_k]
            results.append((query + start, item, scores[query, item]))
    query, item, score = (np.concatenate(part) for part in zip(*results))
    return pa.table(
        {
            "query_id": queries["query_id"].take(query),
            "item_id": items["item_id"].take(item),
            "score": score,
        }
    )
