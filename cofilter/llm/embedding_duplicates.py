"""Exact near-duplicate detection for embeddings, using cover trees.

Identical vectors are deduplicated into one *node*. The nodes of each label are sorted by direction
and split into blocks, and one cover tree is built per block. Adjacent trees form a tree group (the
`grove` column), and each tile pairs two groups, so a tree is replicated once per group rather than
once per tree. Group size depends on the number of tree pairs, so that even a single label keeps all
cores busy. Spark compares the roots and shuffles a tree only to tiles where the covering radii
allow a match. Each task traverses its trees pairwise and returns neighbour counts and spanning
edges instead of all pairs, so the output is linear in the size of a near-duplicate cluster.

Pruning is effective on clustered or low-dimensional data. It saves little on uniformly distributed
high-dimensional vectors, where the runtime is quadratic in the number of vectors per label.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cofilter.functions.linalg import to_matrix
from cofilter.llm.components import (
    label_components,
    find_component_roots,
    with_component_id,
)
from cofilter.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_cover_tree,
    chord_distance,
    find_close_node_pairs,
)
from cofilter.llm.texts import lengths_to_offsets
from cofilter.operators.ordering import add_group_position
from cofilter.operators.skew import salted_join
from cofilter.operators.tiling import task_count, tiled_join
from cofilter.runtime.scratch import materialize

MIN_COSINE = 0.93
BLOCK_VECTORS = 2048

# Maximum number of vector components (16 MB) in a group of more than one tree.
GROVE_COMPONENTS = 2**21

# Vectors are sorted by the signs of this many components, which similar vectors mostly share.
_ORDERING_SIGNS = 24

_USABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('Infinity'))"""
_SAME_VECTOR = ["space", "print_1", "print_2"]
_TILE = ["space", "grove_1", "grove_2"]
_TREE = "place long, level int, radius double, centre array<double>"
_FINDINGS = "node long, n_close long, root long"


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Link vectors of equal `label` and dimension whose double-precision cosine is >= `min_cosine`.

    Returns one row per input row, with `vec_id`, `n_links` (the number of linked rows),
    `component_id` (the smallest id in the connected component) and `kept` (true for that id). A row
    has no links if its id or label is null, or its `embedding` is null, zero, or contains a null or
    non-finite value. Each id must identify one vector; duplicate rows count as linked copies. Other
    columns are ignored, and empty input gives empty output.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "concat_ws(':', array_size(embedding), string(label)) AS space",
        "xxhash64(1, embedding) AS print_1",
        "xxhash64(2, embedding) AS print_2",
        f"coalesce({_USABLE}, false) AS usable",
    )
    valid_rows = rows.filter("usable")
    sign_bits_expr = f"aggregate(slice(embedding, 1, {_ORDERING_SIGNS}), 0, (n, x) -> 2 * n + int(x > 0))"
    nodes = materialize(
        valid_rows.groupBy(*_SAME_VECTOR, expr(sign_bits_expr).alias("signs")).agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    matches = materialize(_traverse(_build_trees(valid_rows, nodes), min_cosine))
    edges = matches.filter("node != root").selectExpr(
        "node AS node_1", "root AS node_2"
    )
    neighbour_counts = matches.groupBy("node").agg(F.sum("n_close").alias("n_close"))
    node_components = materialize(
        with_component_id(nodes.drop("signs"), label_components(edges))
        .join(neighbour_counts, "node", "left")
        .withColumn("n_links", expr("coalesce(n_close, 0) + copies - 1"))
    )

    valid_results = salted_join(
        valid_rows, node_components, _SAME_VECTOR, "copies", ["vec_id"]
    )
    invalid_results = rows.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_results.select(*invalid_results.columns)
        .union(invalid_results)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _build_trees(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's `embedding`, `block`, `place`, `level` and, for roots, `radius`, `centre`.

    Nodes are sorted without their embeddings, which are joined in just before grouping by block.
    """
    block_assignments = add_group_position(
        nodes, ["space"], ["signs", "node"]
    ).selectExpr(
        *_SAME_VECTOR, f"position DIV {BLOCK_VECTORS} AS block", "node", "copies"
    )
    blocks = (
        rows.select(*_SAME_VECTOR, "embedding")
        .dropDuplicates(_SAME_VECTOR)
        .join(block_assignments, _SAME_VECTOR)
        .select("space", "block", "node", "copies", "embedding")
    )
    schema = f"{blocks.schema.toDDL()}, {_TREE}"
    return materialize(
        blocks.groupBy("space", "block").applyInArrow(_build_block_tree, schema)
    )


def _traverse(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return each matched `node` with its `n_close` and component `root`, per candidate tile."""
    spark, roots = trees.sparkSession, trees.filter("level = 0")
    n_pairs = roots.selectExpr("coalesce(sum(block + 1), 0)").first()[0]
    target_group_size = math.isqrt(n_pairs // spark.sparkContext.defaultParallelism)
    max_group_size_expr = f"{GROVE_COMPONENTS // BLOCK_VECTORS} DIV size(centre)"
    group_expr = f"block DIV greatest(least({target_group_size}, {max_group_size_expr}), 1) AS grove"
    roots = roots.selectExpr("space", group_expr, "block", "centre", "radius")
    left, right = (
        roots.toDF("space", *(f"{c}_{n}" for c in roots.columns[1:])) for n in (1, 2)
    )
    squared_diffs_expr = "zip_with(centre_1, centre_2, (a, b) -> (a - b) * (a - b))"
    min_distance = expr(
        f"sqrt(aggregate({squared_diffs_expr}, 0D, (sum, x) -> sum + x)) - radius_1 - radius_2"
    )
    tile_assignments = materialize(
        tiled_join(left, right, ["space"])
        .filter(
            expr("block_1 <= block_2")
            & (min_distance <= float(chord_distance(min_cosine)) + DISTANCE_TOLERANCE)
        )
        .selectExpr(
            *_TILE, "stack(2, grove_1, block_1, grove_2, block_2) AS (grove, block)"
        )
        .distinct()
    )
    # Assign tiles round-robin: hash partitioning or coalescing by byte size would skew the tasks.
    n_tasks = task_count(spark, 2 * BLOCK_VECTORS * n_pairs)
    task_expr = (
        f"int(pmod(hash(space) + grove_2 * (grove_2 + 1) DIV 2 + grove_1, {n_tasks}))"
    )
    return (
        tiled_join(tile_assignments, trees.drop("radius", "centre"), ["space", "block"])
        .withColumn("task", expr(task_expr))
        .repartitionById(n_tasks, "task")
        .groupBy("task", *_TILE)
        .applyInArrow(lambda tile: _find_tile_duplicates(tile, min_cosine), _FINDINGS)
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    points = to_matrix(rows["embedding"]).astype(np.float64)
    # Scale by a power of two first: this avoids overflow when squaring and adds no rounding error.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _build_block_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    points = _unit_vectors(block)
    order, levels = build_cover_tree(points)
    centre = points[order[0]]
    tree_columns = {
        "place": np.arange(len(order)),
        "level": levels,
        "radius": np.full(len(order), np.linalg.norm(points - centre, axis=1).max()),
        "centre": [centre, *[None] * (len(order) - 1)],
    }
    return pa.table(
        {name: block[name].take(order) for name in block.column_names} | tree_columns
    )


def _find_tile_duplicates(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("place", "ascending")])
    points = _unit_vectors(tile)
    levels = tile["level"].to_numpy()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    tree_offsets = np.append(np.flatnonzero(levels == 0), len(tile))
    group_ids = tile["grove"].to_numpy()
    trees = {
        root: CoverTree(points[root:end], levels[root:end])
        for root, end in pairwise(tree_offsets)
    }

    cum_copies = lengths_to_offsets(copies)
    n_close = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in combinations_with_replacement(trees, 2):
        # Trees in the same group are compared only in the tile that pairs that group with itself.
        if (group_ids[left], group_ids[right]) != (group_ids[0], group_ids[-1]):
            continue
        pairs = find_close_node_pairs(trees[left], trees[right], min_cosine)
        if not pairs.size:
            continue
        left_ranges = pairs[:2] + left
        right_ranges = pairs[2:] + right
        match_counts = _sum_over_intervals(
            len(tile),
            *left_ranges,
            cum_copies[right_ranges[1]] - cum_copies[right_ranges[0]],
        )
        if left == right:
            # A self-join returns each pair in both directions and matches each point with itself.
            n_close += np.maximum(match_counts - copies, 0)
        else:
            n_close += match_counts + _sum_over_intervals(
                len(tile),
                *right_ranges,
                cum_copies[left_ranges[1]] - cum_copies[left_ranges[0]],
            )
        roots = _merge_components(roots, left_ranges, right_ranges)
    return pa.table({"node": nodes, "n_close": n_close, "root": nodes[roots]}).filter(
        n_close > 0
    )


def _merge_components(
    roots: np.ndarray, left_ranges: np.ndarray, right_ranges: np.ndarray
) -> np.ndarray:
    """Update `roots` by linking consecutive points in each matched range, and paired centres."""
    starts, ends = np.hstack([left_ranges, right_ranges])
    linked_to_next = np.flatnonzero(
        _sum_over_intervals(len(roots), starts, ends - 1, 1)
    )
    src = np.append(left_ranges[0], linked_to_next)
    dst = np.append(right_ranges[0], linked_to_next + 1)
    return find_component_roots(len(roots), roots[src], roots[dst])[roots]


def _sum_over_intervals(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: ArrayLike
) -> np.ndarray:
    """Return, for each position, the total weight of the intervals that contain it."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1])
