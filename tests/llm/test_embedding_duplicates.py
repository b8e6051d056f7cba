"""Cover tree search finds exactly the same pairs as a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cofilter.llm import embedding_duplicates
from cofilter.llm.cover_tree import CoverTree, build_cover_tree, find_close_node_pairs
from cofilter.llm.embedding_duplicates import find_embedding_duplicates
from cofilter.llm.queries import embedding_duplicate_groups
from cofilter.operators import tiling
from tests.llm.samples import (
    reference_connected_components,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(seed, n_dimensions, n_points=300):
    """Generate unit vectors around a few centroids, with noise ranging from zero to very large."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, n_dimensions))[rng.integers(6, size=n_points)]
    noise_scales = rng.choice([0, 1e-5, 0.05, 0.27, 0.5, 3], size=(n_points, 1))
    points = centroids + noise_scales * rng.normal(size=centroids.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def tree_of(points):
    order, levels = build_cover_tree(points)
    return CoverTree(points[order], levels)


def reference_duplicate_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels == labels[:, None])
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n - 1, roots[i], i == roots[i])
        for i, n in zip(roots, adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("n_dimensions", [2, 3, 64])
def test_levels_are_nested_and_radii_halve(n_dimensions):
    tree = tree_of(generate_clustered_vectors(1, n_dimensions))
    for depth, (level, next_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert set(level.starts) <= set(next_level.starts)
        assert level.radii.max() <= 2 / 2**depth + 1e-9
    assert len(tree.levels[0].starts) == 1 and len(tree.levels[-1].starts) == len(
        tree.points
    )


@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.93, 0.9999])
@pytest.mark.parametrize("n_dimensions", [2, 3, 64])
def test_node_pairs_cover_each_close_pair_once(n_dimensions, min_cosine):
    left, right = map(
        tree_of, np.split(generate_clustered_vectors(2, n_dimensions), [130])
    )
    cover_counts = np.zeros((130, 170), int)
    pairs = find_close_node_pairs(left, right, min_cosine)
    for left_start, left_end, right_start, right_end in pairs.T:
        cover_counts[left_start:left_end, right_start:right_end] += 1
    assert np.array_equal(cover_counts, left.points @ right.points.T >= min_cosine)
    assert pairs.shape[1] < cover_counts.sum() / 2


@pytest.mark.parametrize(
    ("n_dimensions", "block", "grove"),
    [(64, 1024, 1), (64, 16, 1), (64, 16, 3), (4, 5, 4)],
)
def test_groups_match_brute_force(spark, monkeypatch, n_dimensions, block, grove):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block)
    monkeypatch.setattr(
        embedding_duplicates, "GROVE_COMPONENTS", grove * block * n_dimensions
    )
    monkeypatch.setattr(tiling, "TILE_ROWS", block)
    points = [
        *generate_clustered_vectors(3, n_dimensions),
        *[generate_clustered_vectors(3, n_dimensions)[0]] * 150,
    ]
    rows = [
        (n * 7 % 450, list(p * (1 + n % 2)), int(n % 5 == 0))
        for n, p in enumerate(points)
    ]
    vectors = add_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "node", "block", "n_links", "space"
    )
    assert_same_rows(
        find_embedding_duplicates(vectors), reference_duplicate_groups(rows)
    )


def test_sample_embeddings(spark, small_dir):
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "embeddings")]
    assert_same_rows(
        embedding_duplicate_groups(spark, small_dir), reference_duplicate_groups(rows)
    )


def test_sample_embeddings_with_near_duplicates(spark, small_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "embeddings")]
    rng = np.random.default_rng(4)
    for n, (_, vector, label) in enumerate(rows[:40] * 3):
        noise = rng.normal(size=len(vector)) * np.std(vector) * rng.uniform(0.1, 0.6)
        rows.append((-1 - n, list(vector + noise), label))
    make_df(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = reference_duplicate_groups(rows)
    assert 40 < sum(not is_kept for *_, is_kept in expected) < 120
    assert_same_rows(embedding_duplicate_groups(spark, str(tmp_path)), expected)


def test_single_label_is_balanced_across_partitions(spark, monkeypatch):
    original_traverse = embedding_duplicates._traverse
    partition_counts = Counter()

    def traverse_spy(trees, min_cosine):
        matches = original_traverse(trees, min_cosine)
        partition_counts.update(
            partition_id
            for (partition_id,) in matches.select(spark_partition_id()).collect()
        )
        return matches

    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(embedding_duplicates, "_traverse", traverse_spy)
    points = 1 + 0.2 * np.random.default_rng(5).normal(size=(320, 64))
    rows = [(n, list(point), 0) for n, point in enumerate(points)]
    assert_same_rows(
        find_embedding_duplicates(make_df(spark, rows, VECTORS_SCHEMA)),
        reference_duplicate_groups(rows),
    )
    assert (
        max(partition_counts.values())
        < 1.5 * partition_counts.total() / spark.sparkContext.defaultParallelism
    )


def test_leaves_are_compared_in_double_precision():
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(200, 200)))[0]
    cosines = 0.93 + np.resize([1e-12, -1e-12], (100, 1))
    rotated = cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]
    assert (
        find_close_node_pairs(tree_of(basis[:100]), tree_of(rotated), 0.93).shape[1]
        == 50
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        (n, vector, 1) for n, vector in enumerate([*invalid_vectors, [1.0, 1.0, 0.0]])
    ]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
    ]
    duplicates = [
        (30, [1e-300] * 2, 1),
        (31, [1e300] * 2, 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_same_rows(
        find_embedding_duplicates(
            make_df(spark, singletons + duplicates, VECTORS_SCHEMA)
        ),
        expected,
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)]
    actual = find_embedding_duplicates(
        make_df(spark, rows, VECTORS_SCHEMA), min_cosine=0.5
    )
    assert_same_rows(actual, [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_table(spark):
    assert find_embedding_duplicates(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
