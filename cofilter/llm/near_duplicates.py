"""Near-duplicate detection using LSH banding of similarity sketches and exact verification.

Candidate pairs are never materialized as rows, since n near-duplicates would produce n * n pairs:

1. Documents with identical shingle sets are collapsed into one node, keyed by their smallest id.
2. Nodes with the same band key share a bucket (the `cell` column, see `cofilter.llm.cells`). A node
   in many buckets is first assigned to only one. Each task compares the full shingle sets of one
   block, plus the bucket's pivot, and returns only a spanning forest of the similarity graph.
3. This resolves most buckets. Those that still span several components are merged if they overlap.
4. While a bucket has many outliers (nodes outside its largest component), shingle counts are used
   to prune nodes and pairs that cannot reach the threshold, and the most representative node
   becomes the next pivot.
5. The remaining outliers are compared with every member they could match, so no candidate that
   could change a component is skipped. This is the only step that can take superlinear time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first

from cofilter.functions.linalg import to_lists
from cofilter.llm import cells
from cofilter.llm.components import (
    LINKS,
    label_components,
    find_component_roots,
    with_component_id,
)
from cofilter.llm.corpus import join_ids, drop_rejected
from cofilter.llm.sketching import (
    compute_band_keys,
    band_width,
    build_shingle_sets,
    compute_similarity_sketches,
)
from cofilter.llm.texts import (
    TextBatch,
    to_binary_array,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
)
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

# Shingles in more than this many sets of a tile are counted by matrix products, the rest pairwise.
_RARE_SETS = 16
_SHINGLES_PER_PRODUCT = 1024
_SETS_PER_STRIP = 128

_Counts = np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "needs shingle_words >= 1 and a threshold above 0, up to 1"
            )

    def is_reached(self, n_common: _Counts, n_union: _Counts) -> _Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return n_common * ratio.denominator >= n_union * ratio.numerator

    def sketch(self, texts: TextBatch) -> pa.Array:
        """Return each shingle set's size `n_shingles`, 128-bit `digest` and LSH keys `bands`."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        digests = map(
            xxhash.xxh3_128_digest, to_binary_array(*shingle_sets).to_pylist()
        )
        return to_struct_array(
            n_shingles=np.diff(shingle_sets.offsets),
            digest=pa.array(digests, pa.binary()),
            bands=to_lists(
                compute_band_keys(
                    compute_similarity_sketches(shingle_sets),
                    band_width(self.threshold),
                )
            ),
        )

    def shingles(self, texts: TextBatch) -> pa.Array:
        """Return each text's full shingle set as a list of hashes."""
        hashes, offsets = build_shingle_sets(texts, self.shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    def packed_shingles(self, texts: TextBatch) -> pa.Array:
        """Return each text's full shingle set as hashes packed into a binary value."""
        return to_binary_array(*build_shingle_sets(texts, self.shingle_words)).cast(
            pa.binary()
        )

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Compare a block's `shingles` and link each node to the first node of its component."""
        shingle_sets = TextBatch(block["shingles"].combine_chunks())
        sizes = np.diff(shingle_sets.offsets) // 8
        intersections = _intersection_sizes(
            np.frombuffer(shingle_sets.data, np.uint64), sizes
        )
        roots = np.arange(len(sizes))
        for chunk in _chunk_slices(len(sizes)):
            n_common = intersections[chunk, chunk.start :].astype(np.int64)
            n_union = sizes[chunk, None] + sizes[chunk.start :] - n_common
            endpoints = np.nonzero(np.triu(self.is_reached(n_common, n_union), 1))
            roots = find_component_roots(
                len(sizes), *(roots[chunk.start + idx] for idx in endpoints)
            )[roots]
        nodes = block["node"].to_numpy()
        return pa.table({"node_1": nodes, "node_2": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns, for each input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `kept` (true for the document with that id). The threshold is inclusive. There
    are no false positives; a pair at the threshold is missed with probability at most
    `MAX_FALSE_NEGATIVE_RATE`, and more similar pairs far less often.

    Rows with no words, a null text or a null id match nothing and are kept. Each id must map to a
    single text; duplicate rows all get the same result. Texts are compared in full regardless of
    length, other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketch = apply_text_udf(
        config.sketch, "n_shingles long, digest binary, bands array<long>"
    )
    sketches = materialize(
        docs.select("doc_id", sketch.alias("set")).select("doc_id", "set.*")
    )
    is_matchable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
    )
    labels = _find_components(docs, cells.build_bucket_members(nodes), config)

    labeled_nodes = materialize(
        with_component_id(nodes.select("node", "digest", "copies"), labels)
    )
    doc_digests = sketches.drop("bands")
    clustered = salted_join(
        doc_digests.filter(is_matchable),
        labeled_nodes,
        ["digest"],
        "copies",
        ["doc_id"],
    )
    singletons = doc_digests.filter(~is_matchable).withColumn(
        "component_id", col("doc_id")
    )
    return clustered.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicated by `doc_id`."""
    keep_flags = materialize(
        find_near_duplicates(docs, config).select("doc_id", "kept")
    )
    kept_docs = drop_rejected(docs, keep_flags)
    id_counts = (
        keep_flags.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count()
    )
    duplicate_ids = id_counts.filter("count > 1")
    if duplicate_ids.isEmpty():
        return kept_docs
    deduplicated = join_ids(kept_docs, duplicate_ids, "semi").dropDuplicates(["doc_id"])
    return (
        join_ids(kept_docs, duplicate_ids, "anti").union(deduplicated).to(docs.schema)
    )


def _find_components(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign component labels to the nodes that match another member of one of their buckets."""

    def update_labels(assignments: DataFrame, current_labels: DataFrame) -> DataFrame:
        return label_components(
            _verified(docs, assignments, config).union(current_labels)
        )

    labels = label_components(
        _verified(docs, cells.assign_primary_tiles(members), config)
    )
    unresolved = cells.flag_outliers(cells.get_unresolved_members(members), labels)
    prev_max_outliers = math.inf
    if unresolved.isEmpty():
        return labels

    members = cells.merge_overlapping_buckets(unresolved)
    while True:
        unresolved = cells.flag_outliers(members, labels)
        max_outliers = unresolved.agg(F.max("n_strays")).first()[0]
        if not max_outliers:
            return labels
        if max_outliers <= cells.BLOCK_SETS or 2 * max_outliers > prev_max_outliers:
            return update_labels(cells.assign_cross_block_tiles(unresolved), labels)
        is_oversized = col("n_strays") > cells.BLOCK_SETS
        prev_max_outliers = max_outliers
        candidates = _prune_candidates(docs, unresolved.filter(is_oversized), config)
        labels = update_labels(
            cells.assign_tiles_with_pivot(candidates, "min(struct(n_own, node)).node"),
            labels,
        )
        members = candidates.unionByName(
            unresolved.filter(~is_oversized), allowMissingColumns=True
        )


def _verified(
    docs: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Shuffle each `node`'s shingle set to its `cell` and `tile`, and return the verified edges."""
    assignments = materialize(assignments)
    shingles = apply_text_udf(config.packed_shingles, "binary").alias("shingles")
    shingle_sets = _get_node_texts(docs, assignments).select("node", shingles)
    tiles = shingle_sets.join(assignments.hint("shuffle_hash"), "node").groupBy(
        "cell", "tile"
    )
    return materialize(
        tiles.applyInArrow(lambda tile: config.spanning_links(tile), LINKS)
    )


def _prune_candidates(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other components to match any of them.

    Pages built from one template can fill a bucket without being similar. Counting shingles prunes
    them in linear time with no false negatives: a node's shared shingle count is an upper bound on
    each of its intersections, and the other node's unshared shingles, `n_own`, add to their union.
    A node is `core` if it could match a node with the same `n_own`. Two non-core nodes cannot
    match, since each would need the other to have the smaller `n_own`.
    """
    nodes = materialize(members.select("node", "component_id").distinct())
    shingle_sets = _get_node_texts(docs, nodes).withColumn(
        "set", apply_text_udf(config.shingles, "array<long>")
    )
    shingles = materialize(shingle_sets.drop("text").join(nodes, "node")).selectExpr(
        "node", "component_id", "explode(set) AS shingle"
    )
    is_shared = expr("min(component_id) != max(component_id) AS is_shared")
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("size"), is_shared)
        .filter("is_shared")
    )
    shared_by_node = salted_join(
        shingles, shared_shingles, ["shingle"], "size", ["node"]
    )
    member_counts = materialize(
        members.select(*cells.MEMBER).join(
            shared_by_node.groupBy("node").count(), "node"
        )
    )
    member_counts = member_counts.withColumn("n_own", expr("n_shingles - count"))
    min_unshared = F.min("n_own").alias("least_own")
    bucket_stats = materialize(
        member_counts.groupBy("cell").agg(count("*").alias("size"), min_unshared)
    )
    is_candidate, is_core = (
        config.is_reached(col("count"), col("n_shingles") + col(unshared_col))
        for unshared_col in ("least_own", "n_own")
    )
    candidates = cells.join_buckets(member_counts, bucket_stats).filter(is_candidate)
    return candidates.withColumn("core", is_core).select(*cells.MEMBER, "n_own")


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = join_ids(docs, nodes.select("node"), "semi").dropDuplicates(["doc_id"])
    return texts.withColumnRenamed("doc_id", "node")


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only the strict upper triangle is valid."""
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(np.append(True, np.diff(shingles[order]) != 0))
    n_sets = np.diff(starts, append=len(order))
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    is_rare = n_sets <= _RARE_SETS

    for step in range(1, n_sets[is_rare].max(initial=0)):
        has_pairs = is_rare & (n_sets > step)
        indices = concat_ranges(starts[has_pairs], n_sets[has_pairs] - step)
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * len(sizes) + set_ids[indices + step],
            np.int32(1),
        )

    starts = starts[~is_rare]
    n_sets = n_sets[~is_rare]
    for shingle_chunk in _chunk_slices(len(starts), _SHINGLES_PER_PRODUCT):
        columns = np.repeat(
            np.arange(len(n_sets[shingle_chunk])), n_sets[shingle_chunk]
        )
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[
            set_ids[concat_ranges(starts[shingle_chunk], n_sets[shingle_chunk])],
            columns,
        ] = 1
        for set_chunk in _chunk_slices(len(sizes)):
            tail = slice(set_chunk.start, None)
            intersections[set_chunk, tail] += (
                incidence[set_chunk] @ incidence[tail].T
            ).astype(np.int32)
    return intersections


def _chunk_slices(total: int, chunk_size: int = _SETS_PER_STRIP) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, total, chunk_size)]
