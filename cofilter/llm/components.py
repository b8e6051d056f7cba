"""Group linked duplicates into connected components, each labelled with its minimum id."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, pmod, xxhash64

from cofilter.operators.graph import connected_components
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

LINKS = "node_1 long, node_2 long"

LINKS_PER_BLOCK = 250_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each zero-indexed node through one block's edges."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def label_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the materialized `links` with its minimum reachable node, `component_id`.

    Each block of about `LINKS_PER_BLOCK` edges is reduced to star graphs within a task. Components
    that span blocks are then contracted with joins, so the labels do not depend on the block count.
    """
    n_blocks = max(1, math.ceil(links.count() / LINKS_PER_BLOCK))
    block = pmod(xxhash64("node_1", "node_2"), n_blocks).alias("block")
    star_edges = materialize(
        links.select("node_1", "node_2", block)
        .groupBy("block")
        .applyInArrow(_to_star_edges, LINKS)
    )
    if n_blocks == 1:
        return star_edges.toDF("node", "component_id")

    labels = connected_components(star_edges)
    components = materialize(
        labels.groupBy("component").agg(
            F.min("node").alias("component_id"), count("*").alias("size")
        )
    )
    relabelled = salted_join(labels, components, ["component"], "size", ["node"])
    return materialize(relabelled.select("node", "component_id"))


def with_component_id(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each `node`'s `component_id`, defaulting to the node itself if it has no edges."""
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "node"))


def _to_star_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node_1"].to_numpy(), links["node_2"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    return pa.table({"node_1": nodes, "node_2": nodes[roots]})
