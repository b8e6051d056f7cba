"""Graph algorithms: connected components of similar businesses, and the rating graph's k-core."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cofilter.functions.ratings import KINDS, PAIR, THIN_SUPPORT
from cofilter.functions.scores import SIMILAR
from cofilter.operators.jaccard import exact_set_pairs
from cofilter.operators.pairs import symmetrize_pairs
from cofilter.operators.ratings import usable
from cofilter.operators.sets import SetFamily
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

# Interval, in iterations, at which k-core peeling resolves cascading removals in a single step.
PEELS_PER_LEAP = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the edge list (`node_1`, `node_2`) with its `component`.

    Each iteration contracts every node into its first neighbour in a new pseudo-random order, which
    shrinks any graph, including long chains, by a constant fraction. See Bögeholz, Brand and
    Todor (2020), "In-database connected component analysis".
    """
    edges = edges.select("node_1", "node_2")
    contractions = []
    while not contractions or not edges.isEmpty():
        neighbors = symmetrize_pairs(edges).selectExpr(
            "node_1 AS node", "explode(array(node_1, node_2)) AS target"
        )
        representative = expr(
            f"min_by(target, xxhash64({len(contractions)}, target)) AS component"
        )
        contraction = materialize(
            neighbors.groupBy("node").agg(
                representative, expr("count(*) DIV 2 AS degree")
            )
        )
        contractions.append(contraction.drop("degree"))
        for endpoint in (1, 2):
            targets = contraction.toDF(f"node_{endpoint}", f"into_{endpoint}", "degree")
            edges = salted_join(
                edges, targets, [f"node_{endpoint}"], "degree", ["node_1", "node_2"]
            )
            edges = edges.drop("degree")
        edges = materialize(
            edges.filter("into_1 != into_2")
            .selectExpr(
                "least(into_1, into_2) AS node_1", "greatest(into_1, into_2) AS node_2"
            )
            .distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        labels = materialize(
            contraction.join(final_labels, "component", "left").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    return labels


def find_similar_groups(ratings: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """Group businesses into the connected components of the similarity graph.

    Returns `business_id`, `group_id` (the group's smallest id), `group_size` and `n_links`, the
    number of businesses similar to this one.
    """
    family = SetFamily.of(ratings)
    set_pairs = exact_set_pairs(family, threshold)
    n_links = expr("sum(copies_2 - int(set_1 = set_2)) AS n_links")
    components, link_counts = run_concurrently(
        ratings.sparkSession,
        lambda: connected_components(
            set_pairs.selectExpr("set_1 AS node_1", "set_2 AS node_2")
        ),
        lambda: materialize(symmetrize_pairs(set_pairs).groupBy("set_1").agg(n_links)),
    )
    sets = family.sets.join(components.withColumnRenamed("node", "set_no"), "set_no")
    groups = sets.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size")
    )
    grouped_sets = sets.join(link_counts.toDF("set_no", "n_links"), "set_no").join(
        materialize(groups), "component"
    )
    return family.members.join(materialize(grouped_sets), "set_no").selectExpr(
        "id AS business_id", "group_id", "group_size", "n_links"
    )


def find_k_core(ratings: DataFrame, min_degree: int = THIN_SUPPORT + 1) -> DataFrame:
    """Find the largest user-business subgraph in which every node has at least `min_degree` edges.

    Nodes below that degree are removed until convergence, with no iteration limit. Degrees are
    updated incrementally by subtracting the edges of the removed nodes. Returns `kind`, `id`,
    `n_links` (degree in the full graph) and `n_core_links` (degree in the core).
    """
    endpoint_exprs = (f"struct('{kind}' AS kind, {kind}_id AS id)" for kind in KINDS)
    links = materialize(usable(ratings).select(*PAIR).distinct())
    links = links.selectExpr(*endpoint_exprs).toDF("node_1", "node_2")
    adjacency = symmetrize_pairs(links).toDF("node", "other")
    degrees = materialize(adjacency.groupBy("node").agg(F.count("*").alias("n_links")))
    core_nodes = degrees.withColumn("n_core_links", col("n_links"))

    for iteration in count(1):
        frontier = materialize(
            core_nodes.filter(f"n_core_links < {min_degree}").select("node")
        )
        if frontier.isEmpty():
            return core_nodes.select("node.*", "n_links", "n_core_links")
        if iteration % PEELS_PER_LEAP == 0:
            low_degree_nodes = core_nodes.filter(f"n_core_links <= {min_degree}")
            frontier = _cascade_removals(frontier, low_degree_nodes, links)
        removed_links = adjacency.join(frontier, "node", "left_semi").groupBy(
            col("other").alias("node")
        )
        core_nodes = materialize(
            core_nodes.join(frontier, "node", "left_anti")
            .join(removed_links.count(), "node", "left")
            .selectExpr(
                "node", "n_links", "n_core_links - coalesce(count, 0) AS n_core_links"
            )
        )


def _cascade_removals(
    frontier: DataFrame, low_degree_nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Expand the frontier with every node reachable from it through `low_degree_nodes`.

    These nodes are at or below the minimum degree, so losing any neighbour removes them. A whole
    connected component of them can therefore be removed at once.
    """
    low_degree_nodes = materialize(low_degree_nodes.select("node"))
    for endpoint in ("node_1", "node_2"):
        links = links.join(low_degree_nodes.toDF(endpoint), endpoint, "left_semi")
    components = connected_components(materialize(links))
    removed_components = (
        components.join(frontier, "node", "left_semi").select("component").distinct()
    )
    removed_nodes = components.join(
        materialize(removed_components), "component", "left_semi"
    ).select("node")
    return materialize(frontier.union(removed_nodes).distinct())
