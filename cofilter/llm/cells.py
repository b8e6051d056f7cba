"""Partition shingle sets into comparison tasks using only ids and counts.

LSH buckets with the same minimum node are merged into a *cell*, so any two nodes that match on a
band share a cell. Its *members* are rows of `cell`, `node` and `n_shingles`. A *tile assignment* is
a row of `cell`, `node` and `tile`, and costs one copy of that node's shingle set. All nodes in a
tile are compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from cofilter.llm.components import with_component_id
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

# Target number of sets per block, reduced if the block would exceed `BLOCK_SHINGLES`. Blocks that
# are compared with each other are larger, to reduce replication.
PIVOT_BLOCK_SETS = 128
BLOCK_SETS = 2048
BLOCK_SHINGLES = 500_000

# A node in at most this many cells is assigned to all of them in the first pass.
FEW_CELLS = 3

# In every linked pair of members, at least one is `core`.
MEMBER = ["cell", "node", "n_shingles", "core"]

# Member kinds in block order, each mapped to the half-open range of kinds it is compared with.
_KINDS = {
    "stray AND NOT core": (1, 3),
    "stray AND core": (0, 4),
    "core AND NOT stray": (0, 2),
    "NOT (stray OR core)": (1, 2),
}


def build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Build the members of every cell from each `node`'s `bands`.

    For a node in many cells, `is_first` marks its primary cell: the one whose minimum node is most
    likely to be similar, scored by shared buckets with smaller buckets weighted higher.
    """
    bands = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        bands.groupBy("bucket")
        .agg(F.min("node").alias("cell"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = salted_join(bands, shared_buckets, ["bucket"], "size", ["node"])
    affinity = expr("sum(64 DIV length(bin(size))) AS affinity")
    members = members.withColumn("core", lit(True)).groupBy(*MEMBER).agg(affinity)
    node_window = Window.partitionBy("node")
    best_cell = F.max(expr("struct(node != cell, affinity, cell)")).over(node_window)[
        "cell"
    ]
    is_first = (count("*").over(node_window) <= FEW_CELLS) | (col("cell") == best_cell)
    return materialize(members.withColumn("is_first", is_first))


def assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles in their primary cells, using each cell's minimum node as the pivot."""
    return assign_tiles_with_pivot(
        members.filter("is_first AND node != cell"), "min(cell)"
    )


def get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of cells that `assign_primary_tiles` does not cover with a single tile."""
    is_unresolved = ~bool_and("is_first") | (_n_blocks("true", PIVOT_BLOCK_SETS) > 1)
    cells = members.filter("node != cell").groupBy("cell")
    cells = cells.agg(count("*").alias("size"), is_unresolved.alias("is_open"))
    return join_buckets(members, materialize(cells.filter("is_open")))


def assign_tiles_with_pivot(members: DataFrame, pivot_expr: str) -> DataFrame:
    """Assign each member to one block of its cell, and the pivot (a SQL aggregate) to every block."""
    size_aggs = (
        count("*").alias("size"),
        _n_blocks("true", PIVOT_BLOCK_SETS).alias("n_blocks"),
    )
    cells = materialize(
        members.groupBy("cell").agg(*size_aggs, expr(pivot_expr).alias("pivot"))
    )
    non_pivots = join_buckets(members, cells).filter("node != pivot")
    return non_pivots.selectExpr(
        "cell", "node", "pmod(xxhash64(cell, node), n_blocks) AS tile"
    ).union(cells.selectExpr("cell", "pivot", "explode(sequence(0L, n_blocks - 1))"))


def flag_outliers(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep cells with multiple components and flag members outside the largest one as `stray`.

    Also adds each member's `component_id`, and its cell's `size` and `n_strays`.
    """
    labelled = materialize(with_component_id(members.select(*MEMBER), labels))
    largest_components = materialize(
        labelled.groupBy("cell", "component_id")
        .count()
        .groupBy("cell")
        .agg(
            expr("max(struct(count, component_id)).component_id AS main"),
            F.sum("count").alias("size"),
            expr("sum(count) - max(count) AS n_strays"),
        )
        .filter("n_strays > 0")
    )
    return join_buckets(labelled, largest_components).selectExpr(
        "* EXCEPT (main)", "component_id != main AS stray"
    )


def merge_overlapping_buckets(flagged_members: DataFrame) -> DataFrame:
    """Merge each cell from `flag_outliers` into the largest cell of a majority of its members, if any.

    This consolidates the many overlapping cells produced by documents that share a template.
    Members of the same cell always stay together.
    """
    largest_cell = F.max(struct("size", "cell")).over(Window.partitionBy("node"))[
        "cell"
    ]
    votes = (
        flagged_members.withColumn("home", largest_cell)
        .groupBy("cell", "size", "home")
        .count()
    )
    target_cell = expr("coalesce(max(IF(2 * count > size, home, NULL)), cell) AS pool")
    cell_mapping = materialize(votes.groupBy("cell", "size").agg(target_cell))
    remapped = join_buckets(flagged_members.select(*MEMBER), cell_mapping).withColumn(
        "cell", col("pool")
    )
    return remapped.select(*MEMBER).distinct()


def assign_cross_block_tiles(flagged_members: DataFrame) -> DataFrame:
    """Assign tiles covering every pair from `flag_outliers` with an outlier and a core member.

    Each member kind has its own blocks, and a tile is a pair of blocks. Cells with few outliers use
    smaller blocks, since those outliers are cheap to replicate.
    """
    sets_per_block = expr(
        f"least(greatest(2 * count_if(stray), {PIVOT_BLOCK_SETS}), {BLOCK_SETS})"
    )
    block_counts = array(*(_n_blocks(kind, sets_per_block) for kind in _KINDS)).alias(
        "counts"
    )
    offsets_expr = "aggregate(counts, array(0L), (sums, n) -> sums || array(element_at(sums, -1) + n))"
    layout = (
        flagged_members.groupBy("cell", "size")
        .agg(block_counts)
        .withColumn("starts", expr(offsets_expr))
    )
    when_clauses = " ".join(
        f"WHEN {kind} THEN struct({index} AS kind, starts[{low}] AS low, starts[{high}] AS high)"
        for index, (kind, (low, high)) in enumerate(_KINDS.items())
    )
    return (
        join_buckets(flagged_members.drop("size"), materialize(layout))
        .withColumn("run", expr(f"CASE {when_clauses} END"))
        .filter("run.low < run.high")
        .withColumn(
            "own", expr("starts[run.kind] + pmod(xxhash64(node), counts[run.kind])")
        )
        .withColumn("other", expr("explode(sequence(run.low, run.high - 1))"))
        # Pair a block with itself only if it appears in no other tile.
        .filter("own != other OR run.high - run.low = 1")
        .selectExpr(
            "cell",
            "node",
            "shiftleft(least(own, other), 32) + greatest(own, other) tile",
        )
    )


def join_buckets(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Join members to a materialized table of each `cell` and its `size`, salting skewed keys."""
    return salted_join(members, cells, ["cell"], "size", ["node"])


def _n_blocks(condition: str, sets_per_block: Column | int) -> Column:
    """Return an aggregate for the number of blocks needed by a cell's members matching `condition`."""
    blocks_by_sets = expr(f"count_if({condition})") / sets_per_block
    total_shingles = expr(
        f"sum(IF({condition}, least(n_shingles, {BLOCK_SHINGLES}), 0))"
    )
    return ceil(greatest(blocks_by_sets, total_shingles / BLOCK_SHINGLES))
