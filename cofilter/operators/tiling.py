"""Many-to-many joins partitioned by output size.

Adaptive query execution splits a skewed join by its input bytes. It misses a key with a million
rows on each side, whose input is small but whose output is huge. This module splits such keys into
tiles with a bounded number of rows from each side, and distributes the tiles across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from cofilter.runtime.scratch import materialize

TILE_ROWS = 1024
ROWS_PER_TASK = 500_000
MAX_TASKS = 200_000

# Emitting this many pairs costs a task about as much as shuffling and sorting one row.
STREAMED_PAIRS_PER_ROW = 8

# A job that shuffles more bytes than this per core runs in slices. Each slice rereads the shared
# input, so the slice count is capped and slices grow larger beyond that cap.
SLICE_BYTES_PER_CORE = 256 * 2**20
MAX_SLICES = 32


class TiledJoin(NamedTuple):
    """Join inputs in bounded groups by `keys`, with `n_rows` input and `n_pairs` output rows."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    n_rows: int
    n_pairs: float

    def cogrouped(self, load: float) -> PandasCogroupedOps:
        """Cogroup both sides by tile, with the partition count sized for `load` rows."""
        n_tasks = task_count(self.left.sparkSession, load)
        # Re-alias the columns to avoid ambiguity when both sides come from the same table.
        left, right = (
            side.toDF(*side.columns)
            .repartition(n_tasks, *self.keys)
            .groupBy(*self.keys)
            for side in (self.left, self.right)
        )
        return left.cogroup(right)


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for `n_rows` rows: a multiple of the core count, up to `MAX_TASKS`."""
    n_cores = spark.sparkContext.defaultParallelism
    return min(MAX_TASKS, n_cores * max(1, math.ceil(n_rows / ROWS_PER_TASK / n_cores)))


def slices(spark: SparkSession, key: str, n_bytes: float) -> list[Column]:
    """Return filters that hash-partition rows by `key`, to shuffle `n_bytes` in batches."""
    bytes_per_slice = SLICE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    n_slices = min(MAX_SLICES, max(1, math.ceil(n_bytes / bytes_per_slice)))
    return [pmod(xxhash64(key, lit("slice")), n_slices) == i for i in range(n_slices)]


def tile(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_rows: int
) -> TiledJoin:
    """Salt both sides so that each pair of rows with equal `join_keys` shares exactly one tile.

    Both sides are read twice, so they should be materialized or cheap to recompute.
    """
    key_counts = (
        left.selectExpr(*join_keys, "1 AS n_left", "0 AS n_right")
        .unionByName(right.selectExpr(*join_keys, "0 AS n_left", "1 AS n_right"))
        .groupBy(*join_keys)
        .agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
    )
    sizes = key_counts.selectExpr(
        "sum(n_left + n_right)",
        "sum(double(n_left) * n_right)",
        "max(greatest(n_left, n_right))",
    )
    n_rows, n_pairs, max_key_rows = (size or 0 for size in sizes.first())
    if max_key_rows <= tile_rows:
        return TiledJoin(left, right, list(join_keys), n_rows, n_pairs)

    hot_keys = materialize(
        key_counts.where(f"greatest(n_left, n_right) > {tile_rows}").selectExpr(
            *join_keys,
            f"ceil(n_left / {tile_rows}) AS _left_tiles",
            f"ceil(n_right / {tile_rows}) AS _right_tiles",
        )
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), expr(f"greatest(_{side}_tiles, 1)"))
        other_salts = expr(
            f"explode(sequence(0L, greatest(_{other_side}_tiles, 1) - 1))"
        )
        return df.join(hot_keys, list(join_keys), "left").select(
            *df.columns,
            salt.alias(f"_{side}_tile"),
            other_salts.alias(f"_{other_side}_tile"),
        )

    return TiledJoin(
        salt_and_replicate(left, "left", "right"),
        salt_and_replicate(right, "right", "left"),
        [*join_keys, "_left_tile", "_right_tile"],
        n_rows,
        n_pairs,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    max_matches: int | None = None,
) -> DataFrame:
    """Inner-join on `join_keys`, splitting hot keys into tiles.

    `max_matches` is the maximum number of right-side rows per key, if known. When that fits in one
    tile, a regular join is just as balanced and avoids the counting pass.
    """
    if max_matches is not None and max_matches <= TILE_ROWS:
        return left.join(right, list(join_keys))
    tiles = tile(left, right, join_keys, TILE_ROWS)
    n_tasks = task_count(
        left.sparkSession, tiles.n_rows + tiles.n_pairs / STREAMED_PAIRS_PER_ROW
    )
    return (
        tiles.left.repartition(n_tasks, *tiles.keys)
        .join(tiles.right.repartition(n_tasks, *tiles.keys).hint("merge"), tiles.keys)
        .drop("_left_tile", "_right_tile")
    )
