"""Salted lookup joins that stay balanced under key skew, regardless of session configuration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Hot keys are split into shards of 1/8 of the average partition, but at least `MIN_SHARD_ROWS`.
SHARDS_PER_PARTITION = 8
MIN_SHARD_ROWS = 64


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized lookup `table` whose `count_col` holds each key's row count.

    The rows of a hot key are sharded by a hash of `salt_by`, and its lookup row is replicated to
    each shard. Only the hot keys are broadcast. Each has more rows than fit in one shard, so there
    are fewer than `SHARDS_PER_PARTITION` of them per shuffle partition.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = (
        n or 0 for n in table.agg(F.sum(count_col), F.max(count_col)).first()
    )
    shard_rows = max(
        MIN_SHARD_ROWS, math.ceil(total_rows / (SHARDS_PER_PARTITION * n_partitions))
    )
    if max_key_rows <= shard_rows:
        return rows.join(table, list(join_keys), how)

    n_shards = greatest(ceil(col(count_col) / shard_rows), lit(1))
    hot_keys = table.filter(n_shards > 1).select(*join_keys, n_shards.alias("_shards"))
    salt = pmod(xxhash64(*salt_by), coalesce("_shards", lit(1)))
    salted_rows = rows.join(broadcast(hot_keys), list(join_keys), "left").withColumn(
        "_shard", salt
    )
    replicated_table = table.withColumn(
        "_shard", explode(sequence(lit(0), n_shards - 1))
    )
    return salted_rows.join(replicated_table, [*join_keys, "_shard"], how).drop(
        "_shard", "_shards"
    )
