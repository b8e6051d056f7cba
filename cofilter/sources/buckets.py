"""Parquet datasets that are hash-bucketed by their lookup columns for efficient point lookups.

A dataset stores one copy of its rows per lookup column, under `_lookup=<column>/_bucket=<number>`.
Bucket count and bucket size both grow with the square root of the data size: 1 GB has 256 buckets,
and 100 TB has 65,536.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

FOLDERS = ["_lookup", "_bucket"]

# A dataset with `n` buckets targets `n * UNIT_BYTES` bytes per bucket.
UNIT_BYTES = 16 * 2**10
MAX_BUCKETS = 2**16

# Up to this many keys are also pushed down to the Parquet reader, so it can skip other pages.
MAX_PUSHED_KEYS = 1000


def choose_bucket_count(n_bytes: int) -> int:
    """Return the bucket count for `n_bytes` of data, always a power of two."""
    return min(
        MAX_BUCKETS, 2 ** (max(math.isqrt(n_bytes // UNIT_BYTES), 1).bit_length() - 1)
    )


def assign_buckets(
    rows: DataFrame, lookups: Sequence[str], n_buckets: int
) -> DataFrame:
    """Replicate rows per lookup column, then rebalance and sort for a write partitioned by `FOLDERS`.

    AQE splits the bucket of a skewed key across as many tasks as its size requires.
    """
    bucket_structs = (
        struct(lit(name), _bucket(name, n_buckets), col(name).cast("string")).cast(
            "struct<_lookup string, _bucket int, _key string>"
        )
        for name in lookups
    )
    replicated_df = rows.select("*", inline(array(*bucket_structs))).hint(
        "rebalance", *FOLDERS
    )
    return replicated_df.sortWithinPartitions(*FOLDERS, "_key").drop("_key")


class BucketLookup(NamedTuple):
    """A lookup on `column`: the `buckets` to scan, and the `keys` if few enough to push down."""

    column: str
    buckets: list[int]
    keys: list | None

    @classmethod
    def of(cls, keys_df: DataFrame, column: str, n_buckets: int) -> BucketLookup:
        """Build a lookup from materialized keys, for datasets with up to `n_buckets` buckets."""
        bucketed_df = keys_df.select(
            column, _bucket(column, n_buckets).alias("_bucket")
        )
        key_rows = bucketed_df.distinct().take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) <= MAX_PUSHED_KEYS:
            return cls(
                column, [bucket for _, bucket in key_rows], [key for key, _ in key_rows]
            )
        return cls(
            column,
            [row[0] for row in bucketed_df.select("_bucket").distinct().collect()],
            None,
        )

    def prune(self, folder: DataFrame, n_buckets: int) -> DataFrame:
        """Apply partition pruning and, if possible, key pushdown to the copy bucketed by `column`."""
        bucket_ids = sorted({bucket % n_buckets for bucket in self.buckets})
        pruned_df = folder.filter(
            f"_bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        )
        return (
            pruned_df.filter(col(self.column).isin(self.keys))
            if self.keys
            else pruned_df
        )


def _bucket(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(column).cast("string")), lit(n_buckets)).cast("int")
