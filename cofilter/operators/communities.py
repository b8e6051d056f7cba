"""Co-locate ids with common neighbours in the same partition to reduce shuffle volume.

Communities are found by label propagation (Raghavan, Albert and Kumara 2007): each id takes the
most common label among its neighbours. They affect only a job's cost, never its result. If the
graph has no community structure, balance and cost are the same as with hash partitioning by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, max_by, struct, xxhash64

from cofilter.operators.ordering import add_prefix_sum
from cofilter.runtime.scratch import materialize

# An id with a higher degree than this spans many communities, so its vote is uninformative.
MAX_VOTER_LINKS = 5000


def assign_majority_community(
    votes: DataFrame, key: str | list[str], *max_aggs: Column, **sum_exprs: str
) -> DataFrame:
    """Return the most-voted `community` per `key`, plus the `max_aggs` and `sum_exprs` aggregates.

    Ties go to the larger community label. A null label is chosen only if there are no other votes.
    """
    sum_aggs = (expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items())
    n_votes = count("community").alias("n_votes")
    keys = [key] if isinstance(key, str) else key
    vote_counts = votes.groupBy(*keys, "community").agg(n_votes, *sum_aggs, *max_aggs)
    top_community = max_by("community", struct("n_votes", "community")).alias(
        "community"
    )
    return vote_counts.groupBy(*keys).agg(
        *_build_aggregates(vote_counts.columns[len(keys) + 2 :], sum_exprs),
        top_community,
    )


def assign_majority_community_sharded(
    votes: DataFrame, key: str, shard: Column, *max_aggs: Column, **sum_exprs: str
) -> DataFrame:
    """Run `assign_majority_community` per `shard`, shuffling the votes only once.

    Each key gets the largest of its per-shard majority labels.
    """
    repartitioned = votes.withColumn("_shard", shard).repartition(key, "_shard")
    shard_results = assign_majority_community(
        repartitioned, [key, "_shard"], *max_aggs, **sum_exprs
    )
    return shard_results.groupBy(key).agg(
        *_build_aggregates(shard_results.columns[2:], sum_exprs)
    )


def initial_community_expr(node_id: str, degree: str) -> str:
    """Return SQL for an id's initial community label, which is larger for a higher degree."""
    return f"shiftleft(bigint(least({degree}, {2**20})), 40) + pmod({node_id}, {2**40})"


def assign_balanced_partitions(
    members: DataFrame, key: str, n_partitions: int, load_col: str = "load"
) -> DataFrame:
    """Add a `part` below `n_partitions` to materialized `members`, roughly balancing `load_col`.

    Each community gets an offset from a prefix sum of the loads, and the total is split into equal
    ranges. A community that spans a partition boundary is split by a hash of `key`.
    """
    size = expr(f"sum(greatest({load_col}, 1L)) AS _size")
    members = members.withColumn("_community", coalesce("community", lit(-1)))
    sizes = members.groupBy("_community").agg(size)
    community_hash = xxhash64("_community")
    offsets = materialize(
        add_prefix_sum(sizes, [community_hash, "_community"], "_size", "_start")
    )
    partition_size = (offsets.agg(F.sum("_size")).first()[0] or 0) // n_partitions + 1
    partition_id = expr(
        f"int((_start + pmod(xxhash64({key}, 1), _size)) DIV {partition_size})"
    )
    assigned = members.join(offsets, "_community").withColumn("part", partition_id)
    return assigned.drop("_community", "_size", "_start")


def _build_aggregates(columns: list[str], sum_exprs: dict[str, str]) -> list[Column]:
    return [
        (F.sum if name in sum_exprs else F.max)(name).alias(name) for name in columns
    ]
