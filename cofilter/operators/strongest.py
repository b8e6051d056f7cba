"""Top-k neighbours by contribution to a prediction, including the many that share only hubs.

This is the threshold algorithm of Fagin, Lotem and Naor (2003). Weights never exceed 1, so a
neighbour's absolute deviation bounds its contribution. A hub's members are sorted by absolute
deviation, in one list for each hub they could share with a subject. Each request scans its lists
in tiers of increasing size, and stops scanning a list once no later entry can enter its top `k`.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nth_value,
    struct,
    when,
)

from cofilter.functions.scores import ranking_key
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.ordering import add_group_position, top_k
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize

# Size of the first tier. Each subsequent tier extends the scan depth by a factor of four.
FIRST_TIER = 8

# Deviations are quantized to this resolution so that floating-point error does not break ties.
_LEVELS_PER_STAR = 10**11

_REQUEST = ["subject", "via"]
_LIST = ["via", "shared"]


def compute_contributions(neighbors: DataFrame) -> DataFrame:
    """Compute each nonzero-weight `peer`'s contribution, normalized by the request's `mass`."""
    contributions = neighbors.filter("weight != 0").selectExpr(
        *_REQUEST, "peer", "weight", "weight * peer_value / mass AS contribution"
    )
    return contributions.withColumn("strength", ranking_key(F.abs("contribution")))


def prune_to_top_k_candidates(votes: DataFrame, k: int) -> DataFrame:
    """Prune the `ordinary_votes` in each `part` to those that could rank in the top `k`.

    Pruned votes are collapsed into one row with a null `peer`, whose weight preserves the
    request's mass (total absolute weight). That mass is at most `via_support`, which bounds how
    much two weighted values can differ and still round to the same contribution.
    """
    magnitude = expr("abs(weight * peer_value)")
    partition_keys = ["part", *_REQUEST]
    window = Window.partitionBy(*partition_keys).orderBy(magnitude.desc())
    threshold = nth_value(magnitude, max(k, 1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_pruned = ranking_key((threshold - magnitude) / col("via_support")) > 1
    return (
        votes.withColumn("peer", when(is_pruned, None).otherwise(col("peer")))
        .groupBy(*partition_keys, "peer")
        .agg(
            F.max("peer_value").alias("peer_value"),
            expr("sum(IF(peer IS NULL, abs(weight), weight)) AS weight"),
        )
        .drop("part")
    )


def top_k_contributions(contributions: DataFrame, k: int) -> DataFrame:
    """Return each request's top `k` contributions by magnitude, with `rank_no`; ties by `peer`."""
    return top_k(contributions, _REQUEST, [desc("strength"), "peer"], k)


def top_k_contributions_with_hubs(
    index: CoRatingIndex,
    masses: DataFrame,
    known_contributions: DataFrame,
    linked_peers: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top `k` among `known_contributions` and the contributions of hub-only peers.

    `masses` holds each request's `mass`, and `linked_peers` its peers that share more than hubs.
    """
    hubs = index.hubs
    current_top_k = materialize(top_k_contributions(known_contributions, k))
    members = _build_hub_member_lists(index)
    tier_heads = _get_tier_heads(members)
    active_scans = (
        masses.filter(hubs.include("via"))
        .join(index.profiles, "subject")
        .select(
            *_REQUEST, "mass", *hubs.columns(), _explode_nonzero_hubs(hubs.columns())
        )
    )
    for tier in count():
        thresholds = current_top_k.filter(f"rank_no = {k}").selectExpr(
            *_REQUEST, "strength bar", "peer last_peer"
        )
        active_scans = materialize(
            active_scans.drop("bar")
            .join(broadcast(tier_heads.filter(f"tier = {tier}")), _LIST)
            .join(thresholds, _REQUEST, "left")
            .filter(_may_reach_top_k())
            .select(*_REQUEST, "mass", *hubs.columns(), "shared", "bar")
        )
        if active_scans.isEmpty():
            return current_top_k
        weighted_peers = (
            tiled_join(active_scans, members.filter(f"tier = {tier}"), _LIST)
            .withColumn("weight", hubs.weight())
            .filter("subject != peer")
            .filter(
                _contribution_sort_key("weight * peer_value") >= coalesce("bar", lit(0))
            )
        )
        candidates = compute_contributions(weighted_peers).join(
            linked_peers, [*_REQUEST, "peer"], "left_anti"
        )
        current_top_k = materialize(
            top_k_contributions(
                current_top_k.drop("rank_no").unionByName(candidates).distinct(), k
            )
        )


def _build_hub_member_lists(index: CoRatingIndex) -> DataFrame:
    """Build tiered lists of each hub `via`'s members, one per hub with a nonzero deviation."""
    columns = index.hubs.columns("peer_")
    level = expr(f"floor(abs(peer_value) * {_LEVELS_PER_STAR} + 0.5) AS level")
    members = index.hub_members()
    entries = members.select(
        "via", "peer", "peer_value", *columns, level, _explode_nonzero_hubs(columns)
    )
    ranked = add_group_position(entries, _LIST, [desc("level"), "peer"])
    tier = f"IF(position < {FIRST_TIER}, 0, length(conv(position DIV {FIRST_TIER}, 10, 4)))"
    return materialize(ranked.selectExpr(*entries.columns, f"{tier} AS tier"))


def _get_tier_heads(members: DataFrame) -> DataFrame:
    """Return each tier's `top` level, its `first_peer`, and the list's next `lower` level.

    There are at most 32 tiers per pair of hubs, so the result is small enough to broadcast.
    """
    first_peer = F.min(struct(-col("level"), "peer"))["peer"].alias("first_peer")
    top_levels = materialize(
        members.groupBy(*_LIST, "tier").agg(F.max("level").alias("top"), first_peer)
    )
    next_level = expr("max(level) FILTER (WHERE level < top) AS lower")
    levels = members.select(*_LIST, "level").join(broadcast(top_levels), _LIST)
    return materialize(levels.groupBy(*top_levels.columns).agg(next_level))


def _may_reach_top_k() -> Column:
    """Check if a peer in this tier or later could exceed the threshold `bar` or win a tie on it."""
    top_bound, next_bound = (
        _contribution_sort_key(f"({name} + 1) / {_LEVELS_PER_STAR}")
        for name in ("top", "lower")
    )
    threshold = col("bar")
    wins_tie = expr("first_peer < last_peer")
    return (
        threshold.isNull()
        | (top_bound > threshold)
        | ((top_bound == threshold) & (wins_tie | (next_bound == threshold)))
    )


def _contribution_sort_key(weighted_value: str) -> Column:
    return ranking_key(expr(f"abs(try_divide({weighted_value}, mass))"))


def _explode_nonzero_hubs(hub_columns: list[str]) -> Column:
    """Explode to one row per hub with a nonzero value; only those can yield a nonzero weight."""
    hub_indices = ", ".join(
        f"IF({name} != 0, {i}, NULL)" for i, name in enumerate(hub_columns)
    )
    return expr(f"explode(array_compact(array({hub_indices}))) AS shared")
