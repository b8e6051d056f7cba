"""User-based and item-based neighbourhood collaborative filtering.

A prediction is the subject's mean plus the weighted mean of its neighbours' deviations:

    mean(subject) + sum(weight * peer_value) / sum(|weight|)

User-based filtering (Resnick et al. 1994) takes the user as the subject and the business's other
raters as neighbours. Item-based filtering (Sarwar et al. 2001) takes the business as the subject
and the user's other businesses. Negative weights are included, and predictions are not clipped.

Predictors take a `CoRatingIndex` of the matching kind and a table with `user_id` and `business_id`,
and return all rows and columns of that table. Neighbour votes are aggregated per request into the
numerator `pull`, the denominator `mass`, and `n_neighbors`, the number of non-zero weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, expr, lit

from cofilter.functions.ratings import USER
from cofilter.functions.scores import (
    NEUTRAL_STARS,
    SIMILAR,
    as_fraction,
    ranking_key,
    meets_threshold,
)
from cofilter.operators.corating import LINK_COLUMNS, CoRatingIndex, build_requests
from cofilter.operators.ids import decode_column
from cofilter.operators.ordering import top_k
from cofilter.operators.paths import fits_one_partition_expr
from cofilter.operators.reports import union_tables
from cofilter.operators.shortlists import TopWeightShortlist, Shortlist
from cofilter.operators.strongest import (
    prune_to_top_k_candidates,
    compute_contributions,
    top_k_contributions,
    top_k_contributions_with_hubs,
)
from cofilter.operators.votes import (
    TALLY,
    sum_votes,
    aggregate_votes_by_direction,
    vote_exprs,
)
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

N_NEIGHBORS = 20
N_REASONS = 3

_REQUEST = ["subject", "via"]


def predict(
    index: CoRatingIndex,
    pairs: DataFrame,
    default: float = NEUTRAL_STARS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `prediction` using all neighbours, and set `is_fallback` where there are none.

    The fallback is the subject's mean, then the user's mean, then `default`. Pass `keep` to select
    a subset of the columns of `pairs`, so that the others are never materialized or shuffled.
    """

    def aggregate_votes(requests: DataFrame) -> DataFrame:
        get_hub_neighbors = partial(index.hub_neighbors, requests, None)
        return _aggregate_all_votes(
            index, requests, partial(index.ordinary_votes, requests), get_hub_neighbors
        )

    scored = _predict(index, pairs, aggregate_votes, default, keep)
    return scored.withColumn("is_fallback", expr("n_neighbors = 0")).drop("n_neighbors")


def predict_from_top_k(
    index: CoRatingIndex,
    pairs: DataFrame,
    k: int = N_NEIGHBORS,
    default: float = NEUTRAL_STARS,
) -> DataFrame:
    """Add `prediction` and `n_neighbors`, using the `k` neighbours with the highest positive weight.

    Ties are broken by higher co-rating count, then by smaller id.
    """

    def aggregate_votes(requests: DataFrame) -> DataFrame:
        candidates = _top_k_votes_per_partition(
            index.ordinary_votes(requests, "load").filter("weight > 0"), k
        )
        if index.hubs:
            hub_neighbors = index.hub_neighbors(
                requests, TopWeightShortlist.top(k)
            ).filter("weight > 0")
            hub_votes = hub_neighbors.withColumns(
                dict(zip(TALLY, map(expr, vote_exprs("weight"))))
            )
            candidates = candidates.union(hub_votes.select(candidates.columns))
        return sum_votes(top_k(candidates, _REQUEST, weight_sort_order(), k), _REQUEST)

    return _predict(index, pairs, aggregate_votes, default)


def predict_from_similar(
    index: CoRatingIndex,
    pairs: DataFrame,
    threshold: float = SIMILAR,
    default: float = NEUTRAL_STARS,
) -> DataFrame:
    """Add `prediction` and `n_neighbors`, using neighbours that meet the Jaccard `threshold`."""

    def aggregate_votes(requests: DataFrame) -> DataFrame:
        hub_shortlist = Shortlist(eligible=f"n_hubs >= floor(degree * {threshold})")
        # Jaccard similarity is bounded above by the ratio of the smaller set size to the larger.
        neighbors = index.neighbors(requests, hub_shortlist, as_fraction(threshold))
        return _aggregate_neighbor_votes(
            neighbors.withColumn("n_union", union_size()).filter(
                meets_threshold(threshold)
            )
        )

    return _predict(index, pairs, aggregate_votes, default)


def explain(index: CoRatingIndex, pairs: DataFrame, k: int = N_REASONS) -> DataFrame:
    """Return a row for each of the `k` neighbours that contribute most to each pair's prediction.

    Adds `rank_no`, `neighbor_id`, `weight` and the signed `contribution` to the prediction.
    """
    requests = index.requests(pairs)
    columns = [*_REQUEST, "peer", "peer_value", "weight"]
    ordinary_votes = materialize(
        prune_to_top_k_candidates(index.ordinary_votes(requests, "via_support"), k)
    )
    candidates = ordinary_votes.filter("peer IS NOT NULL").select(columns)
    if index.hubs:
        hub_neighbors = materialize(index.hub_neighbors(requests, None))
        totals = _aggregate_all_votes(
            index, requests, lambda: ordinary_votes, lambda: hub_neighbors
        )
        contributions = compute_contributions(
            candidates.union(hub_neighbors.select(columns)).join(totals, _REQUEST)
        )
        top_contributions = top_k_contributions_with_hubs(
            index, totals, contributions, hub_neighbors, k
        )
    else:
        top_contributions = top_k_contributions(
            compute_contributions(
                candidates.join(_aggregate_neighbor_votes(ordinary_votes), _REQUEST)
            ),
            k,
        )
    top_contributions = decode_column(
        top_contributions, index.ids.side(index.kind), "peer", "neighbor_id"
    )
    explained = index.locate(pairs).join(materialize(top_contributions), _REQUEST)
    return explained.select(
        *pairs.columns, "rank_no", "neighbor_id", "weight", "contribution"
    )


def compute_required_weights(index: CoRatingIndex, pairs: DataFrame) -> DataFrame:
    """Return the distinct weights needed to predict `pairs`, with id, `neighbor_id` and `n_common`."""
    weights = index.needed_pairs(index.requests(pairs))
    return decode_pair_ids(index, weights, f"{index.kind}_id", "neighbor_id")


def compute_all_weights(index: CoRatingIndex) -> DataFrame:
    """Return `n_common` and `weight` for every pair of ids with a co-rating, smaller id first."""
    weights = index.pairs().filter("subject < peer").drop("degree", "peer_degree")
    return decode_pair_ids(index, weights, f"{index.kind}_id_1", f"{index.kind}_id_2")


def decode_pair_ids(
    index: CoRatingIndex, rows: DataFrame, subject: str, peer: str
) -> DataFrame:
    """Decode the `subject` and `peer` columns to their original ids, under the given names."""
    ids = index.ids.side(index.kind)
    other_columns = [
        name
        for name in rows.columns
        if name not in ("subject", "peer", "id", "peer_id")
    ]
    if "peer_id" in rows.columns:
        return rows.select(
            col("id").alias(subject), col("peer_id").alias(peer), *other_columns
        )
    decoded = decode_column(
        decode_column(rows, ids, "subject", subject), ids, "peer", peer
    )
    return decoded.select(subject, peer, *other_columns)


def weight_sort_order() -> list[Column]:
    """Return the sort order for pairs: descending weight and co-rating count, then peer id."""
    return [ranking_key(col("weight")).desc(), desc("n_common"), asc("peer")]


def union_size() -> Column:
    """Return the size of the union of the subject's and the peer's `via` sets."""
    return expr("degree + peer_degree - n_common")


def _predict(
    index: CoRatingIndex,
    pairs: DataFrame,
    aggregate_votes: Callable[[DataFrame], DataFrame],
    default: float,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    keep = pairs.columns if keep is None else keep
    baseline = coalesce(f"{index.kind}_mean", f"{USER}_mean", lit(default)).alias(
        "_base"
    )
    indexed_pairs = materialize(
        index.locate(pairs).select(*keep, *LINK_COLUMNS, baseline)
    )
    return indexed_pairs.join(
        aggregate_votes(build_requests(indexed_pairs)), _REQUEST, "left"
    ).select(
        *keep,
        expr("_base + IF(n_neighbors > 0 AND mass > 0, pull / mass, 0) AS prediction"),
        expr("coalesce(n_neighbors, 0) AS n_neighbors"),
    )


def _top_k_votes_per_partition(votes: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `ordinary_votes` per request and `part`, each with its `TALLY` columns.

    If one partition holds all of a request's votes, its top `k` are final and summed into one row.
    """
    group_keys = ["part", *_REQUEST]
    ranking_columns = (
        expr(f"IF({fits_one_partition_expr()}, NULL, {name}) AS {name}")
        for name in ("peer", "n_common", "weight")
    )
    sums = (
        expr(f"sum({term}) AS {name}")
        for term, name in zip(vote_exprs("weight"), TALLY)
    )
    top_votes = top_k(votes, group_keys, weight_sort_order(), k)
    return top_votes.groupBy(*group_keys, *ranking_columns).agg(*sums).drop("part")


def _aggregate_neighbor_votes(neighbors: DataFrame) -> DataFrame:
    return sum_votes(neighbors, _REQUEST, vote_exprs("weight"))


def _aggregate_all_votes(
    index: CoRatingIndex,
    requests: DataFrame,
    get_ordinary_neighbors: Callable[[], DataFrame],
    get_hub_neighbors: Callable[[], DataFrame],
) -> DataFrame:
    """Aggregate all neighbour votes per request, without enumerating hub-only neighbours."""
    if not index.hubs:
        return _aggregate_neighbor_votes(get_ordinary_neighbors())
    partial_totals = run_concurrently(
        requests.sparkSession,
        lambda: _aggregate_neighbor_votes(get_ordinary_neighbors()),
        lambda: _aggregate_hub_votes(index, requests),
        lambda: _compute_hub_corrections(index, get_hub_neighbors()),
    )
    return sum_votes(union_tables(partial_totals), _REQUEST)


def _aggregate_hub_votes(index: CoRatingIndex, requests: DataFrame) -> DataFrame:
    """Aggregate votes for hub requests, assuming every neighbour shares only hubs with the subject.

    Such a weight depends only on the two directions, so totals are computed once per direction and
    reused for all its subjects. If a subject is itself a voter, its own vote is then subtracted.
    """
    hubs = index.hubs
    own_value = hubs.value_at("via")
    hub_requests = (
        requests.filter(hubs.include("via"))
        .join(index.profiles.filter("n_hubs > 0"), "subject")
        .selectExpr(
            *_REQUEST,
            f"{hubs.direction()} AS direction",
            f"coalesce({own_value}, 0) AS own_value",
            f"int({own_value} IS NOT NULL AND {hubs.largest()} > 0) AS own_weight",
        )
    )
    voters = (
        index.hub_members()
        .groupBy("via", "direction")
        .agg(count("*").alias("n_voters"), F.sum("peer_value").alias("peer_value"))
    )
    hub_requests, voters = run_concurrently(
        requests.sparkSession,
        partial(materialize, hub_requests),
        partial(materialize, voters),
    )
    totals = aggregate_votes_by_direction(
        hubs, hub_requests.select("via", "direction").distinct(), voters
    )
    own_vote = vote_exprs("own_weight", "own_value")
    return hub_requests.join(totals, ["via", "direction"]).selectExpr(
        *_REQUEST,
        *(f"{name} - {own_term} AS {name}" for name, own_term in zip(TALLY, own_vote)),
    )


def _compute_hub_corrections(
    index: CoRatingIndex, hub_neighbors: DataFrame
) -> DataFrame:
    """Sum the actual minus the assumed hub-only votes, for neighbours that share more than hubs."""
    deltas = [
        f"{actual} - {assumed}"
        for actual, assumed in zip(vote_exprs("weight"), vote_exprs("assumed"))
    ]
    return sum_votes(
        hub_neighbors.withColumn("assumed", index.hubs.weight()), _REQUEST, deltas
    )
