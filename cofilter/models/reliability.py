"""Business ratings weighted by user reliability, measured as agreement with the consensus.

Consensus and reliability are updated alternately (de Kerchove and Van Dooren 2010, "Iterative
filtering in reputation systems"). Users whose ratings are consistently outliers are down-weighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cofilter.functions.ratings import BUSINESS, KINDS, USER, opposite_kind
from cofilter.operators.ids import IdDictionaries, encode_ids
from cofilter.operators.ratings import get_latest_ratings
from cofilter.operators.reports import union_tables
from cofilter.runtime.scratch import materialize

N_ITERATIONS = 10

# Each side is updated from its ratings and the opposite side's `score`. One pseudo-rating with an
# error of one star keeps the weight finite for a user who always matches the consensus.
_SCORE_UPDATE_EXPRS = {
    BUSINESS: "sum(score * stars) / sum(score) AS score",
    USER: "(count(*) + 1) / (sum((stars - score) * (stars - score)) + 1) AS score",
}


def compute_reliability_scores(
    ratings: DataFrame, n_rounds: int = N_ITERATIONS
) -> DataFrame:
    """Return `kind`, `id`, `n_ratings`, `mean_stars` and `score` for each id with a current rating.

    A business's score is its consensus, the reliability-weighted mean rating. A user's score is
    their reliability, the inverse mean squared error against the consensus, initialized to 1.
    """
    if n_rounds < 1:
        raise ValueError("n_rounds must be at least 1")
    latest_ratings = materialize(
        get_latest_ratings(ratings).select("user_id", "business_id", "stars")
    )
    ids = IdDictionaries.of(latest_ratings)
    encoded_ratings = materialize(encode_ids(latest_ratings, ids.users, ids.businesses))
    scores = {USER: ids.users.selectExpr("idx AS user_idx", "1D AS score")}
    for _ in range(n_rounds):
        for kind, update_expr in _SCORE_UPDATE_EXPRS.items():
            joined = encoded_ratings.join(
                scores[opposite_kind(kind)], f"{opposite_kind(kind)}_idx"
            )
            scores[kind] = materialize(
                joined.groupBy(f"{kind}_idx").agg(expr(update_expr))
            )
    return union_tables(
        ids.side(kind)
        .join(scores[kind].toDF("idx", "score"), "idx")
        .select(lit(kind).alias("kind"), "id", "n_ratings", "mean_stars", "score")
        for kind in KINDS
    )
