"""Cold-start recommendations for users with no ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, when

from cofilter.functions.ratings import THIN_SUPPORT
from cofilter.functions.scores import bound_to_rating_scale, ranking_key
from cofilter.models.rating_model import RatingModel
from cofilter.operators.neighbor_lists import LIST_LENGTH
from cofilter.operators.ordering import top_k


def rank_by_city_and_category(
    model: RatingModel,
    listings: DataFrame,
    k: int = LIST_LENGTH,
    max_support: int = THIN_SUPPORT,
) -> DataFrame:
    """Rank the top `k` open businesses per city and category in `listing_details`.

    `score` is the model's prediction for an unknown user, or the catalogue stars for a business
    with at most `max_support` ratings. Ties are broken by higher rating count, then by lower id.
    """
    is_low_support = col("n_ratings") <= max_support
    score = when(is_low_support, col("stars")).otherwise(
        bound_to_rating_scale(model.mean + col("bias"))
    )
    candidates = (
        listings.filter("is_open = 1 AND city != ''")
        .join(
            model.businesses.withColumnRenamed("id", "business_id"),
            "business_id",
            "left",
        )
        .fillna(0, ["n_ratings"])
        .withColumns(
            {
                "score": score,
                "source": when(is_low_support, "catalog").otherwise("model"),
            }
        )
        .withColumn("category", explode("categories"))
    )
    sort_order = [ranking_key(col("score")).desc(), desc("n_ratings"), "business_id"]
    return top_k(candidates, ["city", "category"], sort_order, k).select(
        "city", "category", "rank_no", "business_id", "score", "source", "n_ratings"
    )
