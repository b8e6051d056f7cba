"""Baseline rating model: the global mean plus user and business biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from cofilter.functions.ratings import BUSINESS, USER, opposite_kind
from cofilter.functions.scores import NEUTRAL_STARS
from cofilter.models.rating_model import BIAS_ONLY_CONFIG, RatingModel, TrainingConfig
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.ratings import usable
from cofilter.runtime.scratch import materialize


def overall_mean(valid_ratings: DataFrame) -> float:
    """Return the mean of `stars`, or the neutral rating if there are no ratings."""
    return valid_ratings.agg(coalesce(avg("stars"), lit(NEUTRAL_STARS))).first()[0]


def fit_biases(
    ratings: DataFrame,
    settings: TrainingConfig = BIAS_ONLY_CONFIG,
    ids: IdDictionaries | None = None,
) -> RatingModel:
    """Fit regularised user and business biases around the global mean, initialised to zero.

    Each pass solves for the business biases and then the user biases, holding the other side
    fixed. A bias is the mean residual of its ratings divided by `1 + regularization`. If `ids` is
    provided for the valid ratings, the passes shuffle compact keys instead of string ids.
    """
    valid_ratings = usable(ratings)
    mean = overall_mean(valid_ratings)
    if ids:
        valid_ratings, ids = ids.shortened(valid_ratings)

    def solve_biases(kind: str, other_biases: DataFrame | None) -> DataFrame:
        join_key = f"{opposite_kind(kind)}_id"
        if other_biases is None:
            with_bias = valid_ratings.withColumn("bias", lit(0.0))
        else:
            with_bias = valid_ratings.join(
                other_biases.selectExpr(f"id AS {join_key}", "bias"), join_key
            )
        bias = (expr("avg(stars - bias)") - mean) / (1 + settings.regularization)
        biases = with_bias.groupBy(col(f"{kind}_id").alias("id")).agg(
            count("*").alias("n_ratings"), bias.alias("bias")
        )
        zero_factors = f"array_repeat(0D, {settings.n_factors}) AS factors"
        return materialize(biases).selectExpr("*", zero_factors)

    users = None
    for _ in range(settings.passes):
        businesses = solve_biases(BUSINESS, users)
        users = solve_biases(USER, businesses)
    if ids:
        users, businesses = (
            side.join(id_lookup.select("id", "name"), "id")
            .withColumn("id", col("name"))
            .drop("name")
            for side, id_lookup in ((users, ids.users), (businesses, ids.businesses))
        )
        users, businesses = materialize(users), materialize(businesses)
    return RatingModel(settings, mean, users, businesses)
