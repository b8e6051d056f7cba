"""Latent factor models, with and without biases, trained by alternating least squares.

The plain model follows Zhou et al. (2008) and the biased one Koren, Bell and Volinsky (2009).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofilter.functions.ratings import USER
from cofilter.functions.scores import TYPICAL_STARS
from cofilter.models.least_squares import LeastSquares
from cofilter.models.rating_model import RatingModel, TrainingConfig
from cofilter.operators.fallbacks import fill_predictions
from cofilter.operators.ratings import usable
from cofilter.runtime.scratch import materialize, successive_tables, working_space

REFRESH_PASSES = 3

# Below this value of `n_factors * passes`, community detection shuffles more data than it saves.
MIN_FACTORS_SENT = 40


def fit_factors(ratings: DataFrame, settings: TrainingConfig) -> RatingModel:
    """Train a factor model on the valid ratings. Only the model's own tables remain on disk."""
    by_community = settings.n_factors * settings.passes >= MIN_FACTORS_SENT
    with working_space(ratings.sparkSession) as run_and_retain:
        return run_and_retain(
            fit_from_scratch, LeastSquares(usable(ratings), by_community), settings
        )


def fit_from_scratch(problem: LeastSquares, settings: TrainingConfig) -> RatingModel:
    """Train a model for `settings.passes` passes, initialising factors from user id hashes.

    Initial factors are centred on zero if biases model the mean rating, and non-negative otherwise.
    """
    lower_bound = -0.25 if settings.use_biases else 0.0
    factor_exprs = (
        f"pmod(xxhash64(id, {settings.seed}, {k}), 1000) / 2000D + {lower_bound}D"
        for k in range(settings.n_factors)
    )
    users = problem.ids(USER).selectExpr(
        "id",
        "0D AS bias",
        f"cast(array({', '.join(factor_exprs)}) AS array<double>) AS factors",
    )
    mean = problem.mean if settings.use_biases else 0.0
    return problem.improve(
        RatingModel(settings, mean, users, users.limit(0)), settings.passes
    )


def predict_or_default(
    model: RatingModel,
    pairs: DataFrame,
    policy: str = "abs_cap",
    default: float = TYPICAL_STARS,
) -> DataFrame:
    """Predict with a model that has no biases, using `default` for ids it cannot score."""
    known_prediction = expr("IF(known = 'both', prediction, NULL)")
    scored = model.predict(pairs, policy).withColumn("prediction", known_prediction)
    return fill_predictions(scored.drop("known"), default)


def continue_training(
    model: RatingModel, ratings: DataFrame, passes: int = REFRESH_PASSES
) -> RatingModel:
    """Warm-start training from `model` on all `ratings`, old and new. New ids start from zero."""
    with working_space(ratings.sparkSession) as run_and_retain:
        with successive_tables(ratings.sparkSession) as checkpoint:
            problem = LeastSquares(checkpoint(usable(ratings)))
        mean = problem.mean if model.settings.use_biases else 0.0
        return run_and_retain(problem.improve, replace(model, mean=mean), passes)


def get_new_user_ratings(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Return the valid ratings whose user is not in the model but whose business is."""
    return (
        usable(ratings)
        .join(model.users.selectExpr("id AS user_id"), "user_id", "left_anti")
        .join(
            model.businesses.selectExpr("id AS business_id"), "business_id", "left_semi"
        )
    )


def fold_in_users(model: RatingModel, ratings: DataFrame) -> RatingModel:
    """Add the new users in `ratings` to a model without changing its existing parameters."""
    with working_space(ratings.sparkSession) as run_and_retain:
        problem = LeastSquares(
            materialize(get_new_user_ratings(model, ratings)), by_community=False
        )
        new_users = run_and_retain(problem.solve, model, USER)
    return model.with_side(USER, model.users.unionByName(new_users))
