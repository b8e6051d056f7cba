"""Queries that train, score and tune the bias and matrix factorization (MF) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import PREDICTION_COLUMNS
from cofilter.models import retrieval, selection
from cofilter.models.biases import fit_biases
from cofilter.models.factors import fit_factors
from cofilter.models.listing_features import predict_from_listings
from cofilter.models.rating_model import BIASED_FACTORS, UNBIASED_MF_CONFIG
from cofilter.models.reliability import compute_reliability_scores
from cofilter.models.segments import segment_users
from cofilter.plans import predict
from cofilter.plans.comparison import fit_blend
from cofilter.plans.newcomers import rank_by_city_and_category
from cofilter.runtime.scratch import new_scratch_path, working_space
from cofilter.sources.outputs import write_table
from cofilter.sources.tables import (
    read_catalog,
    read_listing_details,
    read_train_test,
    read_train,
)


def bias_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the bias model, and return user and business offsets from the global mean."""
    model = fit_biases(read_train(spark, data_dir)).save(
        new_scratch_path(spark, "model")
    )
    return model.export().select("kind", "id", "n_ratings", "bias", "overall_mean")


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings with the baseline: global mean plus user and business biases."""
    predictions = predict.predict_by_biases(*read_train_test(spark, data_dir))
    run = predict.publish_predictions(
        predictions, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rank-3 ALS model, and return its latent factors."""
    model = fit_factors(read_train(spark, data_dir), UNBIASED_MF_CONFIG)
    saved_model = model.save(new_scratch_path(spark, "model"))
    return saved_model.export().select("kind", "id", "n_ratings", "factors")


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 1: predict test ratings with the rank-3 ALS model."""
    run = predict.run_case(
        *read_train_test(spark, data_dir), 1, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine rank/regularization settings for unbiased MF and save the best model."""
    trials = selection.grid_search(*read_train_test(spark, data_dir))
    trials[0].model.save(new_scratch_path(spark, "model"))
    return selection.trial_table(spark, trials)


def biased_mf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rank-20 biased MF model, and return its biases and latent factors."""
    model = fit_factors(read_train(spark, data_dir), BIASED_FACTORS)
    saved_model = model.save(new_scratch_path(spark, "model"))
    return saved_model.export().select(
        "kind", "id", "n_ratings", "overall_mean", "bias", "factors"
    )


def biased_mf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rank-20 biased MF model, then reload it to predict test ratings."""
    train, test = read_train_test(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    fit_factors(train, BIASED_FACTORS).save(model_path)
    run = predict.score_with_saved_model(
        model_path, test, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "known")


def hybrid_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with rank-20 biased MF, falling back to the catalog for low-support businesses."""
    train, test = read_train_test(spark, data_dir)
    predictions = predict.predict_hybrid(train, test, read_catalog(spark, data_dir))
    run = predict.publish_predictions(
        predictions, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "source")


def catalog_feature_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings from user and business rating histories and catalog features."""
    train, test = read_train_test(spark, data_dir)
    predictions = predict_from_listings(
        train, test, read_listing_details(spark, data_dir)
    )
    run = predict.publish_predictions(
        predictions, new_scratch_path(spark, "predictions")
    )
    return run.predictions.drop("stars")


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 10 open businesses per city and category for cold-start users."""
    model = fit_biases(read_train(spark, data_dir))
    recommendations = rank_by_city_and_category(
        model, read_listing_details(spark, data_dir)
    )
    return write_table(recommendations, new_scratch_path(spark, "recommendations"))


def mf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of the rank-20 biased MF model on the training ratings."""
    return selection.cross_validate(read_train(spark, data_dir))


def mf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's top 10 unrated businesses by MF score."""
    train = read_train(spark, data_dir)
    model = fit_factors(train, BIASED_FACTORS).save(new_scratch_path(spark, "model"))
    return write_table(
        retrieval.recommend(model, train), new_scratch_path(spark, "recommendations")
    )


def mf_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 10 nearest neighbors in latent space; no common rater is required."""
    return retrieval.nearest_businesses(
        fit_factors(read_train(spark, data_dir), BIASED_FACTORS)
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 10 segments by latent factors, and write the assignments and centroids."""
    model_path = new_scratch_path(spark, "model")
    with working_space(spark):
        model = fit_factors(read_train(spark, data_dir), BIASED_FACTORS).save(
            model_path
        )
    segments = segment_users(model)
    write_table(segments.summary, new_scratch_path(spark, "segments"))
    return write_table(segments.members, new_scratch_path(spark, "members"))


def rater_reliability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return user reliability scores and reliability-weighted business ratings."""
    scores = compute_reliability_scores(read_train(spark, data_dir))
    return write_table(scores, new_scratch_path(spark, "reliability"))


def blend_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate blend weights for the user-based, item-based and bias predictors."""
    return fit_blend(
        *read_train_test(spark, data_dir), new_scratch_path(spark, "blend")
    )
