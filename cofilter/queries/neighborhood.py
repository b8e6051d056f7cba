"""Neighborhood-based collaborative filtering (CF): predictions, weights and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import BUSINESS, PREDICTION_COLUMNS, USER
from cofilter.models.neighborhood import save_weights
from cofilter.operators import collaborative
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.fallbacks import thin_listings, with_catalog_fallback
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.jaccard import exact_set_pairs
from cofilter.operators.neighbor_lists import (
    most_agreeing_users,
    recommend_from_neighbors,
)
from cofilter.operators.neighbor_scores import neighbor_scores
from cofilter.operators.ratings import usable
from cofilter.operators.sets import SetFamily
from cofilter.plans.predict import predict_by_items, run_case
from cofilter.runtime.scratch import new_scratch_path
from cofilter.runtime.session import run_concurrently, releasing_shuffles
from cofilter.sources.outputs import write_table
from cofilter.sources.tables import read_catalog, read_train_test, read_train


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 2: predict test ratings with user-based CF over the business's other raters."""
    run = run_case(
        *read_train_test(spark, data_dir), 2, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 3: predict test ratings with item-based CF over the user's other ratings."""
    run = run_case(
        *read_train_test(spark, data_dir), 3, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def lsh_neighbor_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 4: predict from the latest ratings of businesses with Jaccard similarity > 0.5."""
    run = run_case(
        *read_train_test(spark, data_dir), 4, new_scratch_path(spark, "predictions")
    )
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def lsh_neighbor_inclusive_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run case 4 with an inclusive threshold; most neighbors have a similarity of exactly 0.5."""
    output = new_scratch_path(spark, "predictions")
    run = run_case(*read_train_test(spark, data_dir), 4, output, inclusive=True)
    return run.predictions.select(*PREDICTION_COLUMNS, "is_fallback")


def item_cf_top_k_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with item-based CF, using the top 20 of the user's rated businesses by weight."""
    train, test = read_train_test(spark, data_dir)
    predictions = collaborative.predict_from_top_k(
        CoRatingIndex.of(train, BUSINESS), test
    )
    return predictions.selectExpr(
        *PREDICTION_COLUMNS, "int(n_neighbors) AS n_neighbors"
    )


def user_cf_top_k_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with user-based CF, using the top 20 of the business's raters by weight."""
    train, test = read_train_test(spark, data_dir)
    predictions = collaborative.predict_from_top_k(CoRatingIndex.of(train, USER), test)
    return predictions.selectExpr(
        *PREDICTION_COLUMNS, "int(n_neighbors) AS n_neighbors"
    )


def item_cf_similar_only_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with item-based CF, using only neighbors with Jaccard similarity >= 0.5."""
    train, test = read_train_test(spark, data_dir)
    predictions = collaborative.predict_from_similar(
        CoRatingIndex.of(train, BUSINESS), test
    )
    return predictions.select(*PREDICTION_COLUMNS, "n_neighbors")


def item_cf_catalog_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with item-based CF, using catalog ratings for unseen and low-support businesses."""
    train, test = read_train_test(spark, data_dir)
    ids = IdDictionaries.of(usable(train))
    predictions, fallback_listings = run_concurrently(
        spark,
        lambda: predict_by_items(train, test, ids),
        lambda: thin_listings(train, read_catalog(spark, data_dir), ids=ids),
    )
    return with_catalog_fallback(predictions, fallback_listings).select(
        *PREDICTION_COLUMNS, "source"
    )


def item_cf_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 neighbors by absolute contribution to each item-based prediction."""
    train, test = read_train_test(spark, data_dir)
    return collaborative.explain(CoRatingIndex.of(train, BUSINESS), test).select(
        "seq", "rank_no", "neighbor_id", "weight", "contribution"
    )


def business_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the similarity weight of every business pair with a common rater."""
    index = CoRatingIndex.of(read_train(spark, data_dir), BUSINESS, named=True)
    return save_weights(index, new_scratch_path(spark, "weights"))


def user_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-user similarity weights required to predict the test ratings."""
    train, test = read_train_test(spark, data_dir)
    with releasing_shuffles(spark):
        index = CoRatingIndex.of(train, USER, named=True)
    return collaborative.compute_required_weights(index, test)


def top_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 neighbors by rating similarity."""
    return most_agreeing_users(read_train(spark, data_dir)).select(
        "user_id", "rank_no", "neighbor_id", "n_common", "weight"
    )


def neighbor_business_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business by the similarity-weighted latest and mean ratings of its neighbors."""
    train = read_train(spark, data_dir)
    rater_sets = SetFamily.of(train)
    return neighbor_scores(train, rater_sets, exact_set_pairs(rater_sets))


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's top 10 unrated businesses similar to those they rated highly."""
    recommendations = recommend_from_neighbors(read_train(spark, data_dir))
    return write_table(recommendations, new_scratch_path(spark, "recommendations"))
