"""Jobs that run several predictors on the same ratings, reusing shared intermediate results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cofilter.functions.ratings import BUSINESS, PAIR, USER, is_valid_rating
from cofilter.functions.scores import meets_threshold
from cofilter.models.blending import Blend
from cofilter.operators import collaborative
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.evaluation import compare_accuracy, labelled
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.jaccard import exact_set_pairs
from cofilter.operators.neighbor_scores import (
    neighbor_scores,
    predict_from_scores,
    rated_members,
)
from cofilter.operators.ratings import usable
from cofilter.operators.sets import SetFamily
from cofilter.plans.predict import predict_by_biases
from cofilter.runtime.scratch import working_space
from cofilter.runtime.session import run_concurrently
from cofilter.sources.outputs import write_report


def compare_neighborhood_predictors(
    train: DataFrame, test: DataFrame, output: str
) -> DataFrame:
    """Write a coverage and error report for the four neighbourhood predictors."""
    with working_space(train.sparkSession):
        ids = IdDictionaries.of(usable(train))
        cf_predictions, jaccard_predictions = run_concurrently(
            train.sparkSession,
            partial(_predict_with_cf, train, labelled(test), ids, keep=["stars"]),
            partial(_predict_with_jaccard, train, test, ids),
        )
        return write_report(
            compare_accuracy(cf_predictions | jaccard_predictions), output
        )


def fit_blend(train: DataFrame, test: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a blend on the test rows with even `seq`, and evaluate it on the odd ones."""
    labelled_df = labelled(test)
    ids = IdDictionaries.of(usable(train))
    predictions, bias_predictions = run_concurrently(
        train.sparkSession,
        partial(_predict_with_cf, train, labelled_df, ids),
        partial(predict_by_biases, train, labelled_df, ids),
    )
    predictions["bias_baseline"] = bias_predictions
    for name, predicted_df in predictions.items():
        labelled_df = labelled_df.join(
            predicted_df.selectExpr("seq", f"prediction AS {name}"), "seq"
        )
    blend = Blend.fit(labelled_df.filter("pmod(seq, 2) = 0"), list(predictions))
    blend.save(train.sparkSession, model_path)
    return blend.report(labelled_df.filter("pmod(seq, 2) = 1"))


def _predict_with_cf(
    train: DataFrame,
    test: DataFrame,
    ids: IdDictionaries,
    keep: list[str] | None = None,
) -> dict[str, DataFrame]:
    def predict(kind: str) -> DataFrame:
        return collaborative.predict(
            CoRatingIndex.of(train, kind, ids), test, keep=keep
        )

    user_cf_df, item_cf_df = run_concurrently(
        train.sparkSession, partial(predict, USER), partial(predict, BUSINESS)
    )
    return {"user_cf": user_cf_df, "item_cf": item_cf_df}


def _predict_with_jaccard(
    train: DataFrame, test: DataFrame, ids: IdDictionaries
) -> dict[str, DataFrame]:
    """Predict from Jaccard-similar businesses, using surrogate keys since the report has no ids."""
    test = test.withColumn("user_id", lit(None).cast(train.schema["user_id"].dataType))
    invalid_df = train.filter(~is_valid_rating().eqNullSafe(True))
    surrogate_keys = ids.short_keys(invalid_df.select(*PAIR).union(test.select(*PAIR)))
    train, test = train.withColumns(surrogate_keys), test.withColumns(surrogate_keys)
    family = SetFamily.of(train)
    similar_pairs, rated_members_df = run_concurrently(
        train.sparkSession,
        partial(exact_set_pairs, family),
        partial(rated_members, train, family),
    )

    def predict(inclusive: bool) -> DataFrame:
        neighbors = similar_pairs.filter(meets_threshold(inclusive=inclusive))
        return predict_from_scores(
            test, neighbor_scores(train, family, neighbors, rated_members_df)
        )

    strict_df, inclusive_df = run_concurrently(
        train.sparkSession, partial(predict, False), partial(predict, True)
    )
    return {"neighbor_strict": strict_df, "neighbor_inclusive": inclusive_df}
