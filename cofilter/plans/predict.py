"""Jobs that predict ratings for test pairs, write a prediction file and report its RMSE."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cofilter.functions.ratings import BUSINESS, THIN_SUPPORT, USER
from cofilter.models.biases import fit_biases
from cofilter.models.factors import fit_factors, predict_or_default
from cofilter.models.rating_model import BIASED_FACTORS, UNBIASED_MF_CONFIG, RatingModel
from cofilter.operators import collaborative
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.evaluation import labelled, rmse
from cofilter.operators.fallbacks import thin_listings, with_catalog_fallback
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.neighbor_scores import predict_from_lsh_neighbors
from cofilter.runtime import files
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import (
    run_concurrently,
    releasing_shuffles,
    start_python_workers,
)
from cofilter.sources import outputs
from cofilter.sources.catalog import read_catalog_json
from cofilter.sources.rating_files import read_ratings_csv

log = logging.getLogger(__name__)

# Files the hybrid job expects in its input directory.
TRAINING_FILE_GLOB = "*train*.csv"
CATALOG_FILE = "business.json"


def predict_by_factors(
    train: DataFrame, test: DataFrame, policy: str = "abs_cap"
) -> DataFrame:
    """Predict with a rank-3 matrix factorization model without bias terms."""
    return predict_or_default(fit_factors(train, UNBIASED_MF_CONFIG), test, policy)


def predict_by_users(
    train: DataFrame, test: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Predict with user-based CF: the business's other raters, weighted by user similarity."""
    return collaborative.predict(CoRatingIndex.of(train, USER), test, keep=keep)


def predict_by_items(
    train: DataFrame,
    test: DataFrame,
    ids: IdDictionaries | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict with item-based CF: the user's other ratings, weighted by business similarity."""
    return collaborative.predict(
        CoRatingIndex.of(train, BUSINESS, ids), test, keep=keep
    )


def predict_by_biases(
    train: DataFrame, test: DataFrame, ids: IdDictionaries | None = None
) -> DataFrame:
    """Predict the global mean plus user and business biases; `is_fallback` flags a missing bias."""
    scored = fit_biases(train, ids=ids).predict(test)
    return scored.withColumn("is_fallback", expr("known != 'both'")).drop("known")


@dataclass(frozen=True)
class HybridModel:
    """A biased factor model whose scores are overridden by catalogue stars for `thin_listings`."""

    model: RatingModel
    listings: DataFrame

    @classmethod
    def fit(
        cls, train: DataFrame, catalog: DataFrame, max_support: int = THIN_SUPPORT
    ) -> HybridModel:
        """Train the model and select the catalogue businesses with at most `max_support` ratings."""
        model, listings = run_concurrently(
            train.sparkSession,
            lambda: fit_factors(train, BIASED_FACTORS),
            lambda: thin_listings(train, catalog, max_support),
        )
        return cls(model, listings)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `prediction`, `source` and `known` (which ids the model has seen) columns."""
        return with_catalog_fallback(self.model.predict(pairs), self.listings)


def predict_hybrid(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    max_support: int = THIN_SUPPORT,
) -> DataFrame:
    """Predict with the biased factor model, using catalogue stars for low-support businesses."""
    return HybridModel.fit(train, catalog, max_support).predict(test)


@dataclass(frozen=True)
class PredictorCase:
    """A predictor selectable by case number, and whether its RMSE includes fallback rows."""

    name: str
    predictor: Callable[..., DataFrame]
    counts_fallbacks: bool = True


PREDICTOR_CASES = {
    1: PredictorCase("als_predict", predict_by_factors, counts_fallbacks=False),
    2: PredictorCase("user_cf_predict", predict_by_users),
    3: PredictorCase("item_cf_predict", predict_by_items),
    4: PredictorCase("lsh_neighbor_predict", predict_from_lsh_neighbors),
}


@dataclass(frozen=True)
class PredictionRun:
    """The predictions written by a run and their RMSE over `n_evaluated` labelled rows."""

    predictions: DataFrame
    n_evaluated: int
    rmse: float | None

    def summary(self) -> dict[str, Any]:
        """Return the run's evaluation metrics."""
        return {"n_evaluated": self.n_evaluated, "rmse": self.rmse}


def publish_predictions(
    predictions: DataFrame,
    output: str,
    counts_fallbacks: bool = True,
    separator: str = outputs.SEPARATOR,
) -> PredictionRun:
    """Write the prediction file in test row order, along with a summary file containing its RMSE."""
    spark = predictions.sparkSession
    with releasing_shuffles(spark):
        predictions = materialize(predictions)
        eval_df = (
            predictions if counts_fallbacks else predictions.filter("NOT is_fallback")
        )
        (n_evaluated, rmse_value), _ = run_concurrently(
            spark,
            labelled(eval_df).agg(count("*"), rmse()).first,
            lambda: outputs.write_prediction_file(predictions, output, separator),
        )
    run = PredictionRun(predictions, n_evaluated, rmse_value)
    outputs.write_summary(spark, output, run.summary())
    log.info("Wrote %s, with RMSE %s over %d rows", output, rmse_value, n_evaluated)
    return run


def run_case(
    train: DataFrame,
    test: DataFrame,
    case_no: int,
    output: str,
    separator: str = outputs.SEPARATOR,
    **options: Any,
) -> PredictionRun:
    """Run the predictor for `case_no`, forwarding `options` to it."""
    case = _get_case(case_no)
    predictions = case.predictor(train, test, **options)
    return publish_predictions(predictions, output, case.counts_fallbacks, separator)


def run_case_on_csv(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    case_no: int,
    output: str,
    separator: str = outputs.SEPARATOR,
    **options: Any,
) -> PredictionRun:
    """Run a predictor on CSV files, validating the case number and output path before reading."""
    _get_case(case_no)
    outputs.check_replaceable(spark, output)
    train, test = run_concurrently(
        spark,
        lambda: read_ratings_csv(spark, train_csv),
        lambda: read_ratings_csv(spark, test_csv),
    )
    return run_case(train, test, case_no, output, separator, **options)


def run_hybrid_on_files(
    spark: SparkSession,
    input_dir: str,
    test_csv: str,
    output: str,
    max_support: int = THIN_SUPPORT,
    separator: str = outputs.SEPARATOR,
) -> PredictionRun:
    """Run the hybrid predictor on a directory containing the training CSV and the catalogue."""
    outputs.check_replaceable(spark, output)
    train_csv = files.resolve_single_path(
        spark, files.join_path(input_dir, TRAINING_FILE_GLOB)
    )
    train, test, catalog, _ = run_concurrently(
        spark,
        lambda: read_ratings_csv(spark, train_csv, ordered=False),
        lambda: read_ratings_csv(spark, test_csv),
        lambda: materialize(
            read_catalog_json(spark, files.join_path(input_dir, CATALOG_FILE))
        ),
        lambda: start_python_workers(spark),
    )
    predictions = predict_hybrid(train, test, catalog, max_support)
    return publish_predictions(predictions, output, separator=separator)


def score_with_saved_model(
    model_path: str, test: DataFrame, output: str, separator: str = outputs.SEPARATOR
) -> PredictionRun:
    """Write predictions from a saved model; no training data is required."""
    model = RatingModel.load(test.sparkSession, model_path)
    if model.settings.use_biases:
        return publish_predictions(model.predict(test), output, separator=separator)
    return publish_predictions(
        predict_or_default(model, test),
        output,
        counts_fallbacks=False,
        separator=separator,
    )


def _get_case(case_no: int) -> PredictorCase:
    if case_no not in PREDICTOR_CASES:
        raise ValueError(
            f"case must be one of {sorted(PREDICTOR_CASES)}, not {case_no}"
        )
    return PREDICTOR_CASES[case_no]
