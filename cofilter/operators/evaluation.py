"""Evaluation metrics that compare the `prediction` column with the true `stars`.

Rows without a valid star rating are not evaluated. A metric over zero rows is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
)

from cofilter.functions.ratings import (
    KINDS,
    LIKED_STARS,
    PAIR,
    has_valid_stars,
    support_class,
)
from cofilter.functions.scores import BOUNDING_POLICIES, bound_to_rating_scale
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.ratings import usable, add_support_counts
from cofilter.operators.reports import aggregate_report_rows, union_tables, total

N_BINS = 5
LARGE_ERROR_THRESHOLD = 2.0
PERCENTILES = (50, 75, 90, 99)
LIST_CUTOFFS = (1, 5, 10)

# Round errors to this precision before comparing with integers, so that 0.9999999999 counts as 1.
ERROR_DECIMALS = 6


def labelled(predictions: DataFrame) -> DataFrame:
    """Filter to rows with a valid ground-truth rating."""
    return predictions.filter(has_valid_stars())


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error over rows where `prediction` is not null."""
    prediction_col = col(prediction) if isinstance(prediction, str) else prediction
    return sqrt(avg(F.pow(prediction_col - col("stars"), 2)))


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with scored and fallback counts, and the RMSE with and without fallbacks."""
    return labelled(predictions).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(NOT is_fallback) AS n_scored"),
        expr("count_if(is_fallback) AS n_fallback"),
        rmse().alias("rmse"),
        rmse(expr("IF(is_fallback, NULL, prediction)")).alias("rmse_scored"),
    )


def compare_accuracy(predictions_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Run `compute_accuracy` for several predictors and return one row per `model`."""
    return union_tables(
        compute_accuracy(predictions).select(lit(model).alias("model"), "*")
        for model, predictions in predictions_by_model.items()
    )


def compute_error_histogram(
    predictions: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Count absolute errors in the bins [0, 1), [1, 2), [2, 3), [3, 4) and [4, inf).

    Each `bin` has its `n_rows` and `share`, and repeats the overall `n_labelled` and `rmse`.
    If `decimals` is given, errors are rounded before binning, which suits predictors whose errors
    are often whole numbers.
    """
    binned = labelled(predictions).withColumn(
        "error_bin", least(floor(_absolute_error(decimals)), lit(N_BINS - 1))
    )
    overall_metrics = {"n_labelled": count("*"), "rmse": rmse()}
    bins = (
        {"bin": lit(i), "n_rows": expr(f"count_if(error_bin = {i})"), **overall_metrics}
        for i in range(N_BINS)
    )
    return aggregate_report_rows(binned, bins).withColumn(
        "share", try_divide("n_rows", "n_labelled")
    )


def compute_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the absolute error, with a rank error within 0.01 percentage points."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        expr("abs(prediction - stars)"), probabilities, 10_000
    )
    return aggregate_report_rows(
        labelled(predictions),
        [
            {
                "percentile": lit(percentile),
                "abs_error": quantiles[i],
                "n_rows": count("*"),
            }
            for i, percentile in enumerate(percentiles)
        ],
    )


def build_clipping_report(predictions: DataFrame) -> DataFrame:
    """Report the number of changed predictions and the resulting RMSE for each bounding policy."""
    rounded = labelled(predictions).withColumn(
        "prediction", F.round("prediction", ERROR_DECIMALS)
    )
    raw_prediction = col("prediction")
    return aggregate_report_rows(
        rounded,
        [
            {
                "policy": lit(policy),
                "n_changed": count_if(
                    bound_to_rating_scale(raw_prediction, policy) != raw_prediction
                ),
                "rmse": rmse(bound_to_rating_scale(raw_prediction, policy)),
            }
            for policy in BOUNDING_POLICIES
        ],
    )


def compute_errors_by_support(
    predictions: DataFrame, ratings: DataFrame, ids: IdDictionaries | None = None
) -> DataFrame:
    """Break down the error by user and business support class: unseen, sparsely rated or known."""
    return (
        add_support_counts(labelled(predictions), ratings, ids)
        .groupBy(
            *(support_class(f"{kind}_support").alias(f"{kind}_class") for kind in KINDS)
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(prediction - stars) AS mean_error"),
            rmse().alias("rmse"),
        )
    )


def rank_worst_predicted_businesses(predictions: DataFrame, k: int = 100) -> DataFrame:
    """Rank the `k` businesses with the most prediction errors of two stars or more."""
    worst_businesses = (
        labelled(predictions)
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(_absolute_error(ERROR_DECIMALS) >= LARGE_ERROR_THRESHOLD).alias(
                "n_large"
            ),
            rmse().alias("rmse"),
        )
        .filter("n_large > 0")
        .orderBy(desc("n_large"), "business_id")
        .limit(k)
    )
    sorted_entries = (
        "sort_array(collect_list(struct(-n_large, business_id, n_rows, n_large, rmse)))"
    )
    return worst_businesses.selectExpr(
        f"posexplode({sorted_entries}) AS (position, entry)"
    ).selectExpr(
        "position + 1 AS rank_no",
        *(f"entry.{name}" for name in worst_businesses.columns),
    )


def compute_hit_rates(
    recommendations: DataFrame,
    ratings: DataFrame,
    held_out: DataFrame,
    cutoffs: Sequence[int] = LIST_CUTOFFS,
    index: CoRatingIndex | None = None,
) -> DataFrame:
    """Compute hit rate, precision and recall at each cutoff for ranked `recommendations`.

    Targets are the businesses that a user liked in `held_out` and had not rated in `ratings`. Every
    user with a target is counted, with or without recommendations. If the `index` of `ratings` is
    given, the recommendations must use its integer indexes, which become the join keys.
    """
    liked_pairs = (
        usable(held_out).filter(f"stars >= {LIKED_STARS}").select(*PAIR).distinct()
    )
    rated_pairs = usable(ratings).select(*PAIR).distinct()
    if index:
        # Hash unknown ids to negative indexes, which match nothing and avoid skew on null keys.
        index_template = (
            "coalesce({0}_idx, -1 - shiftrightunsigned(xxhash64({0}_id), 1))"
        )
        index_columns = {
            f"{kind}_idx": expr(index_template.format(kind)) for kind in KINDS
        }
        liked_pairs = index.ids.look_up(liked_pairs).withColumns(index_columns)
        rated_pairs = index.rated_pairs()
    hits_per_user = (
        liked_pairs.join(rated_pairs, rated_pairs.columns, "left_anti")
        .join(recommendations, rated_pairs.columns, "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_targets"),
            *(expr(f"count_if(rank_no <= {k}) AS hits_{k}") for k in cutoffs),
        )
    )
    return aggregate_report_rows(
        hits_per_user,
        [
            {
                "k": lit(k),
                "n_users": count("*"),
                "n_hits": total(f"hits_{k}"),
                "hit_rate": expr(f"avg(int(hits_{k} > 0))"),
                "precision_at_k": expr(f"avg(hits_{k}) / {k}"),
                "recall_at_k": expr(f"avg(hits_{k} / n_targets)"),
            }
            for k in cutoffs
        ],
    )


def compute_pair_precision_recall(
    predicted_pairs: DataFrame, true_pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two tables of distinct pairs and return sizes, overlap, `precision` and `recall`."""
    flagged_pairs = predicted_pairs.selectExpr(*keys, "true AS is_found").join(
        true_pairs.selectExpr(*keys, "true AS is_true"), list(keys), "full"
    )
    return flagged_pairs.selectExpr(
        "count(is_found) AS n_found",
        "count(is_true) AS n_true",
        "count_if(is_found AND is_true) AS n_both",
    ).selectExpr(
        "*",
        "try_divide(n_both, n_found) AS precision",
        "try_divide(n_both, n_true) AS recall",
    )


def _absolute_error(decimals: int | None) -> Column:
    error = expr("abs(prediction - stars)")
    return error if decimals is None else F.round(error, decimals)
