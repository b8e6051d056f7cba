"""Linear regression on catalogue features and rating statistics, for cold-start businesses.

The catalogue fallback predicts the same rating for every user of such a business. This model also
accounts for the user's rating bias and for the business's city and categories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cofilter.functions.ratings import BUSINESS, KINDS, USER
from cofilter.functions.scores import NEUTRAL_STARS, bound_to_rating_scale
from cofilter.operators.ratings import rating_stats, usable
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

# Smoothing strength: with this many ratings, the observed mean and the prior have equal weight.
PRIOR_RATINGS = 3

N_TAG_BUCKETS = 512
REGULARIZATION = 1e-3

_NUMERIC_FEATURES = {
    "user_mean": f"user_total / (user_support + {PRIOR_RATINGS})",
    "user_doubt": f"{PRIOR_RATINGS} / (user_support + {PRIOR_RATINGS})",
    "business_mean": f"business_total / (business_support + {PRIOR_RATINGS})",
    "business_doubt": f"{PRIOR_RATINGS} / (business_support + {PRIOR_RATINGS})",
    "listed_stars": f"coalesce(catalog_stars - {NEUTRAL_STARS}D, 0)",
    "listed_stars_in_doubt": "listed_stars * business_doubt",
    "is_unlisted": "int(catalog_stars IS NULL)",
    "popularity": "IF(review_count BETWEEN 0 AND 1e18, log1p(review_count), 0)",
    "is_known_open": "int(is_open <=> 1)",
}


def predict_from_listings(
    train: DataFrame, pairs: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add `user_support`, `business_support`, `catalog_stars` and a `prediction` from 1 to 5.

    `listings` is the catalogue's `listing_details`. Fits a ridge regression in one pass over all
    usable ratings. Training features use leave-one-out statistics to avoid target leakage.
    """
    ratings = usable(train)
    listing_features = listings.withColumnRenamed("stars", "catalog_stars").drop("seq")
    users, businesses = run_concurrently(
        train.sparkSession,
        lambda: materialize(_rating_history(ratings, USER)),
        lambda: materialize(
            _rating_history(ratings, BUSINESS).join(
                listing_features, "business_id", "full"
            )
        ),
    )

    def join_stats(df: DataFrame) -> DataFrame:
        joined = df.join(users, "user_id", "left").join(
            businesses, "business_id", "left"
        )
        return joined.fillna(
            0, ["user_support", "user_total", "business_support", "business_total"]
        )

    leave_one_out = {f"{kind}_support": col(f"{kind}_support") - 1 for kind in KINDS}
    leave_one_out |= {
        f"{kind}_total": col(f"{kind}_total") - col("stars") for kind in KINDS
    }
    scored = _add_features(join_stats(pairs))
    if users.isEmpty():
        scored = scored.withColumn("score", lit(NEUTRAL_STARS))
    else:
        examples = _add_features(join_stats(ratings).withColumns(leave_one_out))
        scored = _build_regression_pipeline().fit(examples).transform(scored)
    prediction = bound_to_rating_scale(col("score")).alias("prediction")
    return scored.select(
        *pairs.columns, "user_support", "business_support", "catalog_stars", prediction
    )


def _rating_history(ratings: DataFrame, kind: str) -> DataFrame:
    return rating_stats(ratings, kind).selectExpr(
        f"{kind}_id", f"n_ratings AS {kind}_support", f"total_stars AS {kind}_total"
    )


def _add_features(df: DataFrame) -> DataFrame:
    centred = {
        f"{k}_total": F.expr(f"{k}_total - {NEUTRAL_STARS}D * {k}_support")
        for k in KINDS
    }
    return df.withColumns(centred).selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        "array_compact(array_append(coalesce(categories, array()), 'in ' || city)) AS tags",
    )


def _build_regression_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="tags", outputCol="tag_counts", numFeatures=N_TAG_BUCKETS
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "tag_counts"], outputCol="features"
            ),
            LinearRegression(
                labelCol="stars",
                predictionCol="score",
                regParam=REGULARIZATION,
                standardization=False,
                solver="normal",
            ),
        ]
    )
