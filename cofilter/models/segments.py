"""Segment users with similar preferences by running k-means on their latent factors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from cofilter.models.rating_model import RatingModel
from cofilter.runtime.scratch import materialize

N_SEGMENTS = 10
MAX_ITERATIONS = 50


class UserSegments(NamedTuple):
    """The result of clustering a model's users.

    Attributes:
        members: `user_id`, `n_ratings`, `factors`, `segment` and the `distance` to its centroid.
        summary: one row per `segment`, with `n_users` and `centre`, the mean factor vector.
    """

    members: DataFrame
    summary: DataFrame


def segment_users(model: RatingModel, n_segments: int = N_SEGMENTS) -> UserSegments:
    """Cluster all users, equally weighted, into at most `n_segments` non-empty segments.

    Segments are numbered from 0 by descending size, with ties broken by smallest user id. Biases
    are ignored so that high and low raters with the same preferences cluster together.
    """
    users = model.users.selectExpr("id AS user_id", "n_ratings", "factors")
    clustered = users.withColumn("cluster", lit(0))
    if n_segments > 1 and model.settings.n_factors and not users.isEmpty():
        points = users.withColumn("features", array_to_vector("factors"))
        # Spark's block solver fails if it finds fewer than `k` distinct initial centroids.
        k_means = KMeans(
            k=n_segments, maxIter=MAX_ITERATIONS, seed=model.settings.seed, solver="row"
        )
        k_means.setPredictionCol("cluster")
        # Computing cluster assignments twice is cheaper than materializing all factors again.
        clustered = k_means.fit(points).transform(points).drop("features")

    factor_indices = range(model.settings.n_factors)
    means = ", ".join(f"avg(factors[{i}])" for i in factor_indices)
    clusters = clustered.groupBy("cluster").agg(
        count("*").alias("n_users"),
        F.min("user_id").alias("first_user"),
        expr(f"cast(array({means}) AS array<double>) AS centre"),
    )
    sorted_by_size = "sort_array(collect_list(struct(-n_users, first_user, cluster, n_users, centre)))"
    summary = materialize(
        clusters.agg(expr(sorted_by_size).alias("clusters"))
        .selectExpr("posexplode(clusters) AS (segment, own)")
        .select("segment", "own.cluster", "own.n_users", "own.centre")
    )
    squared_distance = (
        " + ".join(f"pow(factors[{i}] - centre[{i}], 2)" for i in factor_indices)
        or "0D"
    )
    members = clustered.join(broadcast(summary), "cluster").selectExpr(
        *users.columns, "segment", f"sqrt({squared_distance}) AS distance"
    )
    return UserSegments(members, summary.drop("cluster"))
