"""Common representation of trained rating models, with scoring and persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from cofilter.functions.ratings import BUSINESS, KINDS, USER
from cofilter.functions.scores import bound_to_rating_scale, dot_product
from cofilter.operators.ids import narrowed
from cofilter.runtime.session import run_concurrently
from cofilter.sources.versions import VersionedFolder


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The L2 penalty applies per rating: `regularization` times the squared biases and squared factor
    norms of the rating's user and business.
    """

    n_factors: int
    regularization: float
    passes: int
    use_biases: bool
    seed: int = 1

    def __post_init__(self) -> None:
        if self.n_factors < 0 or self.passes < 1 or self.regularization <= 0:
            raise ValueError("needs n_factors >= 0, passes >= 1 and regularization > 0")


BIAS_ONLY_CONFIG = TrainingConfig(
    n_factors=0, regularization=0.17, passes=3, use_biases=True
)
UNBIASED_MF_CONFIG = TrainingConfig(
    n_factors=3, regularization=0.01, passes=8, use_biases=False
)
BIASED_FACTORS = TrainingConfig(
    n_factors=20, regularization=0.17, passes=25, use_biases=True
)


@dataclass(frozen=True)
class RatingModel:
    """`score = mean + user bias + business bias + dot(user factors, business factors)`.

    `users` and `businesses` have the columns `id`, `n_ratings`, `bias` and `factors`. In a model
    without biases, the biases and the mean are zero. Without factors, the arrays are empty.
    """

    settings: TrainingConfig
    mean: float
    users: DataFrame
    businesses: DataFrame

    def side(self, kind: str) -> DataFrame:
        """Return the user or business table, depending on `kind`."""
        return self.users if kind == USER else self.businesses

    def with_side(self, kind: str, table: DataFrame) -> RatingModel:
        """Return a copy of the model with the table for `kind` replaced."""
        return (
            replace(self, users=table)
            if kind == USER
            else replace(self, businesses=table)
        )

    def restricted_to(self, pairs: DataFrame) -> RatingModel:
        """Filter the model to the ids in a small set of pairs, to avoid shuffling the rest."""
        tasks = (
            partial(narrowed, self.side(k), "id", pairs.select(f"{k}_id"))
            for k in KINDS
        )
        return RatingModel(
            self.settings, self.mean, *run_concurrently(pairs.sparkSession, *tasks)
        )

    def export(self) -> DataFrame:
        """Union the user and business tables, adding `kind` and `overall_mean` columns."""
        users, businesses = (
            self.side(kind).withColumn("kind", lit(kind)) for kind in KINDS
        )
        return users.unionByName(businesses).withColumn("overall_mean", lit(self.mean))

    def terms(self, pairs: DataFrame, *kinds: str) -> DataFrame:
        """Add `<kind>_bias` and `<kind>_factors`, which are null for an unknown id."""
        for kind in kinds:
            model_params = self.side(kind).selectExpr(
                f"id AS {kind}_id", f"bias AS {kind}_bias", f"factors AS {kind}_factors"
            )
            pairs = pairs.join(model_params, f"{kind}_id", "left")
        return pairs

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the unbounded `score` and `known`. Terms for unknown ids default to 0.

        `known` indicates which ids are in the model: "both", "user", "business" or "neither".
        """
        interaction = dot_product(
            "user_factors", "business_factors", self.settings.n_factors
        )
        biases = expr("coalesce(user_bias, 0) + coalesce(business_bias, 0)")
        known = expr(
            """CASE WHEN user_bias IS NOT NULL AND business_bias IS NOT NULL THEN 'both'
                    WHEN user_bias IS NOT NULL THEN 'user'
                    WHEN business_bias IS NOT NULL THEN 'business'
                    ELSE 'neither' END"""
        )
        score = self.mean + biases + coalesce(interaction, lit(0.0))
        return self.terms(pairs, BUSINESS, USER).select(
            *pairs.columns, score.alias("score"), known.alias("known")
        )

    def predict(self, pairs: DataFrame, policy: str = "clip") -> DataFrame:
        """Add `prediction` (the score bounded to the rating scale by `policy`) and `known`."""
        prediction = bound_to_rating_scale(col("score"), policy).alias("prediction")
        return self.score(pairs).select(*pairs.columns, prediction, "known")

    def save(self, path: str) -> RatingModel:
        """Publish the model as the next version at `path`, and return the stored copy."""
        spark = self.users.sparkSession
        version = VersionedFolder(spark, path).publish(
            {"users": self.users, "businesses": self.businesses},
            {"settings": asdict(self.settings), "mean": self.mean},
        )
        return self.load(spark, path, version)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> RatingModel:
        """Load a saved model, defaulting to the latest version."""
        tables, metadata = VersionedFolder(spark, path).fetch(version)
        return cls(TrainingConfig(**metadata["settings"]), metadata["mean"], **tables)
