"""A linear blend of several predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cofilter.operators.evaluation import labelled, rmse
from cofilter.operators.reports import aggregate_report_rows, total
from cofilter.sources.versions import VersionedFolder

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Blend:
    """An intercept plus a weighted sum of prediction columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, predictions: DataFrame, columns: Sequence[str]) -> Blend:
        """Fit least squares against `stars`, taking the minimum-norm solution if it is not unique.

        Spark aggregates the normal equations, whose size depends only on the number of columns.
        """
        terms = ["1D", *columns]
        sums = (
            total(f"{left} * {right}") for left in terms for right in [*terms, "stars"]
        )
        moments = np.array(labelled(predictions).agg(*sums).first()).reshape(
            len(terms), -1
        )
        solution = np.linalg.lstsq(
            moments[:, :-1], moments[:, -1], rcond=COLLINEARITY_TOLERANCE
        )[0].tolist()
        return cls(solution[0], dict(zip(columns, solution[1:])))

    def prediction(self) -> Column:
        """Return the blended prediction, without clipping."""
        weighted = (col(name) * weight for name, weight in self.weights.items())
        return sum(weighted, lit(self.intercept))

    def report(self, predictions: DataFrame) -> DataFrame:
        """Return each `term` with its `coefficient`, RMSE and the blend's RMSE on `predictions`."""
        rmse_by_term = {name: rmse(name) for name in self.weights}
        return aggregate_report_rows(
            labelled(predictions),
            [
                {
                    "term": lit(term),
                    "coefficient": lit(coefficient),
                    "term_rmse": rmse_by_term.get(term, lit(None).cast("double")),
                    "blend_rmse": rmse(self.prediction()),
                }
                for term, coefficient in {
                    "intercept": self.intercept,
                    **self.weights,
                }.items()
            ],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the coefficients as the next version at `path`."""
        VersionedFolder(spark, path).publish({}, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Blend:
        """Read the latest saved coefficients."""
        return cls(**VersionedFolder(spark, path).fetch()[1])
