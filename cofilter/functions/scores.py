"""Column expressions for similarities, weights and predictions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from cofilter.functions.ratings import MAX_STARS, MIN_STARS

SIMILAR = 0.5

# Cold-start fallback predictions. The matrix factorization and similar-business predictors use
# TYPICAL_STARS; collaborative filtering uses NEUTRAL_STARS.
TYPICAL_STARS = 3.8
NEUTRAL_STARS = 3.5

# Smaller magnitudes are floating-point cancellation error and are treated as zero.
NOISE = 1e-12

RANKING_DECIMALS = 9

BOUNDING_POLICIES = ("none", "abs_cap", "reset_high", "clip")


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction, e.g. 0.3 to 3/10."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return fraction


def jaccard() -> Column:
    """Return the Jaccard similarity `n_common / n_union`, or null for two empty sets."""
    return try_divide("n_common", "n_union")


def meets_threshold(threshold: float = SIMILAR, inclusive: bool = True) -> Column:
    """Compare `n_common / n_union` to a threshold in integer arithmetic, so that ties are exact."""
    fraction = as_fraction(threshold)
    comparison = ">=" if inclusive else ">"
    return expr(
        f"n_union > 0 AND n_common * {fraction.denominator} {comparison} "
        f"n_union * {fraction.numerator}"
    )


def zero_if_negligible(value: str) -> Column:
    """Return the SQL expression `value`, or 0 if it is null or its magnitude is below `NOISE`."""
    return expr(f"IF(abs({value}) >= {NOISE}, {value}, 0D)")


def cosine(dot: str, left_sq_norm: str, right_sq_norm: str) -> Column:
    """Return cosine similarity from SQL for the dot product and squared norms; 0 if undefined."""
    ratio = f"try_divide({dot}, sqrt({left_sq_norm}) * sqrt({right_sq_norm}))"
    return greatest(lit(-1.0), least(lit(1.0), zero_if_negligible(ratio)))


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return expr(
        " + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(length)) or "0D"
    )


def ranking_key(score: Column) -> Column:
    """Quantize a score to `RANKING_DECIMALS`, so that summation order cannot break ties."""
    return floor(score * 10.0**RANKING_DECIMALS + 0.5)


def bound_to_rating_scale(score: Column, policy: str = "clip") -> Column:
    """Bound a score to the rating scale. Null and NaN map to null rather than to a bound.

    `clip` clamps it to 1..5, `abs_cap` caps its absolute value at 5, `reset_high` replaces scores
    above 5 with `TYPICAL_STARS`, and `none` leaves it unchanged.
    """
    if policy == "clip":
        result = greatest(lit(MIN_STARS), least(lit(MAX_STARS), score))
    elif policy == "abs_cap":
        result = least(lit(MAX_STARS), F.abs(score))
    elif policy == "reset_high":
        result = when(score > MAX_STARS, TYPICAL_STARS).otherwise(score)
    elif policy == "none":
        result = score
    else:
        raise ValueError(f"policy must be one of {BOUNDING_POLICIES}, not {policy!r}")
    return when(score.isNotNull() & ~isnan(score), result)
