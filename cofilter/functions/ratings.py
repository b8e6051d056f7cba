"""Validation rules for ratings, and constants for the user and business entity kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, when

USER = "user"
BUSINESS = "business"
KINDS = (USER, BUSINESS)
PAIR = ["user_id", "business_id"]
PREDICTION_COLUMNS = ["seq", *PAIR, "prediction"]

MIN_STARS = 1.0
MAX_STARS = 5.0
LIKED_STARS = 4.0

# An id with this many ratings or fewer has too little support to be modeled reliably.
THIN_SUPPORT = 3


def opposite_kind(kind: str) -> str:
    """Return "business" for "user" and vice versa."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    return BUSINESS if kind == USER else USER


def has_ids() -> Column:
    """Return true for rows where both `user_id` and `business_id` are non-null."""
    return expr("user_id IS NOT NULL AND business_id IS NOT NULL")


def has_valid_stars() -> Column:
    """Return true for rows where `stars` is within the rating scale; false for null and NaN."""
    return expr(f"stars IS NOT NULL AND stars >= {MIN_STARS} AND stars <= {MAX_STARS}")


def is_valid_rating() -> Column:
    """Return true for rows that have both ids and a valid `stars` value."""
    return has_ids() & has_valid_stars()


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        when(isnull("user_id"), "missing_user")
        .when(isnull("business_id"), "missing_business")
        .when(isnull("stars"), "missing_stars")
        .when(~has_valid_stars(), "bad_stars")
    )


def support_class(support_col: str) -> Column:
    """Classify an id as `unseen`, `thin` or `known` by its rating count column."""
    return expr(
        f"CASE WHEN {support_col} > {THIN_SUPPORT} THEN 'known' "
        f"WHEN {support_col} > 0 THEN 'thin' ELSE 'unseen' END"
    )
