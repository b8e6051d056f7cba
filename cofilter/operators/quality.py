"""Data quality and distribution reports for ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit

from cofilter.functions.ratings import KINDS, PAIR, has_ids, has_valid_stars
from cofilter.operators.ratings import rating_stats
from cofilter.operators.reports import aggregate_report_rows, union_tables, total

# A well-formed id is 22 characters of the URL-safe Base64 alphabet.
ID_PATTERN = r"\A[A-Za-z0-9_-]{22}\z"


def build_quality_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count null and malformed ids, invalid stars, duplicates and train/test leakage per table.

    The tables are unioned and aggregated to one row per pair of ids, so no join is needed to find
    the pairs that occur in both.
    """
    tables = {"train": train, "test": test}
    flagged_dfs = [
        df.select(
            *PAIR,
            lit(name).alias("source"),
            isnull("stars").alias("null_stars"),
            (isnotnull("stars") & ~has_valid_stars()).alias("bad_stars"),
        )
        for name, df in tables.items()
    ]
    conditions = {"rows": "true", "null_stars": "null_stars", "bad_stars": "bad_stars"}
    is_malformed = ~col("user_id").rlike(ID_PATTERN) | ~col("business_id").rlike(
        ID_PATTERN
    )
    pair_counts = (
        union_tables(flagged_dfs)
        .groupBy(*PAIR)
        .agg(
            *(
                expr(f"count_if(source = '{name}' AND {condition}) AS {name}_{metric}")
                for name in tables
                for metric, condition in conditions.items()
            )
        )
        .withColumns({"complete": has_ids(), "malformed": is_malformed})
    )
    return aggregate_report_rows(
        pair_counts,
        [
            _build_quality_metrics("train", "test"),
            _build_quality_metrics("test", "train"),
        ],
    )


def _build_quality_metrics(split: str, other_split: str) -> dict[str, Column]:
    count_col = f"{split}_rows"
    in_split = f"{split}_rows > 0"
    return {
        "table_name": lit(f"{split}_ratings"),
        "n_rows": total(count_col),
        "n_null_id": total(count_col, "NOT complete"),
        "n_malformed_id": total(count_col, "malformed"),
        "n_null_stars": total(f"{split}_null_stars"),
        "n_bad_stars": total(f"{split}_bad_stars"),
        "n_users": expr(f"count(DISTINCT user_id) FILTER (WHERE {in_split})"),
        "n_businesses": expr(f"count(DISTINCT business_id) FILTER (WHERE {in_split})"),
        "n_pairs": total("1", f"complete AND {in_split}"),
        "n_repeats": total(f"{count_col} - 1", f"complete AND {in_split}"),
        "n_in_other": total(count_col, f"complete AND {other_split}_rows > 0"),
    }


def compute_support_histogram(ratings: DataFrame) -> DataFrame:
    """Compute a histogram of rating counts for users and businesses, with power-of-two bins."""
    bin_start_expr = "shiftleft(1L, length(bin(n_ratings)) - 1) AS support_from"
    users, businesses = (
        rating_stats(ratings, kind).selectExpr(
            f"'{kind}' AS kind", bin_start_expr, "n_ratings"
        )
        for kind in KINDS
    )
    histogram = (
        users.unionByName(businesses)
        .groupBy("kind", "support_from")
        .agg(
            count("*").alias("n_ids"),
            F.sum("n_ratings").alias("n_ratings"),
            F.max("n_ratings").alias("max_support"),
        )
    )
    # Each kind has at most 63 bins, so the window partitions stay small.
    total_ratings = F.sum("n_ratings").over(Window.partitionBy("kind"))
    return histogram.withColumn("rating_share", col("n_ratings") / total_ratings)
