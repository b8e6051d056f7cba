"""Statistics and views of a ratings table with `seq`, `user_id`, `business_id` and `stars`.

Repeated ratings of a user-business pair all count toward means and support, but are deduplicated
in sets. A pair's latest rating is the one with the highest `seq`, which may be any orderable type.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from cofilter.functions.ratings import (
    BUSINESS,
    KINDS,
    PAIR,
    THIN_SUPPORT,
    USER,
    has_ids,
    is_valid_rating,
)
from cofilter.functions.times import rating_time
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.ordering import paginate
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

PAGE_SIZE = 1000


def usable(ratings: DataFrame) -> DataFrame:
    """Filter to valid ratings: both ids are present and `stars` is in range."""
    return ratings.filter(is_valid_rating())


def select_interactions(ratings: DataFrame) -> DataFrame:
    """Select the user-business pairs that have both ids, ignoring stars and keeping duplicates."""
    return ratings.filter(has_ids()).select(*PAIR)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the at-least-once feed's valid ratings by `rating_id`. Supports streaming."""
    return usable(feed).dropDuplicates(["rating_id"])


def append_feed(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the feed's ratings, sequenced after all training rows by time and then by id.

    The deduplicated feed is materialized, so the result is cheap to read several times.
    """

    def with_sequence_key(
        df: DataFrame, source: int, time: Column, order_col: str
    ) -> DataFrame:
        seq = struct(
            lit(source).alias("source"), time.alias("time"), col(order_col).alias("no")
        )
        return df.select(seq.alias("seq"), *PAIR, "stars")

    train_ratings = with_sequence_key(
        usable(train), 0, lit(None).cast("timestamp"), "seq"
    )
    feed_ratings = materialize(
        with_sequence_key(deduplicate_feed(feed), 1, rating_time(), "rating_id")
    )
    return train_ratings.unionByName(feed_ratings)


def rating_stats(ratings: DataFrame, kind: str, *extra_aggs: Column) -> DataFrame:
    """Compute the count, sum, mean and `extra_aggs` of valid ratings per user or business."""
    return (
        usable(ratings)
        .groupBy(f"{kind}_id")
        .agg(
            count("*").alias("n_ratings"),
            F.sum("stars").alias("total_stars"),
            avg("stars").alias("mean_stars"),
            *extra_aggs,
        )
    )


def write_stats_tables(ratings: DataFrame) -> list[DataFrame]:
    """Materialize the user and business `rating_stats` for use as lookup tables."""
    steps = (partial(materialize, rating_stats(ratings, kind)) for kind in KINDS)
    return run_concurrently(ratings.sparkSession, *steps)


def compute_last_business_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each business's `rating_stats` and `last_stars`, its latest rating from any user."""
    return rating_stats(
        ratings, BUSINESS, *extra_aggs, max_by("stars", "seq").alias("last_stars")
    )


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, sum and mean, and number of distinct businesses."""
    return rating_stats(
        ratings, USER, count_distinct("business_id").alias("n_businesses")
    )


def compute_business_stats(ratings: DataFrame) -> DataFrame:
    """Compute each business's support, mean, rater count, latest rating and low-support flag."""
    stats = compute_last_business_ratings(
        ratings, count_distinct("user_id").alias("n_raters")
    )
    return stats.withColumn("is_thin", col("n_ratings") <= THIN_SUPPORT)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest `seq` and `stars` for each user-business pair, with its `n_ratings`."""
    return (
        usable(ratings)
        .groupBy(*PAIR)
        .agg(
            F.max("seq").alias("seq"),
            max_by("stars", "seq").alias("stars"),
            count("*").alias("n_ratings"),
        )
    )


def compute_rating_deviations(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings with their deviations from the user mean and the business mean."""
    latest_ratings = get_latest_ratings(ratings)
    columns = latest_ratings.columns
    for kind, stats in zip(KINDS, write_stats_tables(ratings)):
        means = stats.selectExpr(f"{kind}_id", f"mean_stars AS {kind}_mean")
        latest_ratings = latest_ratings.join(means, f"{kind}_id")
    return latest_ratings.selectExpr(
        *columns, *(f"stars - {kind}_mean AS {kind}_deviation" for kind in KINDS)
    )


def paginate_raters(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List each business's distinct raters in ascending order, one row per page."""
    pages = paginate(
        select_interactions(ratings).distinct(), ["business_id"], ["user_id"], page_size
    )
    return pages.selectExpr(
        "business_id", "page_no", "entries.user_id AS raters", "group_size AS n_raters"
    )


def paginate_user_profiles(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List each user's businesses in ascending order with their latest stars, one row per page."""
    pages = paginate(
        get_latest_ratings(ratings), ["user_id"], ["business_id", "stars"], page_size
    )
    return pages.selectExpr(
        "user_id",
        "page_no",
        "entries.business_id AS businesses",
        "entries.stars AS latest_stars",
        "group_size AS n_businesses",
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """List each user's businesses and latest stars in a single row.

    Row size grows with the user's history; use `paginate_user_profiles` if that is unbounded.
    """
    entries = sort_array(collect_list(struct("business_id", "stars")))
    return (
        get_latest_ratings(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("n_businesses"), entries.alias("entries"))
        .selectExpr(
            "user_id",
            "n_businesses",
            "entries.business_id AS businesses",
            "entries.stars AS latest_stars",
        )
    )


def add_support_counts(
    pairs: DataFrame, ratings: DataFrame, ids: IdDictionaries | None = None
) -> DataFrame:
    """Add `user_support` and `business_support`: each id's valid rating count, or 0 if none.

    Pass the `ids` built from the same ratings to reuse their counts instead of recomputing them.
    """
    precomputed_stats = ids and [
        ids.side(kind).withColumnRenamed("id", f"{kind}_id") for kind in KINDS
    ]
    for kind, stats in zip(KINDS, precomputed_stats or write_stats_tables(ratings)):
        support = stats.selectExpr(f"{kind}_id", f"n_ratings AS {kind}_support")
        pairs = pairs.join(support, f"{kind}_id", "left")
    return pairs.fillna(0, [f"{kind}_support" for kind in KINDS])


def label_cold_starts(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add both support counts, the `start_case` derived from them, and a `pair_in_train` flag."""
    rated_pairs = (
        usable(ratings)
        .select(*PAIR)
        .distinct()
        .join(pairs.select(*PAIR).distinct(), PAIR)
    )
    start_case = expr("""CASE WHEN user_support > 0 AND business_support > 0 THEN 'warm'
                WHEN business_support > 0 THEN 'new_user'
                WHEN user_support > 0 THEN 'new_business'
                ELSE 'both_new' END""")
    return (
        add_support_counts(pairs, ratings)
        .withColumn("start_case", start_case)
        .join(
            materialize(rated_pairs.withColumn("pair_in_train", lit(True))),
            PAIR,
            "left",
        )
        .fillna(False, ["pair_in_train"])
    )
