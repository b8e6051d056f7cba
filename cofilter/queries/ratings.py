"""Statistics, rater sets and user profiles computed from the training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import PAIR
from cofilter.operators import ratings
from cofilter.operators.quality import compute_support_histogram
from cofilter.sources.tables import read_train_test, read_train


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of each user's ratings."""
    return ratings.compute_user_stats(read_train(spark, data_dir))


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating count, mean and latest rating, with a low-support flag."""
    return ratings.compute_business_stats(read_train(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest rating and its deviations from the user and business means."""
    return ratings.compute_rating_deviations(read_train(spark, data_dir))


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters in sorted pages of 1000."""
    return ratings.paginate_raters(read_train(spark, data_dir))


def user_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their rated businesses and latest ratings."""
    return ratings.build_user_profiles(read_train(spark, data_dir))


def user_business_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses and latest ratings in sorted pages of 1000."""
    return ratings.paginate_user_profiles(read_train(spark, data_dir))


def cold_start_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test pair with its cold-start case and its user and business training support."""
    train, test = read_train_test(spark, data_dir)
    return ratings.label_cold_starts(test, train).select(
        "seq", *PAIR, "user_support", "business_support", "start_case", "pair_in_train"
    )


def support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user and per business, in power-of-two buckets."""
    return compute_support_histogram(read_train(spark, data_dir))
