"""Streaming jobs over the rating feed, which has at-least-once delivery and can be days late.

No job uses a watermark, because late ratings must never be dropped. Each micro-batch is aggregated
to one row per key and upserted with order-independent merge expressions, so results do not depend
on arrival order or batch boundaries. Jobs that count ratings keep the seen rating ids in state for
deduplication; jobs that track a maximum or minimum are stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, date_sub, lit, sort_array, struct

from cofilter.functions.ratings import (
    BUSINESS,
    PAIR,
    THIN_SUPPORT,
    is_valid_rating,
    rejection_reason,
)
from cofilter.functions.times import is_late, rated_day, rating_time
from cofilter.models.rating_model import RatingModel
from cofilter.operators.ordering import top_k
from cofilter.operators.ratings import deduplicate_feed, rating_stats, usable
from cofilter.runtime.files import join_path
from cofilter.sources.stored_table import StoredTable
from cofilter.streaming.runner import StreamJob, for_each_batch, start

WINDOW_DAYS = 7


def _build_sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def ingest_ratings(feed: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Deduplicate the feed into `ratings` (valid, partitioned by day) and `quarantine` (invalid)."""
    spark = feed.sparkSession
    valid_df = deduplicate_feed(feed).select(
        "rating_id",
        *PAIR,
        "stars",
        rated_day().alias("rated_day"),
        is_late().alias("is_late"),
    )
    invalid_df = feed.filter(~is_valid_rating()).dropDuplicates(["rating_id"])
    writers = {
        "ratings": valid_df.writeStream.partitionBy("rated_day"),
        "quarantine": invalid_df.withColumn("reason", rejection_reason()).writeStream,
    }
    queries = []
    for name, writer in writers.items():
        parquet_writer = writer.format("parquet").option(
            "path", join_path(output, name)
        )
        queries.append(start(spark, parquet_writer, output, name, every))

    def read_result() -> DataFrame:
        ratings_df = spark.read.schema(valid_df.schema).parquet(
            join_path(output, "ratings")
        )
        return ratings_df.select(valid_df.columns)

    return StreamJob(queries, read_result)


def track_latest_ratings(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest rating per user and business, breaking timestamp ties by rating id."""
    value_columns = ("rating_id", "stars", "rating_time")
    merge_exprs = {
        name: f"max_by({name}, struct(rating_time, rating_id))"
        for name in value_columns
    }
    table = StoredTable(
        feed.sparkSession,
        join_path(output, "table"),
        "user_id string, business_id string, rating_id bigint, stars double, rating_time timestamp",
        PAIR,
        merge_exprs,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (F.expr(expr).alias(name) for name, expr in merge_exprs.items())
        table.upsert(batch_df.groupBy(*PAIR).agg(*agg_exprs), batch_id)

    ratings_df = (
        usable(feed)
        .withColumn("rating_time", rating_time())
        .select(*PAIR, *value_columns)
    )
    return for_each_batch(ratings_df, upsert_batch, table.read, output, every)


def track_business_stats(
    train: DataFrame, feed: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the rating count and mean per business, initialized from the training ratings."""
    table = StoredTable(
        feed.sparkSession,
        join_path(output, "table"),
        "business_id string, n_ratings bigint, n_new bigint, total_stars double",
        ["business_id"],
        _build_sum_exprs("n_ratings", "n_new", "total_stars"),
    )
    if not table.exists():
        table.replace(rating_stats(train, BUSINESS).withColumn("n_new", lit(0)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            rating_stats(batch_df, BUSINESS, count("*").alias("n_new")), batch_id
        )

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "business_id",
            "n_ratings",
            "n_new",
            "total_stars / n_ratings AS mean_stars",
            f"n_ratings <= {THIN_SUPPORT} AS is_thin",
        )

    return for_each_batch(
        deduplicate_feed(feed), upsert_batch, read_result, output, every
    )


def track_weekly_ratings(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    window_days: int = WINDOW_DAYS,
) -> StreamJob:
    """Maintain the rating count and mean per business over sliding windows of `window_days` days.

    A window starts at every UTC midnight. Ratings are pre-aggregated by day before each day is
    exploded into its windows.
    """
    table = StoredTable(
        feed.sparkSession,
        join_path(output, "table"),
        "business_id string, window_start date, n_ratings bigint, total_stars double",
        ["business_id", "window_start"],
        _build_sum_exprs("n_ratings", "total_stars"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_stats_df = (
            batch_df.groupBy("business_id", rated_day().alias("day"))
            .agg(count("*").alias("n_ratings"), F.sum("stars").alias("total_stars"))
            .withColumn("days_back", F.expr(f"explode(sequence(0, {window_days - 1}))"))
            .groupBy("business_id", date_sub("day", "days_back").alias("window_start"))
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sum("total_stars").alias("total_stars"),
            )
        )
        table.upsert(window_stats_df, batch_id)

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "business_id",
            "window_start",
            "n_ratings",
            "total_stars / n_ratings AS mean_stars",
        )

    return for_each_batch(
        deduplicate_feed(feed), upsert_batch, read_result, output, every
    )


def monitor_errors(
    model_path: str, feed: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Track a saved model's daily RMSE and cold-start rating count on the feed."""
    model = RatingModel.load(feed.sparkSession, model_path)
    table = StoredTable(
        feed.sparkSession,
        join_path(output, "table"),
        "rated_day date, n_ratings bigint, n_cold bigint, squared_error double",
        ["rated_day"],
        _build_sum_exprs("n_ratings", "n_cold", "squared_error"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_errors_df = (
            model.restricted_to(batch_df)
            .predict(batch_df)
            .groupBy(rated_day().alias("rated_day"))
            .agg(
                F.expr("count(*) AS n_ratings"),
                F.expr("count_if(known != 'both') AS n_cold"),
                F.expr("sum(pow(prediction - stars, 2)) AS squared_error"),
            )
        )
        table.upsert(daily_errors_df, batch_id)

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "rated_day",
            "n_ratings",
            "n_cold",
            "sqrt(squared_error / n_ratings) AS rmse",
        )

    return for_each_batch(
        deduplicate_feed(feed), upsert_batch, read_result, output, every
    )


def track_fallback_exits(
    train: DataFrame,
    feed: DataFrame,
    output: str,
    every: str | None = None,
    max_support: int = THIN_SUPPORT,
) -> StreamJob:
    """Find the rating that takes each unseen or low-support business above `max_support`.

    Only a business's first `max_support + 1` ratings can cross the threshold, so only those are
    stored. If an earlier rating arrives late, it is inserted in order and the result is corrected.
    """
    max_arrivals = max_support + 1
    merged_arrivals_expr = "array_sort(array_distinct(flatten(collect_list(arrivals))))"
    table = StoredTable(
        feed.sparkSession,
        join_path(output, "table"),
        "business_id string, train_support bigint, "
        "arrivals array<struct<received_at timestamp, rating_id bigint>>",
        ["business_id"],
        {
            "arrivals": f"slice({merged_arrivals_expr}, 1, {max_arrivals})",
            **_build_sum_exprs("train_support"),
        },
    )
    if not table.exists():
        table.replace(
            rating_stats(train, BUSINESS).selectExpr(
                "business_id", "n_ratings AS train_support", "array() AS arrivals"
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sort_columns = ["received_at", "rating_id"]
        earliest_df = (
            top_k(
                deduplicate_feed(batch_df), ["business_id"], sort_columns, max_arrivals
            )
            .groupBy("business_id")
            .agg(sort_array(collect_list(struct(*sort_columns))).alias("arrivals"))
        )
        table.upsert(earliest_df.withColumn("train_support", lit(0)), batch_id)

    def read_result() -> DataFrame:
        return (
            table.read()
            .filter(f"train_support <= {max_support}")
            .withColumn(
                "exit", F.expr(f"get(arrivals, int({max_support} - train_support))")
            )
            .filter("exit IS NOT NULL")
            .select(
                "business_id", "train_support", "exit.rating_id", "exit.received_at"
            )
        )

    return for_each_batch(usable(feed), upsert_batch, read_result, output, every)
