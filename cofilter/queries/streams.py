"""Streaming jobs over the standard input tables.

By default, each job writes to a new directory and stops after processing all available input.
Pass an `output` directory to resume from the state stored there, and a trigger interval in
`every` to keep the job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import BUSINESS
from cofilter.models.biases import fit_biases
from cofilter.models.neighborhood import save_index
from cofilter.operators.corating import CoRatingIndex
from cofilter.runtime.files import join_path
from cofilter.runtime.scratch import new_scratch_path
from cofilter.sources.tables import read_train, stream_table
from cofilter.sources.versions import VersionedFolder
from cofilter.streaming import catalog, feed, serving


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the rating feed into a deduplicated table, quarantining invalid records."""
    output = output or new_scratch_path(spark, "ingest")
    return feed.ingest_ratings(_read_feed_stream(spark, data_dir), output, every).wait()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating for each user-business pair."""
    output = output or new_scratch_path(spark, "latest")
    return feed.track_latest_ratings(
        _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_business_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each business's rating count and mean across the training ratings and the feed."""
    train = read_train(spark, data_dir)
    output = output or new_scratch_path(spark, "stats")
    return feed.track_business_stats(
        train, _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_weekly_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each business's rating count and mean over 7-day sliding windows."""
    output = output or new_scratch_path(spark, "weeks")
    return feed.track_weekly_ratings(
        _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the daily RMSE of a static bias model on incoming ratings."""
    output = output or new_scratch_path(spark, "errors")
    model_dir = VersionedFolder(spark, join_path(output, "model"))
    if not model_dir.latest():
        fit_biases(read_train(spark, data_dir)).save(model_dir.path)
    return feed.monitor_errors(
        model_dir.path, _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_fallback_exits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect the rating that gives a business enough support to stop using the catalog fallback."""
    train = read_train(spark, data_dir)
    output = output or new_scratch_path(spark, "exits")
    return feed.track_fallback_exits(
        train, _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_similar_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the table of similar businesses, inserting and deleting pairs as ratings arrive."""
    train = read_train(spark, data_dir)
    output = output or new_scratch_path(spark, "pairs")
    return serving.track_similar_pairs(
        train, _read_feed_stream(spark, data_dir), output, every
    ).wait()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score the test pairs as a request stream using a saved item-based model."""
    output = output or new_scratch_path(spark, "answers")
    model_dir = VersionedFolder(spark, join_path(output, "model"))
    if not model_dir.latest():
        save_index(
            CoRatingIndex.of(read_train(spark, data_dir), BUSINESS), model_dir.path
        )
    requests = stream_table(spark, data_dir, "test_ratings")
    return serving.score_requests(model_dir.path, requests, output, every).wait()


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert catalog records from a stream of JSON lines."""
    lines = stream_table(spark, data_dir, "catalog_lines")
    return catalog.track_catalog(
        lines, output or new_scratch_path(spark, "catalog"), every
    ).wait()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")
