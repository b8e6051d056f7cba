"""Input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.runtime import files
from cofilter.sources.catalog import (
    current_catalog,
    listing_details,
    parse_catalog_lines,
)

RATINGS_SCHEMA = "seq bigint, user_id string, business_id string, stars double"

SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "catalog_lines": "seq bigint, line string",
    "rating_lines": "seq bigint, file_name string, line string",
    "rating_feed": (
        "rating_id bigint, user_id string, business_id string, stars double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "pair_requests": "request_id bigint, business_id_1 string, business_id_2 string",
}

# Micro-batch input size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join_path(data_dir, f"{name}.parquet")
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training ratings."""
    return read_table(spark, data_dir, "train_ratings")


def read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test ratings."""
    return read_train(spark, data_dir), read_table(spark, data_dir, "test_ratings")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current listing for each business from the raw catalog lines."""
    return current_catalog(
        parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))
    )


def read_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current listings with their city, categories, `review_count` and `is_open`."""
    return listing_details(read_table(spark, data_dir, "catalog_lines"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. If the table is a directory, new files are picked up."""
    path = files.join_path(data_dir, f"{name}.parquet")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        path = files.join_path(data_dir, f"{name}[.]parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
