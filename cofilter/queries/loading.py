"""Queries that load, validate and export rating data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import KINDS
from cofilter.operators.fallbacks import coverage_by_business
from cofilter.operators.quality import build_quality_report
from cofilter.operators.reports import union_tables
from cofilter.plans import loading
from cofilter.runtime.scratch import new_scratch_path
from cofilter.sources.rating_files import audit_files, parse_rating_lines
from cofilter.sources.tables import read_catalog, read_train_test, read_table


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating exports into a typed table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "rating_lines")
    return loading.load_ratings(lines, new_scratch_path(spark, "ratings"))


def ratings_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by parse status, to detect malformed files before loading."""
    return audit_files(parse_rating_lines(read_table(spark, data_dir, "rating_lines")))


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's JSON lines into one listing per business, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return loading.load_catalog(lines, new_scratch_path(spark, "catalog"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which businesses use the catalogue fallback in a hybrid run, and which cannot."""
    return coverage_by_business(
        *read_train_test(spark, data_dir), read_catalog(spark, data_dir)
    )


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the train and test ratings, and the pairs present in both."""
    return build_quality_report(*read_train_test(spark, data_dir))


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based indexes to users and businesses, for tools that need dense integer ids."""
    dictionaries = loading.write_dictionaries(
        *read_train_test(spark, data_dir), new_scratch_path(spark, "ids")
    )
    return union_tables(
        dictionary.selectExpr(f"'{kind}' AS kind", "id", "idx", "in_train", "in_test")
        for kind, dictionary in zip(KINDS, dictionaries)
    )


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ratings with integer-encoded ids, and verify that the encoding round-trips."""
    encoded = loading.export_encoded(
        *read_train_test(spark, data_dir), new_scratch_path(spark, "encoded")
    )
    return encoded.select("source", "seq", "user_idx", "business_idx", "stars")
