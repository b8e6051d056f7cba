"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, monotonically_increasing_id

from cofilter.operators.ordering import add_prefix_sum
from cofilter.runtime.scratch import materialize

# Sorting by these columns restores the original line order.
LINE_ORDER_COLUMNS = ["file_name", "split_start", "slot"]

_SPLIT_COLUMNS = LINE_ORDER_COLUMNS[:2]


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a `line` column plus the `LINE_ORDER_COLUMNS`."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("slot"),
        col("value").alias("line"),
    )


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Materialize the scanned lines, and add each line's `seq` and its file's `first_line`.

    `seq` starts at 1 and runs across all files in name order, regardless of how Spark splits them.
    This avoids sorting the lines: each input split is numbered locally, then offset by a prefix sum
    of the splits' line counts. Empty files produce no rows.
    """
    lines_df = materialize(scanned_df)
    agg_exprs = (
        "count(*) AS n_lines",
        "max(slot) AS last",
        "min_by(line, slot) AS first_line",
    )
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_COLUMNS).agg(*map(expr, agg_exprs))
    )
    offsets_df = materialize(
        add_prefix_sum(
            splits_df.drop("first_line"), _SPLIT_COLUMNS, "n_lines", "n_before"
        )
        .join(
            splits_df.filter("split_start = 0").select("file_name", "first_line"),
            "file_name",
        )
        .selectExpr(
            *_SPLIT_COLUMNS, "n_before + n_lines - last AS offset", "first_line"
        )
    )
    return lines_df.join(offsets_df, _SPLIT_COLUMNS).selectExpr(
        "slot + offset AS seq", "* EXCEPT (split_start, slot, offset)"
    )


def drop_header_lines(scanned_df: DataFrame) -> DataFrame:
    """Materialize the scanned lines, and drop each file's first line and its duplicates in that file.

    This skips the prefix sum, so the added `seq` is unique but unordered.
    """
    lines_df = materialize(scanned_df).withColumnRenamed("slot", "seq")
    first_splits = lines_df.filter("split_start = 0").groupBy("file_name")
    headers_df = materialize(first_splits.agg(min_by("line", "seq").alias("line")))
    return lines_df.join(headers_df, headers_df.columns, "left_anti")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into `seq` (1-based), `file_name` and `line` columns."""
    return add_line_numbers(scan_lines(spark, path)).select("seq", "file_name", "line")
