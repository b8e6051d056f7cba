"""Job outputs: sorted CSV files, Parquet tables and small reports.

Each output is a directory of part files. An existing directory is overwritten only if this library
wrote all of its contents, so a mistyped path cannot cause data loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cofilter.runtime import files

SEPARATOR = ", "
PAIR_FILE_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"
PREDICTION_FILE_SCHEMA = "user_id string, business_id string, prediction double"
SUMMARY_FILE = "_summary.json"

# This prefix lets later runs identify part files that are safe to overwrite.
_PART_FILE_PREFIX = "part-cofilter"
_OUTPUT_FILES_GLOB = (
    f"{{,.}}{{{_PART_FILE_PREFIX}-,{SUMMARY_FILE},_SUCCESS,_temporary,spark-staging-}}*"
)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than a previous output."""
    if files.exists(spark, path) and (
        files.is_file(spark, path)
        or not files.all_names_match(spark, path, _OUTPUT_FILES_GLOB)
    ):
        raise FileExistsError(
            f"{path} is not an earlier output, and will not be replaced"
        )


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    check_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite").option(
        "mapreduce.output.basename", _PART_FILE_PREFIX
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return the written table."""
    _overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a small report as JSON Lines and return the written report."""
    _overwrite_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_summary(
    spark: SparkSession, output_dir: str, summary: dict[str, Any]
) -> None:
    """Write a job's summary metrics next to the part files of its newly written output."""
    files.write_json_atomic(spark, files.join_path(output_dir, SUMMARY_FILE), summary)


def _write_csv(
    rows: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    path: str,
    separator: str,
) -> None:
    _overwrite_writer(rows.orderBy(*order_by).select(*columns), path).csv(
        path,
        header=True,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_pair_file(pairs_df: DataFrame, path: str, separator: str = SEPARATOR) -> None:
    """Write similar pairs as CSV, globally sorted by both ids, with a header in each part file."""
    id_columns = ["business_id_1", "business_id_2"]
    _write_csv(pairs_df, id_columns, [*id_columns, "similarity"], path, separator)


def write_prediction_file(
    predictions_df: DataFrame, path: str, separator: str = SEPARATOR
) -> None:
    """Write predictions as CSV, globally sorted by `seq`, with a header in each part file."""
    _write_csv(
        predictions_df,
        ["seq"],
        ["user_id", "business_id", "prediction"],
        path,
        separator,
    )


def _read_csv(
    spark: SparkSession, path: str, schema: str, separator: str | None
) -> DataFrame:
    return spark.read.csv(
        path,
        schema,
        header=True,
        sep=separator or ",",
        ignoreLeadingWhiteSpace=not separator,
        multiLine=bool(separator),
        # With the default `nullValue`, a quoted empty id would also be read as null.
        nullValue="\0",
    )


def read_pair_file(
    spark: SparkSession, path: str, separator: str | None = SEPARATOR
) -> DataFrame:
    """Read a pair file. If `separator` is None, accept a comma followed by optional spaces.

    With a separator, the file is assumed to come from this library: ids may contain line breaks,
    and each part file is read by one task. Without one, a large file is split across many tasks.
    """
    return _read_csv(spark, path, PAIR_FILE_SCHEMA, separator)


def read_prediction_file(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Read predictions written by `write_prediction_file`."""
    return _read_csv(spark, path, PREDICTION_FILE_SCHEMA, separator)
