"""Parsers for rating exports: unquoted CSV files of `user, business, stars` with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    expr,
    get,
    lit,
    min_by,
    nullif,
    when,
    xxhash64,
)

from cofilter.functions.ratings import PAIR, has_valid_stars
from cofilter.runtime.scratch import materialize
from cofilter.sources.text import add_line_numbers, scan_lines, drop_header_lines

PADDING_CHARS = " \t\r"
STARS_PATTERN = r"\A[0-9]+([.][0-9]+)?\z"

# Header prefixes, without and with a byte order mark.
HEADER_PREFIXES = ("user_id,business_id", "\ufeffuser_id,business_id")

# Salt the join of each file's lines to its header to spread it over at least this many tasks.
FILE_SALT_BUCKETS = 32

# Line statuses in order of precedence. The first match applies.
LINE_STATUSES = ("header", "blank", "short", "missing_id", "bad_stars", "accepted")


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add `user_id`, `business_id`, `stars` and `status` to rows of `seq`, `file_name` and `line`.

    A file's first line, and any line identical to it, is treated as a header. Fields are trimmed,
    empty or invalid fields become null, and fields after the third are ignored.
    """
    headers_df = materialize(
        lines_df.groupBy("file_name")
        .agg(F.min("seq").alias("header_seq"), min_by("line", "seq").alias("header"))
        .withColumn("salt", expr(f"explode(sequence(0L, {FILE_SALT_BUCKETS - 1}))"))
    )
    status = expr("""CASE WHEN seq = header_seq OR line = header THEN 'header'
                WHEN is_blank THEN 'blank'
                WHEN array_size(fields) < 3 THEN 'short'
                WHEN user_id IS NULL OR business_id IS NULL THEN 'missing_id'
                WHEN stars IS NULL THEN 'bad_stars'
                ELSE 'accepted' END""")
    salted_df = lines_df.withColumn(
        "salt", expr(f"pmod(xxhash64(seq), {FILE_SALT_BUCKETS})")
    )
    return _add_parsed_fields(salted_df.join(headers_df, ["file_name", "salt"])).select(
        "seq", "file_name", "line", *PAIR, "stars", status.alias("status")
    )


def _add_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into raw `fields` and add `user_id`, `business_id`, `stars` and `is_blank`."""
    user_id, business_id, stars = (
        btrim(get("fields", i), lit(PADDING_CHARS)) for i in range(3)
    )
    parsed_columns = {
        "user_id": nullif(user_id, lit("")),
        "business_id": nullif(business_id, lit("")),
        "stars": when(stars.rlike(STARS_PATTERN), stars.try_cast("double")),
    }
    is_blank = expr("line IS NULL OR (array_size(fields) = 1 AND user_id IS NULL)")
    return (
        # Wrap the split in a generator so it is not re-evaluated in downstream filters.
        lines_df.withColumn("fields", expr("explode(array(split(line, ',', 4)))"))
        .withColumns(parsed_columns)
        .withColumns(
            {"stars": when(has_valid_stars(), col("stars")), "is_blank": is_blank}
        )
    )


def get_accepted_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid ratings from the parsed lines."""
    return parsed_df.filter("status = 'accepted'").select(
        "seq", "file_name", *PAIR, "stars"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are neither headers nor valid ratings, with the rejection `reason`."""
    return parsed_df.filter("status NOT IN ('header', 'accepted')").selectExpr(
        "file_name", "seq", "line", "status AS reason"
    )


def get_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return all non-header, non-blank lines as ratings, with nulls for missing values."""
    return parsed_df.filter("status NOT IN ('header', 'blank')").select(
        "seq", *PAIR, "stars"
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by status."""
    return parsed_df.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        *(
            expr(f"count_if(status = '{status}') AS n_{status}")
            for status in LINE_STATUSES
        ),
    )


def read_ratings_csv(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Read training or test ratings from a CSV file or a directory of CSV files.

    `seq` is the line number. Order-independent jobs, such as factor models, can pass
    `ordered=False` to skip line numbering, in which case `seq` is only a unique id.

    `stars` may be missing, as in a file of pairs to score. Lines containing the column names are
    dropped wherever they appear, so exports with different headers can be concatenated.
    """
    parsed_df = _add_parsed_fields(scan_lines(spark, path)).drop("fields")
    parsed_df = parsed_df.withColumn("line", xxhash64("line"))
    data_df = (
        add_line_numbers(parsed_df).filter("line != first_line")
        if ordered
        else drop_header_lines(parsed_df)
    )
    is_header = concat_ws(",", *PAIR).isin(*HEADER_PREFIXES)
    return data_df.filter(~is_header & ~col("is_blank")).select("seq", *PAIR, "stars")
