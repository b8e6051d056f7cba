"""Jobs that load raw exports into typed tables and export encoded tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cofilter.functions.ratings import KINDS, PAIR, has_valid_stars
from cofilter.operators.ids import (
    decode_ids,
    add_dense_index,
    encode_ids,
    collect_train_test_ids,
)
from cofilter.runtime.files import join_path
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently
from cofilter.sources.catalog import (
    current_catalog,
    parse_catalog_lines,
    rejected_listings,
)
from cofilter.sources.outputs import write_table
from cofilter.sources.rating_files import (
    get_accepted_ratings,
    parse_rating_lines,
    get_rejected_lines,
)


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Load rating lines into the `ratings` and `quarantine` tables, and return `ratings`.

    The load is idempotent: a rerun overwrites both tables, so no line is loaded twice.
    """
    parsed = _materialize_parsed(
        parse_rating_lines(lines), is_good="status = 'accepted'"
    )
    return _write_valid_and_rejected(
        get_accepted_ratings(parsed), get_rejected_lines(parsed), output, "ratings"
    )


def load_catalog(lines: DataFrame, output: str) -> DataFrame:
    """Load catalogue lines into the `catalog` and `quarantine` tables, and return `catalog`."""
    parsed = _materialize_parsed(parse_catalog_lines(lines), is_good="reason IS NULL")
    return _write_valid_and_rejected(
        current_catalog(parsed), rejected_listings(parsed), output, "catalog"
    )


def _materialize_parsed(parsed: DataFrame, is_good: str) -> DataFrame:
    """Materialize parsed lines for both outputs, keeping the raw text only for invalid lines."""
    return materialize(parsed.withColumn("line", expr(f"IF({is_good}, NULL, line)")))


def _write_valid_and_rejected(
    valid_df: DataFrame, rejected_df: DataFrame, output: str, table_name: str
) -> DataFrame:
    table, _ = run_concurrently(
        valid_df.sparkSession,
        partial(write_table, valid_df, join_path(output, table_name)),
        partial(write_table, rejected_df, join_path(output, "quarantine")),
    )
    return table


def write_dictionaries(
    train: DataFrame, test: DataFrame, output: str
) -> list[DataFrame]:
    """Index the train and test ids, then write and return `user_ids` and `business_ids`."""

    def write_dictionary(kind: str) -> DataFrame:
        dictionary = add_dense_index(collect_train_test_ids(train, test, kind))
        return write_table(dictionary, join_path(output, f"{kind}_ids"))

    return run_concurrently(
        train.sparkSession, *(partial(write_dictionary, kind) for kind in KINDS)
    )


def export_encoded(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Write train and test as one integer-encoded `ratings` table, along with both id dictionaries.

    Raises:
        RuntimeError: if any written row does not decode to its original ids.
    """
    dictionaries = write_dictionaries(train, test, output)
    combined_df = (
        train.withColumn("source", lit("train"))
        .unionByName(test.withColumn("source", lit("test")))
        .withColumn("stars", when(has_valid_stars(), col("stars")))
    )
    encoded = write_table(
        encode_ids(combined_df, *dictionaries), join_path(output, "ratings")
    )

    key_columns = ["source", "seq", *PAIR]
    decoded = decode_ids(encoded, *dictionaries).selectExpr(
        *key_columns, "-1 AS balance"
    )
    mismatches = (
        combined_df.selectExpr(*key_columns, "1 AS balance")
        .unionByName(decoded)
        .groupBy(*key_columns)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
    )
    if n_mismatches := mismatches.count():
        raise RuntimeError(
            f"{n_mismatches} rows at {output} do not decode to their original ids"
        )
    return encoded
