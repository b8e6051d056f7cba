"""Incrementally update the business catalog from a stream of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from cofilter.operators.ordering import top_k
from cofilter.runtime.files import join_path
from cofilter.sources.catalog import listings, parse_catalog_lines, rejected_listings
from cofilter.sources.outputs import write_table
from cofilter.sources.stored_table import StoredTable
from cofilter.streaming.runner import StreamJob, for_each_batch


def track_catalog(
    lines_df: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Track the latest two listings for each business by `seq`, regardless of arrival order.

    The result has `stars`, `seq`, `previous_stars` and `n_versions`. Invalid lines are written to
    `quarantine`, in one directory per batch that is overwritten if the batch is replayed.
    """
    table = StoredTable(
        lines_df.sparkSession,
        join_path(output, "table"),
        "business_id string, last_two array<struct<seq bigint, stars double>>, n_versions bigint",
        ["business_id"],
        {
            "last_two": "slice(sort_array(flatten(collect_list(last_two)), false), 1, 2)",
            "n_versions": "sum(n_versions)",
        },
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            rejected_listings(batch_df),
            join_path(output, "quarantine", f"batch={batch_id}"),
        )
        valid_df = listings(batch_df)
        last_two_df = (
            top_k(valid_df, ["business_id"], [desc("seq")], 2)
            .groupBy("business_id")
            .agg(
                expr("sort_array(collect_list(struct(seq, stars)), false) AS last_two")
            )
        )
        version_counts_df = valid_df.groupBy("business_id").agg(
            count("*").alias("n_versions")
        )
        table.upsert(last_two_df.join(version_counts_df, "business_id"), batch_id)

    def read_result() -> DataFrame:
        return table.read().selectExpr(
            "business_id",
            "last_two[0].stars AS stars",
            "last_two[0].seq AS seq",
            "get(last_two, 1).stars AS previous_stars",
            "n_versions",
        )

    return for_each_batch(
        parse_catalog_lines(lines_df), process_batch, read_result, output, every
    )
