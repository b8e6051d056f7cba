"""Streaming jobs that serve predictions from a model or update one incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cofilter.functions.ratings import PAIR
from cofilter.models.neighborhood import load_index
from cofilter.operators import collaborative
from cofilter.operators.ratings import select_interactions
from cofilter.plans.refresh import SimilarPairs
from cofilter.runtime.files import join_path, make_folder
from cofilter.sources.outputs import PREDICTION_FILE_SCHEMA, write_table
from cofilter.streaming.runner import StreamJob, for_each_batch

RESPONSE_SCHEMA = f"seq bigint, {PREDICTION_FILE_SCHEMA}, is_fallback boolean"


def score_requests(
    index_path: str, requests_df: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Write exactly one prediction per request, using a saved co-rating index.

    Results go to `predictions`, partitioned by batch id. A replayed batch overwrites its partition.
    """
    spark = requests_df.sparkSession
    index = load_index(spark, index_path)
    predictions_path = join_path(output, "predictions")
    make_folder(spark, predictions_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = collaborative.predict(index.restricted_to(batch_df), batch_df)
        write_table(predictions_df, join_path(predictions_path, f"batch={batch_id}"))

    def read_result() -> DataFrame:
        return (
            spark.read.schema(RESPONSE_SCHEMA).parquet(predictions_path).drop("batch")
        )

    return for_each_batch(
        requests_df.select("seq", *PAIR), score_batch, read_result, output, every
    )


def track_similar_pairs(
    train: DataFrame, feed: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the exact table of similar business pairs, initialized from the training ratings.

    Raters are stored as sets, so updates are idempotent for redelivered rows and replayed batches.
    """
    pairs = SimilarPairs(feed.sparkSession, output)
    if not pairs.exists():
        pairs.build(train)
    return for_each_batch(
        select_interactions(feed),
        lambda batch_df, _: pairs.add(batch_df),
        pairs.table.read,
        output,
        every,
    )
