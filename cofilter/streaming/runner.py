"""Helpers for running streaming queries that can be restarted without losing or duplicating rows.

Each job stores its checkpoint inside its output directory, so the two stay in sync. The `every`
argument is the trigger interval, such as "1 minute". If it is omitted, the job processes all
available data and terminates, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cofilter.runtime.files import join_path
from cofilter.runtime.scratch import materialize, scratch_scope
from cofilter.runtime.session import default_settings

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it on disk.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a function that reads its current result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job ends and return its result. If one query fails, stop them all."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting with the same output directory resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    query_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output`."""
    writer = writer.option(
        "checkpointLocation", join_path(output, "checkpoints", query_name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    partition_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, STATE_STORE_CONFIG | partition_config):
        return writer.start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output: str,
    every: str | None,
) -> StreamJob:
    """Call `process_batch` with each micro-batch and its id. A failure may cause a batch to replay.

    Each batch is first materialized as a scratch table. This commits the stream's state even if
    `process_batch` skips a replayed batch, and lets it use adaptive query execution, which is
    disabled for streaming queries.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    return StreamJob([start(spark, writer, output, "batches", every)], read_result)
