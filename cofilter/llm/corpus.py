"""Read corpus tables, locate tokenizer files, and filter documents by id."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, struct

from cofilter.runtime import files
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import default_settings

# 16 MB of ids.
MAX_BROADCAST_IDS = 2_000_000

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table from `data_dir`."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR.

    Only the driver reads the file; its contents are shipped to executors with their tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about `BATCH_BYTES`.

    Spark's default is 64 MB, and the executor and its Python worker each hold multiple copies.
    Texts are never split, and a `BATCH_SETTING` already set on the session takes precedence.
    """
    return default_settings(spark, {BATCH_SETTING: str(BATCH_BYTES)})


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to the ids in the first column of `ids`, without sorting the document text.

    `how` is "semi", "anti" or "left". A left join adds `listed`: true for matches, otherwise null.
    Up to `MAX_BROADCAST_IDS` ids are broadcast to avoid a shuffle. Above that, a Bloom filter with
    that many words is broadcast instead, and only possible matches are shuffled for the exact join.
    """
    ids = materialize(ids.select(ids[0].alias("doc_id")).distinct())
    flagged_ids = ids.withColumn("listed", lit(True))
    if ids.count() <= MAX_BROADCAST_IDS:
        return docs.join(broadcast(flagged_ids), "doc_id", how)

    word, mask = _bloom_word_and_mask("doc_id")
    bloom_filter = materialize(
        ids.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    probed = docs.select("doc_id", struct("*").alias("row"), word.alias("word"))
    probed = probed.join(broadcast(bloom_filter), "word", "left")
    might_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = (
        probed.filter(might_match)
        .select("row.*")
        .join(flagged_ids.hint("shuffle_hash"), "doc_id", how)
    )
    if how == "semi":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).select("row.*"), allowMissingColumns=True
    )


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    """Return a value's word index in a blocked Bloom filter and its three-bit mask in that word."""
    hash_expr = f"xxhash64(string({column}))"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (40, 46, 52)
    )
    return expr(f"pmod({hash_expr}, {max(MAX_BROADCAST_IDS, 1)})"), expr(mask_expr)


def drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents for which `kept` is false in `filter_results`. Rows with a null id are kept."""
    remaining = join_ids(
        docs, filter_results.filter(~col("kept")).select("doc_id"), "anti"
    )
    return remaining.to(docs.schema)
