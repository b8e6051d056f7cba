"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All
stages except the last preserve the input columns. Empty input produces empty output; each stage
documents how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from cofilter.llm.corpus import (
    read_corpus_table,
    small_arrow_batches,
    tokenizer_file,
    drop_rejected,
)
from cofilter.llm.near_duplicates import drop_near_duplicates
from cofilter.llm.packing import assemble_sequences, pack_within_partitions
from cofilter.llm.quality_classifier import classify_quality, fit_text_classifier
from cofilter.llm.quality_rules import fit_and_apply_quality_rules
from cofilter.llm.queries import PACKING_TOKENIZER
from cofilter.llm.secret_scan import redact_secrets
from cofilter.runtime.scratch import materialize, scratch_scope
from cofilter.runtime.session import (
    default_settings,
    get_local_settings,
    session_builder,
)
from cofilter.sources.outputs import check_replaceable, write_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, too short, repetitive, or unlike the trusted documents."""
    input_df = docs.select("doc_id", "text", struct("*").alias("row"))
    with small_arrow_batches(spark):
        evaluated_df = fit_and_apply_quality_rules(
            input_df, read_corpus_table(spark, sf_dir, "labels")
        )
    return evaluated_df.filter("kept").select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or contain no words.

    Null text has no words. Duplicate rows are each counted and get the same prediction; rows with
    a null id are kept. The model is trained on the unfiltered table, because the rule-based filter
    has already removed most negative examples.
    """
    train_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    with small_arrow_batches(spark):
        return drop_rejected(
            docs, classify_quality(docs, fit_text_classifier(train_df, labels_df))
        )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or a null id are kept.
    """
    with small_arrow_batches(spark):
        return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every row and recompute `n_chars`. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids in chunks, with their positions in the packed sequences.

    Null or empty text yields only the EOS token, and long text is split into several chunks.
    Duplicate rows and rows with a null id are each packed separately. Other columns are ignored.
    """
    packed_df = pack_within_partitions(docs, tokenizer_file(PACKING_TOKENIZER))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with small_arrow_batches(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences of a folder's documents, one per row, and print their number."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = session_builder("corpus_pipeline").getOrCreate()
    check_replaceable(spark, args.output)
    with default_settings(spark, get_local_settings(spark)), scratch_scope(spark):
        print(
            write_table(
                assemble_sequences(run(spark, args.data_dir)), args.output
            ).count()
        )


if __name__ == "__main__":
    main()
