"""Queries that run the corpus operators with production settings on the standard input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from cofilter.llm.alignment import align_tokens, count_id_pairs, score_links
from cofilter.llm.bpe import BpeModel, encode_and_decode
from cofilter.llm.chats import format_chats
from cofilter.llm.corpus import read_corpus_table, tokenizer_file
from cofilter.llm.embedding_duplicates import find_embedding_duplicates
from cofilter.llm.filter_audit import audit_filter_orders, compute_document_stats
from cofilter.llm.languages import fit_language_model, identify_languages
from cofilter.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cofilter.llm.packing import tokenize_and_chunk, pack_pieces
from cofilter.llm.pseudonyms import pseudonymize
from cofilter.llm.quality_classifier import classify_quality, fit_text_classifier
from cofilter.llm.quality_rules import fit_and_apply_quality_rules
from cofilter.llm.secret_scan import PATTERNS, scan_secrets
from cofilter.llm.token_counts import UnigramVocabulary, count_tokens
from cofilter.llm.tokenizer_pairs import TokenizerPair
from cofilter.runtime.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.cofilter.pseudonyms.secret"
SECRET_ENV_VAR = "COFILTER_PSEUDONYM_SECRET"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, data_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens under the optimal unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(tokenizer_file(PIECE_TOKENIZER))
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log-likelihood ratio and quality rule result."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_and_apply_quality_rules(_read_texts(spark, data_dir), labels).selectExpr(
        "* EXCEPT (text, log_ratio)", "log_ratio"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping any that is a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    model = BpeModel.from_file(tokenizer_file(BYTE_TOKENIZER))
    return encode_and_decode(_read_texts(spark, data_dir), model).selectExpr(
        "doc_id",
        "bigint(array_size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its duplicate group."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with 3-word shingle similarity >= 0.85."""
    return find_near_duplicates(_read_texts(spark, data_dir), SimilarityConfig(3, 0.85))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's quality probability, using source as host and language as path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, fit_text_classifier(docs, labels))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and the spans of all its findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    Raises:
        ValueError: if neither `SECRET_CONF_KEY` nor `SECRET_ENV_VAR` provides a secret key.
    """
    if not (
        key := spark.conf.get(SECRET_CONF_KEY, None) or os.environ.get(SECRET_ENV_VAR)
    ):
        raise ValueError(f"Set {SECRET_CONF_KEY} or {SECRET_ENV_VAR} to a secret key")
    return pseudonymize(_read_texts(spark, data_dir), key.encode())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out 25% from training."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out))
    unlabelled_docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(unlabelled_docs, model).drop("text")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's two tokenizations and score the links by their corpus frequency."""
    tokenizers = TokenizerPair.from_files(
        *map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    )
    aligned = align_tokens(
        _read_texts(spark, data_dir), tokenizers, ["groups", "id_pairs"]
    )
    digest_expr = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    aligned = materialize(
        aligned.selectExpr("* EXCEPT (text, groups)", digest_expr), compact=True
    )
    scored = score_links(aligned, count_id_pairs(aligned))
    return scored.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each of the five standard filters removes, per language and filter order."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filter_orders(compute_document_stats(docs, labels))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
