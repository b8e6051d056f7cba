"""Quality rules based on a text's likelihood ratio between trusted documents and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, where a token is a run of
letters and digits or a run of punctuation. See Xie et al. (2023), "Data selection for language
models via importance resampling". Documents are filtered by a fixed threshold instead of resampled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cofilter.llm.corpus import join_ids
from cofilter.llm.text_stats import compute_base_counts, byte_lookup_table
from cofilter.llm.texts import (
    TextBatch,
    apply_text_udf,
    segment_sums,
    to_struct_array,
    value_hashes,
    sanitized_text,
    window_hashes,
    with_struct_fields,
)

N_BUCKETS = 2**16

# Additive smoothing for each bucket of both multinomials, to limit the influence of rare n-grams.
PSEUDO_COUNT = 5.0

# Reject a text if its average n-gram is about 20% less likely in trusted documents. A threshold
# of 0 would reject, by chance, half of a corpus that is as good as the trusted documents.
MIN_LOG_RATIO = -0.25

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio of the documents in `trusted_ids` to all `docs`.

    All n-grams are counted in a single pass, and each task emits at most `n_buckets` rows. If there
    is no trusted text, all ratios are 0 and reject nothing.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            for histogram, mask in zip(
                counts, (batch["listed"].is_null(), batch["listed"])
            ):
                for texts in TextBatch(batch["text"].filter(mask)).slices():
                    histogram += np.bincount(
                        _hash_ngrams(texts, n_buckets)[0].ravel(), minlength=n_buckets
                    )
        used_buckets = np.flatnonzero(counts.any(axis=0))
        untrusted, target = counts[:, used_buckets]
        yield pa.record_batch(
            {"bucket": used_buckets, "raw": untrusted + target, "target": target}
        )

    totals = (
        join_ids(docs.select("doc_id", "text"), trusted_ids.select("doc_id"), "left")
        .select(sanitized_text().alias("text"), "listed")
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = (totals[name].to_numpy() for name in ("raw", "target"))
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        (target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)
    )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Evaluate the quality rules on each row's full `text`, without a shuffle.

    Adds the counts from `compute_base_counts`; `log_ratio`, the mean over the text's n-grams;
    `base_failed`, true for fewer than `MIN_WORDS` words or more than `MAX_REPEATED_PERCENT` percent
    repeated words; and `kept`. The `min_log_ratio` threshold is inclusive. Null or empty texts get
    zero metrics and fail the length rule. Existing columns with these names are overwritten, and
    empty input gives empty output.
    """

    def compute_metrics(texts: TextBatch) -> pa.Array:
        buckets, offsets = _hash_ngrams(texts, len(log_ratios))
        sums = segment_sums(log_ratios[buckets].mean(axis=0), offsets)
        means = sums / np.maximum(np.diff(offsets), 1)
        return to_struct_array(
            **compute_base_counts(texts, texts.words()), log_ratio=means
        )

    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return with_struct_fields(
        docs, apply_text_udf(compute_metrics, _METRICS_SCHEMA)
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )


def fit_and_apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit log ratios on `docs`, with `quality` 1 labels as the trusted set, and apply the rules."""
    return apply_quality_rules(docs, fit_log_ratios(docs, labels.filter("quality = 1")))


def _hash_ngrams(texts: TextBatch, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram buckets of each token, and each text's token offset.

    The final bigram of a text pairs its last token with an end-of-text marker.
    """
    is_punctuation = byte_lookup_table(string.punctuation.encode())[texts.data]
    tokens = texts.runs((~texts.blanks()).view(np.uint8) + is_punctuation)
    unigrams = value_hashes(tokens.values)
    bigrams = window_hashes(unigrams, 2)
    last_indices = tokens.offsets[1:][tokens.counts > 0] - 1
    bigrams[last_indices] = ~unigrams[last_indices]
    return (np.stack([unigrams, bigrams]) % np.uint64(n_buckets)).view(
        np.int64
    ), tokens.offsets
