"""A document quality classifier that combines text features with host and path priors.

A logistic regression maps text shape features to *evidence*, the log-likelihood ratio of high to
low quality. The prior comes from a hierarchical beta-binomial model: each path's positive rate is
shrunk towards its host's rate, and each host's towards the corpus rate. The shrinkage strength at
each level is estimated from the corpus by the method of moments (Kleinman 1973).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from cofilter.functions.linalg import to_lists, to_matrix
from cofilter.llm.corpus import join_ids
from cofilter.llm.text_stats import compute_base_counts, byte_lookup_table
from cofilter.llm.texts import TextBatch, apply_text_udf, segment_sums
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

MAX_TRAINING_ROWS = 50_000
RIDGE = 0.01
MAX_NEWTON_STEPS = 100

# Bounds on the weight of the parent mean, as an equivalent number of documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1e6

# Probabilities are summed as fixed-point integers so that totals do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, "!?", ".,;:", "\n")
_N_FEATURES = len(_CHARACTER_CLASSES) + 7


@dataclass(frozen=True)
class TextClassifier:
    """A logistic model over shape features. `base_rate` is the positive rate in the training set."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def evidence(self) -> Column:
        """Return the log-odds of `text` minus the base-rate log-odds, or null if it has no words."""
        weights = self.weights
        offset = self.intercept - _log_odds(self.base_rate)

        def score_batch(texts: TextBatch) -> pa.Array:
            is_blank = segment_sums(~texts.blanks(), texts.offsets) == 0
            return pa.array(
                (extract_shape_features(texts) * weights).sum(axis=1) + offset,
                mask=is_blank,
            )

        return apply_text_udf(score_batch, "double")


def extract_shape_features(texts: TextBatch) -> np.ndarray:
    """Return language-independent features in [0, 1], with one row per text."""
    words = texts.words()
    counts = compute_base_counts(texts, words)
    lengths = pc.binary_length(words.values).to_numpy()
    is_repeat = np.zeros(len(lengths), bool)
    is_repeat[1:] = pc.equal(words.values[1:], words.values[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_repeat[words.offsets[:-1][words.counts > 0]] = False

    class_masks = [
        byte_lookup_table(chars.encode())[texts.data] for chars in _CHARACTER_CLASSES
    ]
    byte_counts = [
        counts["n_symbols"],
        *(segment_sums(mask, texts.offsets) for mask in class_masks),
    ]
    word_counts = [counts["n_repeat_words"], counts["n_dup_lines"]]
    word_counts += [
        segment_sums(mask, words.offsets)
        for mask in (is_repeat, lengths < 4, lengths > 20)
    ]
    # Smooth the denominators so that, e.g., one capital in a very short text is not a high ratio.
    ratios = [count / (np.diff(texts.offsets) + 20) for count in byte_counts]
    ratios += [count / (words.counts + 3) for count in word_counts]
    return np.sqrt(np.column_stack([*ratios, 1 / (words.counts + 1)]))


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Fit a logistic regression on up to `max_rows` labelled documents, sampled by `doc_id` hash.

    Labels whose `quality` is not 0 or 1 are ignored, and conflicting labels resolve to the minimum.
    Unless the sample contains both classes, the returned model's evidence is always 0.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    sampled_labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    features = apply_text_udf(
        lambda texts: to_lists(extract_shape_features(texts)), "array<double>"
    )
    examples = (
        join_ids(docs.select("doc_id", "text"), sampled_labels, "semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .join(broadcast(sampled_labels), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["quality"].to_numpy()
    if len(np.unique(targets)) < 2:
        return TextClassifier(np.zeros(_N_FEATURES), 0.0, 0.5)
    *weights, intercept = _fit_logistic_regression(
        to_matrix(examples["features"]), targets
    )
    return TextClassifier(np.array(weights), float(intercept), float(targets.mean()))


def parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the host and top-level directory from a URL column. Malformed URLs yield nulls."""
    host, path = (try_parse_url(col(url_col), lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_quality: float = 0.5,
) -> DataFrame:
    """Score each row from its `text` and priors from other documents with its `host` and `path`.

    Returns `doc_id`, `evidence`, `host_prior`, `path_prior`, the posterior probability `quality`,
    and `kept` (`quality >= min_quality`). Priors are leave-one-out, so a document's evidence is not
    double-counted. Null or blank texts get `quality` 0 and null evidence and priors, are never
    kept, and do not affect other documents' priors. A null host or path forms its own group,
    duplicate rows are counted separately, empty input gives empty output, and other columns are
    ignored. Texts are read once, without truncation, and are never shuffled.
    """
    probability = _sigmoid(col("evidence") + _log_odds(classifier.base_rate))
    evidence_df = materialize(
        docs.select(
            "doc_id",
            xxhash64(host).alias("host"),
            xxhash64(xxhash64(host), path).alias("path"),
            classifier.evidence().alias("evidence"),
        ).withColumn("good", F.round(probability * _FIXED_POINT_SCALE).cast("long"))
    )
    scored_df = evidence_df.filter("evidence IS NOT NULL")
    blank_df = evidence_df.filter("evidence IS NULL").selectExpr(
        "doc_id", "0D AS quality", "false AS kept"
    )
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("path_docs"), F.sum("good").alias("path_good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"),
            F.sum("path_good").alias("host_good"),
            *_moment_aggregates("path"),
        )
    )
    corpus_stats = host_stats.agg(
        F.sum("host_docs").alias("corpus_docs"),
        F.sum("host_good").alias("corpus_good"),
        *_moment_aggregates("host"),
    )
    n_docs, n_good = (total or 0 for total in corpus_stats.first()[:2])
    corpus_rate = (n_good / _FIXED_POINT_SCALE + classifier.base_rate) / (n_docs + 1)

    joined_df = salted_join(
        scored_df, path_stats.drop("host"), ["path"], "path_docs", ["doc_id"]
    )
    host_totals = host_stats.select("host", "host_docs", "host_good")
    joined_df = salted_join(joined_df, host_totals, ["host"], "host_docs", ["doc_id"])
    host_prior = _posterior_mean(
        "host", lit(corpus_rate), _estimate_prior_strength(corpus_stats, "corpus")
    )
    path_prior = _posterior_mean(
        "path", host_prior, _estimate_prior_strength(host_stats, "host")
    )
    quality = _sigmoid(col("evidence") + log(path_prior) - log1p(-path_prior))
    return joined_df.select(
        "doc_id",
        "evidence",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
    ).unionByName(blank_df, allowMissingColumns=True)


def _moment_aggregates(level: str) -> list[Column]:
    """Return the aggregates needed to estimate the variance between groups at `level`."""
    n_docs = col(f"{level}_docs").cast("double")
    n_good = col(f"{level}_good") / _FIXED_POINT_SCALE
    return [
        F.count("*").alias("n_groups"),
        F.sum(n_good * n_good / n_docs).alias("squared_shares"),
        F.sum(n_docs * n_docs).alias("squared_sizes"),
    ]


def _estimate_prior_strength(parent_stats: DataFrame, level: str) -> float:
    """Estimate `alpha + beta` from the dispersion of groups around their parents at `level`.

    Overdispersion relative to a binomial gives the intraclass correlation `1 / (alpha + beta + 1)`.
    """
    n_docs = col(f"{level}_docs")
    rate = col(f"{level}_good") / _FIXED_POINT_SCALE / n_docs
    variance = rate * (1 - rate)
    dof = col("n_groups") - 1
    excess, max_excess = parent_stats.agg(
        F.sum(col("squared_shares") - n_docs * rate * rate - variance * dof),
        F.sum(variance * (n_docs - col("squared_sizes") / n_docs - dof)),
    ).first()
    if not max_excess or max_excess < 1e-9 or excess * MAX_PRIOR_STRENGTH <= max_excess:
        return MAX_PRIOR_STRENGTH
    return max(MIN_PRIOR_STRENGTH, round(max_excess / excess - 1, 2))


def _posterior_mean(level: str, prior_mean: Column, strength: float) -> Column:
    """Return a group's leave-one-out positive rate, shrunk towards `prior_mean`."""
    others_good = (col(f"{level}_good") - col("good")) / _FIXED_POINT_SCALE
    mean = (others_good + strength * prior_mean) / (col(f"{level}_docs") - 1 + strength)
    return least(
        greatest(mean, lit(1 / _FIXED_POINT_SCALE)), lit(1 - 1 / _FIXED_POINT_SCALE)
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with step halving. Return the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(targets))])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + RIDGE / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (fitted * (1 - fitted))) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (fitted - targets) + RIDGE * weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
