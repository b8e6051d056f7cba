"""Language identification with span detection for mixed-language text.

A word's script restricts its candidates to the languages written in that script. Each candidate
scores the word with a multinomial model over hashed character n-grams, and Viterbi decoding picks
the highest-scoring label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from cofilter.llm.scripts import (
    SCRIPTS,
    ScriptWords,
    build_script_table,
    split_words_by_script,
)
from cofilter.llm.switching import viterbi_decode
from cofilter.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    to_struct_array,
    sanitized_text,
    window_hashes,
    with_struct_fields,
)

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 2, 3, 4)
N_BUCKETS = 2**16

# Limits the size of the broadcast model, which takes two bytes per language and bucket.
MAX_MODEL_CELLS = 2**24

# Probability mass spread uniformly over the buckets, to cover n-grams unseen in training.
SMOOTHING = 0.05

# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

# In nats. A word's evidence against a candidate is capped below the switch penalty, so a single
# name or loanword cannot start a new span.
SWITCH_PENALTY = 8.0
MAX_WORD_EVIDENCE = 6.0

# Scores are quantised to multiples of this many nats, so sums do not depend on summation order.
_UNIT = 2**-10
_RULED_OUT = -(2**29)

# Text slices are this many times smaller than usual, because each letter yields several n-grams.
# The factor grows by one for every `_LANGUAGES_PER_COST` languages scored.
_SLICE_COST = 4
_LANGUAGES_PER_COST = 8

_RESULT = (
    "lang_pred string, score double, "
    "lang_spans array<struct<lang string, start long, end long, confidence double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, with `languages` sorted by descending frequency.

    Attributes:
        weights: an n-gram's contribution to a word's log-likelihood, by language and bucket.
        writes: whether a language is written in a script, by language and script index.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def fit_language_model(
    docs: DataFrame, label_col: str = "lang", n_buckets: int = N_BUCKETS
) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full `text` of rows with a non-null label.

    Each task emits at most one row per language and bucket. Duplicate rows are counted, and null
    text is treated as empty. If no rows are labelled, the model contains only `UNDETERMINED`.

    Raises:
        ValueError: if the model would have more than `MAX_MODEL_CELLS` weights.
    """
    labelled = docs.select(
        sanitized_text().alias("text"), col(label_col).cast("string").alias("label")
    )
    labelled = labelled.dropna()
    max_languages = MAX_MODEL_CELLS // n_buckets
    label_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {n_buckets} buckets"
        )
    languages = tuple(row.label for row in label_counts) or (UNDETERMINED,)
    script_table = build_script_table()
    n_features = n_buckets + len(SCRIPTS) + 1

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_features, np.int64))
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                for texts in TextBatch(
                    batch["text"].filter(lang_ids == lang_id)
                ).slices(_SLICE_COST):
                    totals[lang_id] += _count_features(
                        split_words_by_script(texts, script_table), n_buckets
                    )
        for lang_id, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": lang_id * n_features + nonzero, "n": counts[nonzero]}
            )

    lang_id = array_position(lit(list(languages)), col("label")) - 1
    totals = (
        labelled.select("text", lang_id.alias("language"))
        .mapInArrow(count_partition_features, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features))
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    ngram_freqs, script_freqs = (
        feature_counts / np.maximum(feature_counts.sum(axis=1, keepdims=True), 1)
        for feature_counts in np.hsplit(counts, [n_buckets])
    )
    # Each letter appears in sum(NGRAM_LENGTHS) n-grams, so divide by that to count it once.
    log_probs = np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING / n_buckets) / sum(
        NGRAM_LENGTHS
    )
    weights = np.rint(log_probs / _UNIT).astype(np.int16)
    return LanguageModel(languages, weights, script_freqs >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict each row's language from its full `text` alone, in linear time and without a shuffle.

    Adds or replaces these columns:

    * `lang_spans`: runs of words in the same `lang`, with `start` and exclusive `end` offsets in
      code points, and the posterior probability as `confidence`;
    * `lang_pred`: the language whose spans contain the most letters;
    * `score`: that language's fraction of the letters, each weighted by its span's confidence.

    Ties go to the language that was more frequent in training. Words in a script that no language
    uses contribute no evidence. Text that is null or has no letters is `UNDETERMINED`, with score 0
    and no spans. Duplicate rows get identical results, and empty input gives empty output.
    """
    if not 0 <= switch_penalty / _UNIT < -_RULED_OUT / 4:
        raise ValueError("The switch penalty is out of range")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, build_script_table())
    )
    penalty = round(switch_penalty / _UNIT)

    def identify(texts: TextBatch) -> pa.Array:
        local_model, script_table = model_broadcast.value
        return _identify_batch(
            split_words_by_script(texts, script_table), local_model, penalty
        )

    cost = _SLICE_COST + len(model.languages) // _LANGUAGES_PER_COST
    return with_struct_fields(docs, apply_text_udf(identify, _RESULT, cost))


def score_words(
    script_words: ScriptWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts, and a row of word scores for each."""
    encoded = script_words.words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    scripts = np.empty(len(encoded.dictionary), np.uint8)
    scripts[word_ids] = script_words.scripts
    is_known_script = model.writes.any(axis=0)[scripts]
    allowed = model.writes[:, scripts] | ~is_known_script
    candidates = np.union1d([0], np.flatnonzero(allowed.any(axis=1)))
    allowed = allowed[candidates]

    buckets, offsets = _hash_ngrams(encoded.dictionary, model.weights.shape[1])
    raw_scores = np.empty(allowed.shape, np.int64)
    for lang_scores, lang_id in zip(raw_scores, candidates):
        lang_scores[:] = segment_sums(
            sum(map(model.weights[lang_id].take, buckets)), offsets
        )
    max_scores = raw_scores.max(
        axis=0, where=allowed, initial=raw_scores.min(initial=0)
    )
    scores = (
        np.maximum(raw_scores - max_scores, -round(MAX_WORD_EVIDENCE / _UNIT))
        * is_known_script
    )
    return candidates, np.where(allowed, scores, _RULED_OUT).astype(np.int32).take(
        word_ids, axis=1
    )


def _identify_batch(
    script_words: ScriptWords, model: LanguageModel, penalty: int
) -> pa.Array:
    candidates, scores = score_words(script_words, model)
    labels, offsets = viterbi_decode(scores, script_words.words.offsets, penalty)
    log_likelihoods = np.stack([segment_sums(row, offsets) for row in scores]) * _UNIT
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidences = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(axis=0)

    span_offsets = np.searchsorted(offsets, script_words.words.offsets)
    text_ids = np.arange(len(span_offsets) - 1)
    text_lang_indices = (np.repeat(text_ids, np.diff(span_offsets)), labels)
    span_letters = segment_sums(script_words.ends - script_words.starts, offsets)
    letter_counts, weighted_counts = np.zeros((2, len(text_ids), len(candidates)))
    np.add.at(letter_counts, text_lang_indices, span_letters)
    np.add.at(weighted_counts, text_lang_indices, span_letters * confidences)
    predictions = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)

    lang_names = pa.array([*(model.languages[n] for n in candidates), UNDETERMINED])
    spans = to_struct_array(
        lang=lang_names.take(labels),
        start=script_words.starts[offsets[:-1]],
        end=script_words.ends[offsets[1:] - 1],
        confidence=confidences,
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(n_letters > 0, predictions, len(candidates))
        ),
        score=weighted_counts[text_ids, predictions] / np.maximum(n_letters, 1),
        lang_spans=pa.ListArray.from_arrays(span_offsets, spans),
    )


def _count_features(script_words: ScriptWords, n_buckets: int) -> np.ndarray:
    """Return the n-gram count per bucket, followed by the word count per script."""
    word_counts = script_words.words.values.value_counts()
    buckets, offsets = _hash_ngrams(word_counts.field("values"), n_buckets)
    weights = np.repeat(
        word_counts.field("counts").to_numpy().astype(float), np.diff(offsets)
    )
    ngram_counts = sum(np.bincount(row, weights, n_buckets) for row in buckets).astype(
        np.int64
    )
    return np.append(
        ngram_counts, np.bincount(script_words.scripts, minlength=len(SCRIPTS) + 1)
    )


def _hash_ngrams(
    words: pa.Array, n_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a row of hash buckets per n-gram length, and each word's offset in those rows.

    Words are padded with spaces, and n-grams start at the leading space and at each letter.
    """
    batch = TextBatch(words)
    padding = max(NGRAM_LENGTHS)
    lengths = np.diff(batch.offsets) // 4
    starts = lengths_to_offsets(lengths + padding)
    padded = np.full(starts[-1], ord(" "), np.uint64)
    padded[concat_ranges(starts[:-1] + 1, lengths)] = batch.data.view("<u4")
    ngram_starts = concat_ranges(starts[:-1], lengths + 1)
    hashes = (window_hashes(padded, n).take(ngram_starts) >> 32 for n in NGRAM_LENGTHS)
    return [
        (row * n_buckets >> 32).view(np.int64) for row in hashes
    ], lengths_to_offsets(lengths + 1)
