"""Tests for quality rule counts and for separating junk from prose on held-out documents."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from cofilter.llm.corpus import read_corpus_table
from cofilter.llm.quality_rules import (
    PSEUDO_COUNT,
    apply_quality_rules,
    fit_log_ratios,
    fit_and_apply_quality_rules,
)
from cofilter.llm.queries import quality_rule_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    generate_prose,
    read_table_rows,
    generate_sample_texts,
)
from tests.support import assert_same_rows, make_df

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_for_edge_case_and_duplicate_rows(spark, small_slices):
    texts = [
        *generate_sample_texts(),
        *generate_random_texts(1, ["a ", "b ", "é#", "\n", " ", "\r"], 300, 60),
    ]
    docs = documents(spark, texts, "kept", "n_words", "listed", "log_ratio")
    result = fit_and_apply_quality_rules(
        docs.union(docs), make_df(spark, [(None, 1), (3, None)], LABELS_SCHEMA)
    )
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        result.select(*COUNT_COLUMNS, "kept"),
        2 * [(*row, not row[-1]) for row in expected],
    )


def test_counts_match_reference_for_sample_documents(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents")
    result = quality_rule_verdicts(spark, medium_dir)
    assert result.columns == [*COUNT_COLUMNS, "kept", "log_ratio"]
    expected = [(row["doc_id"], *reference_counts(row["text"])) for row in rows]
    assert_same_rows(result.select(*COUNT_COLUMNS), expected)


def test_log_ratios_match_unhashed_ngram_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS[:9],
        *generate_random_texts(2, ["so ", "it ", "is", "!!", ". ", "#"], 60, 40),
    ]
    punctuation = re.escape(string.punctuation)

    def extract_ngrams(text):
        tokens = re.findall(
            rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text or ""
        )
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(
        ngram for text in texts[::3] for ngram in extract_ngrams(text)
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        g: math.log(
            (target_counts[g] + PSEUDO_COUNT) / (raw_counts[g] * scale + PSEUDO_COUNT)
        )
        for g in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, ngrams)) / max(len(ngrams), 1)
        for ngrams in map(extract_ngrams, texts)
    ]

    docs = documents(spark, texts)
    fitted_ratios = fit_log_ratios(docs, docs.filter("doc_id % 3 = 0"), n_buckets=2**22)
    result = apply_quality_rules(docs, fitted_ratios)
    assert_same_rows(result.select("doc_id", "log_ratio"), enumerate(expected))


def test_classifies_held_out_documents_correctly(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result = fit_and_apply_quality_rules(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out = result.join(labels.filter("doc_id % 2 = 1"), "doc_id").select(
        "quality", "kept"
    )
    assert set(held_out.collect()) == {(0, False), (1, True)}


def test_log_ratio_threshold_is_inclusive(spark):
    docs = documents(spark, [generate_prose(1, 30)])
    log_ratios = np.full(8, -0.5)
    assert apply_quality_rules(docs, log_ratios, -0.5).first().kept
    assert not apply_quality_rules(docs, log_ratios, -0.49).first().kept


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_blank_texts(spark, texts):
    result = fit_and_apply_quality_rules(
        documents(spark, texts), make_df(spark, [(0, 1)], LABELS_SCHEMA)
    )
    assert_same_rows(result.select("log_ratio", "kept"), [(0.0, False)] * len(texts))
