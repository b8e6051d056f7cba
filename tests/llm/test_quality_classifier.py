"""Tests for quality classifier training and the host and path priors that adjust its predictions."""

import math
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from cofilter.llm.corpus import read_corpus_table
from cofilter.llm.quality_classifier import (
    classify_quality,
    fit_text_classifier,
    parse_host_and_path,
)
from cofilter.llm.queries import classified_documents
from tests.llm.samples import (
    documents,
    generate_prose,
    generate_sample_texts,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
SITE_DOCS_SCHEMA = "doc_id bigint, source string, lang string, given double"

# Stub classifier that reads each row's evidence from the test-supplied `given` column.
STUB_MODEL = SimpleNamespace(evidence=lambda: col("given"), base_rate=0.5)


def run_classifier(spark, rows):
    docs = make_df(spark, [(n, *row) for n, row in enumerate(rows)], SITE_DOCS_SCHEMA)
    return sorted(classify_quality(docs, STUB_MODEL).collect())


def test_held_out_accuracy_with_capped_training_sample(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_text_classifier(
        docs, labels.filter("doc_id % 2 = 0"), max_rows=180
    )
    held_out = labels.filter("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions = classify_quality(docs, classifier).join(held_out, "doc_id")
    assert predictions.selectExpr("avg(int(kept = good))").first()[0] > 0.98
    assert (classifier.base_rate * 180) % 1 == pytest.approx(0)


def test_classifies_every_sample_document(spark, small_dir):
    predictions = classified_documents(spark, small_dir).collect()
    assert sorted(row.doc_id for row in predictions) == list(range(200))
    assert 0.7 < sum(row.kept for row in predictions) / 200 < 0.95


def test_ambiguous_documents_use_site_prior_and_sparse_sites_use_parent_prior(spark):
    sites = [
        ("good", "a"),
        ("bad", "a"),
        ("good", "spam"),
        ("bad", "new"),
        ("new", "a"),
    ]
    rows = [(*site, 0.0) for site in sites] + [("bad", "a", 12.0)]
    rows += (
        [("good", "a", 6.0)] * 400
        + [("good", "spam", -6.0)] * 40
        + [("bad", "a", -6.0)] * 100
    )
    good, bad, spam_path, new_path, new_host, high_evidence = run_classifier(
        spark, rows
    )[:6]
    assert (
        good.kept
        and high_evidence.kept
        and not (bad.kept or spam_path.kept or new_path.kept)
    )
    assert spam_path.host_prior > 0.85 > 0.15 > spam_path.path_prior
    assert new_path.path_prior == pytest.approx(new_path.host_prior)
    assert new_host.path_prior == pytest.approx(403.5 / 546, abs=0.005)
    odds = math.exp(12) * high_evidence.path_prior / (1 - high_evidence.path_prior)
    assert high_evidence.quality == pytest.approx(odds / (1 + odds))


def test_shrinkage_strength_matches_generating_beta_distribution(spark):
    rng = random.Random(1)
    host_rates = [rng.betavariate(6, 4) for _ in range(400)]
    labels = np.array([[rng.random() < rate for _ in range(21)] for rate in host_rates])
    rows = [
        (str(n), "a", 40.0 if is_good else -40.0)
        for n, host_labels in enumerate(labels)
        for is_good in host_labels
    ]
    priors = np.array([row.host_prior for row in run_classifier(spark, rows)]).reshape(
        labels.shape
    )
    expected = (labels.sum(axis=1, keepdims=True) - labels + 6) / (20 + 10)
    assert np.abs(priors - expected).max() < 0.03


def reference_prior_strength(parents):
    """Estimate the prior strength by the method of moments.

    Each parent is a list of groups, and each group is a list of probabilities.
    """
    excess = max_excess = 0
    for groups in parents:
        n = sum(map(len, groups))
        mean, dof = sum(map(sum, groups)) / n, len(groups) - 1
        between_group_ss = sum(
            len(group) * (np.mean(group) - mean) ** 2 for group in groups
        )
        excess += between_group_ss - mean * (1 - mean) * dof
        max_excess += (
            mean * (1 - mean) * (n - sum(len(group) ** 2 for group in groups) / n - dof)
        )
    return round(max_excess / excess - 1, 2)


def test_priors_and_posteriors_match_reference_and_ignore_blank_texts(spark):
    rng = random.Random(2)
    sites = [(host, path) for host in [None, *"abcdefg"] for path in [None, "x", "y"]]
    site_means = {
        site: n // 3 / 2 - 2 + rng.gauss(0, 1.5) for n, site in enumerate(sites)
    }
    rows = [
        (*site, rng.gauss(site_means[site], 3)) for site in rng.choices(sites, k=900)
    ]
    probs = [1 / (1 + math.exp(-row[2])) for row in rows]
    probs_by_site = defaultdict(dict)
    for (host, path, _), prob in zip(rows, probs):
        probs_by_site[host].setdefault(path, []).append(prob)
    probs_by_host = {
        host: sum(paths.values(), []) for host, paths in probs_by_site.items()
    }
    host_strength = reference_prior_strength([probs_by_host.values()])
    path_strength = reference_prior_strength(
        paths.values() for paths in probs_by_site.values()
    )

    predictions = run_classifier(spark, rows + [("a", "x", None)] * 300)
    assert {row[1:] for row in predictions[900:]} == {(None, None, None, 0, False)}
    for (host, path, evidence), prob, prediction in zip(rows, probs, predictions):
        priors = [(sum(probs) + 0.5) / 901]
        for group, strength in [
            (probs_by_host[host], host_strength),
            (probs_by_site[host][path], path_strength),
        ]:
            priors.append(
                (sum(group) - prob + strength * priors[-1])
                / (len(group) - 1 + strength)
            )
        odds = math.exp(evidence) * priors[2] / (1 - priors[2])
        assert prediction[2:] == pytest.approx(
            (*priors[1:], odds / (1 + odds), odds >= 1), abs=1e-5
        )


def test_edge_case_predictions_are_independent_of_partitioning(spark, small_slices):
    texts = [
        *generate_sample_texts(),
        *(generate_prose(n, 50).upper() for n in range(9)),
    ]
    hosts, paths = [None, "a", "b"], [None, "x"]
    rows = [
        (n or None, text, hosts[n % 3], paths[n % 2]) for n, text in enumerate(texts)
    ]
    docs = make_df(
        spark, rows * 2, "doc_id bigint, text string, source string, lang string"
    )
    docs = add_conflicting_columns(
        docs, "quality", "evidence", "host", "good", "features", "kept"
    )
    label_rows = [(n, int(n < len(texts) - 9)) for n in range(20, len(texts))]
    labels = make_df(
        spark,
        [*label_rows, (len(texts) - 1, 1), (None, 0), (5, None), (6, 7)],
        LABELS_SCHEMA,
    )
    baseline, repartitioned = (
        classify_quality(df, fit_text_classifier(df, labels)).collect()
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(baseline, repartitioned)
    assert len(baseline) == 2 * len(rows) and all(
        0 <= row.quality <= 1 for row in baseline
    )
    assert {(row.doc_id, int(row.kept)) for row in baseline} >= set(label_rows)
    assert not any(
        row.kept for row in baseline if not (texts[row.doc_id or 0] or "").strip()
    )


@pytest.mark.parametrize("texts", [[], [None, "", "some words"]])
def test_keeps_all_non_blank_texts_when_training_data_is_insufficient(spark, texts):
    docs = documents(spark, texts, "source", "lang")
    predictions = classify_quality(
        docs, fit_text_classifier(docs, make_df(spark, [(2, 1)], LABELS_SCHEMA))
    )
    # A quality of 0.5 equals the threshold, which is inclusive.
    expected = [(0.0, 0.5, True) if text else (None, 0.0, False) for text in texts]
    assert_same_rows(predictions.select("evidence", "quality", "kept"), expected)


def test_parses_host_and_path_from_urls(spark):
    urls = [
        ("https://News.example.com/en/1?x=/y/",),
        ("http://example.com/top",),
        ("not one",),
    ]
    sites = make_df(spark, urls, "url string").select(*parse_host_and_path("url"))
    assert_same_rows(
        sites, [("news.example.com", "en"), ("example.com", ""), (None, None)]
    )
