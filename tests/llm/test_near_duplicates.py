"""Sketching, LSH banding and verification find the same groups as an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cofilter.llm import cells, components, corpus, near_duplicates
from cofilter.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cofilter.llm.queries import text_duplicate_groups
from cofilter.llm.sketching import ShingleSets, compute_similarity_sketches
from cofilter.llm.texts import lengths_to_offsets, splitmix64
from cofilter.operators import skew
from tests.llm.samples import (
    documents,
    generate_prose,
    reference_connected_components,
    read_table_rows,
    generate_sample_texts,
)
from tests.support import assert_same_rows, make_df


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_duplicate_groups(texts, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (n_common := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_common
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
    ]
    labels = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def generate_near_duplicates():
    """Generate clusters that straddle the threshold, a chain of edits, and exact duplicates."""
    rng = random.Random(3)

    def replace_random_words(text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [
        replace_random_words(generate_prose(seed, 150), rng.randint(0, 5))
        for seed in (201, 202)
        for _ in range(60)
    ]
    texts += [replace_random_words(text, 1) for text in texts[::4]]
    chain = [generate_prose(203, 120)]
    while len(chain) < 40:
        chain.append(replace_random_words(chain[-1], 2))
    texts += [
        *chain,
        *["A  b\tC"] * 70,
        "a b c",
        "É b c",
        "é b c",
        replace_random_words(generate_prose(99, 60_000), 99),
    ]
    texts += generate_sample_texts()
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
@pytest.mark.parametrize("low_limits", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, low_limits):
    if low_limits:
        monkeypatch.setattr(cells, "PIVOT_BLOCK_SETS", 4)
        monkeypatch.setattr(cells, "BLOCK_SETS", 4)
        monkeypatch.setattr(cells, "BLOCK_SHINGLES", 1000)
        monkeypatch.setattr(components, "LINKS_PER_BLOCK", 150)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
        monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 2)
    texts = generate_near_duplicates()
    docs = documents(spark, texts, "node", "cell", "component_id", "kept", "digest")
    actual = find_near_duplicates(docs, SimilarityConfig(width, percent / 100))
    assert_same_rows(
        actual, reference_duplicate_groups(dict(enumerate(texts)), width, percent)
    )


@pytest.fixture
def n_seats(monkeypatch):
    """Record the number of shingle sets shuffled by each subsequent verification pass."""
    original_verify = near_duplicates._verified
    counts = []

    def verify_spy(docs, assignments, config):
        counts.append(assignments.count())
        return original_verify(docs, assignments, config)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize(
    "original", [[], [generate_prose(0, 150)]], ids=["unlinked", "linked"]
)
def test_pages_similar_only_to_template_avoid_all_pairs_comparison(
    spark, monkeypatch, n_seats, original
):
    texts = [f"{generate_prose(0, 150)} {generate_prose(n, 25)}" for n in range(1, 400)]
    texts += [f"{text} again" for text in texts[100:120]] + original
    monkeypatch.setattr(cells, "PIVOT_BLOCK_SETS", 8)
    monkeypatch.setattr(cells, "BLOCK_SETS", 8)
    actual = find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    assert_same_rows(actual, reference_duplicate_groups(dict(enumerate(texts)), 3, 85))
    assert sum(n_seats) <= 2 * n_seats[0]


def generate_duplicate_cluster(size):
    """Return copies of a 100-word text with up to three words replaced, and all similar pairs."""
    rng = np.random.default_rng(size)
    base_words = [f"w{n}" for n in range(100)]
    edit_mask = np.zeros((size, 100), bool)
    np.put_along_axis(edit_mask, rng.integers(100, size=(size, 3)), True, axis=1)
    texts = [
        " ".join(
            f"{word}by{n}" if is_edited else word
            for word, is_edited in zip(base_words, row)
        )
        for n, row in enumerate(edit_mask.tolist())
    ]
    unchanged_shingles = (
        ~(edit_mask[:, :-2] | edit_mask[:, 1:-1] | edit_mask[:, 2:])
    ).astype(np.float32)
    edges = []
    for start in range(0, size, 500):
        n_common = (
            unchanged_shingles[start : start + 500] @ unchanged_shingles[start:].T
        )
        edges += (
            start + np.argwhere(np.triu(100 * n_common >= 85 * (2 * 98 - n_common), 1))
        ).tolist()
    return texts, edges


def test_cluster_just_below_threshold_shuffles_few_sets_per_document(spark, n_seats):
    texts, edges = generate_duplicate_cluster(8000)
    actual = find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    expected = reference_connected_components(range(len(texts)), edges)
    assert_same_rows(actual.select("doc_id", "component_id"), expected.items())
    assert len(edges) > 100 and sum(n_seats) < 7 * len(texts)


@pytest.mark.parametrize("kinds", ["0123", "1", "02", "13", "03", "112"])
def test_stray_node_shares_tile_with_every_member_unless_neither_is_core(
    spark, monkeypatch, kinds
):
    flags = [(kind in "01", kind in "12") for kind in kinds * 4]
    rows = [
        (0, node, 1, len(flags), *node_flags) for node, node_flags in enumerate(flags)
    ]
    schema = (
        "cell int, node bigint, n_shingles int, size int, stray boolean, core boolean"
    )
    monkeypatch.setattr(cells, "BLOCK_SETS", 4)
    assignments = cells.assign_cross_block_tiles(make_df(spark, rows, schema)).collect()
    tiles = [
        {row.tile for row in assignments if row.node == node}
        for node in range(len(flags))
    ]
    for a, b in combinations(range(len(flags)), 2):
        must_compare = all(map(any, zip(flags[a], flags[b])))
        assert bool(tiles[a] & tiles[b]) == must_compare or (
            flags[a] == flags[b] and not must_compare
        )


def test_sample_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = reference_duplicate_groups(texts, 3, 85)
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(text_duplicate_groups(spark, small_dir), expected)


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    docs = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    actual = find_near_duplicates(docs, SimilarityConfig(3, 0.85)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(actual, [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_keeps_one_row_per_duplicate_group(spark):
    retained_rows = [
        (None, "x y"),
        (None, "x y"),
        (-(2**62), "x y"),
        (5, None),
        (6, ""),
        (7, "z"),
    ]
    docs = make_df(
        spark, [*retained_rows, (2**62, "X Y"), (7, "z")], "doc_id bigint, text string"
    )
    deduplicated = drop_near_duplicates(docs.select("text", "doc_id"))
    assert_same_rows(deduplicated, [(text, doc_id) for doc_id, text in retained_rows])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_table_and_blank_texts(spark, texts):
    expected = [(n, 0, n, True) for n in range(len(texts))]
    assert_same_rows(find_near_duplicates(documents(spark, texts)), expected)


@pytest.mark.parametrize("third", [1, 10, 1000])
def test_sketches_estimate_similarity_no_worse_than_independent_hashes(third):
    hashes = splitmix64(np.arange(200 * 3 * third, dtype=np.uint64)).reshape(200, -1)
    offsets = lengths_to_offsets(np.full(200, 2 * third))
    left_sketches, right_sketches = (
        compute_similarity_sketches(ShingleSets(subset.ravel(), offsets))
        for subset in (hashes[:, : 2 * third], hashes[:, third:])
    )
    assert left_sketches.max() < np.iinfo(np.uint64).max
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < 1.2 * (1 / 3) * (2 / 3) / left_sketches.shape[1]
