"""Tests that candidate filtering and pair counting miss no similar pairs. All ratings are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from cofilter.functions.scores import as_fraction
from cofilter.operators import hubs, jaccard, sets, threshold_sweep
from cofilter.operators.jaccard import find_exact_candidates
from cofilter.operators.minhash import Banding, compute_business_signatures
from cofilter.operators.prefixes import build_prefix_tokens
from cofilter.operators.sets import SetFamily
from cofilter.queries.similarity import similarity_threshold_sweep
from cofilter.queries.similarity_sql import SIMILARITY_THRESHOLD_SWEEP
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_ratings_df,
    run_sql,
    write_tables,
)


def generate_overlapping_sets():
    """Generate distinct sets of 1 to 300 users that cover a wide range of pairwise similarities."""
    rng, user_sets = random.Random(1), set()
    for size in [1, 2, 3, 5, 8, 13, 20, 40, 90, 200] * 8:
        users = rng.sample(range(1500), 2 * size)
        for length in (size, size + size // 4, size + size // 2):
            user_sets.add(frozenset(users[rng.randrange(size) :][:length]))
    return dict(enumerate(sorted(user_sets, key=sorted)))


USER_SETS = generate_overlapping_sets()


def make_set_family(spark, users_by_business):
    rows = [
        (f"u{user}", str(business_id), 1.0)
        for business_id, users in users_by_business.items()
        for user in users
    ]
    return SetFamily.of(make_ratings_df(spark, rows))


class TestFilters:
    @pytest.fixture(scope="class")
    @classmethod
    def paged(cls, spark):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(sets, "PAGE_TOKENS", 16)
            yield make_set_family(spark, USER_SETS)

    @pytest.mark.parametrize("percent", [20, 50, 80])
    def test_candidates_have_full_recall_and_few_false_positives(self, paged, percent):
        business_ids = {set_no: int(id_) for id_, set_no in paged.members.collect()}
        candidates = as_tuples(find_exact_candidates(paged.pages, percent / 100))
        candidates = [tuple(sorted(map(business_ids.get, pair))) for pair in candidates]
        similarities = {
            (a, b): 100
            * len(USER_SETS[a] & USER_SETS[b])
            / len(USER_SETS[a] | USER_SETS[b])
            for a, b in combinations(USER_SETS, 2)
        }
        similar_pairs = {
            pair for pair, similarity in similarities.items() if similarity >= percent
        }
        assert (
            len(similar_pairs) > 3
            and similar_pairs <= set(candidates)
            and len(set(candidates)) == len(candidates)
        )
        assert len(candidates) - len(similar_pairs) < 0.05 * sum(
            map(bool, similarities.values())
        )

    def test_prefix_tokens_are_independent_of_page_size(
        self, spark, paged, monkeypatch
    ):
        def collect_prefix_tokens(family):
            tokens = build_prefix_tokens(family.pages, as_fraction(0.5))
            return as_tuples(tokens.join(family.members, "set_no").drop("set_no"))

        paged_tokens = collect_prefix_tokens(paged)
        assert len(paged_tokens) < 0.6 * sum(map(len, USER_SETS.values()))
        monkeypatch.setattr(sets, "PAGE_TOKENS", 1000)
        assert_same_rows(
            paged_tokens, collect_prefix_tokens(make_set_family(spark, USER_SETS))
        )


def test_set_much_larger_than_all_others_emits_no_prefix_tokens(spark):
    family = make_set_family(spark, {0: range(500), 1: [1, 2], 2: [2, 3, 4]})
    tokens = build_prefix_tokens(family.pages, as_fraction(0.2))
    assert {row["size"] for row in tokens.collect()} == {2, 3}


def test_threshold_sweep_counts_hub_user_pairs_by_equivalence_class(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    businesses = [f"b{n}" for n in range(1200)]
    candidate_counts = []
    rated_pairs = [
        (user, b) for b in businesses for user in "xyz" if rng.random() < 0.6
    ]
    rated_pairs += [
        (f"u{rng.randrange(700)}", b) for b in rng.choices(businesses, k=2500)
    ]
    rated_pairs += [
        (f"u{n}", b) for b in businesses[:12] for n in rng.sample(range(90), 30)
    ]
    rows = [(seq, *pair, 1.0) for seq, pair in enumerate(rated_pairs)]
    data_dir = write_tables(
        tmp_path, {"train_ratings": rows, "test_ratings": rows[::7]}
    )

    def verify_spy(family, candidates, threshold):
        candidate_counts.append(candidates.count())
        return jaccard.verified(family, candidates, threshold)

    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 100)
    monkeypatch.setattr(threshold_sweep, "verified", verify_spy)
    expected = run_sql(data_dir, SIMILARITY_THRESHOLD_SWEEP)
    assert_same_rows(similarity_threshold_sweep(spark, data_dir).toArrow(), expected)
    assert candidate_counts[0] < 0.03 * max(expected["n_pairs_at_least"].to_pylist())
