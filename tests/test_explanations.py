"""Tests that explanations for hub users are exact while scoring few pairs. All ratings are synthetic."""

import random

import pytest

from cofilter.functions import scores
from cofilter.operators import hubs, strongest
from cofilter.queries.neighborhood import item_cf_explanations
from cofilter.queries.neighborhood_sql import ITEM_CF_EXPLANATIONS
from cofilter.runtime.scratch import materialize
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture
def weighed(monkeypatch):
    """Record the number of pairs produced by each tier's join."""
    pair_counts = []
    original_join = strongest.tiled_join

    def join_spy(*args):
        pairs = materialize(original_join(*args))
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 50)
    monkeypatch.setattr(strongest, "tiled_join", join_spy)
    return pair_counts


def write_active_user_tables(data_dir, n_businesses, n_users, rated_fraction, decimals):
    """Write tables in which a few hub users each rate about `rated_fraction` of all businesses.

    The test set pairs every business with a random hub user.
    """
    rng = random.Random(n_users)
    businesses = [f"b{n}" for n in range(n_businesses)]
    train_pairs = [
        (f"hub{n}", b)
        for b in businesses
        for n in range(n_users)
        if rng.random() < rated_fraction
    ]
    train_pairs += [
        (f"u{rng.randrange(n_businesses // 3)}", b)
        for b in businesses[n_businesses // 5 :]
    ]
    test_pairs = [(f"hub{rng.randrange(n_users)}", b) for b in businesses]
    tables = {
        name: [
            (seq, *pair, round(rng.uniform(1, 5), decimals))
            for seq, pair in enumerate(pairs)
        ]
        for name, pairs in [
            ("train_ratings", train_pairs),
            ("test_ratings", test_pairs + train_pairs[-20:]),
        ]
    }
    return write_tables(data_dir, tables)


@pytest.mark.parametrize(("n_users", "share", "decimals"), [(2, 0.7, 2), (5, 0.5, 0)])
def test_matches_brute_force_while_pruning_most_pairs(
    spark, tmp_path, weighed, n_users, share, decimals
):
    data_dir = write_active_user_tables(tmp_path, 2000, n_users, share, decimals)
    expected = run_sql(data_dir, ITEM_CF_EXPLANATIONS)
    assert_same_rows(item_cf_explanations(spark, data_dir).toArrow(), expected)
    assert len(expected) > 3000 and 0 < sum(weighed) < 0.06 * 2000 * (2000 * share)


def test_breaks_ties_between_rounded_contributions_by_id(
    spark, tmp_path, weighed, monkeypatch
):
    monkeypatch.setattr(scores, "RANKING_DECIMALS", 2)
    low_precision_sql = ITEM_CF_EXPLANATIONS.replace(", 9)", ", 2)")
    data_dir = write_active_user_tables(tmp_path, 300, 3, 0.6, decimals=3)
    assert_same_rows(
        item_cf_explanations(spark, data_dir).toArrow(),
        run_sql(data_dir, low_precision_sql),
    )
    assert len(weighed) > 2
