"""Tests that shortlists prune candidate pairs without losing top-k neighbors.

All ratings are synthetic and include multiple hubs (hot keys).
"""

import random

import pytest

from cofilter.functions.ratings import USER
from cofilter.operators import hubs
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.shortlists import TopWeightShortlist
from cofilter.queries import neighborhood
from cofilter.queries.neighborhood_sql import TOP_SIMILAR_USERS, USER_CF_TOP_K_PREDICT
from cofilter.runtime.session import run_concurrently
from tests.support import assert_same_rows, make_ratings_df, run_sql, write_tables


@pytest.fixture(autouse=True)
def small_hubs(monkeypatch):
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 50)


@pytest.mark.parametrize(("n_hubs", "share", "decimals"), [(2, 0.8, 2), (5, 0.5, 0)])
def test_top_k_neighbors_match_brute_force(spark, tmp_path, n_hubs, share, decimals):
    rng = random.Random(n_hubs)
    users = [f"u{n}" for n in range(700)]
    train_pairs = [
        (user, f"hub{k}")
        for user in users
        for k in range(n_hubs)
        if rng.random() < share
    ]
    train_pairs += [(user, f"b{rng.randrange(200)}") for user in users[:550]]
    test_pairs = [(user, f"hub{rng.randrange(n_hubs)}") for user in users + users[:200]]
    tables = {
        name: [
            (seq, *pair, round(rng.uniform(1, 5), decimals))
            for seq, pair in enumerate(pairs)
        ]
        for name, pairs in [
            ("train_ratings", train_pairs),
            ("test_ratings", test_pairs),
        ]
    }
    data_dir = write_tables(tmp_path, tables)
    similar_users, predictions = run_concurrently(
        spark,
        lambda: neighborhood.top_similar_users(spark, data_dir).toArrow(),
        lambda: neighborhood.user_cf_top_k_predict(spark, data_dir).toArrow(),
    )
    assert_same_rows(similar_users, run_sql(data_dir, TOP_SIMILAR_USERS))
    assert_same_rows(predictions, run_sql(data_dir, USER_CF_TOP_K_PREDICT))


def test_candidate_pair_count_is_bounded_with_two_hubs(spark):
    rng, n_users, k = random.Random(1), 3000, 10
    train_pairs = [
        (f"u{n}", business) for n in range(n_users) for business in ("x", "y", f"b{n}")
    ]
    ratings_df = make_ratings_df(
        spark, [(*pair, rng.uniform(1, 5)) for pair in train_pairs]
    )
    index = CoRatingIndex.of(ratings_df, USER)
    assert len(index.hubs) == 2
    assert (
        k * n_users
        <= index.pairs(TopWeightShortlist.top(k)).count()
        <= 10 * k * n_users
    )
