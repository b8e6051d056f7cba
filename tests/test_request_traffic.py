"""Tests that scoring requests on large tables avoids redundant shuffles. Ratings are synthetic."""

import random
import re

import pytest

from cofilter.functions.ratings import BUSINESS, USER
from cofilter.operators import collaborative, hubs, paths
from cofilter.operators.corating import CoRatingIndex
from cofilter.queries import neighborhood, neighborhood_sql
from cofilter.queries.similarity import top_similar_businesses
from cofilter.queries.similarity_sql import TOP_SIMILAR_BUSINESSES
from cofilter.sources.tables import read_train_test
from tests import test_pair_traffic
from tests.support import assert_same_rows, make_ratings_df, run_sql, write_tables
from tests.test_solver_disk import generate_town_ratings

large = test_pair_traffic.large
shuffles = test_pair_traffic.shuffles


@pytest.mark.parametrize("min_hub_support", [20, 1000])
def test_requests_and_paths_share_one_shuffle(
    large, awkward_dir, monkeypatch, min_hub_support
):
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", min_hub_support)
    train_df, test_df = read_train_test(large, awkward_dir)
    index = CoRatingIndex.of(train_df, USER)
    neighbors_df = index.ordinary_neighbors(index.requests(test_df))
    assert neighbors_df.collect()
    plan = (
        neighbors_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange shufflepartitionidpassthrough", plan)) == 1


@pytest.mark.parametrize("kind", [USER, BUSINESS])
def test_shuffle_preserves_precision_of_fractional_ratings(large, tmp_path, kind):
    rng = random.Random(2)
    rows = [
        (u, b, rng.choice([s] * 9 + [rng.uniform(1, 5)]))
        for u, b, s in generate_town_ratings(2)
    ]
    rows = [(seq, *row) for seq, row in enumerate(rows)]
    data_dir = write_tables(
        tmp_path, {"train_ratings": rows, "test_ratings": rows[::7]}
    )
    train_df, test_df = read_train_test(large, data_dir)
    sql = (
        neighborhood_sql.USER_CF_PREDICT
        if kind == USER
        else neighborhood_sql.ITEM_CF_PREDICT
    )
    predictions_df = collaborative.predict(
        CoRatingIndex.of(train_df, kind), test_df.drop("stars")
    )
    assert_same_rows(predictions_df, run_sql(data_dir, sql))


def test_size_filter_prunes_businesses_before_shuffle(large, tmp_path, monkeypatch):
    sizes = {"tiny": 3, "half": 4, "target": 8, "double": 16, "huge": 17}
    rows = [
        (f"u{n}", b, 1.0 + n * size % 5)
        for b, size in sizes.items()
        for n in range(size)
    ]
    tables = {
        "train_ratings": [(seq, *row) for seq, row in enumerate(rows)],
        "test_ratings": [(0, "u1", "target", 3.0)],
    }
    data_dir = write_tables(tmp_path, tables)
    original_addressed = paths._addressed
    peer_counts = []

    def spy_addressed(fetched_df, *args):
        peer_counts.append(fetched_df.selectExpr("sum(size(peers))").first()[0])
        return original_addressed(fetched_df, *args)

    monkeypatch.setattr(paths, "_addressed", spy_addressed)
    actual = neighborhood.item_cf_similar_only_predict(large, data_dir).toArrow()
    assert_same_rows(
        actual, run_sql(data_dir, neighborhood_sql.ITEM_CF_SIMILAR_ONLY_PREDICT)
    )
    assert peer_counts == [4 + 8 + 8] and actual["n_neighbors"].to_pylist() == [2]


def test_catalog_fallback_does_not_recompute_rating_stats(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.delattr("cofilter.operators.fallbacks.rating_stats")
    expected = run_sql(awkward_dir, neighborhood_sql.ITEM_CF_CATALOG_FALLBACK)
    assert_same_rows(
        neighborhood.item_cf_catalog_fallback(spark, awkward_dir).toArrow(), expected
    )


def test_top_k_neighbors_are_aggregated_within_partitions(large, monkeypatch):
    ratings_df = make_ratings_df(large, generate_town_ratings(2))
    original_top_k = collaborative.top_k
    max_group_sizes = []
    index = CoRatingIndex.of(ratings_df, BUSINESS)

    def spy_top_k(df, group_cols, *args):
        if "part" not in group_cols:
            max_group_sizes.append(
                df.groupBy(*group_cols).count().agg({"count": "max"}).first()[0]
            )
        return original_top_k(df, group_cols, *args)

    monkeypatch.setattr(collaborative, "top_k", spy_top_k)
    expected = collaborative.predict_from_top_k(index, ratings_df, 2).toArrow()
    monkeypatch.setattr(paths, "MAX_SUBJECT_LOAD", 1)
    assert_same_rows(
        collaborative.predict_from_top_k(index, ratings_df, 2).toArrow(), expected
    )
    assert max_group_sizes[0] == 1 and max_group_sizes[1] > 2


def test_counting_common_raters_does_not_shuffle_rating_values(large, awkward_dir):
    similar_df = top_similar_businesses(large, awkward_dir)
    shuffled_cols = set().union(*test_pair_traffic.get_shuffle_columns(similar_df))
    assert "peers" in shuffled_cols and "peer_values" not in shuffled_cols
    assert_same_rows(similar_df.toArrow(), run_sql(awkward_dir, TOP_SIMILAR_BUSINESSES))
