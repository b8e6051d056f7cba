"""Test that large comparisons shuffle each page once per partition. All ratings are synthetic."""

import pytest
from pyspark.sql.functions import length

from cofilter.functions.ratings import BUSINESS, KINDS
from cofilter.operators import hubs, ids, page_entries, paths
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.paths import PeerPages
from cofilter.queries import neighborhood, neighborhood_sql
from tests.support import assert_same_rows, make_ratings_df, run_sql
from tests.test_solver_disk import generate_town_ratings


@pytest.mark.parametrize("kind", KINDS)
def test_shuffles_far_fewer_peers_than_paths(spark, monkeypatch, kind):
    index = CoRatingIndex.of(make_ratings_df(spark, generate_town_ratings()), kind)
    expected = index.pairs().toArrow()
    original_parcels = PeerPages.parcels
    peer_counts = []

    def record_peer_counts(*args):
        peer_counts.append(
            original_parcels(*args).selectExpr("sum(size(peers))").first()[0]
        )
        return original_parcels(*args)

    monkeypatch.setattr(paths, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(paths, "task_count", lambda *_: 10)
    monkeypatch.setattr(PeerPages, "parcels", record_peer_counts)
    assert_same_rows(index.pairs().toArrow(), expected)
    assert 0 < sum(peer_counts) < sum(expected["n_common"].to_pylist()) / 3


@pytest.mark.parametrize("name", ["top_similar_users", "item_cf_similar_only_predict"])
def test_sharding_ids_preserves_degree_and_hubs(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(page_entries, "SHARD_RATINGS", 3)
    monkeypatch.setattr(hubs, "MAX_HUBS", 1)
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 20)
    expected = run_sql(awkward_dir, getattr(neighborhood_sql, name.upper()))
    assert_same_rows(
        getattr(neighborhood, name)(spark, awkward_dir).toArrow(), expected
    )


def test_hash_collision_falls_back_to_string_ids(spark, monkeypatch):
    ratings = make_ratings_df(spark, [("u", "b1", 4.0), ("uu", "b2", 2.0)])
    dictionaries = IdDictionaries.of(ratings)
    monkeypatch.setattr(ids.F, "xxhash64", length)
    encoded_df, keys = dictionaries.shortened(ratings)
    assert_same_rows(
        encoded_df.select("user_id", "business_id"), [(1, "b1"), (2, "b2")]
    )
    assert_same_rows(keys.side(BUSINESS).select("id"), [("b1",), ("b2",)])
