"""Test that compared pairs are not shuffled and other shuffles stay small, on synthetic ratings."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cofilter.functions.ratings import USER
from cofilter.models.biases import fit_biases
from cofilter.models.rating_model import BIAS_ONLY_CONFIG
from cofilter.operators import hubs, paths
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.ratings import append_feed
from cofilter.operators.strongest import prune_to_top_k_candidates
from cofilter.queries import neighborhood, neighborhood_sql
from cofilter.sources.tables import read_table, read_train
from tests.support import assert_same_rows, make_df, make_ratings_df, run_sql
from tests.test_solver_disk import generate_town_ratings


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session with broadcasts disabled to simulate large tables."""
    monkeypatch.setattr(paths, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the physical plan of `df`."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def shuffles(monkeypatch):
    """Record the columns of each shuffle in the plans of subsequent Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffle_columns = []

    def record_shuffles(writer, path, **options):
        shuffle_columns.extend(get_shuffle_columns(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    return shuffle_columns


def test_user_pair_weights_are_not_shuffled(large, awkward_dir, monkeypatch):
    monkeypatch.setattr(hubs, "MAX_HUBS", 2)
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 20)
    weights = neighborhood.user_pair_weights(large, awkward_dir)
    assert get_shuffle_columns(weights) and "weight" not in set().union(
        *get_shuffle_columns(weights)
    )
    assert_same_rows(
        weights.toArrow(), run_sql(awkward_dir, neighborhood_sql.USER_PAIR_WEIGHTS)
    )


def test_materialized_business_pair_weights_are_not_shuffled(
    large, awkward_dir, shuffles
):
    weights = neighborhood.business_pair_weights(large, awkward_dir).toArrow()
    assert shuffles and "weight" not in set().union(*shuffles)
    assert_same_rows(
        weights, run_sql(awkward_dir, neighborhood_sql.BUSINESS_PAIR_WEIGHTS)
    )


def test_biases_are_unchanged_by_id_encoding(spark):
    ratings = make_ratings_df(spark, generate_town_ratings(2))
    settings = replace(BIAS_ONLY_CONFIG, passes=1)
    encoded_model = fit_biases(ratings, settings, IdDictionaries.of(ratings))
    assert_same_rows(
        encoded_model.export().toArrow(),
        fit_biases(ratings, settings).export().toArrow(),
    )


def test_values_are_shuffled_only_within_pages(spark, monkeypatch):
    index = CoRatingIndex.of(make_ratings_df(spark, generate_town_ratings(2)), USER)
    expected = index.pairs().toArrow()
    original_parcels = paths.PeerPages.parcels
    link_counts = []

    def record_link_counts(pages, links, *args):
        link_counts.extend(
            links.selectExpr("count(*)", "count(value)", "count(degree)").first()
        )
        return original_parcels(pages, links, *args)

    monkeypatch.setattr(paths, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(paths.PeerPages, "parcels", record_link_counts)
    assert_same_rows(index.pairs().toArrow(), expected)
    assert link_counts == [240, 0, 0]


def test_append_feed_result_is_read_without_shuffle(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "rating_feed")
    assert not get_shuffle_columns(append_feed(read_train(spark, awkward_dir), feed))


def test_large_batch_reuses_index_without_copying(large):
    ratings = make_ratings_df(large, generate_town_ratings(2))
    index = CoRatingIndex.of(ratings, USER)
    assert index.restricted_to(ratings) is index


def test_top_k_pruning_sums_pruned_absolute_weights_and_keeps_near_ties(spark):
    weights = {1: 0.5 - 1e-11, 2: -0.9, 3: 0.5, 4: -0.25, 5: 0.125}
    votes = make_df(spark, weights.items(), "peer bigint, weight double").selectExpr(
        "*",
        "0 AS part",
        "7 AS subject",
        "8 AS via",
        "6 AS via_support",
        "1D AS peer_value",
    )
    expected = [(1, weights[1]), (2, -0.9), (3, 0.5), (None, 0.375)]
    assert_same_rows(
        prune_to_top_k_candidates(votes, 2).select("peer", "weight"), expected
    )


def test_pages_are_built_without_reshuffling_joined_entries(large, shuffles):
    index = CoRatingIndex.of(make_ratings_df(large, generate_town_ratings(2)), USER)
    assert shuffles and "page" not in set().union(*shuffles)
    assert index.cells.count() == 240


def test_merge_includes_only_subjects_with_shortlists(spark, monkeypatch):
    hub_ratings = [(f"fan{n}", "hub", 1.0 + n % 5) for n in range(30)] + [
        ("u0_0", "hub", 5.0)
    ]
    ratings = make_ratings_df(spark, generate_town_ratings(2) + hub_ratings)
    original_union = DataFrame.unionByName
    subject_counts = []
    expected = CoRatingIndex.of(ratings, USER).pairs().toArrow()

    def record_subject_counts(left, right, allowMissingColumns=False):
        if "part" in left.columns:
            subject_counts.append(left.select("subject").distinct().count())
        return original_union(left, right, allowMissingColumns)

    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 25)
    monkeypatch.setattr(DataFrame, "unionByName", record_subject_counts)
    assert_same_rows(CoRatingIndex.of(ratings, USER).pairs().toArrow(), expected)
    assert subject_counts == [1]
