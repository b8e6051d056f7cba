"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

from importlib import import_module

import pytest

from cofilter.operators import graph, hubs, minhash, ordering, paths, sets, skew, tiling
from cofilter.queries import get_all_queries
from tests import awkward_data
from tests.support import assert_same_rows, run_ahead, run_sql, write_tables

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Lower the limits so that a few hundred rows exercise the hot-key and large-table code paths.
LOW_LIMIT_OVERRIDES = [
    (graph, "PEELS_PER_LEAP", 1),
    (hubs, "MAX_HUBS", 3),
    (hubs, "MIN_HUB_SUPPORT", 20),
    (minhash, "CROWDED_BUCKET", 3),
    (ordering, "CHUNK_ROWS", 7),
    (paths, "MAX_BROADCAST_BYTES", 0),
    (paths, "MAX_SUBJECT_LOAD", 80),
    (paths, "PAGE_PEERS", 4),
    (sets, "PAGE_TOKENS", 8),
    (skew, "MIN_SHARD_ROWS", 1),
    (tiling, "TILE_ROWS", 5),
]

# Queries that return rows even when the training set is empty.
NON_EMPTY_QUERIES = [
    "lsh_banding_sweep",
    "lsh_recall_report",
    "ratings_quality_report",
    "requested_pair_overlap",
    "similarity_threshold_sweep",
]


def _make_query_runner(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).toArrow()


class TestGivenTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, medium_dir):
        with run_ahead(
            request, "test_equals_sql", _make_query_runner(spark, medium_dir)
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_equals_sql(self, results, medium_dir, name):
        expected = run_sql(medium_dir, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with pytest.MonkeyPatch.context() as patch:
            for module, limit_name, value in LOW_LIMIT_OVERRIDES:
                patch.setattr(module, limit_name, value)
            run_query = _make_query_runner(spark, awkward_dir)
            with run_ahead(
                request, "test_equals_sql_with_low_limits", run_query
            ) as futures:
                yield futures

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_equals_sql_with_low_limits(self, results, awkward_dir, name):
        expected = run_sql(awkward_dir, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestWithoutTrainingRatings:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        tables = awkward_data.tables() | {"train_ratings": []}
        return write_tables(tmp_path_factory.mktemp("untrained"), tables)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        with run_ahead(
            request, "test_equals_sql_untrained", _make_query_runner(spark, data_dir)
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
    def test_equals_sql_untrained(self, results, data_dir, name):
        assert_same_rows(
            results[name].result(), run_sql(data_dir, SQL_STATEMENTS[name])
        )
