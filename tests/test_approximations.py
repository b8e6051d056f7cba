"""Tests that approximate queries stay close to the brute-force results."""

import math

import pytest
from pyspark.sql.functions import length

from cofilter.plans.refresh import RaterCounts
from cofilter.queries import neighborhood, similarity
from cofilter.queries.common_sql import (
    EDGES_CTE,
    MATRIX_CTES,
    OVERLAP_CTES,
)
from cofilter.queries.similarity_sql import (
    REQUESTED_PAIR_OVERLAP,
    SIMILAR_BUSINESSES_EXACT,
)
from tests.support import as_tuples, run_sql


def test_lsh_has_high_recall_and_no_false_positives(spark, medium_dir):
    actual = as_tuples(similarity.similar_businesses_lsh(spark, medium_dir))
    expected = set(as_tuples(run_sql(medium_dir, SIMILAR_BUSINESSES_EXACT)))
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_pair_file_precision_and_recall(spark, small_dir):
    report = similarity.pair_file_recall(spark, small_dir).first()
    assert report.n_true == run_sql(small_dir, SIMILAR_BUSINESSES_EXACT).num_rows
    assert report.precision == 1 and report.recall >= 0.9


@pytest.mark.parametrize(
    ("query", "comparison"),
    [
        (neighborhood.lsh_neighbor_predict, ">"),
        (neighborhood.lsh_neighbor_inclusive_predict, ">="),
    ],
)
def test_lsh_neighbor_predictions_match_brute_force_for_most_businesses(
    spark, medium_dir, query, comparison
):
    sql = f"""
        WITH {MATRIX_CTES}, {EDGES_CTE}, {OVERLAP_CTES}
        SELECT business_id_1, sum(similarity * last_stars) / sum(similarity)
        FROM overlap JOIN businesses ON business_id = business_id_2
        WHERE similarity {comparison} 0.5 GROUP BY ALL"""
    expected = dict(as_tuples(run_sql(medium_dir, sql)))
    rows = query(spark, medium_dir).collect()
    mismatched_ids = {
        row.business_id
        for row in rows
        if not math.isclose(row.prediction, expected.get(row.business_id, 3.8))
        or row.is_fallback == (row.business_id in expected)
    }
    assert len(rows) == run_sql(medium_dir, "FROM test_ratings").num_rows
    assert mismatched_ids <= set(expected) and len(mismatched_ids) <= 0.02 * len(
        expected
    )


def test_minhash_estimates_approximate_exact_similarity(spark, awkward_dir):
    sql = f"""
        WITH {EDGES_CTE} SELECT business_id_1, business_id_2, similarity FROM ({REQUESTED_PAIR_OVERLAP})
        WHERE business_id_1 IN (SELECT business_id FROM edges)
          AND business_id_2 IN (SELECT business_id FROM edges)"""
    expected = {row[:2]: row[2] for row in as_tuples(run_sql(awkward_dir, sql))}
    rows = as_tuples(similarity.minhash_pair_estimates(spark, awkward_dir))
    estimates = {row[:2]: row[2] for row in rows}
    assert estimates.keys() == expected.keys()
    assert max(abs(estimates[pair] - expected[pair]) for pair in expected) <= 0.25
    assert {estimates[pair] for pair in expected if expected[pair] == 1} == {1.0}


def test_rater_count_sketch_is_accurate_bounded_in_size_and_ignores_duplicates(
    spark, tmp_path
):
    def make_raters_df(start, end, num_partitions):
        users = spark.range(start, end, numPartitions=num_partitions)
        return users.selectExpr("string(id) AS user_id", "'hot' AS business_id")

    single_batch, incremental = (
        RaterCounts(spark, str(tmp_path / name)) for name in ("once", "steps")
    )
    single_batch.add(make_raters_df(0, 150_000, 1))
    for batch_args in [(0, 100_000, 3), (50_000, 150_000, 2), (0, 150_000, 5)]:
        incremental.add(make_raters_df(*batch_args))
    estimate = incremental.estimates().first().approx_raters
    assert estimate == pytest.approx(150_000, rel=0.05)
    assert estimate == single_batch.estimates().first().approx_raters
    assert incremental.table.read().select(length("sketch")).first()[0] < 70_000
