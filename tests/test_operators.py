"""Unit tests for operators, covering edge cases and work distribution across partitions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, desc, spark_partition_id

from cofilter.functions.hashing import affine_coefficients
from cofilter.functions.ratings import BUSINESS, USER
from cofilter.operators import (
    collaborative,
    evaluation,
    graph,
    hubs,
    minhash,
    paths,
    tiling,
    votes,
)
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.graph import connected_components, find_k_core
from cofilter.operators.jaccard import find_exact_candidates, similar_pairs_exact
from cofilter.operators.ordering import add_group_position
from cofilter.operators.sets import SetFamily
from cofilter.queries.common_sql import EDGES_CTE, OVERLAP_CTES
from cofilter.queries.neighborhood_sql import ITEM_CF_PREDICT, USER_CF_PREDICT
from cofilter.queries.similarity_sql import WELL_RATED_CORE
from cofilter.sources.tables import read_train_test, read_train
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_df,
    make_ratings_df,
    run_sql,
    write_tables,
)

NAN = float("nan")


def test_affine_coefficients_support_more_than_forty_hashes():
    coefficients = affine_coefficients(46)
    assert (coefficients[0], coefficients[39]) == ((277, 281), (929, 937))
    assert {(367, 541), (677, 929), (967, 971)} <= set(coefficients)


def test_error_histogram_assigns_boundary_values_to_higher_bin(spark):
    rows = [
        (2.0, 1.0),
        (4.1 - 0.1, 3.0),
        (5.0, 1.0),
        (-7.0, 5.0),
        (3.0, None),
        (3.0, NAN),
    ]
    predictions = make_df(spark, rows, "prediction double, stars double")
    for decimals, expected in [(6, [0, 2, 0, 0, 2]), (None, [1, 1, 0, 0, 2])]:
        histogram = evaluation.compute_error_histogram(predictions, decimals)
        assert [row.n_rows for row in histogram.collect()] == expected


def test_skewed_group_is_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    df = session.range(1000).selectExpr("id", "greatest(id DIV 100, 7) AS team")
    expected = [(799 - n, 800) for n in range(800)] + [
        (99 - n % 100, 100) for n in range(200)
    ]
    numbered = add_group_position(df, ["team"], [desc("id")]).orderBy("id")
    assert as_tuples(numbered.select("position", "group_size")) == expected


def test_tiled_join_spreads_hot_key_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 20)
    df = spark.range(220).selectExpr("greatest(id, 199) AS key", "id")
    joined = tiling.tiled_join(df.toDF("key", "x"), df.toDF("key", "y"), ["key"])
    rows = as_tuples(joined.select("x", "y", spark_partition_id()))
    assert len(rows) == len({row[:2] for row in rows}) == 200 * 200 + 20
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 2


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 501), (600, 600)]
    labels = dict(
        connected_components(make_df(spark, edges, "node_1 int, node_2 int")).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [1, 2, 200]
    assert labels[500] == labels[501]


def test_k_core_handles_long_removal_cascade(spark):
    chain = [(f"u{n}", f"b{n + k}", 3.0) for n in range(2000) for k in range(4)]
    clique = [(f"cu{n}", f"cb{k}", 3.0) for n in range(4) for k in range(4)]
    core = find_k_core(make_ratings_df(spark, [*chain, *clique, ("cu0", "b0", 3.0)]))
    assert_same_rows(
        core,
        [("user", f"cu{n}", 4 + (n == 0), 4) for n in range(4)]
        + [("business", f"cb{n}", 4, 4) for n in range(4)],
    )


def test_k_core_cascade_keeps_nodes_with_sufficient_degree(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(graph, "PEELS_PER_LEAP", 3)
    rng = random.Random(5)
    rows = [
        (n, f"u{rng.randrange(60)}", f"b{rng.randrange(60)}", 3.0) for n in range(370)
    ]
    data_dir = write_tables(tmp_path, {"train_ratings": rows})
    expected = run_sql(data_dir, WELL_RATED_CORE)
    assert 0 < expected.num_rows < 110
    assert_same_rows(find_k_core(read_train(spark, data_dir)), expected)


def test_lsh_pairs_are_independent_of_bucket_size_threshold(
    spark, small_dir, monkeypatch
):
    train = read_train(spark, small_dir)
    owner_ratings = train.selectExpr(
        "seq", "'owner' AS user_id", "business_id", "stars"
    )
    ratings, results = train.union(owner_ratings), []
    for limit in (3, 10**9):
        monkeypatch.setattr(minhash, "CROWDED_BUCKET", limit)
        results.append(
            as_tuples(minhash.similar_pairs_lsh(ratings, banding=minhash.Banding(3, 2)))
        )
    assert_same_rows(*results)
    assert 0 < len(results[0]) < similar_pairs_exact(ratings).count()


@pytest.mark.parametrize("percent", [10, 75])
def test_exact_search_with_custom_threshold(spark, awkward_dir, percent):
    sql = f"""
        WITH {EDGES_CTE}, {OVERLAP_CTES} SELECT business_id_1, business_id_2, similarity FROM overlap
        WHERE business_id_1 < business_id_2 AND 100 * n_common >= {percent} * n_union"""
    actual = similar_pairs_exact(
        read_train(spark, awkward_dir), threshold=percent / 100
    )
    assert_same_rows(actual, run_sql(awkward_dir, sql))


def test_user_who_rates_every_business_generates_no_candidates(spark):
    ratings = spark.range(3000).selectExpr(
        "explode(array('critic', string(id))) AS user_id", "string(id) AS business_id"
    )
    assert find_exact_candidates(SetFamily.of(ratings).pages, 0.5).isEmpty()


def test_business_rated_by_every_user_avoids_pair_explosion(spark):
    """Comparing these users pairwise would take ten billion comparisons."""
    train = spark.range(200_000).selectExpr(
        "id AS seq",
        "string(id DIV 2) AS user_id",
        "IF(id % 2 = 0, 'hot', string(id)) AS business_id",
        "double(array(5, 3, 1, 5)[int(id % 4)]) AS stars",
    )
    test = train.filter("business_id = 'hot'")
    predictions = collaborative.predict(CoRatingIndex.of(train, USER), test)
    assert_same_rows(
        predictions.groupBy(F.round("prediction", 3)).count(),
        [(5.5, 50_000), (1.5, 50_000)],
    )


@pytest.mark.parametrize("kind", [USER, BUSINESS])
def test_predicts_skewed_subjects_and_hubs_with_broadcast_pages(
    spark, awkward_dir, monkeypatch, kind
):
    sql = USER_CF_PREDICT if kind == USER else ITEM_CF_PREDICT
    monkeypatch.setattr(paths, "MAX_SUBJECT_LOAD", 30)
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 5)
    train, test = read_train_test(spark, awkward_dir)
    index = CoRatingIndex.of(train, kind)
    assert len(index.hubs) > 3
    assert_same_rows(
        collaborative.predict(index, test.drop("stars")), run_sql(awkward_dir, sql)
    )


def test_pairwise_join_is_limited_to_users_sharing_at_least_three_hubs(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(1)
    train_pairs = [
        (f"u{n}", f"hub{k}") for n in range(400) for k in range(5) if rng.random() < 0.5
    ]
    train_pairs += [(f"u{n}", f"b{rng.randrange(100)}") for n in range(300)]
    test_pairs = [(f"u{n}", f"hub{rng.randrange(5)}") for n in range(400)]
    tables = {
        name: [(seq, *pair, float(rng.randint(1, 5))) for seq, pair in enumerate(pairs)]
        for name, pairs in [
            ("train_ratings", train_pairs),
            ("test_ratings", test_pairs),
        ]
    }
    data_dir = write_tables(tmp_path, tables)
    original_one_by_one = votes._one_by_one
    pair_counts = Counter()

    def record_pair_counts(hubs, requests, neighbors, join_keys):
        counts_by_shared_hubs = (
            requests.join(neighbors, join_keys).groupBy(bit_count("shared")).count()
        )
        pair_counts.update(dict(counts_by_shared_hubs.collect()))
        return original_one_by_one(hubs, requests, neighbors, join_keys)

    monkeypatch.setattr(votes, "_one_by_one", record_pair_counts)
    monkeypatch.setattr(hubs, "MIN_HUB_SUPPORT", 50)
    train, test = read_train_test(spark, data_dir)
    index = CoRatingIndex.of(train, USER)
    predictions = collaborative.predict(index, test.drop("stars"))
    assert len(index.hubs) == 5
    assert_same_rows(predictions, run_sql(data_dir, USER_CF_PREDICT))
    # Each hub's raters span 16 hub sets with 48 members in total, times 3 x 3 direction pairs.
    assert pair_counts[1] <= 5 * 48 * 9 and pair_counts[2] == 0 < pair_counts[3]


def test_restricted_index_gives_same_predictions(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(paths, "MAX_BROADCAST_BYTES", 0)
    train, test = read_train_test(spark, awkward_dir)
    batch_filter = (
        "user_id IN ('w3', 'owner', 'stranger') AND business_id NOT IN ('hot', 'warm')"
    )
    full_index = CoRatingIndex.of(train, BUSINESS)
    pairs = test.filter(batch_filter).drop("stars")
    restricted_index = full_index.restricted_to(pairs)
    assert restricted_index.pages.table.count() < full_index.pages.table.count()
    expected = run_sql(awkward_dir, f"FROM ({ITEM_CF_PREDICT}) WHERE {batch_filter}")
    assert_same_rows(collaborative.predict(restricted_index, pairs), expected)


def test_individual_paths_are_not_shuffled(spark, awkward_dir, capsys):
    index = CoRatingIndex.of(read_train(spark, awkward_dir), USER)
    index.neighbors(index.cells.drop("value", "stars")).explain()
    index.pairs().explain()
    shuffles = re.findall(r"Exchange \w+\(.*", capsys.readouterr().out)
    assert shuffles and not [shuffle for shuffle in shuffles if "peer" in shuffle]
