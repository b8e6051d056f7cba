"""Tests that stored table commits are atomic and updates are idempotent."""

import random

import pytest

from cofilter.operators.jaccard import similar_pairs_exact
from cofilter.operators.sets import SetFamily
from cofilter.plans.refresh import CurrentRatings, ItemPredictions, SimilarPairs
from cofilter.queries.updates_sql import ITEM_CF_REFRESH
from cofilter.sources import buckets, stored_table
from cofilter.sources.stored_table import StoredTable
from cofilter.sources.tables import read_train_test, read_table
from cofilter.sources.versions import VersionedFolder
from tests.support import assert_same_rows, make_df, make_ratings_df, run_sql

SCHEMA = "id string, label string, amount bigint"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, ["id"], {"amount": "sum(amount)"})


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the next commit to the named folder fail."""
    original_commit = VersionedFolder.commit

    def inject_failure(folder_name):
        def failing_commit(folder, *args):
            if folder.path.endswith(folder_name):
                monkeypatch.undo()
                raise SimulatedCrash
            original_commit(folder, *args)

        monkeypatch.setattr(VersionedFolder, "commit", failing_commit)

    return inject_failure


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows output by its partition-filtered Parquet scans."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack, total = [execution.executedPlan()], 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif (
            node.nodeName().startswith("Scan parquet")
            and not node.partitionFilters().isEmpty()
        ):
            total += node.metrics().apply("numOutputRows").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id", "label", "amount"]
    assert table.read().isEmpty()


def test_upserts_merge_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
    for n in range(4):
        table.upsert(
            make_df(spark, [("a", f"v{n}", 1), (f"k{n % 2}", None, n)], SCHEMA)
        )
    assert_same_rows(table.read(), [("a", "v3", 4), ("k0", None, 2), ("k1", None, 4)])


def test_small_upserts_skip_base_rewrite_and_vacuum_old_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
    initial_table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    for _ in range(2):
        initial_table.replace(
            make_df(spark, [(str(n), "old", n) for n in range(5000)], SCHEMA)
        )
    base_paths = set(tmp_path.glob("base-*"))

    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"], keep_versions=1)
    for n in range(4):
        table.upsert(make_df(spark, [(str(n), "new", n)], SCHEMA), delete="amount = 0")
    assert (
        set(tmp_path.glob("base-*")) == base_paths
        and len(list(tmp_path.glob("change-*"))) == 1
    )
    assert len(table.superseded_parts()) == 1 and table.read().count() == 4999
    matched_df = table.read(among=make_df(spark, [("0",), ("3",), ("4",)], "id string"))
    assert_same_rows(matched_df, [("3", "new", 3), ("4", "old", 4)])


@pytest.mark.parametrize("max_pushed", [1, 1000])
def test_lookups_scan_only_matching_buckets(spark, tmp_path, monkeypatch, max_pushed):
    monkeypatch.setattr(buckets, "UNIT_BYTES", 32)
    monkeypatch.setattr(buckets, "MAX_PUSHED_KEYS", max_pushed)
    monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
    amount_by_key = {(f"k{n // 5}", f"v{n % 997}"): n for n in range(5000)}
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["id", "label"], lookups=["id", "label"]
    )
    table.replace(
        make_df(spark, [(*key, n) for key, n in amount_by_key.items()], SCHEMA)
    )
    for change in [("k7", "v35", -1), ("k7", "v36", 0), ("new", "v35", -2)]:
        table.upsert(make_df(spark, [change], SCHEMA), delete="amount = 0")
        amount_by_key[change[:2]] = change[2]
    expected = [(*key, n) for key, n in amount_by_key.items() if key != ("k7", "v36")]

    reopened_table = StoredTable(spark, str(tmp_path), SCHEMA, ["id", "label"])
    assert_same_rows(reopened_table.read(), expected)
    for column, values in [
        ("id", ["k7", "new", None]),
        ("label", ["v35", "v36"]),
        ("id", []),
    ]:
        matched_df = reopened_table.read(
            among=make_df(spark, zip(values), f"{column} string")
        )
        assert_same_rows(matched_df, [row for row in expected if {*row} & {*values}])
        assert bool(values) <= count_scanned_rows(matched_df) < 5000 / 4


def test_replayed_batch_is_applied_once(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.upsert(make_df(spark, [("a", "x", 1)], SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", "x", 2)])


def test_deleted_key_can_be_reinserted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(make_df(spark, [("a", "old", 1), ("b", "old", 1)], SCHEMA))
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, [("a", None, 0), ("b", None, 0)], SCHEMA), delete="amount = 0"
    )
    table.upsert(make_df(spark, [("b", "new", 7)], SCHEMA))
    assert_same_rows(table.read(), [("b", "new", 7)])
    assert snapshot_df.count() == 2


def test_versions_are_sequential_and_immutable(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.fetch()
    assert [folder.publish({}, {"n": n}) for n in range(1, 11)] == list(range(1, 11))
    assert (folder.fetch()[1], folder.fetch(3)[1]) == ({"n": 10}, {"n": 3})
    with pytest.raises(FileExistsError):
        folder.commit(10, {})


def test_failed_merge_preserves_existing_ratings(spark, tmp_path, stop_before_commit):
    store = CurrentRatings(spark, str(tmp_path / "ratings"))
    old_rows = [("u", "a", 1.0), ("u", "b", 2.0)]
    new_rows = [("u", "a", 5.0), ("u", "c", 3.0)]
    store.build(make_ratings_df(spark, old_rows))
    stop_before_commit("ratings")
    with pytest.raises(SimulatedCrash):
        store.merge(make_ratings_df(spark, new_rows))
    assert_same_rows(store.table.read(), old_rows)

    store.merge(make_ratings_df(spark, new_rows))
    replay_df = store.merge(make_ratings_df(spark, new_rows))
    assert {row.action for row in replay_df.collect()} == {"unchanged"}
    assert_same_rows(store.table.read(), [*new_rows, ("u", "b", 2.0)])


def test_failed_pair_refresh_can_be_retried(spark, tmp_path, stop_before_commit):
    store = SimilarPairs(spark, str(tmp_path))
    store.build(
        make_ratings_df(spark, [("u1", "a", 1.0), ("u1", "b", 1.0), ("u2", "c", 1.0)])
    )
    batch_df = make_ratings_df(
        spark, [("u2", "b", 1.0), ("u3", "b", 1.0), ("u3", "c", None)]
    )
    stop_before_commit("raters")
    with pytest.raises(SimulatedCrash):
        store.add(batch_df)
    store.add(batch_df)
    store.add(batch_df)
    assert_same_rows(store.table.read(), [("b", "c", 2 / 3)])


def test_small_batch_searches_only_businesses_rated_by_its_users(
    spark, tmp_path, monkeypatch
):
    old_rows = [
        (f"u{n}", f"b{(n + k) % 100}", 1.0) for n in range(100) for k in range(3)
    ]
    old_rows += [(f"u{n}", "hot", 1.0) for n in range(100)]
    new_rows = [("u50", "b49", 1.0), ("u7", "b49", 1.0), ("guest", "hot", 1.0)]
    store = SimilarPairs(spark, str(tmp_path))
    searched_ids = set()
    original_of = SetFamily.of
    store.build(make_ratings_df(spark, old_rows))

    def spy_of(edges_df):
        searched_ids.update(row.business_id for row in edges_df.collect())
        return original_of(edges_df)

    with monkeypatch.context() as patch:
        patch.setattr(SetFamily, "of", spy_of)
        store.add(make_ratings_df(spark, new_rows))
    assert searched_ids == {f"b{n}" for n in (7, 8, 9, 48, 49, 50, 51, 52)}
    assert_same_rows(
        store.table.read(),
        similar_pairs_exact(make_ratings_df(spark, old_rows + new_rows)),
    )


def test_small_batches_prune_buckets_and_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "UNIT_BYTES", 8)
    rng = random.Random(1)
    original_read = StoredTable.read
    scan_stats = []
    ratings = [
        (f"u{n}", f"b{n // 3 * 2 + k}", 1.0) for n in range(9000) for k in range(2)
    ]
    ratings = rng.sample(ratings, 15_000)
    store = SimilarPairs(spark, str(tmp_path))
    store.build(make_ratings_df(spark, ratings))

    def spy_read(table, among=None):
        scan_stats.append(
            (
                count_scanned_rows(original_read(table, among)),
                original_read(table).count(),
            )
        )
        return original_read(table, among)

    for batch in (
        [("u0", "b2", 1.0)],
        [("guest", "b10", 1.0), ("visitor", "b10", 1.0)],
    ):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "read", spy_read)
            store.add(make_ratings_df(spark, batch))
        ratings += batch
    assert (
        all(n_scanned < n_total / 8 for n_scanned, n_total in scan_stats)
        and max(scan_stats)[0] > 0
    )
    assert_same_rows(
        store.table.read(), similar_pairs_exact(make_ratings_df(spark, ratings))
    )


def test_failed_prediction_refresh_can_be_retried(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    train_df, test_df = read_train_test(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "rating_feed")
    store = ItemPredictions(spark, str(tmp_path / "predictions"))
    store.build(train_df, test_df)
    stop_before_commit("predictions")
    with pytest.raises(SimulatedCrash):
        store.refresh(train_df, feed_df)
    store.refresh(train_df, feed_df)
    expected = run_sql(awkward_dir, ITEM_CF_REFRESH).drop_columns("old_prediction")
    assert_same_rows(store.table.read(), expected)
