"""Tests that disk usage and task size stay bounded during training. Ratings are synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from cofilter.functions.ratings import KINDS
from cofilter.models import least_squares
from cofilter.models.factors import fit_factors, fit_from_scratch
from cofilter.models.least_squares import LeastSquares
from cofilter.runtime import scratch
from cofilter.runtime.session import SHUFFLE_CLEANUP_KEY, releasing_shuffles
from tests.support import make_ratings_df
from tests.test_models import FAST_SETTINGS, assert_same_vectors, collect_vectors


def generate_town_ratings(n_towns=40, n_users=20, n_businesses=10):
    """Generate clustered ratings in which each user rates six businesses in their own town."""
    rng = random.Random(1)
    return [
        (f"u{user}_{town}", f"b{business}_{town}", float(rng.randint(1, 5)))
        for town in range(n_towns)
        for user in range(n_users)
        for business in rng.sample(range(n_businesses), 6)
    ]


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_completed_passes_delete_scratch_and_shuffle_files(spark, monkeypatch):
    ratings_df = make_ratings_df(spark, generate_town_ratings())
    settings = replace(FAST_SETTINGS, passes=5)
    expected = collect_vectors(fit_factors(ratings_df, settings).users)
    monkeypatch.setattr(least_squares, "MAX_BLOCK_RATINGS", 2000)
    monkeypatch.setattr(least_squares, "SHUFFLE_BYTES_PER_TABLE", 1)
    solver = LeastSquares(ratings_df)
    original_stored = scratch._stored
    table_paths = []
    disk_usage = []
    existing_files = list_shuffle_files(spark)

    def spy_stored(df, session, path, compact=False):
        if "records" in df.columns:
            disk_usage.append(
                (
                    sum(map(Path.exists, table_paths)),
                    len(list_shuffle_files(spark) - existing_files),
                )
            )
            table_paths.append(Path(path.removeprefix("file:")))
        return original_stored(df, session, path, compact)

    monkeypatch.setattr(scratch, "_stored", spy_stored)
    assert_same_vectors(
        collect_vectors(fit_from_scratch(solver, settings).users), expected
    )
    assert disk_usage == [(0, 0), (1, 0), (1, 0), (1, 0)] and not any(
        map(Path.exists, table_paths)
    )


def test_vector_replication_across_blocks_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_BLOCK_RATINGS", 600)
    solver = LeastSquares(make_ratings_df(spark, generate_town_ratings()))
    for kind in KINDS:
        size_exprs = ("sum(length(sent)) / 4", "max(length(stars)) / 8")
        n_sent, max_block_size = solver._layouts[kind].selectExpr(*size_exprs).first()
        assert n_sent < 1.5 * solver.ids(kind).count() and max_block_size < 1.25 * 600


def test_partitioning_colocates_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_BLOCK_RATINGS", 6000)
    layouts = LeastSquares(
        make_ratings_df(spark, generate_town_ratings(25, 160, 60))
    )._layouts
    n_sent = sum(
        layouts[kind].selectExpr("sum(length(sent)) / 4").first()[0] for kind in KINDS
    )
    assert n_sent < 1.6 * 25 * (160 + 60)


def test_ratings_per_task_are_capped_near_250k(spark):
    ratings_df = spark.range(1_000_000).selectExpr(
        "string(id DIV 8) AS user_id",
        "string(id % 50021) AS business_id",
        "4D AS stars",
    )
    for layout_df in LeastSquares(ratings_df)._layouts.values():
        assert layout_df.selectExpr("max(length(stars)) / 8").first()[0] < 275_000


def test_shuffle_cleanup_restores_config_and_respects_explicit_value(spark):
    session = spark.newSession()
    with releasing_shuffles(session):
        with releasing_shuffles(session):
            pass
        assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    with releasing_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
