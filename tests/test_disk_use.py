"""Tests that jobs clean up unneeded scratch and shuffle files. All ratings and vectors are synthetic."""

import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from cofilter.models import factors
from cofilter.operators import tiling
from cofilter.plans import predict
from cofilter.queries import models
from cofilter.runtime import scratch
from tests.support import make_ratings_df
from tests.test_models import FAST_SETTINGS
from tests.test_solver_disk import list_shuffle_files, generate_town_ratings

ONE_PASS_SETTINGS = replace(FAST_SETTINGS, passes=1)


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, generate_town_ratings(2))


@pytest.fixture(scope="module")
def model(ratings):
    return factors.fit_factors(ratings, ONE_PASS_SETTINGS)


@pytest.fixture
def left_behind(spark, monkeypatch):
    """Return a callable that counts the test's remaining (scratch tables, shuffle files)."""
    original_store = scratch._stored
    table_paths = []
    initial_shuffle_files = list_shuffle_files(spark)

    def store_spy(rows, session, path, compact=False):
        table_paths.append(Path(path.removeprefix("file:")))
        return original_store(rows, session, path, compact)

    monkeypatch.setattr(scratch, "_stored", store_spy)
    return lambda: (
        sum(map(Path.exists, table_paths)),
        len(list_shuffle_files(spark) - initial_shuffle_files),
    )


def force_two_slices(monkeypatch):
    monkeypatch.setattr(tiling, "SLICE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(tiling, "MAX_SLICES", 2)


def test_fit_retains_only_two_factor_tables(ratings, left_behind):
    fitted_model = factors.fit_factors(ratings, ONE_PASS_SETTINGS)
    assert left_behind() == (2, 0)
    assert len(fitted_model.export().collect()) == 60


def test_publishing_cleans_up_scoring_shuffle_files(
    model, ratings, tmp_path, left_behind
):
    run = predict.publish_predictions(model.predict(ratings), str(tmp_path / "out"))
    assert left_behind() == (1, 0) and run.n_evaluated == 240


def test_fold_in_retains_only_new_user_table(spark, model, left_behind):
    extended_model = factors.fold_in_users(
        model, make_ratings_df(spark, [("new", "b0_0", 5.0)])
    )
    assert left_behind() == (1, 0)
    assert len(extended_model.users.collect()) == 41


def test_continued_training_retains_only_new_model_tables(model, ratings, left_behind):
    updated_model = factors.continue_training(model, ratings, passes=1)
    assert left_behind() == (2, 0)
    assert len(updated_model.export().collect()) == 60


def test_segmentation_retains_no_redundant_factor_tables(
    spark, awkward_dir, left_behind, monkeypatch
):
    monkeypatch.setattr(models, "BIASED_FACTORS", ONE_PASS_SETTINGS)
    assignments = models.user_taste_segments(spark, awkward_dir).toPandas()
    assert left_behind()[0] == 1 and assignments.segment.nunique() == 10
    for _, segment in assignments.groupby("segment"):
        points = np.stack(segment.factors)
        assert np.allclose(
            np.linalg.norm(points - points.mean(axis=0), axis=1), segment.distance
        )
