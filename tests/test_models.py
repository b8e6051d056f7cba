"""Test that factor models solve their normal equations, generalize, and save and load correctly."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from cofilter.functions import block_grid, rating_blocks
from cofilter.functions.ratings import BUSINESS
from cofilter.models import least_squares
from cofilter.models.blending import Blend
from cofilter.models.factors import continue_training, fit_factors, fold_in_users
from cofilter.models.least_squares import LeastSquares
from cofilter.models.rating_model import BIASED_FACTORS, UNBIASED_MF_CONFIG, RatingModel
from cofilter.models.segments import segment_users
from cofilter.operators.ratings import deduplicate_feed, append_feed, usable
from cofilter.sources.tables import read_train_test, read_table, read_train
from tests.support import assert_same_rows, make_df, make_ratings_df

FAST_SETTINGS = replace(BIASED_FACTORS, n_factors=3, passes=3)


def collect_vectors(df):
    """Return a mapping from each id to an array of its bias followed by its factors."""
    return {row.id: np.array([row.bias, *row.factors]) for row in df.collect()}


def compute_mean_loss(model, ratings, with_factors=True, penalised=True):
    users = collect_vectors(model.users)
    businesses = collect_vectors(model.businesses)
    losses = []
    for row in usable(ratings).collect():
        user = users[row.user_id]
        business = businesses[row.business_id]
        score = (
            model.mean + user[0] + business[0] + with_factors * user[1:] @ business[1:]
        )
        penalty = model.settings.regularization * (user @ user + business @ business)
        losses.append((row.stars - score) ** 2 + penalised * penalty)
    return np.mean(losses)


def solve_reference_vectors(model, ratings, solve_kind="user", fixed_kind="business"):
    """Solve a ridge regression for each `solve_kind` id, holding the other side's vectors fixed."""
    fixed_vectors = collect_vectors(model.side(fixed_kind))
    equations = {}
    for row in usable(ratings).collect():
        if (fixed_vector := fixed_vectors.get(row[f"{fixed_kind}_id"])) is not None:
            target = row.stars - model.mean - fixed_vector[0]
            equation = [model.settings.use_biases, *fixed_vector[1:], target]
            equations.setdefault(row[f"{solve_kind}_id"], []).append(equation)
    solutions = {}
    for id_, rows in equations.items():
        features = np.array(rows)[:, :-1]
        targets = np.array(rows)[:, -1]
        ridge = model.settings.regularization * len(rows) * np.eye(features.shape[1])
        solutions[id_] = np.linalg.solve(
            features.T @ features + ridge, features.T @ targets
        )
    return solutions


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    for id_ in expected:
        np.testing.assert_allclose(actual[id_], expected[id_], atol=tolerance)


@pytest.fixture(scope="module")
def train(spark, awkward_dir):
    return read_train(spark, awkward_dir)


@pytest.fixture(scope="module")
def model(train):
    return fit_factors(train, FAST_SETTINGS)


def test_biased_fit_produces_optimal_user_vectors(train, model):
    assert_same_vectors(
        collect_vectors(model.users), solve_reference_vectors(model, train)
    )
    assert compute_mean_loss(model, train, penalised=False) < compute_mean_loss(
        model, train, False, False
    )


def test_unbiased_fit_produces_optimal_user_vectors(train):
    unbiased_model = fit_factors(train, UNBIASED_MF_CONFIG)
    assert_same_vectors(
        collect_vectors(unbiased_model.users),
        solve_reference_vectors(unbiased_model, train),
    )


@pytest.fixture
def split_into_blocks(monkeypatch):
    """Return a function that lowers solver limits so many users and businesses are hot keys."""

    def lower_limits(max_block_ratings, min_columns=1):
        monkeypatch.setattr(block_grid, "MIN_COLUMNS", min_columns)
        monkeypatch.setattr(least_squares, "MAX_BLOCK_RATINGS", max_block_ratings)
        monkeypatch.setattr(least_squares, "HOT_SHARE", 0.1)
        monkeypatch.setattr(least_squares, "PASSES_PER_TABLE", 3)
        monkeypatch.setattr(rating_blocks, "RATINGS_PER_PRODUCT", 5)

    return lower_limits


@pytest.mark.parametrize(
    ("settings", "min_columns"),
    [(UNBIASED_MF_CONFIG, 1), (FAST_SETTINGS, 1), (BIASED_FACTORS, 32)],
    ids=["plain", "biased", "biased_without_relays"],
)
def test_scores_are_independent_of_block_limits(
    spark, awkward_dir, split_into_blocks, settings, min_columns
):
    train, test = read_train_test(spark, awkward_dir)

    def fit_and_score():
        return dict(
            fit_factors(train, settings).score(test).select("seq", "score").collect()
        )

    single_block_scores = fit_and_score()
    split_into_blocks(200, min_columns)
    assert fit_and_score() == pytest.approx(single_block_scores, abs=1e-6)


def test_sharded_hot_ids_match_reference_solution(train, model, split_into_blocks):
    split_into_blocks(40)
    solved = LeastSquares(usable(train)).solve(model, BUSINESS)
    assert_same_vectors(
        collect_vectors(solved),
        solve_reference_vectors(model, train, "business", "user"),
    )
    assert_same_rows(
        solved.select("id", "n_ratings"), model.businesses.select("id", "n_ratings")
    )


@pytest.mark.parametrize(
    "rows", [[], [("u1", "hot", 4.0), ("new", "b2", 1.0), ("u1", "new", 2.0)]]
)
def test_training_handles_empty_blocks(spark, model, split_into_blocks, rows):
    split_into_blocks(1)
    ratings = make_ratings_df(spark, rows)
    trained = continue_training(model, ratings, passes=2)
    assert_same_vectors(
        collect_vectors(trained.users), solve_reference_vectors(trained, ratings)
    )


def test_saved_model_predictions_match_scoring_formula(
    spark, model, awkward_dir, tmp_path
):
    model.save(str(tmp_path))
    loaded = RatingModel.load(spark, str(tmp_path))
    _, test = read_train_test(spark, awkward_dir)
    users = collect_vectors(model.users)
    businesses = collect_vectors(model.businesses)
    zero_vector = np.zeros(4)
    rows = loaded.predict(test).collect()
    assert loaded.settings == FAST_SETTINGS and len(rows) == test.count()
    assert {row.known for row in rows} == {"both", "user", "business", "neither"}
    for row in rows:
        user = users.get(row.user_id, zero_vector)
        business = businesses.get(row.business_id, zero_vector)
        score = model.mean + user[0] + business[0] + user[1:] @ business[1:]
        assert row.prediction == pytest.approx(np.clip(score, 1, 5))
        assert (row.known in ("both", "user")) == (row.user_id in users)


def test_fold_in_adds_new_users_and_preserves_existing_vectors(
    spark, model, awkward_dir
):
    feed = deduplicate_feed(read_table(spark, awkward_dir, "rating_feed"))
    extended = fold_in_users(model, feed)
    expected = solve_reference_vectors(model, feed) | collect_vectors(model.users)
    assert "tourist" in expected
    assert_same_vectors(collect_vectors(extended.users), expected)
    assert extended.businesses is model.businesses


def test_continued_training_learns_new_ids_and_keeps_previous_version(
    spark, train, model, awkward_dir, tmp_path
):
    ratings = append_feed(train, read_table(spark, awkward_dir, "rating_feed"))
    refreshed = continue_training(model.save(str(tmp_path)), ratings, passes=1).save(
        str(tmp_path)
    )
    assert refreshed.mean == pytest.approx(
        np.mean([row.stars for row in ratings.collect()])
    )
    assert "newer" in collect_vectors(refreshed.businesses)
    assert_same_vectors(
        collect_vectors(refreshed.users), solve_reference_vectors(refreshed, ratings)
    )
    first_version = RatingModel.load(spark, str(tmp_path), version=1)
    assert_same_vectors(
        collect_vectors(first_version.users), collect_vectors(model.users)
    )


@pytest.mark.parametrize("tastes", [[], [7.0], [2.0] * 40, [5.0, 1.0, 3.0, 3.0, 1.0]])
def test_segmentation_with_fewer_distinct_vectors_than_segments(spark, tastes):
    rows = [(f"u{n}", 1, [value] * 3) for n, value in enumerate(tastes)]
    users = make_df(spark, rows, "id string, n_ratings bigint, factors array<double>")
    members, summary = segment_users(RatingModel(FAST_SETTINGS, 3.5, users, users))
    ranked_by_size = list(enumerate(Counter(tastes).most_common()))
    assert_same_rows(
        summary, [(n, size, [value] * 3) for n, (value, size) in ranked_by_size]
    )
    segment_by_value = {value: n for n, (value, _) in ranked_by_size}
    assert_same_rows(
        members, [(*row, segment_by_value[row[2][0]], 0.0) for row in rows]
    )


def test_blend_of_collinear_predictors_uses_minimum_norm_solution(spark, tmp_path):
    rows = [(1.0 + n % 4, 2.0 + 2 * (n % 4), 3.5, 1.0 + n * n % 5) for n in range(40)]
    blend = Blend.fit(
        make_df(spark, rows, "a double, b double, c double, stars double"), "abc"
    )
    matrix = np.array(rows)
    expected = np.linalg.pinv(np.c_[np.ones(40), matrix[:, :3]]) @ matrix[:, 3]
    assert [blend.intercept, *blend.weights.values()] == pytest.approx(expected)
    blend.save(spark, str(tmp_path))
    assert Blend.load(spark, str(tmp_path)) == blend
