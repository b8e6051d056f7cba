"""Check results against the known values from the worked example."""

import pytest

from cofilter.operators import evaluation
from cofilter.operators.jaccard import similar_pairs_exact
from cofilter.operators.minhash import compute_business_signatures, similar_pairs_lsh
from cofilter.plans.predict import predict_by_items, predict_by_users
from tests.support import assert_same_rows, make_ratings_df
from tests.worked_example import TEST_ROWS, TRAIN_ROWS


@pytest.fixture(scope="module")
def train(spark):
    return make_ratings_df(spark, TRAIN_ROWS)


@pytest.mark.parametrize("search", [similar_pairs_exact, similar_pairs_lsh])
def test_similarity_threshold_is_inclusive(train, search):
    boundary_pairs = [
        ("b1", "b3"),
        ("b1", "b4"),
        ("b2", "b3"),
        ("b2", "b4"),
        ("b3", "b4"),
        ("b6", "b7"),
    ]
    assert_same_rows(
        search(train), [("b1", "b2", 1.0), *((*pair, 0.5) for pair in boundary_pairs)]
    )


def test_signatures(train):
    signatures = dict(compute_business_signatures(train).collect())
    assert signatures["b1"][:6] == [1, 3, 2, 4, 1, 1]
    assert signatures["b5"][:6] == [3, 0, 4, 2, 6, 3]
    assert signatures["b1"] == signatures["b2"]


@pytest.mark.parametrize(
    ("predictor", "options", "expected", "n_fallback", "rmse"),
    [
        (
            predict_by_users,
            {},
            [2.841053, 2.240447, 1.833333, 3, 4, 4, 3.5, 3.5],
            5,
            0.863107,
        ),
        (
            predict_by_items,
            {},
            [2.694494, 2.224469, 5 / 3, 10 / 3, 5, 4, 10 / 3, 3.5],
            5,
            0.687633,
        ),
    ],
)
def test_predictions(spark, train, predictor, options, expected, n_fallback, rmse):
    predictions = predictor(train, make_ratings_df(spark, TEST_ROWS), **options)
    actual = [row.prediction for row in predictions.orderBy("seq").collect()]
    assert actual == pytest.approx(expected, abs=1e-6)
    accuracy = evaluation.compute_accuracy(predictions).first()
    assert (accuracy.n_fallback, accuracy.rmse) == (
        n_fallback,
        pytest.approx(rmse, abs=1e-6),
    )
