"""Test the accuracy of queries that train factor models, using held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from cofilter.queries import get_all_queries
from cofilter.queries.common_sql import (
    CATALOG_CTES,
    FEED_CTE,
    LABELLED_CTE,
    MATRIX_CTES,
    USABLE_RATINGS_CTE,
)
from cofilter.queries.models_sql import BIAS_BASELINE_PREDICT
from cofilter.queries.neighborhood_sql import (
    ITEM_CF_CATALOG_FALLBACK,
    ITEM_CF_PREDICT,
    USER_CF_PREDICT,
)
from tests.support import run_ahead, run_sql

CHECKS = {}


def check(check_fn):
    """Register a function that validates the result of the query with the same name."""
    CHECKS[check_fn.__name__] = check_fn
    return check_fn


class ReferenceTables:
    """Input ratings as pandas DataFrames, used as reference data to validate query results."""

    def __init__(self, spark, data_dir):
        self.spark, self.data_dir = spark, data_dir
        self.train = self.sql(f"WITH {USABLE_RATINGS_CTE} FROM usable")
        self.labels = self.sql(f"WITH {LABELLED_CTE} SELECT seq, stars FROM labelled")
        self.mean = self.train.stars.mean()
        self.baseline = np.sqrt(((self.labels.stars - self.mean) ** 2).mean())

    def sql(self, statement):
        return run_sql(self.data_dir, statement).to_pandas()

    def query(self, name):
        return get_all_queries()[name](self.spark, self.data_dir).toArrow().to_pandas()

    def by_seq(self, statement):
        return self.sql(statement).set_index("seq").sort_index()

    def rmse(self, predictions):
        labelled = predictions.merge(self.labels, on="seq")
        return np.sqrt(((labelled.prediction - labelled.stars) ** 2).mean())

    def sides(self, model_df):
        """Return the model's user rows and business rows, aligned with the training ratings."""
        return [
            model_df[model_df.kind == kind]
            .set_index("id")
            .loc[self.train[f"{kind}_id"]]
            for kind in ("user", "business")
        ]


@check
def als_factors(result, tables):
    users, businesses = tables.sides(result)
    scores = (np.stack(users.factors) * np.stack(businesses.factors)).sum(axis=1)
    assert np.median(np.abs(scores - tables.train.stars)) < 0.65
    assert result.n_ratings.sum() == 2 * len(tables.train)


@check
def als_predict(result, tables):
    is_cold_start = tables.by_seq(BIAS_BASELINE_PREDICT).is_fallback
    assert result.sort_values("seq").is_fallback.tolist() == is_cold_start.tolist()
    assert set(result[result.is_fallback].prediction) == {3.8}
    assert result.prediction.between(0, 5).all()
    assert tables.rmse(result[~result.is_fallback]) < 1.8
    scored = result[~result.is_fallback].merge(tables.labels, on="seq")
    assert scored.prediction.corr(scored.stars) > 0.15


@check
def als_grid_search(result, tables):
    assert len(result.drop_duplicates(["n_factors", "reg_pct"])) == 9
    assert result[result.is_best].rmse.tolist() == [result.rmse.min()]
    assert result.rmse.min() < 1.2


@check
def biased_mf_model(result, tables):
    users, businesses = (
        np.c_[side.bias, np.stack(side.factors)] for side in tables.sides(result)
    )
    interaction = (users[:, 1:] * businesses[:, 1:]).sum(axis=1)
    errors = (
        tables.train.stars - tables.mean - users[:, 0] - businesses[:, 0] - interaction
    )
    loss = errors**2 + 0.17 * (users**2 + businesses**2).sum(axis=1)
    assert users.shape[1] == 21
    assert loss.mean() < 0.62 * tables.train.stars.var()
    assert ((errors + interaction) ** 2).sum() > (errors**2).sum()


@check
def biased_mf_predict(result, tables):
    assert tables.rmse(result) < 0.87 * tables.baseline
    assert np.allclose(result[result.known == "neither"].prediction, tables.mean)


@check
def hybrid_predict(result, tables):
    actual = result.set_index("seq").sort_index()
    expected = tables.by_seq(ITEM_CF_CATALOG_FALLBACK)
    from_catalog = expected.source == "catalog"
    assert actual.source.equals(expected.source)
    assert actual[from_catalog].prediction.equals(expected[from_catalog].prediction)
    assert tables.rmse(result) < 0.87 * tables.baseline


@check
def hybrid_error_report(result, tables):
    assert sorted(result.bin) == [0, 1, 2, 3, 4]
    assert {result.n_rows.sum()} == set(result.n_labelled) == {len(tables.labels)}
    assert result[result.bin == 0].n_rows.item() > 0.65 * len(tables.labels)
    assert result.rmse.max() < 0.87 * tables.baseline


@check
def catalog_feature_predict(result, tables):
    expected = tables.by_seq(
        f"""WITH {MATRIX_CTES}, {CATALOG_CTES}
            SELECT t.seq, coalesce(u.n, 0) AS user_support, coalesce(b.n, 0) AS business_support,
                   c.stars AS catalog_stars
            FROM test_ratings t LEFT JOIN users u USING (user_id)
            LEFT JOIN businesses b USING (business_id) LEFT JOIN catalog c USING (business_id)"""
    )
    assert result.set_index("seq").sort_index()[expected.columns].equals(expected)
    assert result.prediction.between(1, 5).all()
    assert tables.rmse(result) < 0.87 * tables.baseline
    low_support = result[(result.business_support <= 3) & result.catalog_stars.notna()]
    assert tables.rmse(low_support) < tables.rmse(
        low_support.assign(prediction=low_support.catalog_stars)
    )


@check
def retraining_backtest(result, tables):
    feed = tables.sql(
        f"WITH {FEED_CTE} SELECT *, epoch(received_at) AS seconds FROM feed"
    )
    weeks = (
        pd.to_datetime(feed.seconds, unit="s")
        .dt.to_period("W-SUN")
        .dt.start_time.dt.date
    )
    assert result.week_start.tolist() == sorted(set(weeks))
    for row in result.itertuples():
        history = pd.concat(
            [tables.train, feed[weeks < row.week_start][tables.train.columns[1:]]]
        )
        week_df = feed[weeks == row.week_start]
        is_warm = week_df.user_id.isin(history.user_id) & week_df.business_id.isin(
            history.business_id
        )
        assert (row.n_history, row.n_ratings, row.n_cold) == (
            len(history),
            len(week_df),
            sum(~is_warm),
        )
        errors = week_df.stars - history.stars.mean()
        assert row.baseline_rmse == pytest.approx(np.sqrt((errors**2).mean()))
    baseline, frozen, retrained = np.sqrt(
        result.n_ratings @ result.filter(like="_rmse") ** 2
    )
    assert result.frozen_rmse[0] == result.retrained_rmse[0]
    assert retrained < 0.9 * baseline and 0.93 < retrained / frozen < 1


@check
def mf_cross_validation(result, tables):
    assert sorted(result.fold) == [0, 1, 2, 3, 4]
    assert (result.rmse / result.baseline_rmse).between(0.6, 0.95).all()


@check
def mf_recommendations(result, tables):
    business_stats = tables.train.groupby("business_id").stars.agg(["size", "mean"])
    recommended = business_stats.loc[result.business_id]
    assert len(result) == 10 * tables.train.user_id.nunique()
    assert result.merge(tables.train, on=["user_id", "business_id"]).empty
    assert recommended["size"].min() > 3
    assert recommended["mean"].mean() > tables.mean + 0.4


@check
def mf_similar_businesses(result, tables):
    raters = tables.train.groupby("business_id").user_id.agg(set)
    pairs = zip(raters[result.business_id], raters[result.neighbor_id])
    assert len(result) == 10 * len(raters)
    assert (result.business_id != result.neighbor_id).all()
    assert any(left.isdisjoint(right) for left, right in pairs)


@check
def user_taste_segments(result, tables):
    points = np.stack(result.factors)
    sizes = np.bincount(result.segment)
    centroids = np.array([points[result.segment == n].mean(axis=0) for n in range(10)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert dict(zip(result.user_id, result.n_ratings)) == dict(
        tables.train.user_id.value_counts()
    )
    assert len(sizes) == 10 and (np.diff(sizes) <= 0).all()
    assert np.allclose(result.distance, distances[range(len(points)), result.segment])
    assert np.mean(result.distance < distances.min(axis=1) + 1e-6) > 0.98
    assert (result.distance**2).mean() < 0.92 * points.var(axis=0).sum()


@check
def mf_fold_in_users(result, tables):
    expected = tables.sql(f"""WITH {MATRIX_CTES}, {FEED_CTE} SELECT rating_id FROM feed
            SEMI JOIN businesses USING (business_id) ANTI JOIN users USING (user_id)""")
    prior_errors = result.stars - result.prior_score
    fitted_errors = result.stars - result.fitted_score
    assert sorted(result.rating_id) == sorted(expected.rating_id)
    assert (
        (fitted_errors**2 - prior_errors**2).groupby(result.user_id).sum() <= 0
    ).all()
    assert np.allclose(
        (fitted_errors - 0.17 * result.user_bias).groupby(result.user_id).mean(), 0
    )


@check
def mf_warm_refresh(result, tables):
    all_ratings = tables.sql(
        f"WITH {USABLE_RATINGS_CTE}, {FEED_CTE} SELECT stars FROM usable UNION ALL BY NAME FROM feed"
    )
    assert np.allclose(
        result[result.known == "neither"].prediction, all_ratings.stars.mean()
    )
    assert tables.rmse(result) < 0.87 * tables.baseline


@check
def blend_weights_fit(result, tables):
    statements = (USER_CF_PREDICT, ITEM_CF_PREDICT, BIAS_BASELINE_PREDICT)
    columns = [
        tables.by_seq(statement).prediction[tables.labels.seq]
        for statement in statements
    ]
    features = np.column_stack([np.ones(len(tables.labels)), *columns])
    stars = tables.labels.stars.to_numpy()
    is_train = tables.labels.seq % 2 == 0
    coefficients = np.linalg.lstsq(features[is_train], stars[is_train])[0]
    errors = (
        np.c_[features[~is_train, 1:], features[~is_train] @ coefficients]
        - stars[~is_train, None]
    )
    assert result.term.tolist() == ["intercept", "user_cf", "item_cf", "bias_baseline"]
    assert np.allclose(result.coefficient, coefficients)
    assert np.allclose(
        [*result.term_rmse[1:], result.blend_rmse[0]], np.sqrt((errors**2).mean(0))
    )


@check
def predict_all_cases(result, tables):
    cases = result.set_index("case_no").sort_index()
    expected_rmses = [
        tables.rmse(tables.sql(statement))
        for statement in (USER_CF_PREDICT, ITEM_CF_PREDICT)
    ]
    assert cases.n_written.tolist() == [len(tables.sql("FROM test_ratings"))] * 4
    assert (
        cases.n_evaluated[1]
        < cases.n_evaluated[2]
        == cases.n_evaluated[4]
        == len(tables.labels)
    )
    assert np.allclose(cases.rmse[[2, 3]], expected_rmses)
    als_result, lsh_result = map(tables.query, ("als_predict", "lsh_neighbor_predict"))
    assert cases.rmse[1] == pytest.approx(
        tables.rmse(als_result[~als_result.is_fallback])
    )
    assert cases.rmse[4] == pytest.approx(tables.rmse(lsh_result))


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return ReferenceTables(spark, medium_dir)


@pytest.fixture(scope="module")
def results(request, tables):
    with run_ahead(request, "test_is_accurate", tables.query) as futures:
        yield futures


@pytest.mark.parametrize("name", CHECKS)
def test_is_accurate(results, tables, name):
    CHECKS[name](results[name].result(), tables)
