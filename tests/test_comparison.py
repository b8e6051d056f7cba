"""Tests for the compact join keys used when comparing predictors. All ratings are synthetic."""

from pyspark.sql.functions import length

from cofilter.operators import ids
from cofilter.operators.ids import IdDictionaries
from tests.support import assert_same_rows, make_ratings_df


def test_falls_back_to_string_keys_on_hash_collision_with_unseen_id(spark, monkeypatch):
    dictionaries = IdDictionaries.of(make_ratings_df(spark, [("u", "b1", 4.0)]))
    new_ratings = make_ratings_df(spark, [("uu", "b2", None), (None, "b1", 1.0)])
    monkeypatch.setattr(ids.F, "xxhash64", length)
    encoded = new_ratings.withColumns(dictionaries.short_keys(new_ratings))
    assert_same_rows(
        encoded.select("user_id", "business_id"), [(2, "b2"), (None, "b1")]
    )
