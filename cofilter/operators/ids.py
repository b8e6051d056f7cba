"""Dictionary encoding of string ids as dense integer indexes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, xxhash64

from cofilter.functions.ratings import KINDS, USER
from cofilter.operators.ordering import add_global_row_number
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently


def get_distinct_ids(ratings: DataFrame, kind: str) -> DataFrame:
    """Return the distinct non-null user or business ids of `ratings` in the column `id`."""
    return ratings.select(col(f"{kind}_id").alias("id")).dropna().distinct()


def narrowed(table: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Semi-join `table` with `values` on `column`. With few values, `table` is not shuffled."""
    return materialize(
        table.join(materialize(values.toDF(column).distinct()), column, "left_semi")
    )


def collect_train_test_ids(train: DataFrame, test: DataFrame, kind: str) -> DataFrame:
    """Return each user or business `id` in either table, with `in_train` and `in_test` flags."""
    return (
        train.selectExpr(f"{kind}_id AS id", "true AS in_train")
        .unionByName(test.selectExpr(f"{kind}_id AS id", "false AS in_train"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("bool_or(in_train) AS in_train"),
            expr("bool_or(NOT in_train) AS in_test"),
        )
    )


def add_dense_index(ids: DataFrame) -> DataFrame:
    """Add a zero-based `idx` to a table of distinct `id`s, in bytewise order."""
    return add_global_row_number(ids, ["id"], "idx")


def encode_ids(df: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace both ids with `user_idx` and `business_idx`; null and unknown ids map to null."""
    for kind, dictionary in zip(KINDS, (users, businesses)):
        lookup = dictionary.selectExpr(f"id AS {kind}_id", f"idx AS {kind}_idx")
        df = df.join(lookup, f"{kind}_id", "left").drop(f"{kind}_id")
    return df


def decode_column(
    df: DataFrame, dictionary: DataFrame, index_column: str, id_column: str
) -> DataFrame:
    """Replace `index_column` with the original id, named `id_column`."""
    lookup = dictionary.selectExpr(f"idx AS {index_column}", f"id AS {id_column}")
    return df.join(lookup, index_column, "left").drop(index_column)


def decode_ids(df: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace `user_idx` and `business_idx` with the original ids, reversing `encode_ids`."""
    for kind, dictionary in zip(KINDS, (users, businesses)):
        df = decode_column(df, dictionary, f"{kind}_idx", f"{kind}_id")
    return df


@dataclass(frozen=True)
class IdDictionaries:
    """User and business lookup tables, each with `id`, `idx`, `n_ratings` and `total_stars`.

    Indexes preserve the sort order of the ids, so comparing either gives the same result.
    """

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> IdDictionaries:
        """Build both dictionaries from ratings that have already been filtered to valid rows."""

        def build_dictionary(kind: str) -> DataFrame:
            totals = ratings.groupBy(col(f"{kind}_id").alias("id")).agg(
                count("*").alias("n_ratings"), F.sum("stars").alias("total_stars")
            )
            return add_dense_index(totals)

        return cls(
            *run_concurrently(
                ratings.sparkSession,
                *(partial(build_dictionary, kind) for kind in KINDS),
            )
        )

    def side(self, kind: str) -> DataFrame:
        """Return the dictionary for one kind of id, with `mean_stars` added."""
        table = self.users if kind == USER else self.businesses
        return table.selectExpr("*", "total_stars / n_ratings AS mean_stars")

    def shortened(self, ratings: DataFrame) -> tuple[DataFrame, IdDictionaries]:
        """Return the source `ratings` and these dictionaries with ids replaced by 64-bit hashes.

        A kind with a hash collision keeps its string ids, so joins stay exact. The dictionaries
        retain the original id as `name`.
        """

        def has_hash_collision(table: DataFrame) -> bool:
            return (
                not table.groupBy(xxhash64("id")).count().filter("count > 1").isEmpty()
            )

        dictionaries = (
            dictionary.selectExpr("*", "id AS name")
            for dictionary in (self.users, self.businesses)
        )
        tables = dict(zip(KINDS, dictionaries))
        collision_checks = (
            partial(has_hash_collision, table) for table in tables.values()
        )
        for kind, has_collision in zip(
            KINDS, run_concurrently(ratings.sparkSession, *collision_checks)
        ):
            if not has_collision:
                ratings = ratings.withColumn(f"{kind}_id", xxhash64(f"{kind}_id"))
                tables[kind] = tables[kind].withColumn("id", xxhash64("id"))
        return ratings, IdDictionaries(*tables.values())

    def short_keys(self, other_df: DataFrame) -> dict[str, Column]:
        """Return 64-bit hash expressions for the id columns, keyed by column name.

        A kind is omitted if any hashes collide across these ids and those of `other_df`. Null ids
        stay null.
        """

        def build_hash_key(kind: str) -> dict[str, Column]:
            id_column = f"{kind}_id"
            ids = (
                self.side(kind).select("id").union(other_df.select(id_column).dropna())
            )
            collisions = ids.groupBy(xxhash64("id")).agg(
                expr("min(id) != max(id) AS clash")
            )
            is_collision_free = collisions.filter("clash").isEmpty()
            return (
                {id_column: when(isnotnull(id_column), xxhash64(id_column))}
                if is_collision_free
                else {}
            )

        user_keys, business_keys = run_concurrently(
            other_df.sparkSession, *(partial(build_hash_key, kind) for kind in KINDS)
        )
        return user_keys | business_keys

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Add `<kind>_idx`, `<kind>_mean` and `<kind>_support`, which are null for unknown ids."""
        for kind in KINDS:
            lookup = self.side(kind).selectExpr(
                f"id AS {kind}_id",
                f"idx AS {kind}_idx",
                f"mean_stars AS {kind}_mean",
                f"n_ratings AS {kind}_support",
            )
            pairs = pairs.join(lookup, f"{kind}_id", "left")
        return pairs
