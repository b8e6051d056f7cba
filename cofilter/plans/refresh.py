"""Stored tables that are updated incrementally with new ratings instead of being rebuilt.

Every update is atomic and idempotent, and writes only the changed rows.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cofilter.functions.ratings import PAIR
from cofilter.functions.scores import NOISE, SIMILAR
from cofilter.operators.jaccard import (
    find_exact_candidates,
    expand_to_id_pairs,
    similar_pairs_exact,
    verified,
)
from cofilter.operators.pairs import BUSINESS_PAIR_KEYS, get_paired_ids
from cofilter.operators.prefixes import SIZE_CLASS_EXPR, find_matchable_size_classes
from cofilter.operators.ratings import (
    get_latest_ratings,
    append_feed,
    select_interactions,
)
from cofilter.operators.reports import union_tables
from cofilter.operators.sets import SetFamily
from cofilter.operators.sketches import (
    SKETCH_UNION_EXPR,
    estimate_raters,
    build_rater_sketches,
)
from cofilter.plans.predict import predict_by_items
from cofilter.runtime.files import join_path
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently
from cofilter.sources.outputs import PAIR_FILE_SCHEMA, PREDICTION_FILE_SCHEMA
from cofilter.sources.stored_table import StoredTable

_IDS_SCHEMA = "user_id string, business_id string"
_SIZES_SCHEMA = "business_id string, count bigint"


class CurrentRatings:
    """The latest rating for each (user, business) pair."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, f"{_IDS_SCHEMA}, stars double", PAIR)

    def build(self, ratings: DataFrame) -> None:
        """Build the table from scratch."""
        self.table.replace(get_latest_ratings(ratings))

    def merge(self, ratings: DataFrame) -> DataFrame:
        """Upsert newer ratings and return every pair with its `old_stars` and the `action` taken."""
        existing = self.table.read().withColumnRenamed("stars", "old_stars")
        incoming = materialize(get_latest_ratings(ratings).select(*PAIR, "stars"))
        self.table.upsert(incoming)
        action_expr = """CASE WHEN old_stars IS NULL THEN 'inserted'
                         WHEN stars != old_stars THEN 'updated' ELSE 'unchanged' END"""
        return existing.join(incoming, PAIR, "full").selectExpr(
            *PAIR,
            "coalesce(stars, old_stars) AS stars",
            "old_stars",
            f"{action_expr} AS action",
        )


class RaterCounts:
    """Approximate distinct rater counts per business, backed by bounded-size sketches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "business_id string, sketch binary"
        self.table = StoredTable(
            spark, path, schema, ["business_id"], {"sketch": SKETCH_UNION_EXPR}
        )

    def add(self, ratings: DataFrame) -> None:
        """Merge ratings into the sketches without rereading history. Duplicates have no effect."""
        self.table.upsert(build_rater_sketches(ratings))

    def estimates(self) -> DataFrame:
        """Return `approx_raters` for each `business_id`."""
        return estimate_raters(self.table.read())


class ItemPredictions:
    """Item-based predictions for a fixed list of pairs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, PREDICTION_FILE_SCHEMA, PAIR)

    def build(self, train: DataFrame, pairs: DataFrame) -> None:
        """Store a prediction for each distinct pair with non-null ids."""
        self.table.replace(
            predict_by_items(train, select_interactions(pairs).distinct())
        )

    def refresh(self, train: DataFrame, feed: DataFrame) -> None:
        """Recompute all predictions and upsert those that changed.

        A new rating shifts its business's mean, and with it most of that business's similarity
        weights, so very few pairs could be skipped.
        """
        existing = self.table.read().withColumnRenamed("prediction", "stored")
        predictions = predict_by_items(append_feed(train, feed), existing)
        self.table.upsert(predictions.filter(f"abs(prediction - stored) > {NOISE}"))


class SimilarPairs:
    """All business pairs that meet a similarity threshold, plus the underlying rater sets."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = SIMILAR
    ) -> None:
        def make_table(
            name: str, schema: str, keys: list[str], **options: Any
        ) -> StoredTable:
            return StoredTable(spark, join_path(path, name), schema, keys, **options)

        business_key = ["business_id"]
        merge_exprs = {"count": "sum(count)"}
        self.table = make_table(
            "pairs", PAIR_FILE_SCHEMA, BUSINESS_PAIR_KEYS, lookups=BUSINESS_PAIR_KEYS
        )
        self._raters = make_table("raters", _IDS_SCHEMA, [], lookups=PAIR)
        self._sizes = make_table(
            "sizes",
            _SIZES_SCHEMA,
            business_key,
            merge=merge_exprs,
            lookups=business_key,
        )
        self._threshold = threshold

    def exists(self) -> bool:
        """Return whether `build` has completed."""
        return all(table.exists() for table in (self.table, self._raters, self._sizes))

    def build(self, ratings: DataFrame) -> None:
        """Build the table from scratch."""

        def write_raters() -> None:
            self._raters.replace(select_interactions(ratings).distinct())
            self._sizes.replace(self._raters.read().groupBy("business_id").count())

        run_concurrently(
            ratings.sparkSession,
            lambda: self.table.replace(
                similar_pairs_exact(ratings, threshold=self._threshold)
            ),
            write_raters,
        )

    def add(self, ratings: DataFrame) -> None:
        """Insert, update and delete pairs so the table matches a full rebuild with these ratings.

        Only pairs with a business that gained a rater can change, and a pair can only become
        similar if that rater has rated both. Changed businesses are therefore compared with their
        existing neighbours and their new raters' other businesses. Reads of the stored tables are
        pruned to the buckets containing those ids.

        The raters table is committed last. A run that fails before then must be retried with the
        same ratings, and the retry recomputes the same changes.
        """
        incoming = _materialize_distinct(select_interactions(ratings), *PAIR)
        user_histories = materialize(
            self._raters.read(_materialize_distinct(incoming, "user_id"))
        )
        new_edges = materialize(incoming.join(user_histories, PAIR, "left_anti"))
        if new_edges.isEmpty():
            return
        size_deltas = materialize(new_edges.groupBy("business_id").count())
        changed_ids = size_deltas.select("business_id")
        left_matches, right_matches = (
            self.table.read(changed_ids.toDF(key)) for key in BUSINESS_PAIR_KEYS
        )
        old_pairs, _ = run_concurrently(
            ratings.sparkSession,
            partial(materialize, left_matches.union(right_matches).distinct()),
            partial(self._sizes.upsert, size_deltas, batch_id=self._raters.version()),
        )
        co_rated = user_histories.join(
            new_edges.select("user_id").distinct(), "user_id", "left_semi"
        )
        candidate_ids = union_tables(
            [changed_ids, get_paired_ids(old_pairs), co_rated.select("business_id")]
        )
        comparable_ids = self._comparable(candidate_ids)
        comparable_new_edges = new_edges.join(
            comparable_ids, "business_id", "left_semi"
        )
        edges = materialize(
            self._raters.read(comparable_ids).unionByName(comparable_new_edges)
        )

        changes = diff_pair_tables(
            old_pairs, self._pairs_of(changed_ids, edges)
        ).filter("change != 'unchanged'")
        self.table.upsert(
            changes.withColumnRenamed("new_similarity", "similarity"),
            delete="change = 'removed'",
        )
        self._raters.upsert(new_edges)

    def _comparable(self, businesses: DataFrame) -> DataFrame:
        """Filter to businesses whose rater count is close enough to another's to allow a match.

        Counts are grouped into power-of-two size classes. A business far larger than all others
        changes in every batch but cannot match any of them, so its raters are never read.
        """
        sizes = self._sizes.read(_materialize_distinct(businesses, "business_id")).toDF(
            "business_id", "size"
        )
        size_classes = materialize(
            sizes.selectExpr("business_id", f"{SIZE_CLASS_EXPR} AS size_class")
        )
        class_counts = dict(size_classes.groupBy("size_class").count().collect())
        matchable_classes = find_matchable_size_classes(class_counts, self._threshold)
        return size_classes.filter(col("size_class").isin(matchable_classes)).select(
            "business_id"
        )

    def _pairs_of(self, changed_ids: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the similar business pairs in `edges` that include a changed business."""
        family = SetFamily.of(edges)
        changed_sets = _materialize_distinct(
            family.members.join(changed_ids.toDF("id"), "id"), "set_no"
        )
        candidates = find_exact_candidates(
            family.pages, self._threshold, involving=changed_sets
        )
        set_pairs = verified(family, candidates, self._threshold)
        pairs = expand_to_id_pairs(
            family,
            _filter_matching_any(set_pairs, set_1=changed_sets, set_2=changed_sets),
        )
        return _filter_matching_any(
            pairs, business_id_1=changed_ids, business_id_2=changed_ids
        )


def diff_pair_tables(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Diff two pair tables, returning `old_similarity`, `new_similarity` and the `change` type."""
    change_expr = """CASE WHEN old_similarity IS NULL THEN 'added'
                     WHEN new_similarity IS NULL THEN 'removed'
                     WHEN old_similarity != new_similarity THEN 'updated' ELSE 'unchanged' END"""
    return (
        old_pairs.withColumnRenamed("similarity", "old_similarity")
        .join(
            new_pairs.withColumnRenamed("similarity", "new_similarity"),
            BUSINESS_PAIR_KEYS,
            "full",
        )
        .withColumn("change", expr(change_expr))
    )


def _materialize_distinct(df: DataFrame, *columns: str) -> DataFrame:
    return materialize(df.select(*columns).distinct())


def _filter_matching_any(df: DataFrame, **values_by_column: DataFrame) -> DataFrame:
    """Keep rows where any named column matches one of its given values, which must be distinct."""
    flagged_df = df
    for name, values in values_by_column.items():
        flagged_df = flagged_df.join(
            values.toDF(name).withColumn(f"has_{name}", lit(True)), name, "left"
        )
    any_match_expr = " OR ".join(f"has_{name}" for name in values_by_column)
    return flagged_df.filter(any_match_expr).select(df.columns)
