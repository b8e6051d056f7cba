"""Operations on given pairs of users or businesses, held in columns suffixed `_1` and `_2`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from cofilter.functions.ratings import BUSINESS, opposite_kind
from cofilter.functions.scores import jaccard
from cofilter.operators.ratings import get_latest_ratings, select_interactions
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize

BUSINESS_PAIR_KEYS = ["business_id_1", "business_id_2"]


def canonicalize_pair_order(
    pairs: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Order each pair so that `first_col` holds the smaller id."""
    return pairs.withColumns(
        {
            first_col: least(first_col, second_col),
            second_col: greatest(first_col, second_col),
        }
    )


def deduplicate_pairs(pairs: DataFrame, kind: str = BUSINESS) -> DataFrame:
    """Drop self-pairs and deduplicate unordered pairs, counting occurrences as `n_requests`."""
    first_col = f"{kind}_id_1"
    second_col = f"{kind}_id_2"
    return (
        canonicalize_pair_order(
            pairs.filter(f"{first_col} != {second_col}"), first_col, second_col
        )
        .groupBy(first_col, second_col)
        .agg(count("*").alias("n_requests"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reverse of every pair, unless it is identical to the original row."""
    opposite_suffix = {"_1": "_2", "_2": "_1"}
    swapped = (
        f"{name[:-2]}{opposite_suffix.get(name[-2:], name[-2:])} AS {name}"
        for name in pairs.columns
    )
    forward = f"struct({', '.join(pairs.columns)})"
    backward = f"struct({', '.join(swapped)})"
    return pairs.selectExpr(
        f"inline(IF({forward} = {backward}, array({forward}), array({forward}, {backward})))"
    )


def get_paired_ids(pairs: DataFrame, kind: str = BUSINESS) -> DataFrame:
    """Return the distinct ids that occur in any pair."""
    return pairs.selectExpr(
        f"explode(array({kind}_id_1, {kind}_id_2)) AS {kind}_id"
    ).distinct()


def find_shared_elements(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the intersection of each pair's sets as rows of `id_1`, `id_2` and `element`.

    `pairs` must also have `size_1` and `size_2`, and `elements` one row per `id` and `element`.
    Only the smaller set of each pair is expanded, so its size bounds the cost even for hot sets.
    """
    oriented_pairs = pairs.selectExpr(
        "id_1",
        "id_2",
        "IF(size_1 <= size_2, id_1, id_2) AS smaller",
        "IF(size_1 <= size_2, id_2, id_1) AS larger",
    )
    smaller_elements = tiled_join(
        oriented_pairs, elements.selectExpr("id AS smaller", "element"), ["smaller"]
    )
    larger_elements = elements.selectExpr("id AS larger", "element").hint("merge")
    return smaller_elements.join(
        larger_elements, ["larger", "element"], "left_semi"
    ).select("id_1", "id_2", "element")


def compute_pair_overlap(
    pairs: DataFrame, ratings: DataFrame, kind: str = BUSINESS
) -> DataFrame:
    """Add the exact `n_common`, `n_union` and `similarity` to distinct pairs of ids."""
    pairs = materialize(pairs)
    interactions = _filter_ratings_to_pairs(
        select_interactions(ratings), pairs, kind
    ).distinct()
    sized_pairs, elements = _prepare_overlap_inputs(pairs, interactions, kind)
    overlap_counts = (
        find_shared_elements(sized_pairs, elements).groupBy("id_1", "id_2").count()
    )
    return (
        sized_pairs.join(overlap_counts, ["id_1", "id_2"], "left")
        .withColumn("n_common", expr("coalesce(count, 0)"))
        .withColumn("n_union", expr("size_1 + size_2 - n_common"))
        .withColumnsRenamed({"id_1": f"{kind}_id_1", "id_2": f"{kind}_id_2"})
        .select(*pairs.columns, "n_common", "n_union", jaccard().alias("similarity"))
    )


def join_co_ratings(
    pairs: DataFrame, ratings: DataFrame, kind: str = BUSINESS
) -> DataFrame:
    """Return the latest co-ratings of each pair as `stars_1` and `stars_2`.

    Distinct business pairs yield one row per common rater, and user pairs one per common business.
    """
    pairs = materialize(pairs)
    sized_pairs, elements = _prepare_overlap_inputs(
        pairs, get_latest_ratings(_filter_ratings_to_pairs(ratings, pairs, kind)), kind
    )
    co_ratings = find_shared_elements(sized_pairs, elements)
    for side in (1, 2):
        side_ratings = elements.selectExpr(
            f"id AS id_{side}", "element", f"stars AS stars_{side}"
        )
        co_ratings = co_ratings.join(side_ratings, [f"id_{side}", "element"])
    return co_ratings.selectExpr(
        f"id_1 AS {kind}_id_1",
        f"id_2 AS {kind}_id_2",
        f"element AS {opposite_kind(kind)}_id",
        "stars_1",
        "stars_2",
    )


def _filter_ratings_to_pairs(
    ratings: DataFrame, pairs: DataFrame, kind: str
) -> DataFrame:
    paired_ids = materialize(get_paired_ids(pairs, kind))
    return materialize(ratings.join(paired_ids, f"{kind}_id", "left_semi"))


def _prepare_overlap_inputs(
    pairs: DataFrame, ratings: DataFrame, kind: str
) -> tuple[DataFrame, DataFrame]:
    """Convert pairs and deduplicated ratings to the input schemas of `find_shared_elements`."""
    elements = materialize(
        ratings.withColumnsRenamed(
            {f"{kind}_id": "id", f"{opposite_kind(kind)}_id": "element"}
        )
    )
    sizes = materialize(elements.groupBy("id").count())
    sized_pairs = pairs.withColumnsRenamed(
        {f"{kind}_id_1": "id_1", f"{kind}_id_2": "id_2"}
    )
    for side in (1, 2):
        sized_pairs = sized_pairs.join(
            sizes.toDF(f"id_{side}", f"size_{side}"), f"id_{side}", "left"
        )
    return materialize(sized_pairs.fillna(0, ["size_1", "size_2"])), elements
