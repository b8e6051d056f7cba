"""Count the pairs that meet each similarity threshold, without enumerating *hub*-only pairs.

At a low threshold, one very active user (a hub) makes most small sets similar to each other. If two
sets share only hubs, their similarity depends only on their sizes and their hubs. All pairs are
therefore first counted under that assumption, by *classes* of sets with the same size and hubs.
Pairs that share more are found by the exact search, which never joins on a hub, and recounted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cofilter.operators import hubs
from cofilter.operators.jaccard import find_exact_candidates, verified
from cofilter.operators.pairs import symmetrize_pairs
from cofilter.operators.reports import aggregate_report_rows, union_tables, total
from cofilter.operators.sets import SetFamily, n_id_pairs
from cofilter.operators.skew import salted_join
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize

SWEEP_PERCENTS = tuple(range(20, 101, 10))

_PERCENT = "n_common * 100 DIV n_union"
_TALLY = ["n_common", "n_union", "n_pairs"]


def sweep_thresholds(
    ratings: DataFrame, requests: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """For each threshold, count similar pairs, their businesses, and those businesses' requests.

    A single search at the lowest threshold is reused for all of them.
    """
    family = SetFamily.of(ratings)
    min_percent = min(percents)
    hub_tokens = family.last_tokens(hubs.MAX_HUBS, hubs.MIN_HUB_SUPPORT)
    candidates = find_exact_candidates(
        family.pages, min_percent / 100, hub_tokens=hub_tokens
    )
    verified_pairs = verified(family, candidates, min_percent / 100).withColumn(
        "n_pairs", n_id_pairs()
    )
    pair_counts = verified_pairs.select(_TALLY)
    similarities = _max_similarity_per_set(verified_pairs)
    if hub_tokens:
        hub_pair_counts, hub_similarities = _summarize_hub_pairs(
            family, hub_tokens, verified_pairs, min_percent
        )
        pair_counts = pair_counts.union(hub_pair_counts)
        similarities = similarities.union(hub_similarities)

    request_counts = requests.groupBy(col("business_id").alias("id")).count()
    requests_by_set = family.members.join(request_counts, "id").groupBy("set_no")
    set_stats = (
        similarities.groupBy("set_no", col("copies").alias("n_businesses"))
        .agg(F.max("percent").alias("percent"))
        .join(
            materialize(requests_by_set.agg(F.sum("count").alias("n_rows"))),
            "set_no",
            "left",
        )
    )
    return aggregate_report_rows(
        pair_counts.unionByName(set_stats, allowMissingColumns=True),
        [
            {
                "threshold_pct": lit(percent),
                "n_pairs_at_least": total("n_pairs", f"{_PERCENT} >= {percent}"),
                "n_pairs_above": total(
                    "n_pairs", f"n_common * 100 > n_union * {percent}"
                ),
                "n_businesses": total("n_businesses", f"percent >= {percent}"),
                "n_test_rows": total("n_rows", f"percent >= {percent}"),
            }
            for percent in percents
        ],
    )


def _max_similarity_per_set(set_pairs: DataFrame) -> DataFrame:
    """Return each `set_no` with its `copies` and the maximum similarity `percent` of its pairs."""
    max_similarity = (
        symmetrize_pairs(set_pairs)
        .groupBy("set_1", "copies_1")
        .agg(F.max(expr(_PERCENT)))
    )
    return max_similarity.toDF("set_no", "copies", "percent")


def _summarize_hub_pairs(
    family: SetFamily,
    hub_tokens: list[int],
    verified_pairs: DataFrame,
    min_percent: int,
) -> tuple[DataFrame, DataFrame]:
    """Return counts of pairs not in `verified_pairs`, and each set's max hub-only similarity."""
    hub_bits = {token: f"{1 << i}L" for i, token in enumerate(hub_tokens)}
    when_clauses = " ".join(
        f"WHEN {token} THEN {bit}" for token, bit in hub_bits.items()
    )
    members = materialize(
        family.element_numbers()
        .filter(col("token").isin(hub_tokens))
        .groupBy("set_no", "copies", "size")
        .agg(expr(f"bit_or(CASE token {when_clauses} END) AS mask"))
        .filter(f"100 * bit_count(mask) >= {min_percent} * size")
        .selectExpr("set_no", "copies", "struct(size, mask) AS class")
    )
    classes = materialize(members.groupBy("class").agg(F.sum("copies").alias("copies")))
    explode_hubs_expr = f"explode(array({', '.join(hub_bits.values())})) AS hub"
    classes_by_hub = classes.selectExpr("*", explode_hubs_expr).filter(
        "class.mask & hub > 0"
    )
    left, right = (
        classes_by_hub.toDF(f"set_{side}", f"copies_{side}", "hub") for side in (1, 2)
    )
    # Keep each class pair only at its first shared hub to avoid double counting.
    class_pairs = materialize(
        _add_hub_overlap(tiled_join(left, right, ["hub"]))
        .filter("set_1 <= set_2 AND set_1.mask & set_2.mask & (hub - 1) = 0")
        .withColumn("n_pairs", n_id_pairs())
        .filter(f"n_pairs > 0 AND {_PERCENT} >= {min_percent}")
    )

    corrections = verified_pairs.selectExpr(
        "set_1 AS no_1", "set_2 AS no_2", "-n_pairs AS n_pairs"
    )
    for side in (1, 2):
        class_lookup = members.selectExpr(
            f"set_no AS no_{side}", f"class AS set_{side}"
        )
        corrections = corrections.join(class_lookup, f"no_{side}")
    pair_counts = union_tables(
        pairs.select(_TALLY) for pairs in (class_pairs, _add_hub_overlap(corrections))
    )
    class_similarities = materialize(
        _max_similarity_per_set(class_pairs).toDF("class", "n_ids", "percent")
    )
    similarities = salted_join(
        members, class_similarities, ["class"], "n_ids", ["set_no"]
    )
    return pair_counts, similarities.select("set_no", "copies", "percent")


def _add_hub_overlap(class_pairs: DataFrame) -> DataFrame:
    """Add `n_common` and `n_union` to each class pair, assuming the sets share only hubs."""
    n_common = expr("bigint(bit_count(set_1.mask & set_2.mask))")
    n_union = expr("set_1.size + set_2.size") - n_common
    return class_pairs.withColumns({"n_common": n_common, "n_union": n_union})
