"""Exact set similarity join: find all pairs whose Jaccard similarity meets a threshold.

Candidates come from prefix filtering. With the elements of every set sorted by ascending frequency,
two similar sets must share some of their prefix tokens (Bayardo, Ma and Srikant 2007, "Scaling up
all pairs similarity search"). Frequent elements come last and so rarely generate a candidate.

A shared token counts as a *witness* only if the suffixes after it can still supply the rest of the
required overlap, given their lengths and a lower bound on their difference. These are the
positional and suffix filters of Xiao et al. (2008), "Efficient similarity joins for near duplicate
detection", and they are applied before any pair is shuffled. Large sets need several witnesses.
The filters produce no false negatives, and every candidate is then verified on its full sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cofilter.functions.ratings import BUSINESS
from cofilter.functions.scores import SIMILAR, as_fraction, jaccard, meets_threshold
from cofilter.operators.prefixes import (
    SUFFIX_WORDS,
    min_overlap_expr,
    in_prefix_expr,
    n_witnesses,
    build_prefix_tokens,
)
from cofilter.operators.sets import SetFamily
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.session import run_concurrently


def find_exact_candidates(
    pages: DataFrame,
    threshold: float,
    involving: DataFrame | None = None,
    hub_tokens: Sequence[int] = (),
) -> DataFrame:
    """Generate all candidate pairs (`set_1`, `set_2`) from a set family's `pages`.

    If `involving`, a materialized table of `set_no`, is given, only pairs that include one of those
    sets are returned. If `hub_tokens`, the last tokens in the family's order, are given, only pairs
    that also share a non-hub token are returned.
    """
    limit = as_fraction(threshold)
    prefix_filter = partial(
        _apply_prefix_filter, limit=limit, n_excused=len(hub_tokens)
    )
    larger = build_prefix_tokens(pages, limit).filter(
        ~col("token").isin(list(hub_tokens))
    )
    smaller = larger.filter(in_prefix_expr(2 * limit / (1 + limit)))
    if involving is None:
        return prefix_filter(smaller, larger)
    remaining_smaller = smaller.join(involving, "set_no", "anti")
    pairs_as_smaller, pairs_as_larger = run_concurrently(
        pages.sparkSession,
        partial(prefix_filter, smaller.join(involving, "set_no", "semi"), larger),
        partial(
            prefix_filter, remaining_smaller, larger.join(involving, "set_no", "semi")
        ),
    )
    return pairs_as_smaller.union(pairs_as_larger)


def _apply_prefix_filter(
    smaller: DataFrame, larger: DataFrame, limit: Fraction, n_excused: int
) -> DataFrame:
    """Return the (smaller, larger) set pairs missing at most `n_excused` required witnesses."""
    columns = ("size", "rest", *SUFFIX_WORDS)
    left, right = (
        tokens.selectExpr(
            "token", f"set_no AS set_{side}", *(f"{c} AS {c}_{side}" for c in columns)
        )
        for side, tokens in ((1, smaller), (2, larger))
    )
    min_overlap = min_overlap_expr("size_1 + size_2", limit / (1 + limit))
    hamming_distance = " + ".join(
        f"bit_count({word}_1 ^ {word}_2)" for word in SUFFIX_WORDS
    )
    max_suffix_overlap = (
        f"least(rest_1, rest_2, (rest_1 + rest_2 - ({hamming_distance})) DIV 2)"
    )
    return (
        tiled_join(left, right, ["token"])
        .filter("size_1 < size_2 OR (size_1 = size_2 AND set_1 < set_2)")
        .filter(f"size_1 * {limit.denominator} >= size_2 * {limit.numerator}")
        .filter(f"{n_witnesses(min_overlap)} + {max_suffix_overlap} >= {min_overlap}")
        .groupBy("set_1", "set_2", expr(f"{n_witnesses(min_overlap)} AS n_witnesses"))
        .count()
        .filter(f"count + {n_excused} >= n_witnesses")
        .select("set_1", "set_2")
    )


def verified(family: SetFamily, candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the candidates that meet the threshold, plus the self-pairs of duplicated sets."""
    similar_pairs = family.measure(candidates).filter(meets_threshold(threshold))
    return similar_pairs.unionByName(family.identical_pairs())


def exact_set_pairs(family: SetFamily, threshold: float = SIMILAR) -> DataFrame:
    """Return all set pairs whose similarity is at least `threshold`."""
    return verified(family, find_exact_candidates(family.pages, threshold), threshold)


def expand_to_id_pairs(family: SetFamily, set_pairs: DataFrame) -> DataFrame:
    """Expand set pairs to the pair file schema: both ids, the smaller first, and `similarity`."""
    return family.id_pairs(set_pairs).select(
        f"{family.kind}_id_1", f"{family.kind}_id_2", jaccard().alias("similarity")
    )


def similar_pairs_exact(
    ratings: DataFrame,
    kind: str = BUSINESS,
    threshold: float = SIMILAR,
    min_size: int = 1,
) -> DataFrame:
    """Return all id pairs that meet the threshold and whose sets have at least `min_size` items."""
    family = SetFamily.of(ratings, kind)
    candidates = find_exact_candidates(
        family.pages.filter(f"size >= {min_size}"), threshold
    )
    similar_pairs = verified(family, candidates, threshold).filter(
        f"n_union >= {min_size}"
    )
    return expand_to_id_pairs(family, similar_pairs)
