"""Prefix tokens of each set, each with a summary of its *suffix*: the tokens that follow it.

The summary is the suffix length, `rest`, and a bitmap in which each suffix token flips one bit. Two
suffixes differ in at least as many tokens as their bitmaps do in bits (Sandes, Teodoro and Melo
2020, "Bitmap filter: speeding up exact set similarity joins with bitwise operations"). Both values
accumulate across pages, so sets of any size are supported and no task holds more than a page of one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import bit_xor, bool_and, desc, expr

from cofilter.operators import sets
from cofilter.operators.ordering import add_group_position
from cofilter.runtime.scratch import materialize

SUFFIX_WORDS = [f"suffix_{n}" for n in range(4)]

# Set sizes are bucketed by bit length, so there are at most 64 size classes.
SIZE_CLASS_EXPR = "length(bin(size))"

# A pair needs one additional prefix match for every this many tokens of required overlap.
TOKENS_PER_PREFIX_MATCH = 8


def n_witnesses(overlap: str) -> str:
    """Return SQL for the number of prefix matches a pair needs, given its required `overlap`."""
    return f"(1 + {overlap} DIV {TOKENS_PER_PREFIX_MATCH})"


def min_overlap_expr(size: str, overlap_ratio: Fraction) -> str:
    """Return SQL for `ceil(size * overlap_ratio)` in integer arithmetic."""
    return f"((({size}) * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator})"


def in_prefix_expr(overlap_ratio: Fraction) -> str:
    """Return SQL that checks if a token is in its set's prefix for a minimum `overlap_ratio`."""
    overlap = min_overlap_expr("size", overlap_ratio)
    return f"rest >= {overlap} - {n_witnesses(overlap)}"


def find_matchable_size_classes(
    counts: Mapping[int, int], threshold: float
) -> list[int]:
    """Return the size classes whose sets may be close enough in size to match another set."""
    radius = math.ceil(-math.log2(threshold))
    nearby_counts = {
        n: sum(counts.get(m, 0) for m in range(n - radius, n + radius + 1))
        for n in counts
    }
    return [size_class for size_class, count in nearby_counts.items() if count > 1]


def build_prefix_tokens(pages: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize `set_no`, `size`, `token`, `rest` and the `SUFFIX_WORDS` of each prefix token.

    A set far larger than all others cannot have a match, so it is dropped before sorting.
    """
    is_single_page = expr("array_size(tokens) = size")
    class_stats = (
        pages.groupBy(expr(SIZE_CLASS_EXPR))
        .agg(expr("1 + int(min(set_no) < max(set_no))"), bool_and(is_single_page))
        .collect()
    )
    matchable_classes = find_matchable_size_classes(
        {size_class: count for size_class, count, _ in class_stats}, threshold
    )
    pages = pages.filter(expr(SIZE_CLASS_EXPR).isin(matchable_classes))
    tokens = _add_suffix_within_page(
        pages.filter(is_single_page)
        .repartition("set_no")
        .selectExpr("set_no", "size", "posexplode(reverse(tokens)) AS (rest, token)"),
        ["set_no"],
    )
    if not all(
        all_single_page
        for size_class, _, all_single_page in class_stats
        if size_class in matchable_classes
    ):
        tokens = tokens.unionByName(
            _add_suffix_across_pages(pages.filter(~is_single_page))
        )
    return materialize(tokens.filter(in_prefix_expr(threshold)))


def _add_suffix_across_pages(pages: DataFrame) -> DataFrame:
    """Repaginate large sets in token order and accumulate the suffix bitmaps across pages."""
    page_keys = ["set_no", "page"]
    tokens = pages.selectExpr("set_no", "size", "explode(tokens) AS token")
    ordered = add_group_position(tokens, ["set_no"], [desc("token")]).selectExpr(
        *tokens.columns, "position AS rest", f"position DIV {sets.PAGE_TOKENS} AS page"
    )
    suffix_window = _before(Window.partitionBy("set_no").orderBy("page"))
    cumulative_bitmaps = ordered.groupBy(*page_keys).agg(
        *(
            bit_xor(bit_xor(_token_bit_mask(n)))
            .over(suffix_window)
            .alias(f"carried_{n}")
            for n in range(len(SUFFIX_WORDS))
        )
    )
    word_exprs = (
        f"{word} ^ coalesce(carried_{n}, 0) AS {word}"
        for n, word in enumerate(SUFFIX_WORDS)
    )
    with_bitmaps = _add_suffix_within_page(ordered, page_keys).join(
        cumulative_bitmaps, page_keys
    )
    return with_bitmaps.selectExpr(*tokens.columns, "rest", *word_exprs)


def _add_suffix_within_page(tokens: DataFrame, page_keys: list[str]) -> DataFrame:
    suffix_window = _before(Window.partitionBy(*page_keys).orderBy("rest"))
    word_cols = {
        word: bit_xor(_token_bit_mask(n)).over(suffix_window)
        for n, word in enumerate(SUFFIX_WORDS)
    }
    return tokens.withColumns(word_cols).fillna(0, SUFFIX_WORDS)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _token_bit_mask(word_index: int) -> Column:
    """Return a token's bit mask for one bitmap word, or 0 if its bit is in another word."""
    bit = f"pmod(hash(token), {64 * len(SUFFIX_WORDS)})"
    return expr(f"IF({bit} DIV 64 = {word_index}, shiftleft(1L, {bit} % 64), 0L)")
