"""Deduplicated sets of raters or businesses.

A batch of listings rated by one account is many businesses but a single distinct set. Searches and
reports work on the distinct sets and their number of `copies`. Only jobs that must output id pairs
expand the sets back to ids, as their last step.

A table of *set pairs* has `set_1`, `set_2`, `copies_1`, `copies_2`, `n_common` and `n_union`. A set
paired with itself represents all pairs of ids that share that set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from cofilter.functions.ratings import BUSINESS, opposite_kind
from cofilter.operators.ids import add_dense_index
from cofilter.operators.pairs import canonicalize_pair_order, find_shared_elements
from cofilter.operators.ratings import select_interactions
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

PAGE_TOKENS = 2048

# A token packs an element's dense index into its low bits and its frequency rank into the high
# bits, so that sorting tokens puts rare elements first.
NUMBER_BITS = 52

# Two sets are treated as equal if their sizes and 128-bit fingerprints match.
_FINGERPRINT = ["size", "print_1", "print_2"]


def n_id_pairs() -> Column:
    """Return the number of id pairs that a set pair represents."""
    return expr(
        "IF(set_1 = set_2, copies_1 * (copies_1 - 1) DIV 2, copies_1 * copies_2)"
    )


@dataclass(frozen=True)
class SetFamily:
    """The distinct sets for one entity type (users or businesses).

    Attributes:
        kind: the entity type; a business's set holds its raters, a user's their rated businesses.
        members: maps each `id` to the `set_no` of its set.
        sets: `set_no`, `size`, the number of `copies`, and the smallest of their ids, `first_id`.
        pages: `set_no`, `size`, `copies` and sorted `tokens`. A set of more than `PAGE_TOKENS`
            elements is *large*, and is split across several rows.
    """

    kind: str
    members: DataFrame
    sets: DataFrame
    pages: DataFrame
    n_elements: int
    max_size: int
    max_copies: int

    @classmethod
    def of(cls, ratings: DataFrame, kind: str = BUSINESS) -> SetFamily:
        """Build the sets from all rows that have both ids, regardless of their stars."""
        spark = ratings.sparkSession
        edges = select_interactions(ratings).selectExpr(
            f"{kind}_id AS id", f"{opposite_kind(kind)}_id AS element"
        )
        tokens, (fingerprints, sets) = run_concurrently(
            spark,
            lambda: _build_token_dictionary(edges),
            lambda: _deduplicate_sets(edges),
        )
        page = expr(f"pmod(xxhash64(token), ceil(size / {PAGE_TOKENS})) AS page")
        pages = (
            edges.join(sets.withColumnRenamed("first_id", "id"), "id")
            .join(tokens, "element")
            .groupBy("set_no", "size", "copies", page)
            .agg(sort_array(collect_set("token")).alias("tokens"))
            .drop("page")
        )
        pages, members, n_elements, (max_size, max_copies) = run_concurrently(
            spark,
            lambda: materialize(pages),
            lambda: materialize(
                fingerprints.join(sets, _FINGERPRINT).select("id", "set_no")
            ),
            tokens.count,
            sets.agg(F.max("size"), F.max("copies")).first,
        )
        sets = sets.select("set_no", "size", "copies", "first_id")
        return cls(
            kind, members, sets, pages, n_elements, max_size or 0, max_copies or 0
        )

    def element_numbers(self) -> DataFrame:
        """Return one row per set and element, with its dense index in id order as `number`."""
        return self.pages.selectExpr(
            "set_no", "size", "copies", "explode(tokens) AS token"
        ).select("*", expr(f"token & {2**NUMBER_BITS - 1} AS number"))

    def last_tokens(self, limit: int, min_rows: int) -> list[int]:
        """Return the `limit` highest tokens among elements with roughly `min_rows` rows or more."""
        tokens = (
            self.element_numbers()
            .select("token")
            .filter(f"token >= {_frequency_rank_expr(min_rows)}")
        )
        return [
            token for (token,) in tokens.distinct().orderBy(desc("token")).take(limit)
        ]

    def identical_pairs(self) -> DataFrame:
        """Return the self-pairs that represent ids with identical sets."""
        return self.sets.filter("copies > 1").selectExpr(
            "set_no AS set_1",
            "set_no AS set_2",
            "copies AS copies_1",
            "copies AS copies_2",
            "size AS n_common",
            "size AS n_union",
        )

    def measure(self, candidates: DataFrame) -> DataFrame:
        """Convert distinct (`set_1`, `set_2`) candidates to set pairs with their exact overlap."""
        is_single_page = f"size <= {PAGE_TOKENS}"
        summaries = self.pages.filter(is_single_page).unionByName(
            self.sets.filter(f"NOT {is_single_page}").drop("first_id"),
            allowMissingColumns=True,
        )
        set_pairs = candidates
        for side in (1, 2):
            columns = (
                f"{name} AS {name}_{side}" for name in ("size", "copies", "tokens")
            )
            set_pairs = set_pairs.join(
                summaries.selectExpr(f"set_no AS set_{side}", *columns), f"set_{side}"
            )
        set_pairs = set_pairs.withColumn(
            "n_common", expr("bigint(array_size(array_intersect(tokens_1, tokens_2)))")
        ).drop("tokens_1", "tokens_2")
        set_pairs = materialize(set_pairs)
        if self.max_size > PAGE_TOKENS:
            set_pairs = self._measure_large(set_pairs)
        return set_pairs.withColumn("n_union", expr("size_1 + size_2 - n_common")).drop(
            "size_1", "size_2"
        )

    def _measure_large(self, set_pairs: DataFrame) -> DataFrame:
        """Fill in `n_common` for pairs with a multi-page set by joining on elements."""
        pending_pairs = set_pairs.filter("n_common IS NULL").selectExpr(
            "set_1 AS id_1", "set_2 AS id_2", "size_1", "size_2"
        )
        if pending_pairs.isEmpty():
            return set_pairs
        elements = self.pages.selectExpr("set_no AS id", "explode(tokens) AS element")
        overlap_counts = (
            find_shared_elements(pending_pairs, elements)
            .groupBy("id_1", "id_2")
            .count()
        )
        return (
            set_pairs.join(
                overlap_counts.toDF("set_1", "set_2", "counted"),
                ["set_1", "set_2"],
                "left",
            )
            .withColumn("n_common", expr("coalesce(n_common, counted, 0)"))
            .drop("counted")
        )

    def id_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand set pairs to `<kind>_id_1` and `<kind>_id_2`, with the smaller id first."""
        pairs = set_pairs.drop("copies_1", "copies_2")
        id_col_1 = f"{self.kind}_id_1"
        id_col_2 = f"{self.kind}_id_2"
        for side, id_col in ((1, id_col_1), (2, id_col_2)):
            members = self.members.selectExpr(
                f"set_no AS set_{side}", f"id AS {id_col}"
            )
            pairs = tiled_join(pairs, members, [f"set_{side}"], self.max_copies)
        unique_pairs = pairs.filter(f"set_1 != set_2 OR {id_col_1} < {id_col_2}").drop(
            "set_1", "set_2"
        )
        return canonicalize_pair_order(unique_pairs, id_col_1, id_col_2)


def _build_token_dictionary(edges: DataFrame) -> DataFrame:
    indexed_counts = add_dense_index(edges.groupBy(col("element").alias("id")).count())
    return indexed_counts.selectExpr(
        "id AS element", f"{_frequency_rank_expr('count')} + idx AS token"
    )


def _frequency_rank_expr(n_rows: int | str) -> str:
    return f"shiftleft(floor(8 * log2({n_rows})), {NUMBER_BITS})"


def _deduplicate_sets(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    fingerprints = materialize(
        edges.distinct()
        .groupBy("id")
        .agg(
            expr("count(*) AS size"),
            expr("bit_xor(xxhash64(1, element)) AS print_1"),
            expr("bit_xor(xxhash64(2, element)) AS print_2"),
        )
    )
    sets = materialize(
        fingerprints.groupBy(*_FINGERPRINT)
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("set_no", monotonically_increasing_id())
    )
    return fingerprints, sets
