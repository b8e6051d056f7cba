"""Skew handling for hubs: the few hot keys whose self-join would dominate the cost of a job.

Similarity computations never join on a hub. Instead, each compared id stores its value for every
hub in the columns `hub_0`, `hub_1`, ... (null where it has none), and the hub contribution is
computed row-wise from those columns and the other side's `peer_hub_0`, `peer_hub_1`, ...

The choice of hubs affects only the cost of a job, never its result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from cofilter.functions.scores import cosine

MAX_HUBS = 24
MIN_HUB_SUPPORT = 1000


@dataclass(frozen=True)
class HubColumns:
    """The indexes of the hubs, with builders for SQL expressions over their columns."""

    keys: tuple[int, ...]

    @classmethod
    def among(cls, ids: DataFrame) -> HubColumns:
        """Select the most rated ids whose pair count is significant relative to all other pairs."""
        popular_ids = ids.filter(f"n_ratings > {MIN_HUB_SUPPORT}").select(
            "idx", "n_ratings"
        )
        top_ids = (
            popular_ids.orderBy(desc("n_ratings"), "idx").limit(MAX_HUBS).collect()
        )
        if not top_ids:
            return cls(())
        other_ids = ids.filter(~col("idx").isin([key for key, _ in top_ids]))
        n_other_pairs = other_ids.selectExpr("sum(pow(n_ratings, 2))").first()[0] or 0
        return cls(
            tuple(
                key for key, support in top_ids if support**2 * MAX_HUBS > n_other_pairs
            )
        )

    def __len__(self) -> int:
        return len(self.keys)

    def columns(self, prefix: str = "") -> list[str]:
        """Return the hub column names for one side of a pair."""
        return [f"{prefix}hub_{i}" for i in range(len(self))]

    def include(self, column: str) -> str:
        """Return a SQL predicate that is true where `column` is a hub index."""
        return (
            f"({column} IN ({', '.join(map(str, self.keys))}))"
            if self.keys
            else "false"
        )

    def bit_of(self, column: str) -> str:
        """Return SQL for the bitmask of the hub in `column`, or 0 for non-hub ids."""
        cases = " ".join(
            f"WHEN {key} THEN {1 << i}L" for i, key in enumerate(self.keys)
        )
        return f"CASE {column} {cases} ELSE 0L END" if self.keys else "0L"

    def value_at(self, column: str) -> str:
        """Return SQL that selects the hub column matching the hub index in `column`."""
        cases = " ".join(
            f"WHEN {key} THEN {name}" for key, name in zip(self.keys, self.columns())
        )
        return f"CASE {column} {cases} END"

    def peer_has_any(self, mask: str) -> str:
        """Return a SQL predicate that is true where the peer has a value for any hub in `mask`."""
        conditions = (
            f"(({mask} & {1 << i}) != 0 AND {name} IS NOT NULL)"
            for i, name in enumerate(self.columns("peer_"))
        )
        return f"({' OR '.join(conditions) or 'false'})"

    def largest(self) -> str:
        """Return SQL for the maximum absolute value across the hub columns."""
        return f"greatest(0D, {', '.join(f'abs({name})' for name in self.columns())})"

    def pivoted(self) -> list[Column]:
        """Return aggregates that pivot rows of `via` and `value` into the hub columns."""
        return [
            expr(f"max(IF(via = {key}, value, NULL)) AS {name}")
            for key, name in zip(self.keys, self.columns())
        ]

    def unpivot_peers(self, rows: DataFrame, mask: str = "-1") -> DataFrame:
        """Unpivot the peer's non-null hub columns in `mask` into rows of `via` and `peer_value`."""
        entries = ", ".join(
            f"struct({key}L AS via, IF(({mask} & {1 << i}) != 0, {name}, NULL) AS peer_value)"
            for i, (key, name) in enumerate(zip(self.keys, self.columns("peer_")))
        )
        return rows.selectExpr("*", f"inline(array({entries}))").filter(
            "peer_value IS NOT NULL"
        )

    def shared_sum(self, term: str) -> str:
        """Return SQL that sums `term`, a template in `{own}` and `{peer}`, over the shared hubs."""
        terms = (
            f"IF({own} IS NULL OR {peer} IS NULL, 0, {term.format(own=own, peer=peer)})"
            for own, peer in zip(self.columns(), self.columns("peer_"))
        )
        return f"({' + '.join(terms) or 0})"

    def weight(self) -> Column:
        """Return the cosine similarity of two ids over their shared hubs only."""
        terms = ("{own} * {peer}", "{own} * {own}", "{peer} * {peer}")
        return cosine(*map(self.shared_sum, terms))

    def direction(self) -> str:
        """Return SQL for the hub columns as an array, normalized by the maximum absolute value.

        Cosine similarity is scale-invariant, so ids with the same direction have the same `weight`
        with any other id. With a single hub there are only three directions: -1, 0 and 1.
        """
        max_abs = self.largest()
        normalized = (
            f"IF({name} = 0, 0D, try_divide({name}, {max_abs}))"
            for name in self.columns()
        )
        return f"array({', '.join(normalized)})"

    def from_direction(self, prefix: str = "", mask: str = "-1") -> list[str]:
        """Return SQL that unpacks `direction` into one side's hub columns, null outside `mask`."""
        return [
            f"IF(({mask} & {1 << i}) != 0, direction[{i}], NULL) AS {name}"
            for i, name in enumerate(self.columns(prefix))
        ]

    def mask_of_direction(self) -> str:
        """Return SQL for the bitmask of the hubs that are non-null in the `direction` column."""
        return " + ".join(
            f"IF(direction[{i}] IS NULL, 0, {1 << i})" for i in range(len(self))
        )
