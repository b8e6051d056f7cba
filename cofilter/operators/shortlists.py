"""Exact candidate pruning for peers that share only hubs with a subject.

There may be as many such peers as there are ids, but peers with the same direction (see
`cofilter.operators.hubs`) tie on weight and on their overlap with the subject. A top-k job
therefore needs only the highest-ranked peers of each direction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofilter.operators.arcs import find_nearest_candidates
from cofilter.operators.hubs import HubColumns
from cofilter.operators.ordering import add_group_position
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize

# Adds `position` to each hub member: the number of other members guaranteed to outrank it.
Ranking = Callable[[DataFrame], DataFrame]

_DIRECTION_KEYS = ["via", "direction"]


def by_id(members: DataFrame) -> DataFrame:
    """Rank members by id within each direction, for jobs that order by weight, overlap and id."""
    return add_group_position(members, _DIRECTION_KEYS, ["peer"])


def rank_by_size(members: DataFrame) -> DataFrame:
    """Rank members by set size, for jobs that order by Jaccard similarity and then by id.

    Jaccard similarity ignores values: among members with the same hubs, smaller sets rank higher.
    """
    hub_set = expr("transform(direction, value -> value IS NOT NULL)")
    with_hub_set = members.withColumn("hub_set", hub_set)
    return add_group_position(with_hub_set, ["via", "hub_set"], ["peer_degree", "peer"])


@dataclass(frozen=True)
class Shortlist:
    """Selects the peers of a hub that can affect a job's result. Keeps all of them by default.

    Attributes:
        eligible: a SQL predicate on `degree` and `n_hubs` that both sides of a pair must satisfy.
        depth: a SQL expression for the maximum position a subject needs. Peers that share more
            than hubs rank differently; it can allow for them with `n_paths`, an upper bound on
            their count.
        rank: the function that assigns positions.
    """

    eligible: str = "true"
    depth: str | None = None
    rank: Ranking = by_id

    def pair_up(
        self, hubs: HubColumns, links: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Join each subject-to-hub link with the shortlisted members of that hub."""
        join_keys = ["via"]
        if self.depth:
            # Bucketing into tiers of doubling size turns "position <= depth" into an equi-join.
            members = self.rank(members).withColumn(
                "tier", expr("length(bin(position))")
            )
            tiers = expr(f"explode(sequence(1, length(bin({self.depth}))))")
            links = links.withColumn("tier", tiers)
            join_keys = ["via", "tier"]
        return tiled_join(materialize(links), members, join_keys).filter(
            "subject != peer"
        )


@dataclass(frozen=True)
class TopWeightShortlist(Shortlist):
    """Shortlist for the top positive weights over at least `min_common` vias, ranked `by_id`."""

    min_common: int = 1

    @classmethod
    def top(cls, k: int, min_common: int = 1) -> TopWeightShortlist:
        """Create a shortlist that includes every subject's top `k` peers."""
        return cls(f"n_hubs >= {min_common}", f"n_paths + {k}", min_common=min_common)

    def pair_up(
        self, hubs: HubColumns, links: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Join links with shortlisted members; with several hubs, also prune by angle."""
        if len(hubs) == 1:
            return super().pair_up(hubs, links, members)
        queries = links.selectExpr(
            "subject",
            "via",
            f"{hubs.direction()} AS direction",
            f"{self.depth} AS depth",
            "struct(* EXCEPT (via)) AS own",
        )
        peers = members.selectExpr(
            "peer",
            "via",
            "direction",
            "struct(* EXCEPT (via, direction, peer_value)) AS other",
        )
        pairs = find_nearest_candidates(hubs, queries, peers, self.min_common)
        return pairs.select("own.*", "other.*").filter("subject != peer")
