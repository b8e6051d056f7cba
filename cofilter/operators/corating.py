"""Cosine similarity between users over shared businesses, or businesses over shared raters.

One implementation serves both. The ids being compared are the `subject` and its `peer`, and the id
of the other kind that links them is the `via`. A `value` is a current rating minus its subject's
mean, and the `weight` of two ids is the cosine similarity of their values over their shared vias.

Each similarity combines two sets of partial sums: those over the paths between the two ids
(`cofilter.operators.paths`), and those over their shared hubs, which are excluded from path
generation (`cofilter.operators.hubs`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cofilter.functions.ratings import opposite_kind
from cofilter.functions.scores import cosine
from cofilter.operators.communities import (
    MAX_VOTER_LINKS,
    assign_majority_community_sharded,
    initial_community_expr,
)
from cofilter.operators.hubs import HubColumns
from cofilter.operators.ids import IdDictionaries, narrowed
from cofilter.operators.page_entries import entry_shard, build_page_entries
from cofilter.operators.paths import (
    COMPARED,
    PeerPages,
    PathPartitioning,
    degree_within_ratio_expr,
)
from cofilter.operators.ratings import usable
from cofilter.operators.shortlists import Shortlist
from cofilter.operators.tiling import STREAMED_PAIRS_PER_ROW
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

LINK_COLUMNS = ["subject", "via", "via_support"]

# Column name prefixes for the subject side and the peer side of a pair.
_SIDE_PREFIXES = ("", "peer_")

# SQL templates for the four similarity sums, in terms of the two values at one shared via.
_SUM_TEMPLATES = {
    "n_common": "1L",
    "dot": "{own} * {peer}",
    "squares": "{own} * {own}",
    "peer_squares": "{peer} * {peer}",
}


@dataclass(frozen=True)
class CoRatingIndex:
    """The integer-encoded rating matrix, laid out for comparing the ids of one `kind`.

    Attributes:
        cells: one row per rated pair: `subject`, `via`, `via_support`, `stars` and `value`.
        profiles: per `subject`, its `degree`, `n_hubs`, `n_paths`, hub columns and `community`.
        pages: the peers of each via, with their ratings, values, degrees and hub columns.
    """

    kind: str
    ids: IdDictionaries
    hubs: HubColumns
    cells: DataFrame
    profiles: DataFrame
    pages: PeerPages

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        kind: str,
        ids: IdDictionaries | None = None,
        named: bool = False,
    ) -> CoRatingIndex:
        """Build an index of the valid ratings for comparing ids of one kind, "user" or "business".

        Two indexes of the same ratings can share their `ids`. If `named` is set, profiles and
        pages also store the original `id` and `peer_id`. This helps jobs that output pairs, which
        far outnumber the ratings and then need no shuffle to decode their ids.
        """
        valid_ratings = usable(ratings)
        via_kind = opposite_kind(kind)
        ids = ids or IdDictionaries.of(valid_ratings)
        (valid_ratings, hashed_ids), hubs = run_concurrently(
            valid_ratings.sparkSession,
            partial(ids.shortened, valid_ratings),
            partial(HubColumns.among, ids.side(via_kind)),
        )
        entries = build_page_entries(valid_ratings, hashed_ids, kind, hubs)
        pages = PeerPages.pack(
            entries if named else entries.drop("peer_id"), ids.side(via_kind)
        )
        cells = pages.entries(_page_community_expr()).withColumnsRenamed(
            {"peer": "subject", "peer_rating": "stars", "peer_value": "value"}
        )
        is_hub = expr(hubs.include("via"))
        hub_only_columns = {
            "via": when(is_hub, col("via")).otherwise(-1),
            "value": when(is_hub, col("value")),
        }
        profiles = assign_majority_community_sharded(
            cells.withColumns({"shard": entry_shard(), **hub_only_columns}),
            "subject",
            col("shard"),
            *hubs.pivoted(),
            degree="1L",
            n_hubs=f"int({hubs.include('via')})",
            n_paths=f"IF({hubs.include('via')}, 0, via_support)",
        )
        cells = cells.select(*LINK_COLUMNS, "stars", "value")
        pages = pages.sized_for_walks()
        if named:
            profiles = profiles.join(
                ids.side(kind).selectExpr("idx AS subject", "id"), "subject"
            )
            id_bytes = ids.side(kind).selectExpr(
                "sum(n_ratings * (octet_length(id) + 7))"
            )
            pages = replace(pages, n_bytes=pages.n_bytes + (id_bytes.first()[0] or 0))
        return cls(kind, ids, hubs, cells, materialize(profiles), pages)

    def restricted_to(self, pairs: DataFrame) -> CoRatingIndex:
        """Prune a large index to the rows that `pairs` need, to avoid shuffling the rest.

        Pruning is skipped when the pairs outnumber the subjects, because they need too much of the
        index to justify a copy.
        """
        if self.pages.is_small() or pairs.count() > self.profiles.count():
            return self
        ids = IdDictionaries(
            narrowed(self.ids.users, "id", pairs.select("user_id")),
            narrowed(self.ids.businesses, "id", pairs.select("business_id")),
        )
        subjects, vias = (
            ids.side(kind).select("idx")
            for kind in (self.kind, opposite_kind(self.kind))
        )
        cells = narrowed(self.cells, "subject", subjects)
        pages = narrowed(self.pages.table, "via", cells.select("via").union(vias))
        return replace(
            self,
            ids=ids,
            cells=cells,
            profiles=(
                self.profiles
                if self.hubs
                else narrowed(self.profiles, "subject", subjects)
            ),
            pages=replace(self.pages, table=pages),
        )

    def rated_pairs(self) -> DataFrame:
        """Return the `user_idx` and `business_idx` of each distinct rated pair."""
        index_columns = (
            f"{kind}_idx" for kind in (self.kind, opposite_kind(self.kind))
        )
        return self.cells.select("subject", "via").toDF(*index_columns)

    def locate(self, pairs: DataFrame) -> DataFrame:
        """Add `subject`, `via`, `via_support` and both means, which are null for unknown ids."""
        return _rename_to_link_columns(self.ids.look_up(pairs), self.kind)

    def requests(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct subject-via links for pairs whose user and business are known."""
        return build_requests(self.locate(pairs))

    def pairs(self, shortlist: Shortlist = Shortlist()) -> DataFrame:
        """Compute the similarity of every subject with its peers, in both directions.

        Returns `subject`, `peer`, `n_common`, `weight`, `degree` and `peer_degree`, plus `id` and
        `peer_id` if the index was built with `named`.
        """
        hub_links = self.cells.filter(self.hubs.include("via"))
        return self._pairs(self.profiles, hub_links, shortlist).select(
            "subject",
            "peer",
            "n_common",
            "weight",
            "degree",
            "peer_degree",
            *self._names(*_SIDE_PREFIXES),
        )

    def needed_pairs(self, requests: DataFrame) -> DataFrame:
        """Return the distinct `pairs` that are `neighbors` in any request, without degrees.

        Pairs are deduplicated within the partition that computed them. A pair that a hub request
        produces is excluded from the non-hub results, so the union needs no further deduplication.
        """
        requested_hub_mask = expr(f"bit_or({self.hubs.bit_of('via')}) AS asked")
        query_profiles = materialize(
            requests.groupBy("subject")
            .agg(requested_hub_mask)
            .join(self.profiles, "subject")
        )
        has_requested_hub = self.hubs.peer_has_any("asked")
        id_columns = self._names(*_SIDE_PREFIXES)
        non_hub_pairs = (
            self._ordinary_neighbors(requests, query_profiles, "asked")
            .filter(f"NOT {has_requested_hub}")
            .groupBy(*COMPARED, *id_columns)
            .agg(F.max("n_common").alias("n_common"), F.max("weight").alias("weight"))
            .drop("part")
        )
        if not self.hubs:
            return non_hub_pairs
        hub_requests = requests.filter(self.hubs.include("via"))
        pairs = self._pairs(
            query_profiles.filter("asked != 0"), hub_requests, Shortlist(), ["asked"]
        )
        return non_hub_pairs.union(
            pairs.filter(has_requested_hub).select(non_hub_pairs.columns)
        )

    def neighbors(
        self,
        requests: DataFrame,
        shortlist: Shortlist = Shortlist(),
        ratio: Fraction | None = None,
    ) -> DataFrame:
        """For each request, compute the subject's similarity with the other peers of the via.

        Adds the columns of `pairs` and `peer_value`, the peer's value at the requested via. Peers
        that share no via with the subject are excluded. If `ratio` is given, peers at non-hub vias
        are also excluded when the smaller degree is less than that fraction of the larger.
        """
        non_hub_neighbors = self.ordinary_neighbors(requests, ratio)
        if not self.hubs:
            return non_hub_neighbors
        return non_hub_neighbors.unionByName(
            self.hub_neighbors(requests, shortlist).select(non_hub_neighbors.columns)
        )

    def ordinary_neighbors(
        self, requests: DataFrame, ratio: Fraction | None = None
    ) -> DataFrame:
        """Return the `neighbors` for requests whose via is not a hub."""
        return self._ordinary_neighbors(
            requests, self.profiles, "degree", ratio=ratio
        ).select(
            "subject",
            "via",
            "peer",
            "peer_value",
            "n_common",
            "weight",
            "degree",
            "peer_degree",
        )

    def ordinary_votes(self, requests: DataFrame, *carried: str) -> DataFrame:
        """Return the `ordinary_neighbors` with a non-zero weight, still partitioned by `part`.

        The `carried` columns of the request or its subject are passed through in place of the
        degrees.
        """
        neighbors = self._ordinary_neighbors(requests, self.profiles, *carried).filter(
            "weight != 0"
        )
        return neighbors.select(
            *COMPARED, "via", *carried, "peer_value", "n_common", "weight"
        )

    def hub_neighbors(
        self, requests: DataFrame, shortlist: Shortlist | None
    ) -> DataFrame:
        """Return the `neighbors` for requests whose via is a hub, with both sides' hub columns.

        Without a shortlist, peers that share only hubs with the subject are excluded.
        """
        requests = requests.filter(self.hubs.include("via"))
        requested_hub_mask = expr(f"bit_or({self.hubs.bit_of('via')}) AS asked")
        query_profiles = materialize(
            requests.groupBy("subject")
            .agg(requested_hub_mask)
            .join(self.profiles, "subject")
        )
        pairs = self._pairs(query_profiles, requests, shortlist, carried=["asked"])
        return self.hubs.unpivot_peers(pairs, mask="asked")

    def hub_members(self, condition: str = "n_hubs > 0") -> DataFrame:
        """Return the profiles matching `condition` as peers per hub `via`, with `direction`."""
        peers = self.profiles.filter(condition).selectExpr(
            *_alias_as_peer("degree", "n_hubs", *self.hubs.columns(), *self._names("")),
            f"{self.hubs.direction()} AS direction",
        )
        return self.hubs.unpivot_peers(peers)

    def _names(self, *prefixes: str) -> list[str]:
        """Return the original id columns for the given `_SIDE_PREFIXES`, if the index has them."""
        return [f"{prefix}id" for prefix in prefixes if "id" in self.profiles.columns]

    def _ordinary_neighbors(
        self,
        requests: DataFrame,
        profiles: DataFrame,
        *carried: str,
        ratio: Fraction | None = None,
    ) -> DataFrame:
        requests = requests.filter(f"NOT {self.hubs.include('via')}")
        query_profiles = materialize(
            requests.groupBy("subject")
            .agg(F.sum("via_support").alias("n_wanted"))
            .join(profiles, "subject")
            .withColumn(
                "load", expr(f"n_paths DIV {STREAMED_PAIRS_PER_ROW} + n_wanted")
            )
        )
        partitioning = PathPartitioning.of(query_profiles)
        query_profiles = self.pages.settle(query_profiles, partitioning)
        subject_columns = [*carried, *self.hubs.columns(), *self._names("")]
        if self.pages.walks_jointly():
            links = self._links(requests, query_profiles)
            candidates, paths = self.pages.joint_walk(
                links, partitioning, subject_columns, ratio
            )
        else:
            candidates = self.pages.walk(
                requests.join(query_profiles, "subject"), partitioning, *subject_columns
            )
            paths = self._paths(query_profiles, partitioning).join(
                partitioning.hashed(candidates), COMPARED, "left_semi"
            )
        if ratio:
            candidates = candidates.filter(
                degree_within_ratio_expr(ratio, "degree", "degree", "peer_degree")
            )
        path_sums = paths.groupBy(*COMPARED).agg(*_path_aggregates())
        candidate_sums = candidates.join(
            partitioning.hashed(path_sums), COMPARED, "left" if self.hubs else "inner"
        )
        return self._with_weight(candidate_sums)

    def _links(self, requests: DataFrame, query_profiles: DataFrame) -> DataFrame:
        """Union the query subjects' requests with their non-hub ratings, which have `stars`."""
        non_hub_ratings = self.cells.filter(f"NOT {self.hubs.include('via')}").select(
            *LINK_COLUMNS, "stars"
        )
        links = non_hub_ratings.unionByName(
            requests.select(LINK_COLUMNS), allowMissingColumns=True
        )
        means = self.ids.side(self.kind).selectExpr(
            "idx AS subject", "mean_stars AS mean"
        )
        return links.join(materialize(query_profiles.join(means, "subject")), "subject")

    def _pairs(
        self,
        query_profiles: DataFrame,
        hub_links: DataFrame,
        shortlist: Shortlist | None,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        query_profiles = query_profiles.withColumn("load", col("n_paths"))
        partitioning = PathPartitioning.of(query_profiles)
        subject_columns = [*carried, "degree", *self.hubs.columns()]
        partitioned_profiles = self.pages.settle(query_profiles, partitioning)
        passthrough_columns = [
            *subject_columns,
            "peer_degree",
            *self.hubs.columns("peer_"),
        ]
        passthrough_aggs = [
            expr(f"max({name}) AS {name}") for name in passthrough_columns
        ]

        def build_paths(condition: str) -> DataFrame:
            return self._paths(
                partitioned_profiles.filter(condition),
                partitioning,
                *subject_columns,
                *self._names(""),
            )

        def compute_weights(paths: DataFrame, group_keys: list[str]) -> DataFrame:
            path_sums = paths.groupBy(*group_keys, *self._names(*_SIDE_PREFIXES)).agg(
                *passthrough_aggs, *_path_aggregates()
            )
            return self._with_weight(path_sums.drop("part"))

        is_eligible = (
            self.hubs and shortlist and f"n_hubs > 0 AND ({shortlist.eligible})"
        )
        if not is_eligible or query_profiles.filter(is_eligible).isEmpty():
            return compute_weights(build_paths("true"), COMPARED)
        links = hub_links.select("subject", "via").join(
            query_profiles.filter(is_eligible), "subject"
        )
        shortlist_pairs = shortlist.pair_up(
            self.hubs, links, self.hub_members(is_eligible)
        )
        # Only subjects eligible for a shortlist need a shuffle to merge it with their paths.
        merged_paths = build_paths(is_eligible).unionByName(
            shortlist_pairs, allowMissingColumns=True
        )
        ineligible_paths = build_paths(f"NOT ({is_eligible})")
        return compute_weights(merged_paths, COMPARED[1:]).union(
            compute_weights(ineligible_paths, COMPARED)
        )

    def _with_weight(self, path_sums: DataFrame) -> DataFrame:
        """Add the hub contributions to the path sums and compute the cosine as `weight`."""
        total_sums = {
            name: expr(f"coalesce({name}, 0) + {self.hubs.shared_sum(term)}")
            for name, term in _SUM_TEMPLATES.items()
        }
        return (
            path_sums.withColumns(total_sums)
            .filter("n_common > 0")
            .withColumn("weight", cosine("dot", "squares", "peer_squares"))
        )

    def _paths(
        self, query_profiles: DataFrame, partitioning: PathPartitioning, *carried: str
    ) -> DataFrame:
        """Return one row per query subject, peer and non-hub via, with `value` and `peer_value`."""
        cells = self.cells.filter(f"NOT {self.hubs.include('via')}").join(
            query_profiles, "subject"
        )
        links = self.pages.lightened(cells, "value", *carried)
        return self.pages.walk(links, partitioning, "value", *carried)


def build_requests(indexed_pairs: DataFrame) -> DataFrame:
    """Build `CoRatingIndex.requests` from the output of `CoRatingIndex.locate`."""
    return materialize(indexed_pairs.select(LINK_COLUMNS).dropna().distinct())


def _rename_to_link_columns(indexed_pairs: DataFrame, kind: str) -> DataFrame:
    via_kind = opposite_kind(kind)
    source_columns = (f"{kind}_idx", f"{via_kind}_idx", f"{via_kind}_support")
    return indexed_pairs.withColumnsRenamed(dict(zip(source_columns, LINK_COLUMNS)))


def _page_community_expr() -> str:
    """Return SQL for a page's candidate `community`: that of its highest-degree eligible peer."""
    initial_community = f"(peer, n) -> IF(n <= {MAX_VOTER_LINKS}, {initial_community_expr('peer', 'n')}, NULL)"
    top_community = f"array_max(zip_with(peers, peer_degrees, {initial_community}))"
    return f"IF(via_support <= {MAX_VOTER_LINKS}, {top_community}, NULL) AS community"


def _path_aggregates() -> list[Column]:
    """Return the aggregates that sum `_SUM_TEMPLATES` over paths.

    Shortlist rows are identified by a null `part`, so counts need not read the value columns.
    """
    terms = {
        name: term.format(own="value", peer="peer_value")
        for name, term in _SUM_TEMPLATES.items()
    }
    return [
        expr(f"sum(IF(part IS NULL, 0, {term})) AS {name}")
        for name, term in terms.items()
    ]


def _alias_as_peer(*columns: str) -> list[str]:
    return ["subject AS peer", *(f"{name} AS peer_{name}" for name in columns)]
