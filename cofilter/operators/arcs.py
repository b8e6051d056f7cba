"""Nearest-neighbour candidate search among peers that share only hubs with a subject.

With several hubs, nearly every id has a unique direction. Peers are therefore grouped by the hubs
that they *share* with a subject, as in `cofilter.operators.votes`. Over one or two hubs, a
direction is a point on a circle, and the weight decreases with the angle between two points.

The circle is recursively bisected into *arcs*. Each subject finds the narrowest enclosing arc with
enough peers, and is joined only to peers within that arc's width of it. Peers that share three or
more hubs all map to a single sector, so they are still compared direction by direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, collect_list, expr

from cofilter.operators.hubs import HubColumns
from cofilter.operators.ordering import add_group_position
from cofilter.operators.tiling import tiled_join
from cofilter.operators.votes import POLL, project_onto_shared_hubs, find_shared_hubs
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

# The circle has 2 ** SECTOR_BITS sectors. Each additional sector of angle lowers a weight by at
# least 1e-8, so rounding to `RANKING_DECIMALS` cannot turn that difference into a tie.
SECTOR_BITS = 16

# Peers are grouped by their own set of hubs and by the subset that they share with the subject.
_GROUP_KEYS = ["peer_mask", "shared"]
_SECTOR_KEYS = [*_GROUP_KEYS, "sector"]
_RESOLUTION_KEYS = [*_GROUP_KEYS, "arc_bits", "depth_bits"]


def find_nearest_candidates(
    hubs: HubColumns, requests: DataFrame, members: DataFrame, min_shared: int
) -> DataFrame:
    """Pair each `subject` with every `peer` that at most `depth` others are guaranteed to outrank.

    Both inputs have one row per hub `via` that the id requests or belongs to, with its
    `direction`. Pairs that share fewer than `min_shared` hubs, or have no positive weight, may be
    omitted. Returns one row per pair, with the request's `own` and the member's `other` struct.
    """
    requests = materialize(
        requests.selectExpr("*", f"{hubs.mask_of_direction()} AS mask")
    )
    members = members.selectExpr("*", f"{hubs.mask_of_direction()} AS peer_mask")
    overlaps = find_shared_hubs(requests, members).filter(
        f"bit_count(shared) >= {min_shared}"
    )

    def build_queries() -> DataFrame:
        joined = tiled_join(requests, overlaps, ["via", "mask"]).drop("via", "mask")
        return materialize(
            _assign_sectors(hubs, joined.dropDuplicates(["subject", "peer_mask"]))
        )

    def rank_peers() -> DataFrame:
        joined = tiled_join(
            members, overlaps.select(POLL).distinct(), ["via", "peer_mask"]
        )
        with_sectors = _assign_sectors(
            hubs, joined.drop("via").dropDuplicates(["peer", "shared"])
        )
        ranked = add_group_position(
            materialize(with_sectors), [*_GROUP_KEYS, "direction"], ["peer"]
        )
        return materialize(ranked.select(*_SECTOR_KEYS, "position", "other"))

    queries, peers = run_concurrently(requests.sparkSession, build_queries, rank_peers)
    search_arcs = materialize(_explode_search_arcs(queries, peers))
    candidates = (
        tiled_join(peers, search_arcs.select(_RESOLUTION_KEYS).distinct(), _GROUP_KEYS)
        .filter("shiftright(position, depth_bits) = 0")
        .selectExpr(*_RESOLUTION_KEYS, "shiftright(sector, arc_bits) AS arc", "other")
    )
    return tiled_join(
        search_arcs, materialize(candidates), [*_RESOLUTION_KEYS, "arc"]
    ).select("own", "other")


def _assign_sectors(hubs: HubColumns, df: DataFrame) -> DataFrame:
    """Add each direction's `sector` over the shared hubs. Drop zero vectors, which match nothing."""
    angle_in_turns = "atan2(coalesce(get(point, 1), 0), point[0]) / 2 / pi()"
    sector = f"pmod(floor({angle_in_turns} * {2**SECTOR_BITS}), {2**SECTOR_BITS})"
    return (
        project_onto_shared_hubs(hubs, df)
        .withColumn("point", array_compact("direction"))
        .filter("exists(point, value -> value != 0)")
        .selectExpr(*df.columns, f"IF(size(point) > 2, 0, {sector}) AS sector")
    )


def _explode_search_arcs(queries: DataFrame, peers: DataFrame) -> DataFrame:
    """Explode each query into one row per `arc` of `2 ** arc_bits` sectors that it must search."""

    def explode_resolutions(sectors: DataFrame) -> DataFrame:
        exploded = sectors.selectExpr(
            "*", f"explode(sequence(0, {SECTOR_BITS})) AS arc_bits"
        )
        return exploded.withColumn("arc", expr("shiftright(sector, arc_bits)"))

    arc_keys = [*_GROUP_KEYS, "arc_bits", "arc"]
    arc_sizes = (
        explode_resolutions(peers.groupBy(_SECTOR_KEYS).count())
        .groupBy(arc_keys)
        .agg(F.sum("count").alias("n"))
    )
    enclosing_arcs = explode_resolutions(queries.select(_SECTOR_KEYS).distinct()).join(
        arc_sizes, arc_keys
    )
    sizes_by_sector = materialize(
        enclosing_arcs.groupBy(_SECTOR_KEYS).agg(collect_list("n").alias("sizes"))
    )

    n_sufficient = "greatest(size(filter(sizes, n -> n > depth)), 1)"
    radius = "(shiftleft(1, arc_bits) + 1)"
    first_arc, last_arc = (
        f"shiftright(sector {sign} {radius}, arc_bits)" for sign in "-+"
    )
    wrap_around = f"arc -> pmod(arc, shiftright({2**SECTOR_BITS}, arc_bits))"
    arcs = f"explode(array_distinct(transform(sequence({first_arc}, {last_arc}), {wrap_around})))"
    return (
        tiled_join(queries, sizes_by_sector, _SECTOR_KEYS)
        .withColumn("arc_bits", expr(f"{SECTOR_BITS + 1} - {n_sufficient}"))
        .withColumn("depth_bits", expr("length(bin(depth))"))
        .selectExpr(*_RESOLUTION_KEYS, f"{arcs} AS arc", "own")
    )
