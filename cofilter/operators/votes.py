"""Aggregate neighbours' weighted votes, including the many that share only hubs with a subject.

The weight of a hub-only neighbour is the cosine similarity over the hubs that the two *share*.
Both sides are therefore grouped by those hubs, and by their direction projected onto them:

* with one shared hub there are three directions, so all its voters reduce to three groups;
* with two, a direction is an angle, and all voters are aggregated in a single angular sweep;
* with three or more, the distinct directions are compared pairwise in a tiled join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, expr

from cofilter.functions.scores import NOISE
from cofilter.operators.hubs import HubColumns
from cofilter.operators.reports import union_tables
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize
from cofilter.runtime.session import run_concurrently

TALLY = ["pull", "mass", "n_neighbors"]

# The angular sweep is partitioned into this many sectors, so tasks can sum them independently.
N_SECTORS = 4096

# Grouping key for a hub's voters: the hub, the voters' hub mask, and the hubs a subject shares.
POLL = ["via", "peer_mask", "shared"]
_SUMS = ["x_pull", "y_pull", "x_mass", "y_mass", "n_voters"]


def vote_exprs(weight: str, value: str = "peer_value", voters: str = "1L") -> list[str]:
    """Return the `TALLY` terms for `voters` equal-weight neighbours whose values sum to `value`."""
    return [
        f"{weight} * {value}",
        f"abs({weight}) * {voters}",
        f"IF({weight} != 0, {voters}, 0)",
    ]


def sum_votes(
    rows: DataFrame, keys: Sequence[str], terms: Sequence[str] = TALLY
) -> DataFrame:
    """Sum one SQL term per `TALLY` column, grouped by `keys`, and materialize the result."""
    sums = (expr(f"sum({term}) AS {name}") for term, name in zip(terms, TALLY))
    return materialize(rows.groupBy(*keys).agg(*sums))


def aggregate_votes_by_direction(
    hubs: HubColumns, queries: DataFrame, voters: DataFrame
) -> DataFrame:
    """Aggregate all of a hub's votes for each distinct `via` and `direction` in `queries`.

    `voters` is materialized and has `via`, `direction`, `n_voters` and the summed `peer_value`.
    """
    if len(hubs) == 1:
        return _one_by_one(hubs, queries, voters, ["via"])

    queries = materialize(
        queries.selectExpr("*", f"{hubs.mask_of_direction()} AS mask")
    )
    voters = voters.selectExpr("*", f"{hubs.mask_of_direction()} AS peer_mask")
    overlaps = find_shared_hubs(queries, voters)

    def project_queries() -> DataFrame:
        matched_queries = tiled_join(queries, overlaps, ["via", "mask"]).selectExpr(
            "*", "direction AS asker"
        )
        return materialize(project_onto_shared_hubs(hubs, matched_queries))

    def group_voters() -> DataFrame:
        matched_voters = tiled_join(
            voters, overlaps.select(*POLL).distinct(), ["via", "peer_mask"]
        )
        sums = (F.sum(name).alias(name) for name in ("n_voters", "peer_value"))
        return materialize(
            project_onto_shared_hubs(hubs, matched_voters)
            .groupBy(*POLL, "direction")
            .agg(*sums)
        )

    projected_queries, voter_groups = run_concurrently(
        queries.sparkSession, project_queries, group_voters
    )
    distinct_queries = materialize(
        projected_queries.select(*POLL, "direction").distinct()
    )
    shares_two_hubs = expr("bit_count(shared) = 2")
    partial_sums = run_concurrently(
        queries.sparkSession,
        partial(
            _aggregate_by_angular_sweep,
            distinct_queries.filter(shares_two_hubs),
            voter_groups.filter(shares_two_hubs),
        ),
        partial(
            _one_by_one,
            hubs,
            distinct_queries.filter(~shares_two_hubs),
            voter_groups.filter(~shares_two_hubs),
            POLL,
        ),
    )
    query_votes = tiled_join(
        projected_queries, union_tables(partial_sums), [*POLL, "direction"]
    )
    return sum_votes(query_votes, ["via", "asker"]).withColumnRenamed(
        "asker", "direction"
    )


def find_shared_hubs(queries: DataFrame, voters: DataFrame) -> DataFrame:
    """Pair each `via`'s query `mask` and voter `peer_mask` values that overlap, as `shared`."""
    masks = queries.select("via", "mask").distinct()
    return materialize(
        tiled_join(masks, voters.select("via", "peer_mask").distinct(), ["via"])
        .withColumn("shared", expr("mask & peer_mask"))
        .filter("shared != 0")
    )


def project_onto_shared_hubs(hubs: HubColumns, rows: DataFrame) -> DataFrame:
    """Replace `direction` with its projection onto the hubs in the `shared` bitmask."""
    projected = rows.selectExpr("*", *hubs.from_direction(mask="shared"))
    return projected.withColumn("direction", expr(hubs.direction())).select(
        rows.columns
    )


def _one_by_one(
    hubs: HubColumns, queries: DataFrame, voters: DataFrame, join_keys: list[str]
) -> DataFrame:
    peers = voters.selectExpr(
        *join_keys, "n_voters", "peer_value", *hubs.from_direction("peer_")
    )
    weighted_votes = (
        tiled_join(queries, peers, join_keys)
        .selectExpr("*", *hubs.from_direction())
        .withColumn("weight", hubs.weight())
    )
    return sum_votes(
        weighted_votes,
        [*join_keys, "direction"],
        vote_exprs("weight", voters="n_voters"),
    )


def _aggregate_by_angular_sweep(queries: DataFrame, voters: DataFrame) -> DataFrame:
    """Aggregate votes for two-hub directions using running sums around the unit circle.

    Negating both a voter's direction and its value leaves its vote unchanged, so each voter is
    placed on the circle twice, at opposite points. The semicircle centred on a query then contains
    each voter once with a positive weight, and the sum of those weights is a single dot product.
    The semicircle's endpoints correspond to a weight of zero.
    """
    voters = _add_unit_vector(voters).selectExpr("*", "explode(array(1, -1)) AS side")
    voter_events = voters.selectExpr(
        *POLL,
        "atan2(side * y, side * x) AS angle",
        "x * peer_value AS x_pull",
        "y * peer_value AS y_pull",
        "side * x * n_voters AS x_mass",
        "side * y * n_voters AS y_mass",
        "n_voters",
    )
    # Queries with x < 0 use the opposite semicircle, so the angle range does not wrap around.
    endpoints = _add_unit_vector(queries).selectExpr(
        "*", "explode(array(1, -1)) AS side"
    )
    endpoints = endpoints.withColumn(
        "angle",
        expr(f"atan2(IF(x < 0, -y, y), abs(x)) + side * {math.pi / 2 - NOISE}D"),
    )
    running_sums = _add_running_sums(
        endpoints.unionByName(voter_events, allowMissingColumns=True)
    )
    terms = [
        "side * (x * x_pull + y * y_pull)",
        "side * (x * x_mass + y * y_mass) * IF(x < 0, -1, 1)",
        "side * n_voters",
    ]
    return sum_votes(
        running_sums.filter("direction IS NOT NULL"), [*POLL, "direction"], terms
    )


def _add_unit_vector(rows: DataFrame) -> DataFrame:
    """Add the unit vector (`x`, `y`) of a two-hub direction, dropping rows with a zero vector."""
    return (
        rows.withColumn("point", array_compact("direction"))
        .withColumn("length", expr("hypot(get(point, 0), get(point, 1))"))
        .filter("length > 0")
        .selectExpr(*rows.columns, "point[0] / length AS x", "point[1] / length AS y")
    )


def _add_running_sums(rows: DataFrame) -> DataFrame:
    """Replace the `_SUMS` columns with their running sums by `angle` within each `POLL` group."""
    sector_keys = [*POLL, "sector"]
    rows = rows.fillna(0, _SUMS).selectExpr(
        "*", f"floor(angle / pi() / 2 * {N_SECTORS}) AS sector"
    )
    sector_window = Window.partitionBy(*POLL).orderBy("sector")
    preceding_sectors = sector_window.rowsBetween(Window.unboundedPreceding, -1)
    sector_offsets = rows.groupBy(*sector_keys).agg(
        *(
            F.sum(F.sum(name)).over(preceding_sectors).alias(f"{name}_before")
            for name in _SUMS
        )
    )
    angle_window = Window.partitionBy(*sector_keys).orderBy("angle")
    return rows.join(sector_offsets, sector_keys).withColumns(
        {
            name: F.sum(name).over(angle_window) + expr(f"coalesce({name}_before, 0)")
            for name in _SUMS
        }
    )
