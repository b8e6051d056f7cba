"""Build co-rating index entries from valid ratings, with one shuffle per kind of id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
)

from cofilter.functions.ratings import opposite_kind
from cofilter.functions.scores import zero_if_negligible
from cofilter.operators.hubs import HubColumns
from cofilter.operators.ids import IdDictionaries

# Ids with more ratings than this are sharded. There is at most one such id per SHARD_RATINGS
# ratings, so they are few enough to broadcast.
SHARD_RATINGS = 100_000


def build_page_entries(
    rows: DataFrame, ids: IdDictionaries, kind: str, hubs: HubColumns
) -> DataFrame:
    """Return one row per rated pair: `via`, `via_support`, and the id of `kind` as `peer`.

    Each row also has the latest `peer_rating`, its mean-centered `peer_value`, and the peer's degree
    and hub columns. `peer_id` is the peer's `name` in the shortened `ids`. The last join is on
    `via_key`, so callers can reuse its partitioning.
    """
    peer_id_col = f"{kind}_id"
    via_id_col = f"{opposite_kind(kind)}_id"
    peers = ids.side(kind).selectExpr(
        f"id AS {peer_id_col}",
        "idx AS peer",
        "name AS peer_id",
        "mean_stars",
        f"ceil(n_ratings / {SHARD_RATINGS}) AS shards",
    )
    vias = ids.side(opposite_kind(kind)).selectExpr(
        f"id AS {via_id_col}", "idx AS via", "n_ratings AS via_support"
    )
    hub_ids = vias.filter(hubs.include("via")).selectExpr(via_id_col, "via AS hub")
    peer_aggs = {"degree": count("*")} | {
        name: F.max(expr(f"IF(hub = {key}, stars, NULL)"))
        for key, name in zip(hubs.keys, hubs.columns())
    }

    def deduplicate_and_tag_hubs(ratings: DataFrame) -> DataFrame:
        latest = ratings.groupBy(peer_id_col, "shard", via_id_col).agg(
            max_by("stars", "seq").alias("stars")
        )
        return latest.join(broadcast(hub_ids), via_id_col, "left")

    shard_keys = [peer_id_col, "shard"]
    sharded_peers = peers.filter("shards > 1").select(peer_id_col, "shards")
    rows = rows.join(broadcast(sharded_peers), peer_id_col, "left")
    rows = rows.withColumn(
        "shard", expr(f"pmod(xxhash64({via_id_col}), coalesce(shards, 1))")
    )
    totals_struct = struct(*(agg.alias(name) for name, agg in peer_aggs.items())).alias(
        "totals"
    )
    sharded_totals = (
        deduplicate_and_tag_hubs(rows.filter("shards > 1"))
        .groupBy(peer_id_col)
        .agg(totals_struct)
    )
    window = Window.partitionBy(*shard_keys)
    enriched_ratings = (
        deduplicate_and_tag_hubs(rows.repartition(*shard_keys))
        .withColumns({name: agg.over(window) for name, agg in peer_aggs.items()})
        .join(
            peers.withColumn("shard", expr("explode(sequence(0L, shards - 1))")),
            shard_keys,
        )
        .join(broadcast(sharded_totals), peer_id_col, "left")
        .withColumns({name: coalesce(f"totals.{name}", name) for name in peer_aggs})
    )
    entries = enriched_ratings.select(
        via_id_col,
        "peer",
        "peer_id",
        _centered_rating("stars").alias("peer_value"),
        col("degree").alias("peer_degree"),
        *(_centered_rating(name).alias(f"peer_{name}") for name in hubs.columns()),
        col("stars").alias("peer_rating"),
    )
    return entries.join(vias, via_id_col).withColumnRenamed(via_id_col, "via_key")


def entry_shard() -> Column:
    """Return an entry's shard number. Only high-degree peers have more than one shard."""
    return expr(f"pmod(xxhash64(via), ceil(peer_degree / {SHARD_RATINGS}))")


def _centered_rating(stars: str) -> Column:
    """Return the mean-centered rating, or null if there is no rating."""
    return when(isnotnull(stars), zero_if_negligible(f"{stars} - mean_stars"))
