"""Save and load neighbourhood models for scoring in a later run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.operators.collaborative import compute_all_weights
from cofilter.operators.corating import CoRatingIndex
from cofilter.operators.hubs import HubColumns
from cofilter.operators.ids import IdDictionaries
from cofilter.operators.paths import PeerPages
from cofilter.sources.versions import VersionedFolder


def save_index(index: CoRatingIndex, path: str) -> None:
    """Publish an index. Its size is linear in the ratings; the full weight table is quadratic."""
    VersionedFolder(index.cells.sparkSession, path).publish(
        {
            "users": index.ids.users,
            "businesses": index.ids.businesses,
            "cells": index.cells,
            "profiles": index.profiles,
            "pages": index.pages.table,
        },
        {
            "kind": index.kind,
            "hubs": index.hubs.keys,
            "page_bytes": index.pages.n_bytes,
        },
    )


def load_index(spark: SparkSession, path: str) -> CoRatingIndex:
    """Load the latest index published by `save_index`."""
    tables, metadata = VersionedFolder(spark, path).fetch()
    if "community" not in tables["profiles"].columns:
        tables["profiles"] = tables["profiles"].selectExpr(
            "*", "bigint(NULL) AS community"
        )
    return CoRatingIndex(
        kind=metadata["kind"],
        ids=IdDictionaries(tables["users"], tables["businesses"]),
        hubs=HubColumns(tuple(metadata["hubs"])),
        cells=tables["cells"],
        profiles=tables["profiles"],
        pages=PeerPages(tables["pages"], metadata["page_bytes"]),
    )


def save_weights(index: CoRatingIndex, path: str) -> DataFrame:
    """Publish `weights` and `means` so that scoring needs only lookups, and return the weights."""
    folder = VersionedFolder(index.cells.sparkSession, path)
    means = index.ids.side(index.kind).selectExpr(
        f"id AS {index.kind}_id", "mean_stars"
    )
    version = folder.publish(
        {"weights": compute_all_weights(index), "means": means}, {"kind": index.kind}
    )
    return folder.fetch(version)[0]["weights"]
