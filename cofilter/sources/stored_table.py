"""A merge-on-read Parquet table whose upsert and delete cost scales with the changed rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from cofilter.operators.reports import union_tables
from cofilter.runtime import files
from cofilter.sources.buckets import (
    FOLDERS,
    BucketLookup,
    choose_bucket_count,
    assign_buckets,
)
from cofilter.sources.versions import VersionedFolder

# Compact the newest parts once a table has more than this many.
MAX_PARTS = 16
KEEP_VERSIONS = 100


class TablePart(NamedTuple):
    """A data subdirectory: either unbucketed, or one copy per lookup column in `n_buckets` buckets."""

    name: str
    n_buckets: int = 1
    lookups: Sequence[str] = ()


class StoredTable:
    """A table with one row per key, stored as a base plus deltas that are merged on read.

    Each change is committed atomically as a new version.

    Args:
        schema: the table schema, as a DDL string.
        keys: the primary key columns. If empty, the table is append-only.
        merge: maps each cumulative column to the SQL aggregate that combines its changes. All other
            columns take their latest value.
        keep_versions: the number of recent versions to retain. Parts written by this instance that
            no retained version references are deleted. If None, nothing is deleted.
        lookups: the columns used for point lookups. All but the smallest parts are stored as one
            bucketed copy per lookup column (see `cofilter.sources.buckets`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
        keep_versions: int | None = KEEP_VERSIONS,
        lookups: Sequence[str] = (),
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = f"{schema}, _deleted boolean"
        self._fields = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._merge = dict(merge or {})
        self._recent_parts: deque[list[str]] = deque(maxlen=keep_versions or 0)
        self._lookups = list(lookups)
        # Parts are immutable, so cache their DataFrames to avoid listing their buckets again.
        self._open = lru_cache(2 * MAX_PARTS * (len(lookups) + 1))(self._folder.read)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return self._folder.latest()

    def superseded_parts(self) -> list[str]:
        """List the part paths not referenced by the latest version, including from earlier runs."""
        spark = self._folder.spark
        path = self._folder.path
        unreferenced = set(files.list_names(spark, path)).difference(
            p.name for p in self._state()[1]
        )
        return sorted(
            files.join_path(path, name)
            for name in unreferenced
            if not name.startswith("_")
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned DataFrame.

        If `among`, a materialized DataFrame of keys, is given, only matching rows are merged. If it
        contains one of the `lookups` columns, only the matching buckets are scanned.
        """
        _, parts, _ = self._state()
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._fields
            )
            return self._folder.spark.range(0).select(*null_columns)
        return self._merged(parts, among).filter("NOT _deleted").drop("_deleted")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        version, _, last_batch_id = self._state()
        self._commit(
            version + 1, [self._staged(self._conformed(rows), "base")], last_batch_id
        )

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, delete: str = "false"
    ) -> None:
        """Upsert `rows` (unique by key), deleting the keys of rows that match the `delete` predicate.

        Streaming jobs pass their `batch_id`, which is committed with the change. This makes the
        write idempotent: a batch replayed after a failure is detected and skipped.
        """
        version, parts, last_batch_id = self._state()
        if batch_id is not None and batch_id <= last_batch_id:
            return
        parts = [*parts, self._staged(self._conformed(rows, delete), "change")]
        if len(parts) > MAX_PARTS:
            parts = self._compacted(parts)
        self._commit(
            version + 1, parts, last_batch_id if batch_id is None else batch_id
        )

    def _staged(self, rows: DataFrame, prefix: str) -> TablePart:
        """Stage a part, then rewrite it in buckets if it has lookups and is large enough on disk."""
        unbucketed_part = TablePart(self._folder.stage(rows, prefix))
        if (
            not self._lookups
            or (n_buckets := choose_bucket_count(self._size(unbucketed_part))) == 1
        ):
            return unbucketed_part
        bucketed_df = assign_buckets(
            self._rows(unbucketed_part), self._lookups, n_buckets
        )
        name = self._folder.stage(bucketed_df, prefix, FOLDERS)
        self._folder.withdraw(unbucketed_part.name)
        return TablePart(name, n_buckets, self._lookups)

    def _size(self, part: TablePart) -> int:
        n_bytes = files.get_folder_size(
            self._folder.spark, files.join_path(self._folder.path, part.name)
        )
        return n_bytes // max(len(part.lookups), 1)

    def _compacted(self, parts: list[TablePart]) -> list[TablePart]:
        """Compact the newest parts, stopping at a part larger than all newer parts combined.

        The base is therefore only rewritten once the deltas have grown to its size.
        """
        sizes = list(map(self._size, parts))
        start = len(parts) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged_df = self._merged(parts[start:])
        if start:
            return [*parts[:start], self._staged(merged_df, "change")]
        return [self._staged(merged_df.filter("NOT _deleted"), "base")]

    def _commit(self, version: int, parts: list[TablePart], batch_id: int) -> None:
        part_names = [part.name for part in parts]
        bucket_specs = {
            part.name: [part.n_buckets, part.lookups] for part in parts if part.lookups
        }
        self._folder.commit(
            version,
            {"parts": part_names, "buckets": bucket_specs, "batch_id": batch_id},
        )
        self._recent_parts.append(part_names)
        if self._recent_parts:
            self._folder.retire(in_use=set().union(*self._recent_parts))

    def _state(self) -> tuple[int, list[TablePart], int]:
        version = self._folder.latest()
        if not version:
            return 0, [], -1
        manifest = self._folder.record(version)
        parts = [
            TablePart(name, *manifest.get("buckets", {}).get(name, ()))
            for name in manifest["parts"]
        ]
        return version, parts, manifest["batch_id"]

    def _conformed(self, rows: DataFrame, delete: str = "false") -> DataFrame:
        columns = (col(field.name).cast(field.dataType) for field in self._fields)
        return rows.select(*columns, expr(f"({delete}) IS TRUE AS _deleted"))

    def _rows(self, part: TablePart, lookup: BucketLookup | None = None) -> DataFrame:
        if not part.lookups:
            return self._open(part.name, self._schema)
        can_prune = lookup is not None and lookup.column in part.lookups
        column = lookup.column if can_prune else part.lookups[0]
        bucketed_df = self._open(
            files.join_path(part.name, f"_lookup={column}"), self._schema
        )
        return (
            lookup.prune(bucketed_df, part.n_buckets) if can_prune else bucketed_df
        ).drop("_bucket")

    def _merged(
        self, parts: list[TablePart], among: DataFrame | None = None
    ) -> DataFrame:
        largest_part = max(parts, key=lambda part: part.n_buckets)
        lookup_columns = [
            name
            for name in largest_part.lookups
            if among is not None and name in among.columns
        ]
        lookup = (
            BucketLookup.of(among, lookup_columns[0], largest_part.n_buckets)
            if lookup_columns
            else None
        )
        part_dfs = [self._rows(part, lookup) for part in parts]
        if among is not None:
            part_dfs = [
                df.join(among, among.columns, "semi").to(df.schema) for df in part_dfs
            ]
        merged_df = union_tables(part_dfs)
        if len(part_dfs) > 1 and self._keys:
            value_columns = (
                name for name in merged_df.columns if name not in self._keys
            )
            merge_exprs = (
                expr(self._merge.get(name, f"max_by({name}, _age)")).alias(name)
                for name in value_columns
            )
            sequenced_df = union_tables(
                df.withColumn("_age", lit(i)) for i, df in enumerate(part_dfs)
            )
            merged_df = (
                sequenced_df.groupBy(*self._keys)
                .agg(*merge_exprs)
                .select(merged_df.columns)
            )
        return merged_df
