"""Versioned directories with atomic commits, used for models and stored tables.

Each version's data is staged in a new subdirectory, then committed by writing a small numbered
manifest that references it. If a job fails midway, the previous version stays current. Files are
immutable, a job can only delete subdirectories that it wrote, and concurrent writers are not
supported.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cofilter.runtime import files
from cofilter.runtime.session import run_concurrently


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned directory at `path`, with versions numbered from 1."""

    spark: SparkSession
    path: str
    _staged: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Read the manifest of a version (default: the latest)."""
        version = version or self.latest()
        if not files.exists(self.spark, self._record_path(version)):
            raise FileNotFoundError(f"{self.path} has no version {version or 'yet'}")
        return files.read_json(self.spark, self._record_path(version))

    def stage(
        self, df: DataFrame, prefix: str, partition_by: list[str] | None = None
    ) -> str:
        """Write `df` to a new, uncommitted subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        df.write.parquet(files.join_path(self.path, name), partitionBy=partition_by)
        self._staged.add(name)
        return name

    def retire(self, in_use: Collection[str]) -> None:
        """Delete the subdirectories staged by this instance that are not in `in_use`."""
        for name in self._staged.difference(in_use):
            self.withdraw(name)

    def withdraw(self, name: str) -> None:
        """Delete a subdirectory staged by this instance; raise `KeyError` for any other name."""
        self._staged.remove(name)
        fs, hadoop_path = files.locate(self.spark, files.join_path(self.path, name))
        fs.delete(hadoop_path, True)

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Atomically write the manifest that makes `version` current."""
        files.write_json_atomic(self.spark, self._record_path(version), manifest)

    def publish(self, tables: Mapping[str, DataFrame], metadata: dict[str, Any]) -> int:
        """Write named tables and their metadata as the next version, and return its number."""
        version = self.latest() + 1
        steps = (partial(self.stage, df, name) for name, df in tables.items())
        staged_tables = {
            name: {"folder": subdir, "schema": df.schema.toDDL()}
            for (name, df), subdir in zip(
                tables.items(), run_concurrently(self.spark, *steps)
            )
        }
        self.commit(version, {"tables": staged_tables, "facts": metadata})
        return version

    def fetch(
        self, version: int | None = None
    ) -> tuple[dict[str, DataFrame], dict[str, Any]]:
        """Return the tables and metadata written by `publish`."""
        manifest = self.record(version)
        tables = {
            name: self.read(entry["folder"], entry["schema"])
            for name, entry in manifest["tables"].items()
        }
        return tables, manifest["facts"]

    def read(self, subdir: str, schema: str) -> DataFrame:
        """Read a staged subdirectory."""
        return self.spark.read.schema(schema).parquet(
            files.join_path(self.path, subdir)
        )

    def _record_path(self, version: int) -> str:
        return files.join_path(self.path, "_versions", f"{version:010d}.json")
