"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *names: str) -> str:
    """Join `names` onto `base_path`, which may be a URI."""
    return "/".join([base_path.rstrip("/"), *names])


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists as a file or directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def all_names_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether every entry name in an existing directory matches a glob pattern."""
    fs, hadoop_path = locate(spark, directory)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path)) == len(
        fs.listStatus(hadoop_path, glob_filter)
    )


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = locate(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in an existing directory."""
    fs, hadoop_path = locate(spark, directory)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def resolve_single_path(spark: SparkSession, pattern: str) -> str:
    """Resolve a glob pattern that must match exactly one path."""
    fs, hadoop_path = locate(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    if len(matches) != 1:
        raise FileNotFoundError(
            f"Expected one match for {pattern}, but found {len(matches)}"
        )
    return matches[0].getPath().toString()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Atomically create a small JSON document, so readers never see a partial write."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, indent=2).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
