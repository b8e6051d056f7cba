"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

Jobs write every intermediate result that they use twice, or look rows up in, as a Parquet table:

* it outlives a lost executor, and cuts the lineage of iterative jobs;
* Spark plans the next join from its measured size, and so broadcasts it only while it is small;
* beyond that size both sides of the join are plain shuffles, which is the shape in which adaptive
  execution splits a hot key over many tasks.

The tables are removed at the end of their `scratch_scope`, or else when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from cofilter.runtime import files
from cofilter.runtime.session import is_local, releasing_shuffles

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_OPTIONS = {
    # Disable dictionary encoding so the on-disk size stays close to the in-memory size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_COMPACT_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_scratch_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cofilter-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return _unique_path(_current_scope.get() or shared_folder(spark), prefix)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write `rows` to a scratch table and read it back in `spark` (default: the same session).

    A `compact` table is much smaller on disk than in memory, so use it for scans, not joins.
    """
    spark = spark or rows.sparkSession
    return _stored(rows, spark, _new_table_path(spark), compact)


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops that deletes the previous table after each write.

    The final table is deleted on exit.
    """
    table_paths: list[str] = []

    def delete_old_tables(n_to_keep: int) -> None:
        while len(table_paths) > n_to_keep:
            fs, hadoop_path = files.locate(spark, table_paths.pop(0))
            fs.delete(hadoop_path, True)

    def materialize_next(rows: DataFrame) -> DataFrame:
        table_paths.append(_new_table_path(spark))
        materialized_df = _stored(rows, spark, table_paths[-1])
        delete_old_tables(1)
        return materialized_df

    try:
        yield materialize_next
    finally:
        delete_old_tables(0)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory that is deleted on exit.

    DataFrames built inside the block must not be used after it.
    """
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = files.locate(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable]:
    """Open a `scratch_scope` that also cleans up shuffle files as soon as each action finishes.

    Yields a function that runs a step in the enclosing scope, for tables that must outlive this
    one: `run_in_outer_scope(materialize, rows)`.
    """
    outer_context = copy_context()
    with scratch_scope(spark), releasing_shuffles(spark):
        yield outer_context.run


def _stored(
    rows: DataFrame, spark: SparkSession, path: str, compact: bool = False
) -> DataFrame:
    rows.write.options(
        **_WRITE_OPTIONS, **(_COMPACT_OPTIONS if compact else {})
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _new_table_path(spark: SparkSession) -> str:
    return _unique_path(
        _current_scope.get() or _get_process_scratch_folder(spark), "table"
    )


def _get_process_scratch_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    if shared_dir not in _process_scratch_folders:
        process_dir = _unique_path(shared_dir, "tables")
        fs, hadoop_path = files.locate(spark, process_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_scratch_folders[shared_dir] = process_dir
    return _process_scratch_folders[shared_dir]


def _unique_path(folder: str, prefix: str) -> str:
    return files.join_path(folder, f"{prefix}-{uuid.uuid4().hex}")
