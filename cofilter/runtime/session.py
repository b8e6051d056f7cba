"""Session defaults, temporary configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run many small, similar plans, so let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort starts by zeroing a memory page, which can be as large as 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applies to a JVM launched from Python. Spark's default 1 GB heap is too small to share across all
# cores, and its G1 regions are so small that every sort page would be a humongous allocation.
JVM_ENVIRONMENT = {
    "SPARK_DRIVER_MEMORY": "4g",
    "SPARK_SUBMIT_OPTS": "-XX:G1HeapRegionSize=16m -XX:+UseTransparentHugePages",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_sessions: list[SparkSession] = []


def set_default_jvm_environment() -> None:
    """Set any unset `JVM_ENVIRONMENT` variables. Spark configuration takes precedence over them."""
    for name, value in JVM_ENVIRONMENT.items():
        os.environ.setdefault(name, value)


def session_builder(app_name: str = "cofilter") -> SparkSession.Builder:
    """Return a session builder configured with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides: one shuffle partition per core instead of the default 200."""
    n_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(n_cores)} if is_local(spark) else {}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until the driver runs garbage collection. Blocks may overlap across
    threads, and an explicit `SHUFFLE_CLEANUP_KEY` setting on the session is left unchanged.
    """
    with _cleanup_lock:
        is_managed = (
            spark in _cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_sessions.append(spark)
    try:
        yield
    finally:
        with _cleanup_lock:
            if is_managed:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def start_python_workers(spark: SparkSession) -> None:
    """Warm up one reusable Python worker per core, since worker startup takes seconds.

    Use `run_concurrently` to overlap this with initial steps that do not need Python workers.
    """
    n_cores = spark.sparkContext.defaultParallelism
    noop_df = spark.range(n_cores, numPartitions=n_cores).mapInArrow(
        lambda batches: batches, "id long"
    )
    noop_df.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps, up to `max_workers` at a time (default: all); return results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
