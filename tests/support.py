"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cofilter.sources.tables import RATINGS_SCHEMA, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ratings DataFrame from (user, business, stars), with sequence numbers in input order."""
    return make_df(spark, [(seq, *row) for seq, row in enumerate(rows)], RATINGS_SCHEMA)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `rows_by_table` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def as_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a list of row tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(result)


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that two results are equal, ignoring row order and floating-point error."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


@contextmanager
def run_ahead(
    request: Any, test_name: str, compute: Callable[[str], Any]
) -> Iterator[dict]:
    """Submit `compute(name)` to a thread pool for each selected test case and yield futures by name.

    Small Spark jobs spend most of their time waiting, so running them concurrently makes the
    suite several times faster.
    """
    cases = (item for item in request.session.items if item.originalname == test_name)
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(compute, name)
            for name in (case.callspec.params["name"] for case in cases)
        }
    finally:
        pool.shutdown(cancel_futures=True)
