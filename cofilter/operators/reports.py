"""Helpers for reports that have a fixed number of rows, even when the input is empty."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def total(value_expr: str, condition: str = "true") -> Column:
    """Sum a SQL expression over the rows matching `condition`, returning 0 if none match."""
    return expr(f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)")


def aggregate_report_rows(
    facts: DataFrame, report_rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute all rows of a report in one pass over `facts`.

    Each report row maps the report's column names to aggregates or constants.
    """
    structs = [
        struct(*(value.alias(name) for name, value in row.items()))
        for row in report_rows
    ]
    return facts.agg(array(*structs).alias("rows")).select(inline("rows"))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
