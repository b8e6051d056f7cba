"""Row numbering, ranking and pagination that avoid moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cofilter.runtime.scratch import materialize

# Rows are joined to their group's aggregates in chunks of this size to avoid skew.
CHUNK_ROWS = 10_000

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_PARTITION = "int(shiftright(_slot, 33))"
_ROW_IN_PARTITION = f"(_slot & {2**33 - 1})"


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number in the given sort order.

    Rows are numbered within each range partition. Only one count per partition is collected to the
    driver, to compute the partition offsets.
    """
    ordered = _sort_with_monotonic_id(rows, order_by)
    row_number = _partition_offset(ordered, count("*")) + expr(_ROW_IN_PARTITION)
    return ordered.withColumn(name, row_number).drop("_slot")


def add_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], amount: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of `amount`, which must be a non-null integer column.

    As in `add_global_row_number`, each range partition is summed locally and then offset.
    """
    ordered = _sort_with_monotonic_id(rows, order_by)
    running_sum = F.sum(amount).over(
        Window.partitionBy(expr(_PARTITION)).orderBy("_slot")
    )
    prefix_sum = _partition_offset(ordered, F.sum(amount)) + running_sum - col(amount)
    return ordered.withColumn(name, prefix_sum).drop("_slot")


def add_group_position(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`.

    Unlike a window function, this distributes a large group across tasks according to its size. The
    group columns must not be null.
    """
    numbered = add_global_row_number(rows, [*group, *order_by], "_number")
    chunks_expr = (
        f"sequence(_first DIV {CHUNK_ROWS}, (_first + group_size - 1) DIV {CHUNK_ROWS})"
    )
    group_stats = materialize(
        numbered.groupBy(*group)
        .agg(F.min("_number").alias("_first"), count("*").alias("group_size"))
        .withColumn("_chunk", explode(expr(chunks_expr)))
    )
    return (
        numbered.withColumn("_chunk", expr(f"_number DIV {CHUNK_ROWS}"))
        .join(group_stats, [*group, "_chunk"])
        .withColumn("position", expr("_number - _first"))
        .drop("_number", "_first", "_chunk")
    )


def paginate(
    rows: DataFrame, group: Sequence[str], fields: Sequence[str], page_size: int
) -> DataFrame:
    """Sort each group by `fields` and split it into pages: `page_no`, `entries`, `group_size`."""
    return (
        add_group_position(rows, group, fields)
        .groupBy(
            *group,
            expr(f"int(position DIV {page_size})").alias("page_no"),
            "group_size",
        )
        .agg(sort_array(collect_list(struct(*fields))).alias("entries"))
    )


def top_k(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank_no`.

    For `k` up to 1000, Spark applies the limit before the shuffle, so each task writes at most `k`
    rows of a hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def _sort_with_monotonic_id(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        rows.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )


def _partition_offset(ordered: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of `agg_expr` over all range partitions before the row's partition."""
    totals = dict(ordered.groupBy(expr(_PARTITION)).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offsets_expr = f"cast(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)"
    return expr(f"{offsets_expr}[{_PARTITION}]")
