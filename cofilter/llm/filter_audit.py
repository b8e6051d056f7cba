"""Audit a filter chain: the rows each filter removes under every ordering, and its Shapley value.

The rows a step removes depend only on the *set* of preceding filters. These sets form a lattice in
which each step is an edge and each ordering is a path from the empty set to the full set. Rows are
aggregated once by the filters they fail, and every edge's removal count is derived from those
totals. The number of orderings through an edge is its incoming paths times its outgoing paths, and
the removal counts weighted by this number sum to each filter's Shapley value.

Only built-in DataFrame operations are used. Texts are read once and never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
)

from cofilter.llm.texts import sanitized_text
from cofilter.operators.reports import total
from cofilter.operators.skew import salted_join
from cofilter.runtime.scratch import materialize

# The failure condition of each filter, over the columns returned by `compute_document_stats`.
STANDARD_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}
STANDARD_LOSSES = {"good_lost": "is_good", "toxic_lost": "is_toxic"}

# For n filters, the lattice has 2 ** n states and there are n! orderings.
MAX_FILTERS = 12
MAX_ORDERED_FILTERS = 8


def compute_document_stats(
    docs: DataFrame, labels: DataFrame, group_col: Column | str = "lang"
) -> DataFrame:
    """Compute the columns used by the standard filters and losses for each row of `docs`.

    Null text is treated as empty, and texts are never truncated. `group_col` is returned as `part`,
    with null replaced by the empty string. `is_copy` is true if a row with a smaller `doc_id` has
    the same text (by SHA-256), so it is false for rows that share the smallest id or have no id.
    `is_good` and `is_toxic` are true if any of the document's labels sets that flag. Other columns
    are ignored.
    """
    text = col("text")
    text_stats = materialize(
        docs.select("doc_id", _part_column(group_col), sanitized_text().alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
        .select(
            "doc_id",
            "part",
            array_size("words").cast("long").alias("n_words"),
            array_size(array_distinct("words")).cast("long").alias("n_distinct_words"),
            length(text).cast("long").alias("n_chars"),
            length(regexp_replace(text, "[^A-Z]+", ""))
            .cast("long")
            .alias("n_capitals"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    duplicate_digests = materialize(
        text_stats.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    label_flags = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS is_good"), expr("bool_or(toxic = 1) AS is_toxic")
    )
    return (
        salted_join(
            text_stats, duplicate_digests, ["digest"], "n_copies", ["doc_id"], "left"
        )
        .withColumn("is_copy", expr("(doc_id > first_id) IS TRUE"))
        .drop("digest", "first_id", "n_copies")
        .join(materialize(label_flags), "doc_id", "left")
    )


def audit_filter_edges(
    df: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    losses: Mapping[str, str] = STANDARD_LOSSES,
    group_col: Column | str = "part",
) -> DataFrame:
    """Count the rows each `filter` keeps and removes after every subset of the other filters.

    Counts are grouped by `group_col`, which is returned as `part`. `filters` and `losses` map names
    to SQL conditions, with null treated as false. The `earlier` column is a bitmask of preceding
    filters, in the order of `filters`. Duplicate rows are counted, and empty input gives empty
    output. Returns these columns, including zero counts:

    * `step`, the 1-based position, and `n_orders`, the number of orderings that include this step;
    * `kept` and `removed`, plus the number of removed rows matching each of the `losses`;
    * `redundant`, rows that fail the filter but were already removed;
    * `unique_fails`, rows that fail only this filter;
    * `shapley`, the filter's removals summed over all orderings; divide by n! for the mean.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    failure_mask_expr = " + ".join(
        f"IF({condition}, {1 << n}, 0)" for n, condition in enumerate(filters.values())
    )
    failure_counts = df.groupBy(
        _part_column(group_col), expr(f"{failure_mask_expr} AS failed")
    ).agg(
        count("*").alias("n_rows"),
        *(count_if(expr(condition)).alias(name) for name, condition in losses.items()),
    )
    edges = from_json(
        lit(json.dumps(list(lattice_edges(list(filters))))),
        "array<struct<earlier int, bit int, filter string, n_orders long>>",
    )
    fails_filter = "(failed & bit) != 0"
    passes_earlier = "(failed & earlier) = 0"
    shapley = expr("sum(n_orders * removed)").over(Window.partitionBy("part", "bit"))
    return (
        failure_counts.select("*", inline(edges))
        .groupBy("part", "earlier", "bit", "filter", "n_orders")
        .agg(
            expr("bit_count(earlier) + 1 AS step"),
            total("n_rows", f"{passes_earlier} AND NOT {fails_filter}").alias("kept"),
            total("n_rows", f"{passes_earlier} AND {fails_filter}").alias("removed"),
            total("n_rows", f"{fails_filter} AND NOT {passes_earlier}").alias(
                "redundant"
            ),
            total("n_rows", "failed = bit").alias("unique_fails"),
            *(
                total(name, f"{passes_earlier} AND {fails_filter}").alias(name)
                for name in losses
            ),
        )
        .withColumn("shapley", shapley)
        .drop("bit")
    )


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    losses: Mapping[str, str] = STANDARD_LOSSES,
    group_col: Column | str = "part",
    separator: str = "",
) -> DataFrame:
    """Return the counts from `audit_filter_edges` for each `part`, `filter_order` and `step`.

    Each edge is exploded into one row per combination of incoming and outgoing path.
    `filter_order` holds the filter names in order, joined by `separator`.
    """
    if len(filters) > MAX_ORDERED_FILTERS:
        raise ValueError(
            f"Orders can be listed for {MAX_ORDERED_FILTERS} filters at most"
        )
    names = list(filters)
    full_mask = 2 ** len(filters) - 1
    subsets = (
        [x for n, x in enumerate(names) if state >> n & 1] for state in range(full_mask)
    )
    paths = from_json(
        lit(json.dumps([list(permutations(subset)) for subset in subsets])),
        "array<array<array<string>>>",
    )
    bit = F.pow(2, array_position(lit(names), col("filter")) - 1).cast("int")
    filter_order = array_join(concat("_to", array("filter"), "_from"), separator)
    edges = audit_filter_edges(df, filters, losses, group_col)
    return (
        edges.withColumn("_to", explode(paths[col("earlier")]))
        .withColumn("_from", explode(paths[full_mask - col("earlier") - bit]))
        .select(
            "part",
            filter_order.alias("filter_order"),
            *edges.columns[edges.columns.index("step") :],
        )
    )


def lattice_edges(names: Sequence[str]) -> Iterator[dict]:
    """Yield each edge that adds one filter to an `earlier` set, with its ordering count."""
    states = range(2 ** len(names))
    bits = [1 << n for n in range(len(names))]
    paths_in = [1] * len(states)
    paths_out = [1] * len(states)
    for state in states[1:]:
        paths_in[state] = sum(paths_in[state - bit] for bit in bits if state & bit)
    for state in reversed(states[:-1]):
        paths_out[state] = sum(
            paths_out[state + bit] for bit in bits if not state & bit
        )
    for state in states:
        for name, bit in zip(names, bits):
            if not state & bit:
                n_orders = paths_in[state] * paths_out[state + bit]
                yield {
                    "earlier": state,
                    "bit": bit,
                    "filter": name,
                    "n_orders": n_orders,
                }


def _part_column(group_col: Column | str) -> Column:
    group_col = col(group_col) if isinstance(group_col, str) else group_col
    return coalesce(group_col.cast("string"), lit("")).alias("part")
