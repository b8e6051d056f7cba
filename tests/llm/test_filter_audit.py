"""Lattice-based counts match applying every permutation of the filters to every row."""

import math
import random
from itertools import permutations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cofilter.llm.filter_audit import (
    audit_filter_edges,
    audit_filter_orders,
    compute_document_stats,
    lattice_edges,
)
from cofilter.llm.queries import filter_interactions
from cofilter.llm.queries_sql import FILTER_INTERACTIONS
from cofilter.operators import skew
from tests.llm.samples import generate_sample_texts, add_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def assert_matches_sql(spark, data_dir, n_parts):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(FILTER_INTERACTIONS))
    actual = filter_interactions(spark, str(data_dir)).toArrow()
    assert (
        actual.schema.types == expected.schema.types
        and len(actual) == n_parts * 120 * 5
    )
    assert_same_rows(actual, expected)


def write(folder, documents, labels):
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    return folder


def test_sample_documents(spark, medium_dir):
    assert_matches_sql(spark, medium_dir, n_parts=4)


def test_edge_case_texts_threshold_boundaries_and_skewed_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 1)
    boundary_texts = [
        " ".join(f"w{n % m}" for n in range(k))
        for k, m in [(99, 99), (100, 80), (100, 79)]
    ]
    texts = [
        *generate_sample_texts(),
        *boundary_texts,
        "A🙂éééééééé",
        "A🙂ééééééé",
        "ÄÖÜ",
        *["Copy #"] * 60,
    ]
    langs = ["en", None, "", "de"]
    documents = [(1000 - n, text, langs[n % 4]) for n, text in enumerate(texts)]
    labels = [
        (1000 - n, (1, 0, None)[n % 3], (1, None, 0, 0)[n % 4]) for n in range(5, 200)
    ]
    assert_matches_sql(spark, write(tmp_path, documents, labels), n_parts=3)


def test_empty_tables(spark, tmp_path):
    assert_matches_sql(spark, write(tmp_path, [], []), n_parts=0)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_df(
        spark,
        [(1, "x", "en")] * 2 + [(2, "x", "en"), (None, "x", None)],
        DOCUMENTS_SCHEMA,
    )
    labels = make_df(spark, [(2, 1, 0), (2, 0, 0), (None, 1, 1)], LABELS_SCHEMA)
    stats = compute_document_stats(
        *(
            add_conflicting_columns(df, "part", "digest", "words")
            for df in (docs, labels)
        )
    )
    expected = [(1, "en", False, None)] * 2 + [
        (2, "en", True, True),
        (None, "", False, None),
    ]
    assert_same_rows(stats.select("doc_id", "part", "is_copy", "is_good"), expected)


def test_custom_filters_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice("xy"), rng.choice([None, *range(60)])) for _ in range(300)]
    divisors = {"even": 2, "triple": 3, "by_four": 4, "never": 1000}
    filters = {
        name: f"(value + 1) % {divisor} = 0" for name, divisor in divisors.items()
    }
    expected = []
    shapley = {(site, name): 0 for site in "xy" for name in divisors}
    for site in "xy":
        for order in permutations(divisors):
            remaining = [value for row_site, value in rows if row_site == site]
            for step, name in enumerate(order, start=1):
                passed = [
                    value
                    for value in remaining
                    if value is None or (value + 1) % divisors[name]
                ]
                expected.append(
                    (
                        site,
                        ">".join(order),
                        step,
                        len(passed),
                        len(remaining) - len(passed),
                    )
                )
                shapley[site, name] += len(remaining) - len(passed)
                remaining = passed
    df = make_df(spark, rows, "site string, value int")
    report = audit_filter_orders(df, filters, {}, "site", separator=">")
    assert_same_rows(report.select(report.columns[:5]), expected)
    shapley_df = (
        audit_filter_edges(df, filters, {}, "site")
        .select("part", "filter", "shapley")
        .distinct()
    )
    assert_same_rows(shapley_df, [(*key, value) for key, value in shapley.items()])


def test_path_counts_match_shapley_weights():
    edges = list(lattice_edges("abcdefg"))
    assert len(edges) == 7 * 2**6
    for edge in edges:
        n_earlier = edge["earlier"].bit_count()
        assert edge["n_orders"] == math.factorial(n_earlier) * math.factorial(
            6 - n_earlier
        )
