"""Synthetic test texts and helpers for building DataFrames from them."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "word",
    "word",
    "It's what they'll say: we've DONE it, I'm sure, he'd agree!",
    "  leading and   trailing   ",
    "tabs\tand\nlines\n\n\n and\r\nreturns\r\n",
    "no break   em　 wide\u0085 next   line \x1c\x1f separators",
    "Ünïcödé ΣΟΦΟΣ İstanbul straße é ́alone 日本語のテキスト 한국어 🙂👩‍👩‍👧 \U0010fffd",
    "before  <|endoftext|> between<|endoftext|><|endoftext|>after <|ENDOFTEXT|> <|startoftext|>",
    "3.14159 1,000,000 2024-01-02 ½ ٣ \x00 nul \x7f ▁marked▁▁spaces ▁",
    "a" * 3001,
    "=" * 257 + " " * 300 + "ab" * 500,
    "same line\nsame line\n \n \nother\nsame line\r\nsame line",
    "one two three four five six " * 4,
]

SYLLABLES = (
    "an ber ci dor en fa gu hil is jo ka lum mé no ö pre qui ra sto tion un ve".split()
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def generate_random_texts(
    seed: int, alphabet: Iterable[str], n_texts: int, max_length: int
) -> list[str]:
    """Generate texts by concatenating random strings from `alphabet`."""
    rng, alphabet = random.Random(seed), list(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(n_texts)
    ]


def generate_sample_texts() -> list[str | None]:
    """Return the edge-case texts, ordinary texts of varying length, and one very long text."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 7 * n) for n in range(40)),
        generate_prose(99, 60_000),
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], *conflicting_columns: str
) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0, plus the given conflicting columns."""
    return add_conflicting_columns(
        make_df(spark, enumerate(texts), "doc_id bigint, text string"),
        *conflicting_columns,
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns to test for name collisions with an operator's own columns."""
    return df.withColumns({name: lit("clash") for name in names}) if names else df


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read one of the sample tables without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to its connected component using brute-force label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
