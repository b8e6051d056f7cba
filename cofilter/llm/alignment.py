"""Align two tokenizations of a corpus, to transfer labels or logits from one model to another.

A *link* is a token of A and a token of B whose byte ranges overlap. A *group* is a minimal token
span whose start and end are token boundaries in both tokenizations. An *id pair* packs the two
token ids of a link into one integer, `id_a << ID_BITS | id_b`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    shiftright,
)

from cofilter.llm.merge_path import Overlaps, find_overlaps
from cofilter.llm.texts import (
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    apply_text_udf,
    segment_sums,
    to_struct_array,
    with_struct_fields,
)
from cofilter.llm.tokenizer_pairs import PairEncoder, TokenizerPair, Tokens
from cofilter.runtime.scratch import materialize

ID_BITS = 22

# Limits the broadcast to 16 MB of id pairs and counts.
MAX_BROADCAST_PAIRS = 1_000_000

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"
OUTPUTS = {
    "ids": "ids_a array<int>, ids_b array<int>",
    "links": "links array<struct<a long, b long, start long, end long, group long>>",
    "groups": "groups string",
    "id_pairs": "id_pairs array<long>, pair_links array<int>",
}


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Align the tokens of each full `text`, in linear time and without a shuffle.

    Adds `n_a`, `n_b`, `n_groups`, `n_links` and the columns of the selected `OUTPUTS`:

    * `ids_a` and `ids_b`;
    * `links`, each with the token positions `a` and `b`, the shared byte range from `start` to the
      exclusive `end` (the prefix space is byte 0), and its `group` index;
    * `groups`, the token ids formatted as `a1,a2|b1;a3|b2,b3`;
    * the distinct `id_pairs` in ascending order, and `pair_links`, the link count of each.

    A text that is null, empty, or not encoded losslessly by both tokenizers has no tokens.
    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    these names are overwritten.
    """
    schema = ", ".join([_COUNTS, *(OUTPUTS[name] for name in outputs)])
    align = cache_per_worker(docs.sparkSession, lambda: _Aligner(tokenizers, outputs))
    return with_struct_fields(docs, apply_text_udf(align, schema))


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build a corpus's token translation table: `id_pair`, `id_a`, `id_b`, `n_docs` and `is_best`.

    `n_docs` counts the rows that link the two ids, including duplicates. `is_best` marks all pairs
    tied for the highest count of their `id_a`. Only each task's distinct pairs are shuffled.
    """
    counts = (
        aligned.select(explode("id_pairs").alias("id_pair"))
        .groupBy("id_pair")
        .agg(count("*").alias("n_docs"))
        .withColumn("id_a", shiftright("id_pair", ID_BITS).cast("int"))
        .withColumn("id_b", (col("id_pair") % 2**ID_BITS).cast("int"))
    )
    # Each window partition has at most one row per token id of B.
    max_count = F.max("n_docs").over(Window.partitionBy("id_a"))
    return counts.withColumn("is_best", col("n_docs") == max_count)


def score_links(aligned: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Replace `id_pairs` and `pair_links` with link frequency scores based on `count_id_pairs`.

    `n_best` counts the links whose pair `is_best`, and `count_sum` sums `n_docs` over all links.
    Pairs missing from `pair_counts` contribute 0. Up to `MAX_BROADCAST_PAIRS` of the most frequent
    pairs use a broadcast lookup. The rest are joined, and are too rare to cause skew.
    """
    stats = materialize(
        pair_counts.selectExpr("id_pair", "2 * n_docs + int(is_best) AS fact")
    )
    frequent = _select_frequent_pairs(stats).toArrow()
    broadcast_stats = aligned.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent["id_pair"].to_numpy()),
            np.append(frequent["fact"].to_numpy(), 0),
        )
    )

    @arrow_udf(
        "n_best long, count_sum long, rare array<struct<id_pair long, n_links int>>"
    )
    def score_frequent(id_pairs: pa.Array, pair_links: pa.Array) -> pa.Array:
        index, frequent_stats = broadcast_stats.value
        offsets = lengths_to_offsets(id_pairs.value_lengths().to_numpy())
        pairs = id_pairs.flatten().to_numpy()
        link_counts = pair_links.flatten().to_numpy()
        packed_stats = frequent_stats[index.get_indexer(pairs)]
        rare_idx = np.flatnonzero(packed_stats == 0)
        rare_pairs = to_struct_array(
            id_pair=pairs[rare_idx], n_links=link_counts[rare_idx]
        )
        return to_struct_array(
            n_best=segment_sums(link_counts * (packed_stats & 1), offsets),
            count_sum=segment_sums(link_counts * (packed_stats >> 1), offsets),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), rare_pairs
            ),
        )

    row = expr("struct(* EXCEPT (id_pairs, pair_links)) AS row")
    scored = materialize(
        aligned.select(
            row, score_frequent("id_pairs", "pair_links").alias("sums")
        ).select("row", "sums.*", monotonically_increasing_id().alias("row_no"))
    )
    rare_scores = materialize(
        scored.select("row_no", inline("rare"))
        .join(stats, "id_pair")
        .groupBy("row_no")
        .agg(
            expr("sum(n_links * (fact & 1)) AS rare_n_best"),
            expr("sum(n_links * (fact DIV 2)) AS rare_count_sum"),
        )
    )
    row = col("row")
    for name in ("n_best", "count_sum"):
        row = row.withField(name, expr(f"{name} + coalesce(rare_{name}, 0)"))
    return (
        scored.join(rare_scores, "row_no", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _select_frequent_pairs(facts: DataFrame) -> DataFrame:
    """Bucket pairs by the bit length of their count; keep the top buckets that fit a broadcast."""
    bit_length = length(F.bin("fact"))
    buckets = sorted(facts.groupBy(bit_length).count().collect(), reverse=True)
    totals = accumulate(size for _, size in buckets)
    top_buckets = [
        n for (n, _), total in zip(buckets, totals) if total <= MAX_BROADCAST_PAIRS
    ]
    return facts.where(bit_length.isin(top_buckets))


class _Aligner:
    """Computes the columns of `align_tokens`. Each `OUTPUTS` key has a method of the same name."""

    def __init__(self, tokenizers: TokenizerPair, outputs: Sequence[str]) -> None:
        self._encode = PairEncoder(tokenizers)
        self._outputs = outputs
        n_ids = max(len(self._encode.a), len(self._encode.b))
        if n_ids > 2**ID_BITS:
            raise ValueError(f"A vocabulary has more than {2**ID_BITS} ids")
        self._written = pa.array(
            f"{n}{sep}" for n in range(n_ids) for sep in (",", "|", ";", "")
        )

    def __call__(self, texts: TextBatch) -> pa.Array:
        a, b = self._encode(texts)
        overlaps = find_overlaps(a.ends, b.ends)
        offsets = np.searchsorted(overlaps.a, a.offsets)
        n_groups = overlaps.group.max(initial=-1) + 1
        columns = {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(np.append(overlaps.group, n_groups)[offsets]).astype(
                np.int64
            ),
            "n_links": np.diff(offsets),
        }
        for name in self._outputs:
            columns |= getattr(self, name)(a, b, overlaps, offsets)
        return to_struct_array(**columns)

    def ids(
        self, a: Tokens, b: Tokens, overlaps: Overlaps, offsets: np.ndarray
    ) -> dict:
        return {
            "ids_a": pa.ListArray.from_arrays(a.offsets, a.ids),
            "ids_b": pa.ListArray.from_arrays(b.offsets, b.ids),
        }

    def links(
        self, a: Tokens, b: Tokens, overlaps: Overlaps, offsets: np.ndarray
    ) -> dict:
        doc_starts = np.repeat(offsets[:-1], np.diff(offsets))
        byte_offsets = np.append(0, np.minimum(a.ends[overlaps.a], b.ends[overlaps.b]))
        links = to_struct_array(
            a=overlaps.a - overlaps.a[doc_starts],
            b=overlaps.b - overlaps.b[doc_starts],
            start=byte_offsets[:-1] - byte_offsets[doc_starts],
            end=byte_offsets[1:] - byte_offsets[doc_starts],
            group=(overlaps.group - overlaps.group[doc_starts]).astype(np.int64),
        )
        return {"links": pa.ListArray.from_arrays(offsets, links)}

    def groups(
        self, a: Tokens, b: Tokens, overlaps: Overlaps, offsets: np.ndarray
    ) -> dict:
        bounds_a, bounds_b = overlaps.group_offsets()
        codes_a, codes_b = 4 * a.ids, 4 * b.ids
        codes_a[bounds_a[1:] - 1] += 1
        codes_b[bounds_b[1:] - 1] += 2
        codes_b[b.offsets[1:][np.diff(b.offsets) > 0] - 1] += 1

        toggles = np.zeros(len(a.ids) + len(b.ids), bool)
        toggles[bounds_a[:-1] + bounds_b[:-1]] = toggles[
            bounds_a[1:] + bounds_b[:-1]
        ] = True
        is_a = np.logical_xor.accumulate(toggles)
        codes = np.empty(len(toggles), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = codes_a, codes_b
        formatted = TextBatch(self._written.take(codes))
        groups = to_binary_array(
            formatted.data, formatted.offsets[a.offsets + b.offsets]
        )
        return {"groups": groups.view(pa.large_string()).cast(pa.string())}

    def id_pairs(
        self, a: Tokens, b: Tokens, overlaps: Overlaps, offsets: np.ndarray
    ) -> dict:
        doc_keys = np.arange(len(offsets)) << 2 * ID_BITS
        keys_a = (
            np.repeat(doc_keys[:-1], np.diff(a.offsets))
            | a.ids.astype(np.int64) << ID_BITS
        )
        pairs, counts = np.unique(
            keys_a[overlaps.a] | b.ids[overlaps.b], return_counts=True
        )
        starts = np.searchsorted(pairs, doc_keys)
        return {
            "id_pairs": pa.ListArray.from_arrays(starts, pairs & 4**ID_BITS - 1),
            "pair_links": pa.ListArray.from_arrays(starts, counts.astype(np.int32)),
        }
