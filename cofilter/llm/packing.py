"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so the packing is planned on the length histogram, which
has at most `capacity` rows regardless of corpus size. Each chunk's placement is then derived from
its rank by length. The result matches a single sequential run and is independent of partitioning.

Joining the placements back to the token ids shuffles the ids. `pack_within_partitions` avoids most
of this: a full bin is already optimal, so tasks emit those locally and shuffle only the remainder.

See Gupta and Ho (1999), "A new heuristic algorithm for the one-dimensional bin-packing problem",
and Fleszar and Hindi (2002), who seed each bin with the longest remaining item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cofilter.llm.corpus import small_arrow_batches
from cofilter.llm.encoding import DocumentEncoder
from cofilter.llm.texts import (
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    to_struct_array,
    sanitized_text,
)
from cofilter.operators.ordering import add_global_row_number
from cofilter.runtime.scratch import materialize

DEFAULT_CAPACITY = 2048

# Approximate number of bytes of chunks that a task buffers before searching for full bins.
WINDOW_BYTES = 8 * 2**20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"
_IDS_PER_TASK = 2**36

_Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize, chunk and pack, returning the columns of `tokenize_and_chunk` and `pack_pieces`."""
    return pack_pieces(
        tokenize_and_chunk(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_within_partitions(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Like `pack_documents`, but shuffle only the chunks that cannot be packed in their partition.

    Produces nearly as few sequences. Sequence ids are not contiguous, and which chunks share a
    sequence depends on the partitioning. Edge cases are handled as in `tokenize_and_chunk`, and
    empty input produces no sequences.
    """
    chunker = _make_chunker(docs.sparkSession, tokenizer_path, capacity, end_id)

    def pack_partition(batches: _Batches) -> _Batches:
        first_id = (TaskContext.get().partitionId() + 1) * _IDS_PER_TASK
        for table in close_full_bins(chunker(batches), capacity, first_id):
            yield from table.to_batches()

    with small_arrow_batches(docs.sparkSession):
        chunks = materialize(
            _select_id_and_text(docs).mapInArrow(
                pack_partition, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}"
            )
        )
    is_unassigned = col("sequence_id").isNull()
    return chunks.filter(~is_unassigned).unionByName(
        pack_pieces(chunks.filter(is_unassigned), capacity)
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` (the token offset within the
    document), `length`, and `ids` as little-endian unsigned 32-bit integers. A null or empty text
    yields only `end_id`. Every row is processed, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    chunker = _make_chunker(docs.sparkSession, tokenizer_path, capacity, end_id)
    return _select_id_and_text(docs).mapInArrow(chunker, _PIECE_SCHEMA)


def pack_pieces(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` by `length` (1 to `capacity`).

    Chunks are contiguous within a sequence. Chunks of equal length are placed in order of `doc_id`
    and `piece`, and duplicate rows each get their own placement. Other columns pass through, but
    existing `sequence_id` and `offset` columns are overwritten. Empty input produces no sequences.
    """
    with small_arrow_batches(chunks.sparkSession):
        indexed = materialize(
            chunks.select(
                monotonically_increasing_id().alias("row_id"),
                "doc_id",
                "piece",
                "length",
                struct("*").alias("row"),
            )
        )
    histogram = dict(indexed.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")

    ranked = add_global_row_number(
        indexed.drop("row"), ["length", "doc_id", "piece", "row_id"], "rank"
    )
    placements = ranked.select(
        "row_id", _placement_for_rank(plan_bins(histogram, capacity)).alias("place")
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col("place")[name])
    joined = indexed.select("row_id", "row").join(
        placements.hint("shuffle_hash"), "row_id"
    )
    return joined.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def close_full_bins(
    batches: _Batches, capacity: int, first_id: int
) -> Iterator[pa.Table]:
    """Add `sequence_id` and `offset` to a stream of chunks; the id is null if not in a full bin.

    Unassigned chunks carry over to the next window, unless they would fill at least half of it.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            buffer.append(batch)
        if not buffer or (
            batch is not None
            and sum(buffered.nbytes for buffered in buffer) < WINDOW_BYTES
        ):
            continue
        window = pa.Table.from_batches(buffer)
        bin_ids, offsets = _assign_full_bins(window["length"].to_numpy(), capacity)
        output = window.append_column(
            "sequence_id", pa.array(first_id + bin_ids, mask=bin_ids < 0)
        )
        output = output.append_column("offset", pa.array(offsets))
        unassigned = window.filter(bin_ids < 0)
        carry_over = batch is not None and 2 * unassigned.nbytes < WINDOW_BYTES
        yield output.filter(bin_ids >= 0) if carry_over else output
        buffer, first_id = (
            unassigned.to_batches() if carry_over else []
        ), first_id + bin_ids.max() + 1


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Pack a length histogram into bins, returning (count per length, number of such bins) pairs.

    The fullest combination remains the best until one of its lengths runs short, so it is repeated
    as often as possible. The number of iterations thus depends on the lengths, not on their counts.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    bins = []
    while remaining:
        combination = _find_fullest_bin(remaining, capacity)
        repeats = min(remaining[length] // n for length, n in combination.items())
        bins.append((combination, repeats))
        for length, n in combination.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                del remaining[length]
    return bins


def _find_fullest_bin(remaining: Mapping[int, int], capacity: int) -> Counter:
    """Return the longest chunk plus the chunks that minimize slack, preferring longer ones.

    `remaining` maps lengths to counts, in descending order of length. `sums` is a subset-sum
    bitset: bit `s` is set if some subset of the chunks considered so far adds up to `s`.
    """
    longest = next(iter(remaining))
    free_space = capacity - longest
    candidates = (
        length
        for length, count in remaining.items()
        if length <= free_space
        for _ in range(min(count - (length == longest), free_space // length))
    )
    sums, mask, history = 1, (2 << free_space) - 1, []
    for length in candidates:
        history.append((length, sums))
        sums |= (sums << length) & mask
        if sums >> free_space:
            break

    combination = Counter([longest])
    target_sum = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> target_sum & 1:
            combination[length] += 1
            target_sum -= length
    return combination


def _placement_for_rank(bins: list[tuple[Counter, int]]) -> Column:
    """Build a column mapping a chunk's global `rank` by length to `sequence_id` and `offset`."""
    runs, first_sequence = [], 0
    for combination, repeats in bins:
        offset = 0
        for length, per_bin in sorted(combination.items(), reverse=True):
            runs.append((length, first_sequence, offset, per_bin, per_bin * repeats))
            offset += length * per_bin
        first_sequence += repeats
    lengths, sequences, offsets, per_bin_counts, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = lengths_to_offsets(sizes)

    def lookup_placement(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        bin_idx, chunk_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run_idx], per_bin_counts[run_idx]
        )
        return to_struct_array(
            sequence_id=sequences[run_idx] + bin_idx,
            offset=offsets[run_idx] + chunk_idx * lengths[run_idx],
        )

    return arrow_udf(lookup_placement, _PLACEMENT_SCHEMA)("rank")


def _assign_full_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a 2 x n array of each chunk's bin id (-1 if its bin would not be full) and offset."""
    chunks_by_length: dict[int, list[int]] = {}
    for chunk_idx, length in enumerate(lengths.tolist()):
        chunks_by_length.setdefault(length, []).append(chunk_idx)
    plan = plan_bins(
        {length: len(chunks) for length, chunks in chunks_by_length.items()}, capacity
    )
    full_bins = (
        counts
        for counts, repeats in plan
        if sum(counts.elements()) == capacity
        for _ in range(repeats)
    )

    placements = [(-1, 0)] * len(lengths)
    for bin_id, combination in enumerate(full_bins):
        offset = 0
        for length in combination.elements():
            placements[chunks_by_length[length].pop()] = bin_id, offset
            offset += length
    return np.array(placements).T


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def _make_chunker(
    spark: SparkSession, tokenizer_path: str | Path, capacity: int, end_id: int
) -> Callable[[_Batches], _Batches]:
    """Build a function that maps a partition's document batches to batches of token chunks."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = cache_per_worker(spark, lambda: DocumentEncoder(tokenizer_json, end_id))

    def chunk_partition(batches: _Batches) -> _Batches:
        for batch in batches:
            row_offset = 0
            for texts in TextBatch(batch["text"]).slices(cost=2):
                token_ids, offsets = encode(texts)
                yield _pieces(
                    batch["doc_id"][row_offset : row_offset + len(texts)],
                    token_ids,
                    offsets,
                    capacity,
                )
                row_offset += len(texts)

    return chunk_partition


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    boundaries = np.append(
        offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": np.diff(boundaries),
            "ids": to_binary_array(token_ids, boundaries).cast(pa.binary()),
        }
    )
