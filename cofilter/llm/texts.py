"""Vectorised text processing on flat arrays of UTF-8 bytes.

Spark passes texts to each task in batches. These are split into slices of bounded size, so that a
task's memory usage scales with its longest text rather than with the batch size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20
MEMO_BYTES = 96 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View `values` as an Arrow binary array with one element per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudo-random bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window that starts at each position, zero-padded past the end."""
    combined = hashes.copy()
    for shift in range(1, window_size):
        combined *= _ODD_MULTIPLIER
        combined[:-shift] += hashes[shift:]
    return splitmix64(combined)


def value_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, deterministic across tasks."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


class TextParts(NamedTuple):
    """Words or other parts of a text batch; text `i` has `values[offsets[i]:offsets[i+1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each part belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBatch:
    """A batch of texts in one byte array; text `i` is `data[offsets[i]:offsets[i+1]]`."""

    def __init__(self, values: pa.Array) -> None:
        self.values = values.cast(pa.large_binary())
        _, offsets, data = self.values.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(values) + 1, 8 * self.values.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.values)

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        return self.values.view(pa.large_string())

    def map_matching(
        self, pattern: str, func: Callable[[str], Any], default: Any
    ) -> list:
        """Apply `func` to texts matching an RE2 `pattern`; others skip Python and get `default`."""
        strings = self.strings()
        results = [default] * len(self)
        for index in np.flatnonzero(pc.match_substring_regex(strings, pattern)):
            results[index] = func(strings[index].as_py())
        return results

    def slices(self, cost: int = 1) -> Iterator[TextBatch]:
        """Yield slices of about `SLICE_BYTES / cost` bytes. A longer text is never split."""
        # Count each text as at least 256 bytes to account for the per-text results.
        cumulative_sizes = lengths_to_offsets(np.maximum(np.diff(self.offsets), 256))[
            :-1
        ]
        starts = np.flatnonzero(
            np.diff(cumulative_sizes * cost // SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(self)]):
            yield TextBatch(self.values[start:end])
        # Release working memory, which the allocators would retain even while the worker is idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def blanks(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def cut_before(self, mask: np.ndarray) -> TextParts:
        """Split each text before every byte selected by `mask`, keeping all bytes."""
        mask = np.append(mask, True)
        mask[self.offsets] = True
        splits = np.flatnonzero(mask)
        return TextParts(
            to_binary_array(self.data, splits), np.searchsorted(splits, self.offsets)
        )

    def runs(self, labels: np.ndarray) -> TextParts:
        """Return the maximal runs of bytes with the same label, excluding label 0."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        ends = boundaries[nonzero_runs + 1]
        values = to_binary_array(
            self.data[labels != 0], lengths_to_offsets(ends - starts)
        )
        return TextParts(values, np.searchsorted(starts, self.offsets))

    def words(self) -> TextParts:
        """Split each text on ASCII whitespace."""
        return self.runs(~self.blanks())


class MemoizedTransform:
    """Wrap an array-to-array function, computing each distinct value once and caching the result.

    When the cache exceeds `MEMO_BYTES / cost`, entries with no hit since the last eviction are
    evicted. If the rest would still take more than half of that limit, the cache is cleared.
    Eviction never affects results.
    """

    def __init__(
        self, transform: Callable[[pa.Array], pa.Array], cost: int = 1
    ) -> None:
        self._compute = transform
        self._max_bytes = MEMO_BYTES // cost
        self._nothing = self._known = self._computed(pa.array([], pa.large_binary()))
        self._came_again = np.zeros(0, bool)

    def __call__(self, values: pa.Array) -> pa.Array:
        if self._known.nbytes > self._max_bytes:
            self._make_room()
        encoded = values.dictionary_encode()
        hit_indices = pc.index_in(self._known["value"], encoded.dictionary)
        is_hit = hit_indices.is_valid()
        self._came_again |= is_hit.to_numpy()
        cached_results = self._known["result"].filter(is_hit)
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)

        new_entries = self._computed(encoded.dictionary.take(miss_indices))
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
            self._came_again = np.append(
                self._came_again, np.zeros(len(new_entries), bool)
            )
        results = pa.concat_arrays(
            [*cached_results.chunks, *new_entries["result"].chunks]
        )
        return results.take(
            np.argsort(np.append(hit_indices, miss_indices))[encoded.indices.to_numpy()]
        )

    def _make_room(self) -> None:
        hit_entries = self._known.filter(self._came_again)
        fits = len(hit_entries) and 2 * hit_entries.nbytes <= self._max_bytes
        self._known = hit_entries.combine_chunks() if fits else self._nothing
        self._came_again = np.zeros(len(self._known), bool)

    def _computed(self, values: pa.Array) -> pa.Table:
        return pa.table({"value": values, "result": self._compute(values)})


def cache_per_worker(spark: SparkSession, factory: Callable[[], Callable]) -> Callable:
    """Return a wrapper that lazily builds a function with `factory`, once per Python worker.

    This lets the function's `MemoizedTransform` cache persist across tasks, because a worker
    retains a broadcast value for as long as its tasks use it.
    """
    worker_cache = spark.sparkContext.broadcast([])

    def wrapper(texts: TextBatch) -> object:
        if not worker_cache.value:
            worker_cache.value.append(factory())
        return worker_cache.value[0](texts)

    return wrapper


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def apply_text_udf(
    func: Callable[[TextBatch], pa.Array], return_type: str, cost: int = 1
) -> Column:
    """Apply `func` to `sanitized_text` as an Arrow UDF. A higher `cost` gives smaller slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, TextBatch(batch).slices(cost))

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitized_text())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns with the same names.

    If the struct has a `text` field and it is null, the row keeps its existing text.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    if "text" in fields:
        fields["text"] = coalesce(fields["text"], "text")
    return rows.withColumns(fields).drop(temp_col)
