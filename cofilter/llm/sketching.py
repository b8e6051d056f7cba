"""Word shingling, fast similarity sketches and LSH banding.

See Dahlgaard, Knudsen and Thorup (2017), "Fast similarity sketching". Two sketches match in each
coordinate with probability equal to the Jaccard similarity of their sets, and the number of
matching coordinates obeys Chernoff bounds. Sketching n shingles into t coordinates takes
O(n + t log t) hashes, compared with n * t for classic MinHash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from cofilter.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    splitmix64,
    value_hashes,
    window_hashes,
)

SKETCH_SIZE = 256

# Maximum probability of missing a pair exactly at the threshold. This limits the band width.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# A coordinate stores a hash in this many low bits, and the round that filled it in the high bits.
_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes. Text `i` has `hashes[offsets[i]:offsets[i+1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: TextBatch, width: int) -> ShingleSets:
    """Hash all ASCII-lowercased `width`-word shingles. Shorter non-blank texts form one shingle."""
    words = TextBatch(pc.ascii_lower(texts.strings())).words()
    # Zero-pad each text so that shingles do not cross into the next one.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = value_hashes(words.values)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_distinct], lengths_to_offsets(segment_sums(is_distinct, offsets))
    )


def compute_similarity_sketches(
    sets: ShingleSets, size: int = SKETCH_SIZE
) -> np.ndarray:
    """Compute a sketch of `size` coordinates for each shingle set, one per row.

    Each of the first `size` rounds hashes every shingle into a bin. Each later round assigns all
    shingles to one fixed bin, so that no bin stays empty. A bin keeps the minimum hash from the
    earliest round that filled it, and a set is skipped once all its bins are filled.
    """
    counts = np.diff(sets.offsets)
    sketches = np.full((len(counts), size), _EMPTY_BIN)
    unfilled = np.flatnonzero(counts)
    for round_idx, seed in enumerate(
        splitmix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        hashes = splitmix64(
            sets.hashes[concat_ranges(sets.offsets[unfilled], counts[unfilled])] ^ seed
        )
        bins = (
            ((hashes >> 32) * size >> 32).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        flat_indices = np.repeat(unfilled * size, counts[unfilled]) + bins
        values = np.uint64(round_idx << _VALUE_BITS) | (
            hashes & np.uint64(2**_VALUE_BITS - 1)
        )
        np.minimum.at(sketches.ravel(), flat_indices, values)
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def band_width(threshold: float, size: int = SKETCH_SIZE) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE` at `threshold`, or 1."""
    miss_rates = {
        width: (1 - threshold**width) ** (size // width) for width in range(1, size + 1)
    }
    return max(
        (width for width in miss_rates if miss_rates[width] <= MAX_FALSE_NEGATIVE_RATE),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch by hashing the band's index and values."""
    n_bands = sketches.shape[1] // width
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinate in range(width):
        keys = splitmix64(keys + sketches[:, coordinate : n_bands * width : width])
    return keys.view(np.int64)
