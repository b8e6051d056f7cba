"""Per-text statistics: word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from cofilter.llm.texts import (
    TextParts,
    TextBatch,
    concat_ranges,
    segment_sums,
    splitmix64,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


def compute_base_counts(texts: TextBatch, words: TextParts) -> dict[str, np.ndarray]:
    """Compute the following counts for each text:

    * `n_words` and `word_chars`: words, and the code points they contain;
    * `n_symbols`: characters in `SYMBOLS`;
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.
    """
    is_char_start = (texts.data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start & ~texts.blanks(), texts.offsets),
        "n_symbols": segment_sums(
            byte_lookup_table(SYMBOLS)[texts.data], texts.offsets
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _factorize_parts(parts: TextParts) -> np.ndarray:
    """Encode parts as integers that match only for identical parts within the same text."""
    codes = parts.values.dictionary_encode().indices.to_numpy()
    return (parts.owners << 32 | codes).view(np.uint64)


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    is_duplicate = pd.Index(_factorize_parts(lines)).duplicated()
    return segment_sums(
        is_duplicate & has_word.to_numpy(zero_copy_only=False), lines.offsets
    )


def _count_repeated_words(words: TextParts) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = window_hashes(splitmix64(_factorize_parts(words)), REPEAT_WINDOW)[
        starts
    ]
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
