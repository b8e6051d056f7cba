"""Split texts into words that each use a single Unicode script."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from cofilter.llm.texts import TextParts, TextBatch, to_binary_array, lengths_to_offsets

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1 and follow this order. 0 is reserved for non-letters.
SCRIPTS = (*SCRIPT_RANGES, "Other")
_COMBINING_MARK = 255


class ScriptWords(NamedTuple):
    """Lowercase UTF-32 `words`, each with its script id and its span in code points."""

    words: TextParts
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(sys.maxunicode + 1, len(SCRIPTS), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(len(table))))), "U1"
    )
    table[categories != "L"] = 0
    table[categories == "M"] = _COMBINING_MARK
    return table


def split_words_by_script(texts: TextBatch, script_table: np.ndarray) -> ScriptWords:
    """Split texts into maximal same-script letter runs. Combining marks inherit the prior script."""
    lowered = pc.utf8_lower(texts.strings())
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
    code_points = np.frombuffer(
        TextBatch(lowered).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )

    scripts = script_table[code_points]
    if (is_mark := scripts == _COMBINING_MARK).any():
        scripts[is_mark] = 0
        is_mark[offsets[offsets < len(code_points)]] = False
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
        ]

    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    letter_runs = np.flatnonzero(scripts[boundaries[:-1]])
    starts = boundaries[letter_runs]
    ends = boundaries[letter_runs + 1]
    words = TextParts(
        to_binary_array(code_points, boundaries).take(letter_runs),
        np.searchsorted(starts, offsets),
    )
    text_starts = np.repeat(offsets[:-1], words.counts)
    return ScriptWords(words, scripts[starts], starts - text_starts, ends - text_starts)
