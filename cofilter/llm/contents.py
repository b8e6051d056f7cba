"""String summaries for secret scanning that are cheap to concatenate.

Repeatedly concatenated constants can grow exponentially, so their values are never materialized. A
`ContentSummary` has bounded size, accounts for every character, and supports concatenation with `+`.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice

# Entropy is exact up to this cap. The two limits below only affect values that exceed it.
MAX_BITS = 60
_MAX_DISTINCT = 16
_MAX_COUNT = 2**MAX_BITS

PREFIX_CHARS = 12

_DOTTED_WORDS = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+")
_IRREGULAR_SHAPE = "0"


@dataclass(frozen=True)
class ContentSummary:
    """A string's prefix (`opening`), `last` character, character `counts` and `shape`.

    The shape collapses words joined by dots or hyphens to `a`, as in `$a` or `a!`. A shape longer
    than three characters becomes `0`, since no concatenation could turn it into an identifier.
    """

    opening: str
    last: str
    counts: dict[str, int]
    shape: str

    @classmethod
    def of(cls, text: str) -> ContentSummary:
        """Build the summary of a string."""
        return cls(
            text[:PREFIX_CHARS], text[-1:], _cap_counts(Counter(text)), _shape(text)
        )

    def __add__(self, other: ContentSummary) -> ContentSummary:
        summed_counts = {
            char: self.counts.get(char, 0) + count
            for char, count in other.counts.items()
        }
        return ContentSummary(
            (self.opening + other.opening)[:PREFIX_CHARS],
            other.last or self.last,
            _cap_counts(self.counts | summed_counts),
            _shape(self.shape + other.shape),
        )

    def is_shorter(self, length: int) -> bool:
        """Return whether the string is shorter than `length`. Only exact for `length` up to 16."""
        return sum(self.counts.values()) < length

    def bits(self) -> float:
        """Return the length times the per-character Shannon entropy, capped at `MAX_BITS`."""
        length = sum(self.counts.values())
        return min(
            MAX_BITS, sum(n * math.log2(length / n) for n in self.counts.values())
        )


def _cap_counts(counts: dict[str, int]) -> dict[str, int]:
    return {
        char: min(count, _MAX_COUNT)
        for char, count in islice(counts.items(), _MAX_DISTINCT)
    }


def _shape(text: str) -> str:
    shape = _DOTTED_WORDS.sub("a", text, count=2)
    return shape if len(shape) <= 3 else _IRREGULAR_SHAPE
