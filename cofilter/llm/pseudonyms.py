"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated and then mapped to a valid value of the same format by a keyed permutation
(`cofilter.llm.personal_formats`). Card numbers remain card numbers, dates remain dates, text
lengths are unchanged, and equal values get the same pseudonym across documents without a lookup
table or shuffle. Anyone with the secret key can restore the original values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cofilter.llm.feistel import Permutation
from cofilter.llm.personal_formats import PII_FORMATS
from cofilter.llm.texts import TextBatch, apply_text_udf, with_struct_fields

_ANY_PII_PATTERN = re.compile(
    "|".join(pii_format.shape.pattern for pii_format in PII_FORMATS.values()), re.ASCII
)

# Every PII value has a trigger character in its first 65 characters and is under 640 characters.
_TRIGGER_CHAR = "[0-9@]"
_CANDIDATE_REGION = re.compile(
    rf"{_TRIGGER_CHAR}(?:[^0-9@]{{0,720}}+{_TRIGGER_CHAR})*+"
)
_BEFORE_CLUE, _AFTER_CLUE = 65, 640

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class _Match(NamedTuple):
    """A span matching the pattern for `kind`, with its `pseudonym` (None if it is invalid)."""

    kind: str
    start: int
    end: int
    pseudonym: str | None


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace all valid `PII_FORMATS` values in `text` with pseudonyms and add `pii_spans`.

    Each span has a `kind`, `start` and exclusive `end`. Offsets are in code points and apply to
    both the original and the output text. When valid values overlap, the leftmost takes precedence,
    then the first listed format; an invalid match never masks a valid one. Null and empty texts are
    unchanged and have no spans, and runtime is linear in text length. Rows are processed
    independently, so empty input produces empty output. Other columns pass through, but an existing
    `pii_spans` column is overwritten.
    """
    return _permute_texts(docs, Permutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _permute_texts(docs, Permutation(key, step=-1))


def permute_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return `text` with its PII values permuted, along with their spans."""
    groups = _group_overlapping(_iter_matches(text, permutation))
    matches = [
        match
        for group in groups
        for match in _resolve_overlaps(text, group, permutation)
    ]
    return _apply_replacements(text, 0, len(text), matches), [
        match[:3] for match in matches
    ]


def _iter_matches(text: str, permutation: Permutation) -> Iterator[_Match]:
    """Yield the valid matches and the invalid ones tried during the scan, by start offset."""
    for region in _CANDIDATE_REGION.finditer(text):
        position = max(region.start() - _BEFORE_CLUE, 0)
        end = region.end() + _AFTER_CLUE
        while candidate := _ANY_PII_PATTERN.search(text, position, end):
            position = candidate.start() + 1
            for kind, pii_format in PII_FORMATS.items():
                if match := pii_format.shape.match(text, candidate.start(), end):
                    pseudonym = pii_format.replace(match[0], permutation)
                    yield _Match(kind, *match.span(), pseudonym)
                    if pseudonym:
                        position = match.end()
                        break


def _group_overlapping(matches: Iterable[_Match]) -> Iterator[list[_Match]]:
    group, end = [], 0
    for match in matches:
        if group and match.start >= end:
            yield group
            group = []
        group.append(match)
        end = max(end, match.end)
    if group:
        yield group


def _resolve_overlaps(
    text: str, group: list[_Match], permutation: Permutation
) -> list[_Match]:
    """Return an overlapping group's valid matches, with pseudonyms that keep the others invalid.

    If a pseudonym happened to make an overlapping match valid, the text would be parsed differently
    when restored. In that case the values are permuted again (cycle walking), which the inverse
    permutation retraces.
    """
    valid_matches = [match for match in group if match.pseudonym]
    group_start = group[0].start
    group_end = max(match.end for match in group)
    while valid_matches:
        replaced = _apply_replacements(text, group_start, group_end, valid_matches)
        if not any(
            PII_FORMATS[kind].replace(
                replaced[start - group_start : end - group_start], permutation
            )
            for kind, start, end, pseudonym in group
            if not pseudonym
        ):
            break
        valid_matches = [
            _Match(*m[:3], PII_FORMATS[m.kind].replace(m.pseudonym, permutation))
            for m in valid_matches
        ]
    return valid_matches


def _apply_replacements(text: str, start: int, end: int, matches: list[_Match]) -> str:
    parts = []
    for match in matches:
        parts += [text[start : match.start], match.pseudonym]
        start = match.end
    return "".join([*parts, text[start:end]])


def _permute_texts(docs: DataFrame, permutation: Permutation) -> DataFrame:
    def permute_batch(texts: TextBatch) -> pa.Array:
        results = texts.map_matching(
            _TRIGGER_CHAR, lambda text: permute_text(text, permutation), (None, [])
        )
        return pa.array(
            results,
            pa.struct([("text", pa.string()), ("pii_spans", pa.list_(_SPAN_TYPE))]),
        )

    return_schema = (
        "text string, pii_spans array<struct<kind string, start long, end long>>"
    )
    return with_struct_fields(docs, apply_text_udf(permute_batch, return_schema))
