"""Detect and redact credentials in text.

Three regexes match secrets directly. In addition, every assignment is lexed, and its literals are
reported if the name is sensitive and the value is a plausible secret. This includes literals that
reach the name through constant propagation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cofilter.llm.assignments import Value, lex_assignments
from cofilter.llm.texts import TextBatch, apply_text_udf

MIN_SCORE = 0.5
MIN_SECRET_CHARS = 6
MASK = "[SECRET]"

# Maps each kind to (regex, minimum secret length). The last capture group holds the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        MIN_SECRET_CHARS,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Sensitivity scores for the words, or concatenated adjacent word pairs, in an identifier.
SENSITIVE_WORDS = {
    **dict.fromkeys(("password", "passwd", "passphrase", "secret", "credential"), 1.0),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "secretkey", "signingkey"), 1.0
    ),
    **dict.fromkeys(
        ("accountkey", "encryptionkey", "masterkey", "credentials", "token"), 0.9
    ),
    **dict.fromkeys(("pwd", "pass", "auth", "authorization", "bearer"), 0.75),
}
# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error expiry field file format header hint label length message "
    "method mode name path pattern policy prompt provider size timeout ttl type uri url".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholders are detected by their prefix and suffix, and bare identifiers by their shape.
_PLACEHOLDER = re.compile(
    r"(?is)<.*>|\[.*\]|(bearer )?\$?\{.*\}|%\(.*"
    r"|(change.?me|your[ _-]|example|placeholder|redacted).*"
)
_VARIABLE_SHAPE = "$a"
_NAME_SHAPE = re.compile("a[.!?:]?")

# Texts that do not match this pattern cannot contain a finding.
_PREFILTER_PATTERN = r"[:=]|AKIA|[0-9a-f]{24}"

_FINDINGS_SCHEMA = (
    "array<struct<kind string, start long, end long, secret_start long, score double>>"
)


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret itself begins at `secret_start`."""

    kind: str
    start: int
    end: int
    secret_start: int
    score: float


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `findings` column for each row's full `text`, sorted by start and then `KINDS` order.

    Null or empty texts have no findings. The `min_score` threshold is inclusive, and values are
    scored without truncation. Rows are scanned independently, without a shuffle, so empty input
    gives empty output. An existing `findings` column is overwritten.
    """
    field_types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
    return_type = pa.list_(pa.struct(list(zip(Finding._fields, field_types))))

    def scan_batch(texts: TextBatch) -> pa.Array:
        findings = texts.map_matching(
            _PREFILTER_PATTERN, lambda t: find_secrets(t, min_score), []
        )
        return pa.array(findings, return_type)

    return docs.withColumn("findings", apply_text_udf(scan_batch, _FINDINGS_SCHEMA))


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace every secret in `text` with `MASK`, merging overlapping secrets into one mask.

    The name preceding a secret is preserved, as are null texts, all rows and all other columns.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (f.secret_start, f.end) for f in find_secrets(text, min_score)
        ):
            if start >= cursor:
                parts += [text[cursor:start], MASK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def redact_batch(texts: TextBatch) -> pa.Array:
        return pa.array(
            texts.map_matching(_PREFILTER_PATTERN, redact_text, None), pa.string()
        )

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings in a single text. Regex matches always score 1."""
    findings = [*_find_pattern_secrets(text), *_find_assigned_secrets(text, min_score)]
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name like `dbPassword` or `AWS_ACCESS_KEY` holds a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    terms = [*words, *map(str.__add__, words, words[1:])]
    return max(SENSITIVE_WORDS.get(term, 0.0) for term in terms)


def value_plausibility(value: Value) -> float:
    """Score from 0 to 1 by entropy. Short values, placeholders and bare words or names score 0."""
    content = value.content
    if content.is_shorter(MIN_SECRET_CHARS) or len(content.counts) == 1:
        return 0.0
    if (
        _PLACEHOLDER.fullmatch(content.opening + content.last)
        or content.shape == _VARIABLE_SHAPE
    ):
        return 0.0
    if not value.quoted and _NAME_SHAPE.fullmatch(content.shape):
        return 0.0
    return min(1.0, 0.6 + content.bits() / 128)


def _find_pattern_secrets(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_chars) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_chars:
                yield Finding(kind, *match.span(), match.start(match.lastindex), 1.0)


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    visited: set[Value] = set()
    findings: dict[tuple[int, int], Finding] = {}
    for assignment in lex_assignments(text):
        sensitivity = name_sensitivity(assignment.name)
        score = sensitivity and sensitivity * value_plausibility(assignment.value)
        if score and score >= min_score:
            for start, end in assignment.value.literals(visited):
                kind = "literal" if start > assignment.start else "propagated"
                findings.setdefault(
                    (start, end), Finding(kind, start, end, start, score)
                )
    yield from findings.values()
