"""Lex source code and configuration files to find the literals assigned to each name.

A single lexer covers the syntax common to most languages:

* `name = value`, `name: value`, `:=` and `=>`, with quoted or subscripted names and annotations;
* `#define name value`, `<name>value</name>`, calls like `set("name", value)`, and a `value` that
  follows a `name` or `key`;
* quoted and unquoted values, including in parentheses or on the next line, and YAML block scalars;
* lookup defaults, as in `getenv("X", value)` or `env.X || value`.

A value may combine adjacent literals and previously assigned names through `+`, `$name`, `${name}`
or `{name}`; these are resolved by constant propagation. Runtime is linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import add

from cofilter.llm.contents import ContentSummary

_IDENTIFIER = r"[$@]?[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.$@]) (?<!\w-) (?P<name>{_IDENTIFIER}) ["']? \]? [ \t]*+
         (?: : [ \t]*+ &? [A-Za-z][\w.\[\]<>?]*+ [ \t]++ (?==\s) )?
         (?: (?P<operator> := | => | =(?!=) | :(?![:/]) ) [ \t]*+
           | \( \s*+ ["'] (?P<argument>{_IDENTIFIER}) ["'] \s*+ , \s*+ )?
       | \#[ \t]*+ define [ \t]++ (?P<macro>{_IDENTIFIER}) [ \t]++
       | < (?P<tag>{_IDENTIFIER}(?::{_IDENTIFIER})?) (?:\s[^<>]*+)? > \s*+
         (?P<element>[^<\s]++(?:\s++[^<\s]++)*+) \s*+ </ (?P=tag) >""",
    re.VERBOSE,
)
_ACCESSOR = re.compile(r"(?i)get|set|put|env|fetch|define")

_OPENING_QUOTE = r"""[bfru]{0,2}["'`]"""
_LINE_START = re.compile(r"^[ \t]*+(?:(?:export|set|ENV|-)[ \t]++)?", re.MULTILINE)

# Syntax allowed between an assignment operator and the first term of its value.
_VALUE_PREFIX = re.compile(
    rf"""(?P<lookup>{_IDENTIFIER}) \( \s*+ ["'] {_IDENTIFIER} ["'] \s*+ , \s*+ (?:default=)? (?={_OPENING_QUOTE})
       | {_IDENTIFIER} (?:[(\[]["']{_IDENTIFIER}["'][)\]])? [ \t]++ (?:or|\|\||\?[?:]) \s++ (?={_OPENING_QUOTE})
       | (?: \( \s*+ )++
       | \\\r?\n [ \t]*+
       | \s++ (?={_OPENING_QUOTE}) (?! ["']{_IDENTIFIER}["'][ \t]*+[:=] )
       | \r?\n [ \t]++ (?= \S++ (?<!:) [ \t\r]*+ (?:\n|\Z) )""",
    re.VERBOSE,
)
_UNQUOTED_VALUE = rf"""(?: \$\{{\w+\}} | [?&](?!{_IDENTIFIER}=)(?=[^\s&]) | [^\s"'`,;?&(){{}}\[\]] )++"""
_TERM = re.compile(
    rf"""[bfru]{{0,2}} (?P<fence>\"\"\"|'''|`) (?P<block>.*?) (?P=fence)
       | [bfru]{{0,2}} (?P<quote>["']) (?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
       | (?P<bare>{_UNQUOTED_VALUE}) (?P<call>[(\[])?""",
    re.VERBOSE | re.DOTALL,
)
# On its own line, as in a .env file, an unquoted value may contain any character unless it is a call.
_WORD = re.compile(
    rf"""(?! {_OPENING_QUOTE} | [$@&*]?+[\w.:<>-]*+!? [(\[] (?![^\s"'()\[\]]*+[)\]][,;]?\w) )
         (?P<bare> [^\s"'`{{] (?:[,;]*+[^\s,;])*+ )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    rf"[ \t]*+\+\s*+|\s++\+\s*+(?={_OPENING_QUOTE})|[ \t]++\.\.?[ \t]++"
)
_ADJACENT = re.compile(rf"(?:[ \t]|\\\r?\n)*+(?={_OPENING_QUOTE})")
_ADJACENT_IN_PARENTHESES = re.compile(rf"\s*+(?={_OPENING_QUOTE})")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")

_BLOCK_HEADER = re.compile(r"(?<=[ \t])[|>][+\d-]{0,2}(?=[ \t\r]*+(?:\n|\Z))")
_LINE = re.compile(r"^([ \t]*+)(\S++(?:[^\S\n]++\S++)*+)|\Z", re.MULTILINE)


@dataclass(frozen=True, eq=False)
class Value:
    """A literal at `span`, or the concatenation of `parts`, with a summary of its full content."""

    content: ContentSummary
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple[Value, ...] = ()

    def literals(self, visited: set[Value]) -> Iterator[tuple[int, int]]:
        """Yield the spans of this value's literals, skipping values already in `visited`."""
        stack = [self]
        while stack:
            value = stack.pop()
            if value not in visited:
                visited.add(value)
                stack.extend(value.parts)
                if value.span:
                    yield value.span


@dataclass(frozen=True)
class Assignment:
    """An assignment of `value` to `name` by the statement at offset `start`."""

    name: str
    start: int
    value: Value


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in `text` in order, including those inside strings and comments.

    A name resolves to its most recently assigned value. Call results are treated as unknown.
    """
    constants: dict[str, Value] = {}
    blocks = dict(_iter_block_scalars(text)) if _BLOCK_HEADER.search(text) else {}
    line_starts = {indent.end() for indent in _LINE_START.finditer(text)}
    position, statement_end, pending_key = 0, 0, None
    while target := _ASSIGNMENT_TARGET.search(text, position):
        position = target.end()
        if not (name := _assigned_name(target)):
            continue
        if target["element"]:
            terms, parts = [], (
                _make_literal(text, *target.span("element"), quoted=True),
            )
            position = target.end("tag")
        elif position in blocks:
            terms, parts = [], (blocks[position],)
        else:
            # Read only one term inside another statement to avoid rescanning concatenations.
            terms = _iter_terms(
                text, position, target.start() in line_starts and not target["argument"]
            )
            terms = list(islice(terms, 1 if position < statement_end else None))
            parts = tuple(
                part for term in terms for part in _resolve_term(term, constants)
            )

        name = pending_key if pending_key and name == "value" else name
        pending_key = None
        if parts:
            content = reduce(add, (part.content for part in parts))
            constants[name] = Value(
                content, any(part.quoted for part in parts), parts=parts
            )
            yield Assignment(name, target.start(), constants[name])
        else:
            constants.pop(name, None)
        if terms:
            pending_key = terms[0][0].strip("\"'") if name in ("name", "key") else None
            position = max(position, _find_unquoted_term_end(terms[0]))
            statement_end = max(statement_end, terms[-1].end())


def _find_unquoted_term_end(term: re.Match) -> int:
    """Return the offset of an unquoted term's first separator, or 0 so a call's name is rescanned."""
    strict_match = _TERM.match(term.string, term.start())
    if (
        not strict_match
        or strict_match["call"]
        and re.fullmatch(_IDENTIFIER, strict_match["bare"])
    ):
        return 0
    return strict_match.end("bare")


def _assigned_name(target: re.Match) -> str:
    if target["argument"]:
        return target["argument"] if _ACCESSOR.search(target["name"]) else ""
    name = (
        target["name"] if target["operator"] else target["macro"] or target["tag"] or ""
    )
    return name.lstrip("$@")


def _iter_terms(text: str, position: int, starts_line: bool) -> Iterator[re.Match]:
    """Yield the literals, names and calls concatenated in the value at `position`."""
    prefix = _VALUE_PREFIX.match(text, position)
    if prefix and prefix["lookup"] and not _ACCESSOR.search(prefix["lookup"]):
        prefix = None
    in_parentheses = prefix and "(" in prefix[0]
    position = prefix.end() if prefix else position
    adjacent = _ADJACENT_IN_PARENTHESES if in_parentheses else _ADJACENT
    term = starts_line and not in_parentheses and _WORD.match(text, position)
    while term := term or _TERM.match(text, position):
        yield term
        separator = _CONCAT_OPERATOR.match(text, term.end())
        if not (
            separator := separator
            or not term["bare"]
            and adjacent.match(text, term.end())
        ):
            return
        term, position = None, separator.end()


def _resolve_term(term: re.Match, constants: dict[str, Value]) -> Iterator[Value]:
    """Yield the literals of a term, substituting known names with their values."""
    kind = term.lastgroup
    if kind == "call":
        return
    if term["bare"] in constants:
        yield constants[term["bare"]]
        return
    text, (position, end) = term.string, term.span(kind)
    for placeholder in _INTERPOLATION.finditer(text, position, end):
        if resolved := constants.get(placeholder[1] or placeholder[2]):
            if position < placeholder.start():
                yield _make_literal(text, position, placeholder.start(), kind != "bare")
            yield resolved
            position = placeholder.end()
    if position < end:
        yield _make_literal(text, position, end, kind != "bare")


def _make_literal(text: str, start: int, end: int, quoted: bool) -> Value:
    return Value(ContentSummary.of(text[start:end]), quoted, (start, end))


@dataclass
class _BlockScalar:
    """A partially parsed block scalar, whose `content` summarizes the text from `start` to `end`."""

    header: int
    indent: int
    start: int
    end: int
    content: ContentSummary = ContentSummary.of("")


def _iter_block_scalars(text: str) -> Iterator[tuple[int, Value]]:
    """Yield the offset of each line-ending `|` or `>` and the value of the indented block below it.

    A nested block's summary is merged into its parent's, so no line is scanned twice.
    """
    stack: list[_BlockScalar] = []
    last_end = 0
    for line in _LINE.finditer(text):
        indent = len(line[1] or "")
        while stack and indent <= stack[-1].indent:
            block = stack.pop()
            if block.start < last_end:
                content = block.content + ContentSummary.of(text[block.end : last_end])
                yield block.header, Value(content, True, (block.start, last_end))
                for parent in stack[-1:]:
                    parent.content += (
                        ContentSummary.of(text[parent.end : block.start]) + content
                    )
                    parent.end = last_end
        if header := _BLOCK_HEADER.search(text, *line.span()):
            next_line = _LINE.search(text, line.end())
            start = next_line.start(2) if next_line[2] else len(text)
            stack.append(_BlockScalar(header.start(), indent, start, start))
        last_end = line.end()
