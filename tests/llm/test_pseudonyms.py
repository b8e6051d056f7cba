"""Pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import ipaddress
import random
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import product
from unicodedata import category

import pytest

from cofilter.llm.feistel import Permutation
from cofilter.llm.pseudonyms import permute_text, pseudonymize, depseudonymize
from cofilter.llm.queries import (
    SECRET_CONF_KEY,
    SECRET_ENV_VAR,
    pseudonymized_documents,
)
from cofilter.runtime.session import default_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows

# Dummy key for tests only.
KEY = b"0123456789abcdef"
FORWARD = Permutation(KEY)
BACKWARD = Permutation(KEY, step=-1)

PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "CZ65 0800 0000 1920 0014 5399"),
    ("ssn", "123-45-6789"),
    ("date", "1984-02-29"),
    ("date", "31.12.2099"),
    ("date", "07/04/1976"),
    ("date", "25/12/1984"),
    ("ip", "192.0.2.17"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "(202) 555 0143"),
    ("phone", "+49 (0)30 901820"),
    ("email", "josé@example.com"),
    ("email", "Иван@müller.example"),
    ("email", "Jo.Doe+7@mail.example.com"),
]


def shape(value):
    return [
        (category(char), char.isascii()) if char.isalnum() else char for char in value
    ]


def pseudonym(value):
    return permute_text(value, FORWARD)[0]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


@pytest.mark.parametrize("bound", [1, 2, 10, 257, 1000])
def test_permutation_is_a_single_invertible_cycle(bound):
    visited = [0]
    for _ in range(bound):
        visited.append(FORWARD.number(visited[-1], bound, "test"))
        assert BACKWARD.number(visited[-1], bound, "test") == visited[-2]
    assert sorted(visited[1:]) == list(range(bound)) and visited[-1] == 0


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_repeated_pseudonymization_preserves_validity_and_format(kind, value):
    text = f"é🙂 ({value})."
    for _ in range(100):
        pseudonymized, spans = permute_text(text, FORWARD)
        assert spans == [(kind, 4, 4 + len(value))]
        assert pseudonymized != text and shape(pseudonymized) == shape(text)
        assert permute_text(pseudonymized, BACKWARD) == (text, spans)
        text = pseudonymized


def test_pseudonyms_have_valid_check_digits():
    assert passes_luhn(pseudonym("4111111111111111"))
    iban = pseudonym("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats_but_differ_across_keys():
    assert pseudonym("4111 1111 1111 1111").replace(" ", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+1 202-555-0143") == "+1 " + pseudonym("202-555-0143")
    assert pseudonym("JO@EXAMPLE.COM").lower() == pseudonym("jo@example.com")
    assert f"{date.fromisoformat(pseudonym('1976-07-04')):%d.%m.%Y}" == pseudonym(
        "04.07.1976"
    )
    assert permute_text("123-45-6789", Permutation(KEY[::-1]))[0] != pseudonym(
        "123-45-6789"
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "DE88370400440532013000",
        "666-45-6789",
        "2023-02-29",
        "1850-01-01",
        "256.1.1.1",
        "1.2.3.4.5",
        "version 4.0.1, 1,250,000 users, +12 @home",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert permute_text(text, FORWARD) == (text, [])


@pytest.mark.parametrize(
    ("template", "values"),
    [
        ("paid in 2024 {}", ["4111 1111 1111 1111"]),
        ("{}/12/27", ["4111111111111111"]),
        ("{}/{}", ["2020-01-01", "2020-02-01"]),
        ("{}-{}", ["01.01.2020", "31.12.2020"]),
        ("{}/24", ["192.0.2.17"]),
        ("{} 12 times", ["+44 20 7946 0958"]),
        ("{} {}", ["+1 202 555 0143", "4111 1111 1111 1111"]),
        ("{} {}", ["+49 30 901820", "4111 1111 1111 1111"]),
    ],
)
def test_adjacent_digits_do_not_affect_detection_or_pseudonym(template, values):
    for _ in range(50):
        text = template.format(*values)
        values = list(map(pseudonym, values))
        assert pseudonym(text) == template.format(*values) != text
        assert permute_text(template.format(*values), BACKWARD)[0] == text


def test_variable_length_phone_pseudonym_is_unaffected_by_trailing_digits():
    assert pseudonym("+49 30 901820 12 times").startswith(pseudonym("+49 30 901820"))


def reference_is_valid(candidate):
    """Check for a valid card number, IBAN, date or IPv4 address using checksums and the stdlib."""
    compact = re.sub("[ -]", "", candidate)
    if re.fullmatch(r"[2-6]\d{3}(\d{9,15}|([ -]\d{4}){3}| \d{6} \d{5})", candidate):
        return passes_luhn(compact)
    if re.fullmatch(r"(DE|GB)( ?\w){20}|CZ( ?\w){22}", candidate, re.ASCII):
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y") * (
        len(candidate) == 10
    ):
        with suppress(ValueError):
            return 1900 <= datetime.strptime(candidate, date_format).year < 2100
    with suppress(ValueError):
        return bool(ipaddress.IPv4Address(candidate))
    return False


def test_brute_force_scan_finds_no_cleartext_pii():
    rng, n_found = random.Random(1), 0
    for _ in range(400):
        parts = [
            rng.choice([value, value, rng.randrange(10_000), "und"])
            for _, value in PII_SAMPLES
        ]
        text = "".join(f"{part}{rng.choice('  /,')}" for part in rng.sample(parts, 6))
        pseudonymized, spans = permute_text(text, FORWARD)
        assert permute_text(pseudonymized, BACKWARD) == (text, spans)
        for first, last in product(re.finditer(r"\w+", text), repeat=2):
            span = slice(first.start(), last.end())
            if reference_is_valid(text[span]):
                assert pseudonymized[span] != text[span], text
                n_found += 1
    assert n_found > 500


def test_values_overlapping_invalid_matches_round_trip():
    fragments = [
        "2020-02-31",
        ".12.2020",
        "666-45-",
        "2020-01-01",
        ".1.1.1",
        "4111 ",
        "BE68 ",
        "+49 ",
    ]
    for text in generate_random_texts(1, [*fragments, "1111 " * 3, *"0-./ "], 3000, 8):
        pseudonymized, spans = permute_text(text, FORWARD)
        assert permute_text(pseudonymized, BACKWARD) == (text, spans)


def test_edge_case_and_duplicate_rows_round_trip(spark, small_slices):
    rng = random.Random(1)
    long_text = " ".join(
        f"{generate_prose(1, rng.randrange(1, 300))} {value}"
        for _, value in PII_SAMPLES * 30
    )
    texts = [long_text, long_text, *EDGE_CASE_TEXTS]
    pseudonymized = pseudonymize(documents(spark, texts, "pii_spans", "kind"), KEY)
    first, second, null_row, *_ = sorted(pseudonymized.collect())
    assert first.text == second.text and not any(
        value in first.text for _, value in PII_SAMPLES
    )
    assert [
        (kind, long_text[start:end]) for kind, start, end in first.pii_spans
    ] == PII_SAMPLES * 30
    assert (null_row.text, null_row.pii_spans, null_row.kind) == (None, [], "clash")
    assert_same_rows(
        depseudonymize(pseudonymized, KEY).select("doc_id", "text"), enumerate(texts)
    )


def test_replaces_only_pii_in_sample_documents(spark, medium_dir):
    pii_pattern = r"\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\S+@[\w.]+"
    with default_settings(spark, {SECRET_CONF_KEY: KEY.decode()}):
        pseudonymized_by_id = dict(
            pseudonymized_documents(spark, medium_dir)
            .select("doc_id", "text")
            .collect()
        )
    n_values = 0
    for row in read_table_rows(medium_dir, "documents"):
        values = re.findall(pii_pattern, row["text"])
        text = pseudonymized_by_id[row["doc_id"]]
        for value in values:
            assert (value in text) == (value.isdigit() and not passes_luhn(value))
        assert re.sub(pii_pattern, "", text) == re.sub(pii_pattern, "", row["text"])
        n_values += len(values)
    assert n_values > 50


def test_empty_table_and_short_or_missing_key(spark, small_dir, monkeypatch):
    assert pseudonymize(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(documents(spark, []), b"short")
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=SECRET_ENV_VAR):
        pseudonymized_documents(spark, small_dir)
