"""PII formats: the pattern, validation and format-preserving pseudonymization of each type.

A match's boundaries depend only on its pattern and on the parts that pseudonymization preserves.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from cofilter.llm.feistel import Permutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes, keyed by the number of digits that almost always follow them.
CALLING_CODES = {
    8: "45 47 65",
    9: "27 31 33 34 41 48 61 351 420",
    10: "1 7 30 44 52 90 91",
}
MIN_PHONE_DIGITS = 6

_DIGITS = string.digits
_ALPHABETS = (
    _DIGITS,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþąăćčďđęěğłńňőřśşšťůűźżž",
    "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюяєії",
)
_ALPHABET_OF = {
    char: alphabet for alphabet in _ALPHABETS for char in alphabet + alphabet.upper()
}
_ALPHANUMERIC = "".join(_ALPHABET_OF)

_OCTETS = (range(10), range(10, 100), range(100, 256))
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Calling codes are prefix-free.
_CALLING_CODE = (
    r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)


def _replace_matches(value: str, pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of `pattern` with the next of `replacements`, preserving separators."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), value)


def _permute_alphanumerics(value: str, permutation: Permutation, domain: str) -> str:
    """Permute letters within their alphabets and digits among digits, preserving case."""
    chars = re.findall(f"[{_ALPHANUMERIC}]", value)
    permuted = permutation.choices(
        [*map(str.lower, chars)], [*map(_ALPHABET_OF.get, chars)], domain
    )
    cased = (new.upper() if old.isupper() else new for old, new in zip(chars, permuted))
    return _replace_matches(value, f"[{_ALPHANUMERIC}]", cased)


def _luhn_sum(digits: list[int], positions: range) -> int:
    weighted = (digits[pos] * (2 - (len(digits) - pos) % 2) for pos in positions)
    return sum(number // 10 + number for number in weighted) % 10


def _pseudonymize_card(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a card number, preserving the network digit and each 4-digit group's Luhn sum.

    This ensures that if other digits precede the card, no other four groups become a valid card
    number and match in its place.
    """
    digits = [int(digit) for digit in re.findall(r"\d", value)]
    positions = range(len(digits))
    if not 2 <= digits[0] <= 6 or _luhn_sum(digits, positions):
        return None
    groups = [positions[start : start + 4] for start in positions[::4]]
    new_digits = list(digits)
    free_positions = [pos for group in groups for pos in group[:-1] if pos]
    permuted = permutation.choices(
        [digits[n] for n in free_positions],
        [range(10)] * len(free_positions),
        f"card {digits[0]}",
    )
    for pos, digit in zip(free_positions, permuted):
        new_digits[pos] = digit
    for group in groups:
        while _luhn_sum(new_digits, group) != _luhn_sum(digits, group):
            new_digits[group[-1]] = (new_digits[group[-1]] + 1) % 10
    return _replace_matches(value, r"\d", map(str, new_digits))


def _iban_check_digits(country: str, account: str) -> str:
    characters = f"{account}{country}00".replace(" ", "")
    number = "".join(str(int(character, 36)) for character in characters)
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_iban(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_alphanumerics(account, permutation, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_phone(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a phone number, preserving the calling code.

    A number maps to the same digits with or without its calling code. The end of a number can be
    ambiguous, so each digit after the first `MIN_PHONE_DIGITS` depends only on the preceding ones,
    and trailing digits never change the number's pseudonym.
    """
    digits = re.findall(r"\d", value)
    code_match = re.match(rf"\+({_CALLING_CODE})", value)
    code_length = len(code_match[1]) if code_match else len(digits) - 10
    national_digits = digits[code_length:]
    new_digits = permutation.choices(
        national_digits[:MIN_PHONE_DIGITS], [_DIGITS] * MIN_PHONE_DIGITS, "phone"
    )
    for pos in range(MIN_PHONE_DIGITS, len(national_digits)):
        plaintext_prefix = "".join(
            national_digits[:pos] if permutation.step > 0 else new_digits
        )
        new_digits += permutation.choices(
            [national_digits[pos]], [_DIGITS], f"phone {plaintext_prefix}"
        )
    return _replace_matches(value, r"\d", digits[:code_length] + new_digits)


def _pseudonymize_ssn(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an SSN, keeping the area, group and serial number within issuable ranges."""
    fields = [int(field) for field in value.split("-")]
    if not all(field in allowed for field, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.choices(fields, _SSN_FIELDS, "ssn"))


def _pseudonymize_ip_address(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    octet_ranges = [_OCTETS[len(octet) - 1] for octet in octets]
    if not all(int(octet) in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(
        map(str, permutation.choices(list(map(int, octets)), octet_ranges, "ip"))
    )


def _pseudonymize_date(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize a date consistently across all supported date formats.

    Slash-separated dates are parsed month first, unless the first number is above 12. To keep this
    reversible, the pseudonym's day of month is above 12 exactly when the original's is.
    """
    slash_format = "%d/%m/%Y" if value[:2] > "12" else "%m/%d/%Y"
    date_format = (
        "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else slash_format
    )
    fields = dict(
        zip(re.findall(r"\w", date_format), map(int, re.findall(r"\d+", value)))
    )
    try:
        day = date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    if not FIRST_DATE <= day <= LAST_DATE:
        return None
    ordinals = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    while True:
        day = date.fromordinal(
            *permutation.choices([day.toordinal()], [ordinals], "date")
        )
        if (day.day > 12) == (fields["d"] > 12):
            return day.strftime(date_format)


def _pseudonymize_email(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an email address, preserving punctuation and the top-level domain."""
    address, _, tld = value.rpartition(".")
    return f"{_permute_alphanumerics(address, permutation, 'email')}.{tld}"


def _number(pattern: str, separators: str = "") -> str:
    """Wrap `pattern` so it does not match inside a word or a number joined by `separators`."""
    if separators:
        pattern = rf"(?<!\d[{separators}])(?:{pattern})(?![{separators}]\d)"
    return rf"(?<!\w)(?:{pattern})(?:(?!\w)|(?=T\d))"


def _regex_alternation(words: str) -> str:
    return f"(?:{words.replace(' ', '|')})"


_LOCAL = f"[{_ALPHANUMERIC}ßςı_.%+-]"
_LABEL = f"[{_ALPHANUMERIC}ßςı-]"
_EMAIL = (
    rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+@(?:{_LABEL}{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
)
_IBAN = "|".join(
    rf"{_regex_alternation(c)}\d\d(?: ?[A-Z\d]){{{n - 4}}}"
    for n, c in IBAN_COUNTRIES.items()
)
_CARD = r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_SSN = r"\d{3}-\d\d-\d{4}"
_DATE = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}"
_NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"

# A variable-length phone number ends before anything that matches another PII pattern.
_PHONE_SEPARATOR = r"(?:\)?[ .-]\(?|[()])"
_OTHER_VALUE = rf"(?:{_CARD}|{_SSN}|{_DATE}|{_IP}|{_NATIONAL_PHONE}|\d+\))(?!\d)"
_INTERNATIONAL_PHONE = "|".join(
    [
        *(
            rf"{_regex_alternation(codes)}(?:{_PHONE_SEPARATOR}?\d){{{n}}}"
            for n, codes in CALLING_CODES.items()
        ),
        rf"{_CALLING_CODE}(?:{_PHONE_SEPARATOR}?\d){{{MIN_PHONE_DIGITS}}}"
        rf"(?:(?:{_PHONE_SEPARATOR}(?!{_OTHER_VALUE}))?\d){{0,7}}",
    ]
)


class PiiFormat(NamedTuple):
    """A regex `shape` and a `replace` function returning a pseudonym, or None for invalid input."""

    shape: re.Pattern
    replace: Callable[[str, Permutation], str | None]


PII_FORMATS = {
    kind: PiiFormat(re.compile(pattern, re.ASCII), replace)
    for kind, pattern, replace in [
        ("email", _EMAIL, _pseudonymize_email),
        ("iban", _number(rf"(?=[A-Z][A-Z]\d)(?:{_IBAN})"), _pseudonymize_iban),
        ("card", _number(_CARD, "."), _pseudonymize_card),
        ("ssn", _number(_SSN, "-"), _pseudonymize_ssn),
        ("date", _number(_DATE), _pseudonymize_date),
        ("ip", _number(_IP, "."), _pseudonymize_ip_address),
        (
            "phone",
            _number(rf"\+(?:{_INTERNATIONAL_PHONE})|(?:1[ .-]?)?{_NATIONAL_PHONE}"),
            _pseudonymize_phone,
        ),
    ]
}
