"""PII patterns and validators: strict formats for definite matches, and loose formats for candidate generation."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass

import regex

from stratamart.llm.spans import Span

_AT = r"(?: ?[\[({<](?:at|@)[\])}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({<](?:dot|\.)[\])}>] ?| dot |\.)"
# RE2 prefilter: a text that doesn't match this pattern cannot match any of the formats.
TRIGGER = r"(?i)[0-9@]|:[a-f]*:|\bdot\b|[\[({<]at[\])}>]" + rf"| at [^ .]+{_DOT}[^\s.]"


@dataclass(frozen=True)
class PersonalDataFormat:
    """A regex pattern and the checksum or range check that validates its matches."""

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]


def extract_digits(value: str) -> str:
    return "".join(filter("0123456789".__contains__, value))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
    )


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_ssn(value: str) -> bool:
    return bool(
        regex.fullmatch(
            r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", extract_digits(value)
        )
    )


def _is_phone_number(value: str) -> bool:
    """Check for a North American number, or one with a leading zero as a trunk or international prefix."""
    return bool(
        regex.fullmatch(r"1?[2-9]\d\d[2-9]\d{6}|0\d{8,14}", extract_digits(value))
    )


def _has_known_tld(value: str) -> bool:
    return bool(
        regex.search(r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk)$", value)
    )


# `++(*SKIP)` finds the same matches as `+` but avoids retrying from every character of a long run.
STRICT_FORMATS = (
    PersonalDataFormat(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    PersonalDataFormat(
        "ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4
    ),
    PersonalDataFormat("card", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    PersonalDataFormat(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)

_WORD_BOUNDARY_TEMPLATE = r"(?a)(?<!\w){}(?!\w)"
_SPELLED_EMAIL = (
    rf"(?i:[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}})"
)
LOOSE_FORMATS = tuple(
    PersonalDataFormat(
        kind, regex.compile(_WORD_BOUNDARY_TEMPLATE.format(pattern)), is_valid
    )
    for kind, pattern, is_valid in (
        ("spelled_email", _SPELLED_EMAIL, _has_known_tld),
        ("long_ip", r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}", _is_ipv6),
        (
            "other_card",
            r"\d(?:[ ./-]?\d){12,18}",
            lambda value: passes_luhn(extract_digits(value)),
        ),
        ("local_phone", r"\(?\d(?:(?:\) ?| ?\(|[ ./-])?\d){6,14}", _is_phone_number),
        ("ssn", r"\d{3}[ -]?\d\d[ -]?\d{4}", _is_ssn),
        (
            "iban",
            r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
            lambda value: iban_remainder(value) == 1,
        ),
    )
)


def certain_spans(text: str) -> list[Span]:
    """Return each strict format's leftmost non-overlapping matches, excluding those that fail validation."""
    matches = (
        (fmt, match) for fmt in STRICT_FORMATS for match in fmt.pattern.finditer(text)
    )
    return [
        (fmt.kind, *match.span()) for fmt, match in matches if fmt.is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return loose format matches from every start offset, without validation. Spans may overlap."""
    return [
        (fmt.kind, *match.span())
        for fmt in LOOSE_FORMATS
        for match in fmt.pattern.finditer(text, overlapped=True)
    ]
