"""Detect email addresses, IP addresses, card and phone numbers with regexes and validators."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    odd_digits = map(int, digits[::-2])
    even_digits = map(int, digits[-2::-2])
    return (
        sum(odd_digits) + sum(sum(divmod(2 * digit, 10)) for digit in even_digits)
    ) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


class _IdentifierSpec(NamedTuple):
    needs_one_of: str
    pattern: re.Pattern
    check: Callable[[str], bool]


DIGITS = "0123456789"
# The patterns never rescan a run of characters, so they run in linear time. To achieve this, the
# email pattern also consumes words that are not addresses, which its validator then rejects.
_IDENTIFIERS = {
    "email": _IdentifierSpec(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": _IdentifierSpec(
        DIGITS, re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"), _is_ip
    ),
    "card": _IdentifierSpec(DIGITS, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": _IdentifierSpec(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIERS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _IDENTIFIERS.items()
        if contains_any_char(text, prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def contains_any_char(text: str, characters: str) -> bool:
    """Check for any of ``characters``, as a fast prefilter that skips the regex for most texts."""
    return any(character in text for character in characters)
