"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= sum(char.isdigit() for char in match[0]) <= 15


# The email and IP patterns also consume incomplete prefixes. Otherwise the regex engine would
# retry from every character of the prefix, which takes quadratic time.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_PII_PREFILTER = re.compile(r"[0-9@]")

PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, dropping any that fail validation."""
    if not _PII_PREFILTER.search(text):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
