"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
PROTECTED = "protected"
# Text without any of these characters cannot match any of the PII kinds.
PII_PREFILTER_PATTERN = "[@0-9]"

# The email and IP patterns consume a failed candidate whole to avoid retrying from each of its characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Mention(NamedTuple):
    """An entity mention with its span (in code points, end exclusive) and normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_mentions(
    text: str, protected_pattern: re.Pattern | None = None
) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not retried."""
    if "@" in text:
        for match in _EMAIL.finditer(text):
            if match[1]:
                yield Mention("email", *match.span(), match[0].lower())
    for match in _IP.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield Mention("ip", *match.span(), match[0])
    for match in _CARD.finditer(text):
        digits = _NON_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Mention("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        digits = _NON_DIGIT.sub("", match[0])
        if 10 <= len(digits) <= 15:
            yield Mention("phone", *match.span(), digits)
    if protected_pattern:
        for match in protected_pattern.finditer(text):
            yield Mention(PROTECTED, *match.span(), match[0].lower())


def _is_octet(digits: str) -> bool:
    return int(digits[-3:]) <= 255 and not digits[:-3].strip("0")


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
