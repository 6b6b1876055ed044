"""Detects direct identifiers (PII): email addresses, IPv4 addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains one of these characters, so Spark can skip texts without them.
PREFILTER_PATTERN = "[0-9@]"

# The email pattern consumes the whole local part even if no domain follows, and the IP pattern only
# starts at the beginning of a digit run. Both find the same identifiers as the naive patterns, but
# in linear time on long runs.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled, half-open range ``[start, end)`` of code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    IPv4 octets must be at most 255, card numbers need 14 to 19 digits and a valid Luhn checksum,
    and phone numbers need 10 to 15 digits. Invalid matches are not searched for shorter ones.
    """
    matches_by_kind = {
        "email": (
            [match for match in EMAIL_PATTERN.finditer(text) if match[1]]
            if "@" in text
            else []
        ),
        "ip": [
            match for match in IP_PATTERN.finditer(text) if _is_valid_ipv4(match[0])
        ],
        "card": [
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ],
        "phone": [
            match
            for match in PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ],
    }
    return sort_by_start(
        Span(kind, *match.span())
        for kind in IDENTIFIER_KINDS
        for match in matches_by_kind[kind]
    )


def sort_by_start(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving input order for ties."""
    return sorted(spans, key=lambda span: span.start)


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_valid_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
