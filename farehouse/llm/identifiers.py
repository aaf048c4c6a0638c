"""Detect email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and a valid Luhn checksum."""
    reversed_digits = [int(digit) for digit in reversed(_extract_digits(value))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        16 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# Maps each kind to a regex, whose first group captures the candidate, and a validator. The
# alternative after `|` consumes runs in which no match can start, keeping the search linear-time.
_RULES = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[\x20-]?[0-9])+)", _is_card_number),
    "phone": (r"(\+[0-9][\x20().0-9-]+[0-9])", _is_phone_number),
}
KINDS = tuple(_RULES)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost matches, one kind at a time. Invalid candidates are not rescanned."""
    for kind, (pattern, is_valid) in _RULES.items():
        if kind != "email" or "@" in text:
            for match in re.finditer(pattern, text):
                if match[1] and is_valid(match[1]):
                    yield Span(kind, *match.span())


def normalise_entity(text: str, span: Span) -> bytes:
    """Return a canonical key for an identifier, ignoring case and card or phone separators."""
    value = text[span.start : span.end]
    normalised = (
        _extract_digits(value) if span.kind in ("card", "phone") else value.lower()
    )
    return f"{span.kind}:{normalised}".encode()


def may_contain_identifier(text_col: str) -> Column:
    """Return a native Spark prefilter that is true for every text containing an identifier."""
    prefilter_pattern = (
        r"@[A-Za-z0-9-]|[0-9]\.[0-9]++\.[0-9]|[0-9](?:[ -]?[0-9]){15}|\+[0-9]"
    )
    has_match = col(text_col).rlike("[@0-9]") & col(text_col).rlike(prefilter_pattern)
    return coalesce(has_match, lit(False))
