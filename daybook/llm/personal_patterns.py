"""Strict regex patterns for PII detection. Matching runs in linear time on any input."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from daybook.llm.span_tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every IP, card and phone match lies within a match of this pattern, and none is shorter than 0.0.0.0.
_NUMERIC_PATTERN = re.compile(r"[0-9+][0-9 ().+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, dropping those that fail validation.

    IP address octets must be at most 255, phone numbers must have 9 to 15 digits, and card numbers 13 to 19 digits.
    Card numbers must also pass the Luhn check, unless ``checksums`` is false.
    """

    def is_valid_card(value: str) -> bool:
        return 13 <= len(_extract_digits(value)) <= 19 and (
            not checksums or _passes_luhn(_extract_digits(value))
        )

    rules = (
        (
            "ip",
            _IP_PATTERN,
            lambda value: all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            ),
        ),
        ("card", _CARD_PATTERN, is_valid_card),
        ("phone", _PHONE_PATTERN, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for candidate in _NUMERIC_PATTERN.finditer(text)
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text, *candidate.span())
        if is_valid(match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Match the domain first and scan backwards for the local part, to avoid quadratic time."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0
