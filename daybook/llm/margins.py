"""Word-by-word extension of removal spans while their context matches that of the retained occurrence.

A span boundary is a ``position`` in a text, and ``is_start`` tells whether the span starts or ends there. Its
margin is a short hash of each word outside the span, nearest first, so the context of two texts can be
compared without bringing both into the same task.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice

import xxhash

Span = tuple[int, int]

_WORD_PATTERN = re.compile(r"(\S+)\s*", re.ASCII)
_BLANKS_PATTERN = re.compile(r"[^\S\n]*", re.ASCII)
_REVERSED_LINE_BREAK_PATTERN = re.compile(r"(?:\s*\n\r?)?", re.ASCII)
_HASH_BYTES = 4


def normalised(word: bytes) -> bytes:
    """Apply NFKC normalisation and case folding to a word."""
    if word.isascii():
        return word.lower()
    return (
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold().encode()
    )


class MarginReader:
    """Scans a text outwards from span boundaries. Positions are code point offsets."""

    def __init__(self, utf8: bytes) -> None:
        self._forwards = utf8.decode(errors="surrogateescape")
        self._backwards = self._forwards[::-1]

    def margin(self, position: int, is_start: bool, max_words: int) -> bytes:
        """Return the concatenated hashes of up to ``max_words`` words outside a boundary."""
        return b"".join(
            word_hash
            for word_hash, _ in islice(self._beyond(position, is_start), max_words)
        )

    def widened(self, position: int, is_start: bool, margin: bytes) -> int:
        """Return the boundary position after extending it while the words match another text's ``margin``."""
        expected_hashes = (
            margin[offset : offset + _HASH_BYTES]
            for offset in range(0, len(margin), _HASH_BYTES)
        )
        for expected, (actual, next_position) in zip(
            expected_hashes, self._beyond(position, is_start), strict=False
        ):
            if actual != expected:
                break
            position = next_position
        return position

    def sparing_break(self, start: int, end: int) -> Span:
        """Trim trailing line breaks from a removal span if retained words precede it on the same line."""
        length = len(self._backwards)
        blanks_end = _BLANKS_PATTERN.match(self._backwards, length - start).end()
        if self._backwards[blanks_end : blanks_end + 1] in ("", "\n"):
            return start, end
        return (
            start,
            length
            - _REVERSED_LINE_BREAK_PATTERN.match(self._backwards, length - end).end(),
        )

    def without(self, spans: list[Span]) -> bytes:
        """Return the text with ``spans`` removed. The spans must be sorted and disjoint."""
        offsets = [
            0,
            *(position for span in spans for position in span),
            len(self._forwards),
        ]
        return _encode_utf8(
            "".join(
                self._forwards[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )

    def _beyond(self, position: int, is_start: bool) -> Iterator[tuple[bytes, int]]:
        """Scan outwards, yielding each word's hash and the boundary that includes it and its trailing whitespace."""
        if is_start:
            length = len(self._backwards)
            for match in _WORD_PATTERN.finditer(self._backwards, length - position):
                yield _hash_word(match[1][::-1]), length - match.end(1)
        else:
            for match in _WORD_PATTERN.finditer(self._forwards, position):
                yield _hash_word(match[1]), match.end()


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _hash_word(word: str) -> bytes:
    return xxhash.xxh32_digest(normalised(_encode_utf8(word)))


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
