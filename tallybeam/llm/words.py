"""Tokenize a text of any length into bounded batches of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

_BATCH_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def build_translation_table(separators: bytes = b"") -> bytes:
    """Build a translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def iter_word_batches(
    text: bytes, translation_table: bytes, batch_bytes: int = _BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Translate the text, split it on ASCII whitespace and yield batches in order. Words never span batches."""
    text, start = text.translate(translation_table), 0
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + batch_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end
