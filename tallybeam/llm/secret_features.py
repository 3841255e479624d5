"""Tokenization and features for the secret tagger: token shape, neighbouring tokens and document statistics.

A token is a run of letters and numbers, or any other single non-whitespace character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybeam.llm import pieces
from tallybeam.llm.pieces import (
    Pieces,
    classify_bytes,
    hash_texts,
    runs,
    mix64,
    starts_code_point,
)
from tallybeam.llm.ragged import Ragged

_LOWER, _UPPER, _DIGIT, _MARK, _WIDE, _NOT_HEX = (1 << bit for bit in range(6))
_NUM_CHAR_CLASS_MASKS = 1 << 6
_LENGTH_BIN_EDGES = (2, 4, 8, 12, 16, 24, 32, 48)
_CHANGE_BIN_EDGES = (1, 2, 4, 8)
# The character class changes at about 60% of positions in random alphanumeric strings, and about 30% in camel case.
_CHANGE_RATE_BIN_EDGES = (0.35, 0.47)
_DENSITY_BIN_EDGES = (0.01, 0.05, 0.15)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
TOKENS_BEFORE = -min(_SHAPE_OFFSETS + _WORD_OFFSETS)
TOKENS_AFTER = max(_SHAPE_OFFSETS + _WORD_OFFSETS)
# Suffixes of keywords that precede a secret. They share one feature so that the model generalises across them.
_SECRET_KEYWORD_PATTERN = (
    "(pass|passwd|password|passphrase|pwd|secret|token|key|auth|credential|bearer)s?$"
)


class Fragments(NamedTuple):
    """Consecutive fragments of whitespace-delimited strings.

    ``opens`` flags fragments that start a string, ``lengths`` holds byte lengths, and ``kinds`` holds character
    class bitmasks.
    """

    opens: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray

    @property
    def string_numbers(self) -> np.ndarray:
        return np.cumsum(self.opens) - self.opens[:1]

    def joined(self) -> Fragments:
        """Merge the fragments of each string into one. The first and last strings may be incomplete."""
        starts = np.flatnonzero(np.append(True, self.opens[1:])[: len(self.opens)])
        lengths = np.add.reduceat(self.lengths, starts)
        class_masks = np.bitwise_or.reduceat(self.kinds, starts)
        return Fragments(self.opens[starts], lengths, class_masks)

    def described(self) -> np.ndarray:
        """Encode each fragment's length bin and character class mask as a single integer shape code."""
        length_bins = np.digitize(
            np.arange(_LENGTH_BIN_EDGES[-1] + 1), _LENGTH_BIN_EDGES
        ).take(self.lengths, mode="clip")
        return length_bins * _NUM_CHAR_CLASS_MASKS + self.kinds

    def census(self, offsets: np.ndarray) -> np.ndarray:
        """Count the fragments in each offset range: in total, containing a digit, and containing punctuation."""
        masks = Ragged(self.kinds, offsets)
        return np.stack(
            [
                masks.lengths,
                *(masks.where(self.kinds & flag).lengths for flag in (_DIGIT, _MARK)),
            ]
        )


class ChunkContext(NamedTuple):
    """Document-level context that cannot be computed from a single chunk.

    ``census`` holds the token counts of the full text. ``strings`` maps the index of each boundary token to the shape
    code of its enclosing string.
    """

    census: np.ndarray
    strings: dict[int, int]


def token_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    classes = classify_bytes(texts.values)
    in_word = (classes == pieces.LETTER) | (classes == pieces.NUMBER)
    is_continuation = (in_word & np.roll(in_word, 1)) | ~starts_code_point(texts.values)
    return runs(texts, classes != pieces.SPACE, is_continuation)


class Tokens:
    """A tokenized batch of texts. ``starts`` and ``ends`` are byte offsets into the concatenated texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.data = data = Ragged.of_bytes(texts)
        self.starts, self.ends = token_bounds(data)
        self._pieces = Pieces.cut(data, self.starts, self.ends)
        self.by_text = self._pieces.numbers

    def code_points(self, offsets: np.ndarray, texts: np.ndarray | int) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of their texts."""
        trailing_bytes = np.flatnonzero(~starts_code_point(self.data.values))
        text_starts = self.data.offsets[texts]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(trailing_bytes, offsets)
                - np.searchsorted(trailing_bytes, text_starts)
            )
        )

    @cached_property
    def fragments(self) -> Fragments:
        starts_string = self.starts != np.roll(self.ends, 1)
        starts_string[self.by_text.firsts] = True
        return Fragments(
            starts_string,
            self.ends - self.starts,
            self._pieces.spread(self._shapes[0]).values,
        )

    def features(
        self, context: ChunkContext | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each feature group as a lookup table of 64-bit feature hashes and each token's row index into it."""
        class_masks, length_bins, change_bins = self._shapes
        lowercased = pc.utf8_lower(self._pieces.distinct)
        groups = {
            "shape": (
                (length_bins * 8 + change_bins) * _NUM_CHAR_CLASS_MASKS + class_masks,
                _SHAPE_OFFSETS,
            ),
            # Individual shape components let the tagger generalise to unseen shapes.
            "kinds": (class_masks, [0]),
            "length": (length_bins, [0]),
            "unrest": (change_bins, [0]),
            "word": (hash_texts(lowercased), _WORD_OFFSETS),
            "cue": (
                np.asarray(
                    pc.match_substring_regex(lowercased, _SECRET_KEYWORD_PATTERN)
                ),
                _WORD_OFFSETS,
            ),
        }
        # Append a padding entry for neighbours that fall outside the text.
        values = {
            name: np.append(raw.astype(np.uint64) + 1, np.uint64(0))
            for name, (raw, _) in groups.items()
        }
        for offset in sorted({*_SHAPE_OFFSETS, *_WORD_OFFSETS}):
            names = [name for name, (_, offsets) in groups.items() if offset in offsets]
            columns = [
                _hash_features(f"{name} {offset}", values[name]) for name in names
            ]
            yield np.column_stack(columns), self._neighbours(offset)

        token_counts, boundary_shapes = context or (
            self.fragments.census(self.by_text.offsets),
            {},
        )
        context_features = {
            "spaced": self.fragments.opens.view(np.uint8),
            "string": self._strings(boundary_shapes),
            "sequel": self._sequels(),
            "file": self._files(token_counts),
        }
        for name, token_values in context_features.items():
            yield _hash_features(name, np.arange(token_values.max(initial=0) + 1))[
                :, None
            ], token_values

    @cached_property
    def _shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The character class mask, length bin and binned frequency of class changes for each distinct token."""
        token_bytes = Ragged.of_bytes(self._pieces.distinct)
        class_masks = token_bytes.like(_BYTE_CLASS_MASKS.take(token_bytes.values))
        is_change = (class_masks.values | _NOT_HEX) != np.roll(
            class_masks.values | _NOT_HEX, 1
        )
        is_change[token_bytes.firsts] = False
        num_changes = token_bytes.like(is_change.astype(np.int32)).reduce(np.add)
        rate_bins = np.digitize(
            num_changes / token_bytes.lengths, _CHANGE_RATE_BIN_EDGES
        )
        change_bins = np.digitize(num_changes, _CHANGE_BIN_EDGES) + rate_bins * (
            num_changes >= _CHANGE_BIN_EDGES[-1]
        )
        return (
            class_masks.reduce(np.bitwise_or),
            np.digitize(token_bytes.lengths, _LENGTH_BIN_EDGES),
            change_bins,
        )

    def _neighbours(self, offset: int) -> np.ndarray:
        token_ids = self.by_text
        shifted = np.roll(token_ids.values, -offset)
        pad_widths = np.minimum(token_ids.lengths, abs(offset))
        padding = Ragged.ranges(
            (
                token_ids.offsets[:-1]
                if offset < 0
                else token_ids.offsets[1:] - pad_widths
            ),
            pad_widths,
        )
        shifted[padding.values] = len(self._pieces.distinct)
        return shifted

    def _strings(self, boundary_shapes: dict[int, int]) -> np.ndarray:
        """Encode the shape of each token's whitespace-delimited string, and whether the token starts or ends it."""
        starts_string = self.fragments.opens
        string_ids = self.fragments.string_numbers
        shapes = self.fragments.joined().described()
        for token_index, shape in boundary_shapes.items():
            shapes[string_ids[token_index]] = shape
        return (
            4 * shapes.take(string_ids) + 2 * starts_string + np.roll(starts_string, -1)
        )

    def _sequels(self) -> np.ndarray:
        """Encode the character classes of the lookahead tokens, stopping at whitespace.

        This distinguishes "Summer!24" from "Summer! 24".
        """
        starts_string, _, class_masks = self.fragments
        lookahead = (class_masks & _DIGIT > 0).astype(np.uint16)
        in_same_string = True
        for offset in range(1, TOKENS_AFTER + 1):
            in_same_string = in_same_string & ~np.roll(starts_string, -offset)
            lookahead = 4 * lookahead + in_same_string * np.roll(
                (class_masks & (_DIGIT | _MARK)) // _DIGIT, -offset
            )
        return lookahead

    def _files(self, token_counts: np.ndarray) -> np.ndarray:
        """Encode the digit and punctuation density of each token's text, to distinguish config and code from prose."""
        digit_bins, punct_bins = np.digitize(
            token_counts[1:] / np.maximum(token_counts[0], 1), _DENSITY_BIN_EDGES
        )
        return np.repeat(4 * digit_bins + punct_bins, self.by_text.lengths)


def _hash_features(group: str, values: np.ndarray) -> np.ndarray:
    return mix64(values.astype(np.uint64) + hash_texts(pa.array([group])))


def _classify_byte(byte: bytes) -> int:
    char_class = (
        _LOWER
        if byte.islower()
        else _UPPER if byte.isupper() else _DIGIT if byte.isdigit() else _MARK
    )
    return (char_class if byte.isascii() else _WIDE) | (
        0 if byte in b"0123456789abcdefABCDEF" else _NOT_HEX
    )


_BYTE_CLASS_MASKS = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)
