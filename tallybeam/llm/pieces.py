"""Vectorised splitting of UTF-8 texts into words and other pieces.

Pieces repeat often, so they are dictionary-encoded. Expensive computations then run once per distinct piece
in each slice of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallybeam.llm.ragged import Ragged

OTHER, LETTER, NUMBER, SPACE = range(4)

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte by its code point as a Unicode letter, number, whitespace or other."""
    classes = _class_codes(
        is_ascii_letter(data),
        (data >= ord("0")) & (data <= ord("9")),
        is_ascii_whitespace(data),
    )

    non_ascii_idx = np.flatnonzero(data >= 0x80)
    chars = Ragged(
        data[non_ascii_idx],
        np.append(np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)),
    )
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    classes[non_ascii_idx] = np.repeat(
        _class_codes(*(np.asarray(fn(chars.to_texts())) for fn in predicates)),
        chars.lengths,
    )
    return classes


def _class_codes(
    is_letter: np.ndarray, is_number: np.ndarray, is_space: np.ndarray
) -> np.ndarray:
    return (
        is_letter * np.uint8(LETTER)
        + is_number * np.uint8(NUMBER)
        + is_space * np.uint8(SPACE)
    )


def starts_code_point(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def runs(
    texts: Ragged, mask: np.ndarray, can_extend: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of bytes selected by ``mask``.

    A run also ends before any byte where ``can_extend`` is false.
    """
    continues_run = mask & np.roll(mask, 1) & can_extend
    continues_run[texts.firsts] = False
    return (
        np.flatnonzero(mask & ~continues_run),
        np.flatnonzero(mask & ~np.roll(continues_run, -1)) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, np.asarray(texts.cast(pa.binary()))),
        np.uint64,
        len(texts),
    )


def hash_char_ngrams(words: pa.Array, orders: Sequence[int]) -> Ragged:
    """Hash the code point n-grams of each word, after padding it with a space on both sides."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        Ragged.of_bytes(padded).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points = Ragged.of_lengths(code_points, pc.utf8_length(padded).to_numpy())
    remaining = np.repeat(code_points.offsets[1:], code_points.lengths) - np.arange(
        len(code_points.values)
    )

    hashes = np.empty((len(remaining), len(orders)), np.uint64)
    rolling_hash = np.ones(len(remaining), np.uint64)
    for order in range(1, max(orders) + 1):
        rolling_hash = (
            rolling_hash + np.roll(code_points.values, 1 - order)
        ) * _MIX_FIRST
        if order in orders:
            hashes[:, orders.index(order)] = rolling_hash
    in_bounds = np.stack([remaining >= order for order in orders], axis=1)
    return Ragged.of_lengths(
        hashes[in_bounds],
        sum(np.maximum(code_points.lengths - order + 1, 0) for order in orders),
    )


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of size ``2 ** bits``."""
    return (hashes >> (64 - bits)).view(np.int64)


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces. ``numbers`` holds each text's indices into the ``distinct`` dictionary."""

    distinct: pa.Array
    numbers: Ragged

    @classmethod
    def cut(cls, texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Pieces:
        with_gaps = Ragged(
            texts.values, np.append(0, np.stack([starts, ends], axis=1))
        ).to_texts()
        encoded = with_gaps.take(np.arange(1, len(with_gaps), 2)).dictionary_encode()
        return cls(
            encoded.dictionary,
            Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)),
        )

    @classmethod
    def words(cls, texts: pa.Array, with_numbers: bool = False) -> Pieces:
        """Split texts into lowercased runs of letters, including numbers if ``with_numbers`` is set."""
        data = Ragged.of_bytes(texts)
        classes = classify_bytes(data.values)
        pieces = cls.cut(
            data,
            *runs(data, (classes == LETTER) | ((classes == NUMBER) & with_numbers)),
        )
        lowercased = pc.utf8_lower(pieces.distinct).dictionary_encode()
        return cls(lowercased.dictionary, pieces.spread(lowercased.indices.to_numpy()))

    def spread(self, lookup: np.ndarray) -> Ragged:
        """Map each text's pieces to their values in ``lookup``, which has one entry per distinct piece."""
        return self.numbers.like(lookup.take(self.numbers.values, axis=0))


class TokenCache:
    """Cache of token ids by piece. When it exceeds ``max_bytes``, all but the latest lookup's pieces are evicted."""

    def __init__(self, tokenize: Callable[[pa.Array], Ragged], max_bytes: int) -> None:
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, pieces: Pieces) -> Ragged:
        """Return the concatenated 32-bit token ids of each text's pieces."""
        packed = Ragged.of_bytes(
            self._look_up(pieces.distinct).take(pieces.numbers.values)
        )
        return Ragged(
            packed.values.view(np.int32), packed.offsets[pieces.numbers.offsets] // 4
        )

    def _look_up(self, requested: pa.Array) -> pa.Array:
        # Build the hash table on the requested pieces, which are far fewer than the cached ones.
        matches = pc.index_in(self._pieces, value_set=requested)
        cache_idx = np.full(len(requested), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())

        misses = requested.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = self._tokenize(misses)
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays(
            [self._ids, new_ids.like(new_ids.values.astype(np.int32)).to_binary()]
        )

        requested_ids = self._ids.take(cache_idx)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = requested, requested_ids
        return requested_ids
