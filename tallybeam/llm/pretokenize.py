r"""Byte-level BPE pre-tokenization without a regular expression engine.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

Each code point is mapped to a symbol using its class and two code points of lookahead. Over these symbols the
pattern is a small finite automaton, so each symbol defines a state transition function. Function composition is
associative, so a parallel prefix scan can compute the state at every position of a slice at once.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from tallybeam.llm import pieces
from tallybeam.llm.pieces import Pieces, classify_bytes, starts_code_point
from tallybeam.llm.ragged import Ragged

# Suffixes that may follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class _Symbol(IntEnum):
    OTHER = pieces.OTHER
    LETTER = pieces.LETTER
    NUMBER = pieces.NUMBER
    SPACE = pieces.SPACE
    # The last whitespace character before other text: a space prefixes that text, any other kind is its own piece.
    LAST_BLANK = 4
    LAST_SPACE = 5
    # An apostrophe followed by a one- or two-letter contraction suffix.
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class _State(IntEnum):
    """Automaton states. A symbol that starts a piece enters the state with the same integer value."""

    IN_OTHERS = 0
    IN_LETTERS = 1
    IN_NUMBERS = 2
    IN_SPACES = 3
    AFTER_BLANK = 4
    COMPLETE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def _next_state(state: _State, symbol: _Symbol) -> _State | None:
    """Return the next state if the symbol extends the current piece, or None if it starts a new one."""
    if symbol == _Symbol.LETTER and state in (
        _State.ONE_LETTER_DUE,
        _State.TWO_LETTERS_DUE,
    ):
        return _State(state - 1)
    if symbol in (_Symbol.SHORT_CONTRACTION, _Symbol.LONG_CONTRACTION):
        symbol = _Symbol.OTHER
    if symbol <= _Symbol.SPACE and state in (_State(symbol), _State.AFTER_BLANK):
        return _State(symbol)
    return None


class _Automaton:
    """Enumerates the transition functions of all symbol sequences and precomputes their composition table.

    The single-symbol functions come first, followed by their start-of-text variants.
    """

    def __init__(self) -> None:
        transitions = [
            [_next_state(state, symbol) for state in _State] for symbol in _Symbol
        ]
        transitions += [[None] * len(_State)] * len(_Symbol)
        self.begins_piece = np.array(
            [[dest is None for dest in row] for row in transitions]
        )

        symbol_fns = [
            tuple(i % len(_Symbol) if dest is None else dest for dest in row)
            for i, row in enumerate(transitions)
        ]
        functions = list(symbol_fns)
        for first in functions:
            functions += sorted(
                {self._compose(first, second) for second in symbol_fns}.difference(
                    functions
                )
            )
        self.then = np.array(
            [
                [functions.index(self._compose(a, b)) for b in functions]
                for a in functions
            ],
            np.uint8,
        )
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.state = np.array([function[0] for function in functions], np.uint8)

    @staticmethod
    def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a piece.

        A position is dropped from the scan once earlier symbols can no longer affect its state.
        """
        prefixes = self.then.take(
            np.roll(symbols, 1).astype(np.uint16) * len(self.then) + symbols
        )
        pending = np.flatnonzero(~self.is_constant.take(prefixes))
        stride = 2
        while len(pending):
            prefixes[pending] = self.then[prefixes[pending - stride], prefixes[pending]]
            pending = pending[~self.is_constant[prefixes[pending]]]
            stride = 2 * stride
        return self.begins_piece.take(
            symbols * len(_State) + np.roll(self.state.take(prefixes), 1)
        )


_get_automaton = cache(_Automaton)


def _encode_symbols(
    classes: np.ndarray, lead_bytes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    symbols = classes.copy()
    has_next = ~np.roll(is_text_start, -1)
    is_last_space = (
        (classes == pieces.SPACE) & has_next & (np.roll(classes, -1) != pieces.SPACE)
    )
    last_spaces = np.flatnonzero(is_last_space)
    symbols[last_spaces] = np.where(
        lead_bytes[last_spaces] == ord(" "), _Symbol.LAST_BLANK, _Symbol.LAST_SPACE
    )

    apostrophes = np.flatnonzero(lead_bytes == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[has_next[matches + offset]]
            matches = matches[lead_bytes[matches + offset + 1] == letter]
        symbols[matches] = (
            _Symbol.SHORT_CONTRACTION if len(suffix) == 1 else _Symbol.LONG_CONTRACTION
        )
    return symbols + is_text_start * np.uint8(len(_Symbol))


def pretokenize(texts: pa.Array) -> Pieces:
    """Split each text into matches of the split pattern. The matches cover the entire text."""
    data = Ragged.of_bytes(texts)
    is_lead_byte = starts_code_point(data.values)
    is_start = np.zeros(len(is_lead_byte), bool)
    is_start[data.firsts] = True
    symbols = _encode_symbols(
        classify_bytes(data.values)[is_lead_byte],
        data.values[is_lead_byte],
        is_start[is_lead_byte],
    )
    is_start[is_lead_byte] = _get_automaton().piece_starts(symbols)
    offsets = np.append(np.flatnonzero(is_start), len(is_start))
    return Pieces.cut(data, offsets[:-1], offsets[1:])
