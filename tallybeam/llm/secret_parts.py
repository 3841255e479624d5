"""Split a long text into chunks whose tokens have the same features as in the full text.

The first pass finds the chunk boundaries. The second computes the two features that extend beyond a token's context
window: the text's digit and punctuation density, and the shapes of whitespace-delimited strings that cross a
boundary. Only one chunk's tokens are held in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallybeam.llm.pieces import starts_code_point
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.secret_features import (
    TOKENS_AFTER,
    TOKENS_BEFORE,
    Fragments,
    ChunkContext,
    Tokens,
    token_bounds,
)


class TextChunk(NamedTuple):
    """A tokenized chunk of text that overlaps its neighbours.

    ``own`` selects the ``tokens`` assigned to this chunk; the rest only provide context. ``spans`` holds the start and
    end offsets of the assigned tokens.
    """

    tokens: Tokens
    own: slice
    surroundings: ChunkContext
    spans: np.ndarray


class _ChunkBounds(NamedTuple):
    """The byte range of a chunk, and the slice of its tokens that excludes the overlap."""

    start: int
    end: int
    own: slice


def split_into_chunks(text: pa.Array, chunk_bytes: int) -> Iterator[TextChunk]:
    """Yield the chunks of the text in a single-element array.

    Each chunk is assigned the tokens that start in one block of ``chunk_bytes`` bytes. Tokens are never split.
    """
    data = Ragged.of_bytes(text).values
    chunk_bounds = list(_cuts(data, chunk_bytes))
    start = char_offset = 0
    for bounds, context in zip(chunk_bounds, _build_chunk_contexts(data, chunk_bounds)):
        start, char_offset = bounds.start, char_offset + np.count_nonzero(
            starts_code_point(data[start : bounds.start])
        )
        tokens = _tokens(data, bounds)
        spans = [
            char_offset + tokens.code_points(offsets[bounds.own], 0)
            for offsets in (tokens.starts, tokens.ends)
        ]
        yield TextChunk(tokens, bounds.own, context, np.column_stack(spans))


def _cuts(data: np.ndarray, chunk_bytes: int) -> Iterator[_ChunkBounds]:
    def align_to_code_point(offset: int) -> int:
        while not starts_code_point(data[offset]):
            offset -= 1
        return offset

    # Context tokens are always among the first or last tokens of a block, so only those start offsets are stored.
    boundary_starts = []
    first_indices = []
    token_counts = []
    for start, end in pairwise(
        [*map(align_to_code_point, range(0, len(data), chunk_bytes)), len(data)]
    ):
        # Include the preceding code point to detect a word that continues into this block.
        scan_start = align_to_code_point(max(start - 1, 0))
        starts = scan_start + token_bounds(_to_ragged(data[scan_start:end]))[0]
        if len(starts := starts[starts >= start]):
            first_indices.append(len(boundary_starts))
            token_counts.append(len(starts))
            boundary_starts += sorted(
                {
                    *starts[: TOKENS_AFTER + 1].tolist(),
                    *starts[-TOKENS_BEFORE:].tolist(),
                }
            )

    first_indices.append(len(boundary_starts))
    boundary_starts += [len(data)] * (TOKENS_AFTER + 1)
    for (first, next_first), count in zip(pairwise(first_indices), token_counts):
        overlap = min(first, TOKENS_BEFORE)
        yield _ChunkBounds(
            boundary_starts[first - overlap],
            boundary_starts[next_first + TOKENS_AFTER],
            slice(overlap, overlap + count),
        )


def _build_chunk_contexts(
    data: np.ndarray, chunk_bounds: list[_ChunkBounds]
) -> Iterator[ChunkContext]:
    token_counts, edge_fragments = 0, []
    for bounds in chunk_bounds:
        fragments = Fragments(
            *(column[bounds.own] for column in _tokens(data, bounds).fragments)
        )
        token_counts = token_counts + fragments.census(
            np.array([0, len(fragments.kinds)])
        )
        strings = fragments.joined()
        edge_fragments.append(
            Fragments(*(column[np.unique([0, len(column) - 1])] for column in strings))
        )

    all_edges = Fragments(*map(np.concatenate, zip(*edge_fragments)))
    shapes = all_edges.joined().described()[all_edges.string_numbers]
    for bounds, chunk_shapes in zip(
        chunk_bounds,
        Ragged.of_lengths(shapes, [len(edge.kinds) for edge in edge_fragments]),
    ):
        yield ChunkContext(
            token_counts,
            {bounds.own.start: chunk_shapes[0], bounds.own.stop - 1: chunk_shapes[-1]},
        )


def _tokens(data: np.ndarray, bounds: _ChunkBounds) -> Tokens:
    return Tokens(_to_ragged(data[bounds.start : bounds.end]).to_texts())


def _to_ragged(data: np.ndarray) -> Ragged:
    return Ragged.of_lengths(data, [len(data)])
