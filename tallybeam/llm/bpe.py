"""Byte-level BPE encoding and decoding.

``pretokenize`` splits a batch of texts into pieces. Within each piece, the adjacent token pair whose concatenated
bytes have the lowest rank is merged, leftmost first, until no pair is in the vocabulary. Results are cached
per piece. No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybeam.llm.pieces import TokenCache
from tallybeam.llm.pretokenize import pretokenize
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.workers import sliced_udf, sanitised_text

_CACHE_BYTES = 16 << 20
# Vectorized merging takes one pass per merge, so longer pieces use a heap instead. Both produce the same ids.
_LONG_PIECE_THRESHOLD = 64
_NO_RANK = 2**31 - 1
_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"


class BytePairCodec:
    """BPE codec in which a token's id is also its merge rank. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ``ids`` and their starting byte ``offsets`` for each text."""
        ids = self._cache.encode(pretokenize(texts))
        token_lengths = pc.binary_length(self._tokens).to_numpy().take(ids.values)
        starts = np.append(0, np.cumsum(token_lengths))
        offsets = (
            starts[:-1] - np.repeat(starts[ids.offsets[:-1]], ids.lengths)
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), ids.like(offsets).to_lists()], ["ids", "offsets"]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = Ragged.of_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        sequences = Ragged.of_lengths(
            ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return Ragged(tokens.values, tokens.offsets[sequences.offsets]).to_binary()

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the output of ``encode`` plus the bytes ``decoded`` from its ids."""
        ids, offsets = self.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [ids, offsets, self.decode(ids)], ["ids", "offsets", "decoded"]
        )

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(self._merge, _CACHE_BYTES)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Index of mergeable id pairs and their ranks. The last rank is a sentinel for pairs not in the index."""
        ranks = self._ranks
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pairs), np.int64), np.array([*pairs.values(), _NO_RANK])

    def _merge(self, pieces: pa.Array) -> Ragged:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        ragged_bytes = Ragged.of_bytes(pieces)
        piece_bytes = np.asarray(pieces.cast(pa.binary()))
        vocab_ids = np.fromiter(
            (self._ranks.get(piece, -1) for piece in piece_bytes), np.int64, len(pieces)
        )
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        for piece in np.flatnonzero(
            (vocab_ids < 0) & (ragged_bytes.lengths > _LONG_PIECE_THRESHOLD)
        ):
            ids = self._merge_by_heap(piece_bytes[piece])
            results.append((np.full(len(ids), piece), np.array(ids)))
        short_mask = np.repeat(
            (vocab_ids < 0) & (ragged_bytes.lengths <= _LONG_PIECE_THRESHOLD),
            ragged_bytes.lengths,
        )
        results += self._merge_side_by_side(
            ragged_bytes.rows[short_mask],
            self._byte_ids[ragged_bytes.values[short_mask]],
        )

        piece_indices, ids = map(np.concatenate, zip(*results))
        return Ragged.of_lengths(
            ids[np.argsort(piece_indices, kind="stable")],
            np.bincount(piece_indices, minlength=len(pieces)),
        )

    def _merge_side_by_side(
        self, piece_indices: np.ndarray, ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per piece in each vectorized pass.

        ``piece_indices`` maps each id to its piece, in both the input and the returned pairs.
        """
        pairs, pair_ranks = self._pairs
        results = []
        while len(ids):
            pieces = Ragged(
                ids,
                np.append(np.flatnonzero(np.diff(piece_indices, prepend=-1)), len(ids)),
            )
            ranks = pair_ranks[pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            ranks[pieces.offsets[1:] - 1] = _NO_RANK
            best_positions = (
                pieces.like(ranks << 32 | np.arange(len(ids))).reduce(np.minimum)
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_positions] != _NO_RANK

            active_mask = np.repeat(can_merge, pieces.lengths)
            results.append((piece_indices[~active_mask], ids[~active_mask]))
            ids[best_positions[can_merge]] = ranks[best_positions[can_merge]]
            active_mask[best_positions[can_merge] + 1] = False
            piece_indices = piece_indices[active_mask]
            ids = ids[active_mask]
        return results

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge one piece using a min-heap of candidate pairs.

        Tokens form a linked list: the token at byte ``i`` ends at ``ends[i]``, which is set to 0 once
        it is merged into its predecessor.
        """
        size = len(piece)
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                push_candidate(previous[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset of each token in ``text``.

    Each row is encoded independently and without truncation. Null or empty text produces no tokens, and
    special token strings are encoded as ordinary text.
    """
    encode_udf = sliced_udf(
        documents.sparkSession, codec.encode, f"struct<{_ENCODED_SCHEMA}>"
    )
    encoded = encode_udf(sanitised_text())
    return documents.withColumns(
        {"token_ids": encoded["ids"], "token_offsets": encoded["offsets"]}
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists and null or unknown ids yield empty bytes."""
    return encoded_df.withColumn(
        "decoded",
        sliced_udf(encoded_df.sparkSession, codec.decode, "binary")("token_ids"),
    )


def round_trip_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and then decode documents using a single Python worker per task.

    Prefer this to chaining ``encode_documents`` and ``decode_documents``. Chaining gives the same result but
    uses two workers, and the output of the first is buffered until the second reads it.
    """
    result = sliced_udf(
        documents.sparkSession,
        codec.round_trip,
        f"struct<{_ENCODED_SCHEMA}, decoded binary>",
    )(sanitised_text())
    new_columns = {
        "token_ids": result["ids"],
        "token_offsets": result["offsets"],
        "decoded": result["decoded"],
    }
    return documents.withColumns(new_columns)
