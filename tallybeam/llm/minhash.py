"""Word shingling and one-permutation MinHash signatures.

Shingles are hashed with a single hash function whose range is split into bins, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence, which is
the optimal densification of Shrivastava (2017). Two signatures match in a bin with a probability equal to the
Jaccard similarity of the sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tallybeam.llm.pieces import Pieces, hash_texts, is_ascii_whitespace, runs, mix64
from tallybeam.llm.ragged import Ragged


@dataclass(frozen=True)
class MinHash:
    """MinHash with LSH banding. With the defaults, a pair of similarity 0.8 is missed about 3 times in a million."""

    shingle_words: int = 5
    bands: int = 32
    bins_per_band: int = 5

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set ``size``, a 128-bit ``digest`` of the set, and its LSH ``buckets``."""
        sets = self.shingle_sets(texts)
        banded = self.signatures(sets).reshape(
            len(sets), self.bands, self.bins_per_band
        )
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for bin_idx in range(self.bins_per_band):
            band_keys = mix64(band_keys + banded[:, :, bin_idx])
        buckets = Ragged.of_lengths(
            band_keys.ravel().view(np.int64), np.full(len(sets), self.bands)
        )
        digests = pa.array(
            [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sets.lengths, digests, buckets.to_lists()], ["size", "digest", "buckets"]
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        return sets.like(sets.values.view(np.int64)).to_lists()

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        data = Ragged.of_bytes(pc.ascii_lower(texts))
        pieces = Pieces.cut(data, *runs(data, ~is_ascii_whitespace(data.values)))
        words = pieces.spread(hash_texts(pieces.distinct))

        remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        hashes = np.zeros_like(words.values)
        for offset in range(self.shingle_words):
            hashes = mix64(
                hashes + np.roll(words.values, -offset) * (remaining_words > offset)
            )
        is_shingle = remaining_words >= self.shingle_words
        is_shingle[words.firsts] = True

        shingles = words.like(hashes).where(is_shingle)
        for row in shingles:
            row.sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.firsts] = True
        return shingles.where(is_first_occurrence)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature row per sorted set. The signature of an empty set is all zeros."""
        num_bins = self.bands * self.bins_per_band
        flat_bins = sets.rows * num_bins + (
            (sets.values >> 32) * np.uint64(num_bins) >> 32
        ).view(np.int64)
        min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
        values = np.zeros(len(sets) * num_bins, np.uint64)
        is_filled = np.zeros(len(sets) * num_bins, bool)
        values[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
            sets.values[min_indices],
            True,
        )

        empty_bins = np.flatnonzero(~is_filled & np.repeat(sets.lengths > 0, num_bins))
        probes = (
            mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
            .reshape(num_bins, num_bins)
            .argsort(axis=0)
        )
        for probe_offsets in probes - np.arange(num_bins):
            probed_bins = empty_bins + probe_offsets[empty_bins % num_bins]
            values[empty_bins] = values[probed_bins]
            empty_bins = empty_bins[~is_filled[probed_bins]]
        return values.reshape(len(sets), num_bins)
