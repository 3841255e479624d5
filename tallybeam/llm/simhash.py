"""Near-duplicate clustering of documents by Hamming distance between SimHash fingerprints (Charikar, 2002).

The texts are scanned once, and only ids and fingerprints are passed downstream. Documents with equal fingerprints
collapse into one node before any shuffle, so a group of exact duplicates costs the same as one document.
``hamming_trie`` finds the edges between the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallybeam.llm.hamming_trie import BITS, find_spanning_edges
from tallybeam.llm.words import build_translation_table, iter_word_batches
from tallybeam.llm.workers import sliced_udf, sanitised_text
from tallybeam.operators.graphs import connected_components
from tallybeam.operators.joins import skew_join
from tallybeam.storage.scratch import materialize

_LOWERCASE_TABLE = build_translation_table()


@dataclass(frozen=True)
class SimHash:
    """Computes SimHash fingerprints: a bit is 1 if it is set in the XXH64 of more than half of the text's shingles."""

    shingle_words: int = 5
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    def fingerprint(self, text: bytes) -> int:
        """Return the fingerprint of ``text`` as a signed 64-bit integer."""
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        for batch in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, batch, repeat(self.seed)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield batches of shingles. Trailing words that have not yet started one carry over to the next batch."""
        carryover, has_shingle = [], False
        for batch in iter_word_batches(text, _LOWERCASE_TABLE):
            words = carryover + batch
            n_shingles = max(len(words) - self.shingle_words + 1, 0)
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
            carryover = words[n_shingles:]
            has_shingle = has_shingle or n_shingles > 0
        if carryover and not has_shingle:
            yield iter([b" ".join(carryover)])


def group_by_simhash(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    distance: int = 3,
    rows_per_task: int = 1 << 16,
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``kept`` for each input row. Fingerprints
    that differ in at most ``distance`` bits are connected. ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags that document. No match is missed, regardless of ``rows_per_task``.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A tied bit is 0. A
    text with fewer words than a shingle forms a single shingle. A text that is null or has no words has fingerprint 0
    and is clustered like any other. A long text is processed in full, using about 30 MB on top of two copies of it.
    Each row is fingerprinted from its own text, so duplicate rows get the same result. A row with a null id gets its
    component's id, and is kept only if all ids in the component are null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprint_udf = sliced_udf(documents.sparkSession, simhash.fingerprints, "long")
    fingerprinted = materialize(
        documents.select("doc_id", fingerprint_udf(sanitised_text()).alias("node"))
    )
    nodes = materialize(
        fingerprinted.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(nodes.select("node"), distance, rows_per_task)
    )

    # Most documents have no duplicates, so only the rest need a component label.
    clustered = nodes.join(components, "node", "left").where(
        F.isnotnull("component") | (F.col("copies") > 1)
    )
    clustered = materialize(
        clustered.select(
            "node", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_doc_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    labels = skew_join(clustered, min_doc_ids, "component").select("node", "smallest")
    component_id = F.coalesce("smallest", "doc_id")
    return skew_join(fingerprinted, labels, "node").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
