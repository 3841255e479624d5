"""Rank documents for many queries at once, using BM25 in exact integer arithmetic.

Queries are split into size-bounded batches, each of which is broadcast. For each batch:

1. Term sets shared between its queries are mined into a ``SharingGraph``.
2. A single pass over the texts materializes each document's length and its term frequencies for the batch's
   vocabulary. Corpus statistics are aggregated from that table.
3. Tasks score blocks of that table using the graph and keep a running top k per query. Only these hits are shuffled.

Posting lists are never shuffled by term, so a term that appears in every document does not cause skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybeam.llm.query_sharing import SharingGraph
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.words import build_translation_table, iter_word_batches
from tallybeam.llm.workers import sliced_udf, sanitised_text
from tallybeam.storage.scratch import materialize
from tallybeam.storage.tables import create_empty_df

_TERM_TRANSLATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_HITS_SCHEMA = "item_id long, doc_id long, score long"
# Caps the score accumulators for one block of documents at 32 MB.
_ACCUMULATOR_CELLS = 1 << 22

Queries = dict[int | None, set[bytes]]


@dataclass(frozen=True)
class Bm25:
    """BM25 with saturation k1 in tenths and length normalisation b in hundredths, so that scores are integers."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: int, documents: int) -> int:
        return floor(1000 * log((2 * documents + 2) / (2 * doc_freq + 1)))

    def norms(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return length norms, where 100 is an average-length document. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // total_length
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def rank_documents(
    items: DataFrame,
    documents: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    batch_bytes: int = 1 << 19,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents that score above 0.

    ``items`` has ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits and non-ASCII code
    points, with A-Z lowercased. A score is the sum of IDF weight times saturated term frequency over the item's
    distinct terms. Corpus statistics cover every document with at least one term. Ties go to the smaller ``doc_id``.

    Items are added to a batch until their terms reach ``batch_bytes``, so a batch exceeds the limit by at most one
    item. Each batch rescans the documents; batching does not affect the result.

    Null and empty texts have no terms, and long texts are not truncated. Item rows with the same id, including
    null, are merged into one item with the union of their terms. Documents are not deduplicated, so a duplicate
    can occupy two ranks. Documents with a null id count towards the statistics but are not ranked. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    batch_dfs = (
        _search_batch(batch, documents, k, bm25)
        for batch in _batch_queries(items, batch_bytes)
    )
    hits_df = reduce(
        DataFrame.union,
        batch_dfs,
        create_empty_df(items.sparkSession, StructType.fromDDL(_HITS_SCHEMA)),
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits_df.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _tokenize(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(iter_word_batches(text, _TERM_TRANSLATION_TABLE))


def _batch_queries(items: DataFrame, batch_bytes: int) -> Iterator[Queries]:
    texts_df = (
        items.select(F.col("item_id").cast("long"), sanitised_text().alias("text"))
        .distinct()
        .orderBy("item_id")
    )
    batch, size_bytes = {}, 0
    for item_id, text in texts_df.toLocalIterator():
        if size_bytes >= batch_bytes and item_id not in batch:
            yield batch
            batch, size_bytes = {}, 0
        if terms := set(_tokenize(text.encode())):
            batch.setdefault(item_id, set()).update(terms)
            size_bytes += sum(map(len, terms)) + len(terms)
    if batch:
        yield batch


def _search_batch(
    queries: Queries, documents: DataFrame, k: int, bm25: Bm25
) -> DataFrame:
    """Return each query's top ``k`` documents per partition, a superset of its global top ``k``."""
    spark = documents.sparkSession
    vocabulary = {
        term: term_id
        for term_id, term in enumerate(sorted(set().union(*queries.values())))
    }
    graph = SharingGraph.mine(
        [sorted(map(vocabulary.get, terms)) for terms in queries.values()],
        len(vocabulary),
    )

    counts_schema = "struct<length long, terms array<int>, counts array<int>>"
    count_udf = sliced_udf(spark, partial(_count_terms, vocabulary), counts_schema)
    counts_df = documents.select(
        F.col("doc_id").cast("long"), count_udf(sanitised_text()).alias("it")
    ).select("doc_id", "it.*")
    counts_df = materialize(counts_df).where(F.col("length") > 0)
    num_documents, total_length = counts_df.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = dict(
        counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    idf_weights = np.array(
        [
            bm25.weight(doc_freqs.get(term_id, 0), num_documents)
            for term_id in range(len(vocabulary))
        ]
    )

    item_ids = pa.array(list(queries), pa.int64())
    scorer = spark.sparkContext.broadcast(
        _Bm25Scorer(item_ids, graph, idf_weights, bm25, num_documents, total_length, k)
    )
    return counts_df.where(F.isnotnull("doc_id")).mapInArrow(
        lambda batches: scorer.value.best(batches), _HITS_SCHEMA
    )


def _count_terms(vocabulary: dict[bytes, int], texts: pa.Array) -> pa.StructArray:
    """Return each text's token count, and the ids and frequencies of the vocabulary terms it contains."""
    lengths, terms, counts = [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        term_freqs = Counter(map(vocabulary.get, _tokenize(text)))
        lengths.append(term_freqs.total())
        del term_freqs[None]
        terms.append(list(term_freqs))
        counts.append(list(term_freqs.values()))
    list_arrays = (pa.array(values, pa.list_(pa.int32())) for values in (terms, counts))
    return pa.StructArray.from_arrays(
        [pa.array(lengths, pa.int64()), *list_arrays], ["length", "terms", "counts"]
    )


@dataclass(frozen=True)
class _Bm25Scorer:
    """Scorer broadcast to tasks, holding one query batch and the corpus statistics."""

    item_ids: pa.Array
    graph: SharingGraph
    weights: np.ndarray
    bm25: Bm25
    population: int
    total_length: int
    k: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` documents within one partition.

        A query's threshold is the minimum score that can still enter its top ``k``.
        """
        top_hits = np.zeros((3, 0), np.int64)
        thresholds = np.ones(self.graph.queries, np.int64)
        block_rows = max(_ACCUMULATOR_CELLS // len(self.graph.operands), 1)
        for block in (
            batch.slice(row, block_rows)
            for batch in batches
            for row in range(0, len(batch), block_rows)
        ):
            scores = self._scores(block)
            if len(block) > self.k:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
                )
            query_indices, doc_indices = np.nonzero(scores >= thresholds[:, None])
            top_hits = np.hstack(
                [
                    top_hits,
                    [
                        query_indices,
                        block["doc_id"].to_numpy()[doc_indices],
                        scores[query_indices, doc_indices],
                    ],
                ]
            )
            top_hits = self._leading(top_hits)
        query_indices, doc_ids, scores = top_hits
        yield pa.record_batch(
            {
                "item_id": self.item_ids.take(query_indices),
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    def _scores(self, block: pa.RecordBatch) -> np.ndarray:
        terms, term_freqs = (
            pc.list_flatten(block[name]).to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        doc_indices = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["terms"])
        )
        norms = self.bm25.norms(
            block["length"].to_numpy(), self.population, self.total_length
        )
        impacts = self.weights[terms] * self.bm25.saturation(
            term_freqs, norms[doc_indices]
        )
        term_order = np.argsort(terms)
        postings = Ragged.of_lengths(
            doc_indices[term_order], np.bincount(terms, minlength=self.graph.terms)
        )
        return self.graph.evaluate(postings, impacts[term_order], len(block))

    def _leading(self, hits: np.ndarray) -> np.ndarray:
        query_indices, doc_ids, scores = hits
        hits = hits[:, np.lexsort((doc_ids, -scores, query_indices))]
        return hits[
            :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < self.k
        ]
