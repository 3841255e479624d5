"""Exact top-k integer inner product search, using the three-phase uniform threshold (TPUT) algorithm.

Dimensions are partitioned round-robin into parts, and each task sees one part of its vectors. For a given query,
each part yields a list of partial scores, which sum to the full scores (Cao and Wang, 2004).

1. Take the top entries of each list and compute their full scores. The k-th best is a safe cutoff. Summing only the
   partial scores seen so far would not be safe, because partial scores can be negative.
2. A candidate that reaches the cutoff must score at least cutoff / parts in some list. Each list reports its entries
   at or above that threshold, which gives an upper bound for every candidate that could be in the top k.
3. Candidates reported by all lists have exact scores and raise the cutoff. The rest are scored in full if their
   upper bound still reaches it.

The phases use 64-bit arithmetic. Pairs whose norms are too large for that are scored with arbitrary-precision
integers and merged into the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.llm.vectors import (
    VectorBlock,
    BlockPartitioning,
    top_k_per_query,
    prune_duplicate_vectors,
    squared_norm,
    get_valid_vectors,
)
from tallybeam.storage.scratch import materialize

# Phase 1 takes this many times k entries per list. More entries give a higher cutoff, and so fewer entries in phase 2.
_HEAD_FACTOR = 4
_QUERIES_PER_PRODUCT = 64
# Neither a pair's score nor its upper bound overflows 64 bits as long as the product of its norms is at most this.
_MAX_LENGTH_PRODUCT = 2.0**61
_INT64_INFO = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    parts: int = 2,
    block_rows: int = 16384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring candidates per query.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to floor(scale * x), and the score is
    the inner product of the quantized vectors. Ties go to the smaller id, and a query never matches its own id.

    Rows are dropped if the id or the vector is null, or a component is null or not finite. Rows are deduplicated by
    id, and missing dimensions are treated as zeros. Every score that fits a long is exact. Scores and quantized
    components outside that range are clamped to it. Other columns are ignored, and an empty input returns no rows.
    """
    queries = materialize(
        _quantize(queries, scale).withColumnRenamed("vec_id", "query_id")
    )
    candidates = materialize(prune_duplicate_vectors(_quantize(candidates, scale), k))
    partitioning = BlockPartitioning.of(queries, candidates, block_rows)
    large_norm_scores = _score_large_norm_pairs(queries, candidates, partitioning, k)
    queries = _partition_dimensions(queries, parts)
    search_parts = partial(
        partitioning.search,
        candidates=_partition_dimensions(candidates, parts),
        score_type="long",
        also_by=["part"],
    )

    def compute_full_scores(pairs: DataFrame) -> DataFrame:
        by_block = pairs.groupBy(
            "query_id", partitioning.candidate_block.alias("candidate_block")
        )
        lookup_ids = by_block.agg(F.collect_set("vec_id").alias("wanted"))
        partial_scores = search_parts(
            queries.join(lookup_ids, "query_id"), search=_look_up
        )
        return partial_scores.groupBy("query_id", "vec_id").agg(
            F.sum("score").alias("score")
        )

    depth = _HEAD_FACTOR * k
    rank = F.row_number().over(
        Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
    )
    top_entries = (
        search_parts(queries, search=partial(_top_partial_scores, depth))
        .withColumn("place", rank)
        .where(F.col("place") <= depth)
    )
    top_k = materialize(
        top_k_per_query(compute_full_scores(top_entries), k).drop("rank")
    )

    entries = search_parts(
        queries.join(_get_cutoffs(top_k), "query_id"),
        search=partial(_entries_from_threshold, parts),
    )
    partial_sums = entries.groupBy("query_id", "vec_id").agg(
        F.sum("score").alias("score"), F.count("*").alias("lists")
    )
    # If a list did not report a candidate, that partial score is at most floor(cutoff / parts).
    unreported_bound = (parts - F.col("lists")) * F.expr(
        f"(cutoff - pmod(cutoff, {parts})) div {parts}"
    )
    partial_sums = partial_sums.join(_get_cutoffs(top_k), "query_id").withColumn(
        "bound", F.col("score") + unreported_bound
    )
    partial_sums = materialize(
        partial_sums.select("query_id", "vec_id", "score", "lists", "bound")
    )

    fully_scored = partial_sums.where(F.col("lists") == parts).select(*top_k.columns)
    top_k = materialize(
        top_k_per_query(top_k.union(fully_scored).distinct(), k).drop("rank")
    )
    partially_scored = partial_sums.where(F.col("lists") < parts).join(
        _get_cutoffs(top_k), "query_id"
    )
    rescored = compute_full_scores(
        partially_scored.where(F.col("bound") >= F.col("cutoff"))
    )
    return top_k_per_query(top_k.union(rescored).union(large_norm_scores).distinct(), k)


def _score_large_norm_pairs(
    queries: DataFrame, candidates: DataFrame, partitioning: BlockPartitioning, k: int
) -> DataFrame:
    """Return the top scores among pairs skipped for overflow risk. Only vectors in such pairs are shuffled."""

    def filter_large_norms(vectors: DataFrame, other_side: DataFrame) -> DataFrame:
        return vectors.where(
            F.col("length") * other_side.agg(F.max("length")).scalar()
            > _MAX_LENGTH_PRODUCT
        )

    filtered_inputs = filter_large_norms(queries, candidates), filter_large_norms(
        candidates, queries
    )
    return partitioning.search(
        *filtered_inputs, partial(_top_k_wide_integers, k), "long"
    )


def _top_k_wide_integers(
    k: int, queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    candidate_norms = candidates.rows["length"].to_numpy()
    for query_id, query_vector, query_norm in zip(
        queries.ids, queries.vectors, queries.rows["length"].to_numpy()
    ):
        indices = np.flatnonzero(
            (candidate_norms * query_norm > _MAX_LENGTH_PRODUCT)
            & (candidates.ids != query_id)
        )
        exact_scores = candidates.vectors[indices].astype(object) @ query_vector.astype(
            object
        )
        scores = np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )
        top_indices = np.argsort(~scores, kind="stable")[:k]
        yield indices[top_indices], scores[top_indices]


def _quantize(df: DataFrame, scale: int) -> DataFrame:
    quantized = get_valid_vectors(df).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x))
    )
    return quantized.withColumn("length", F.sqrt(squared_norm()))


def _partition_dimensions(vectors: DataFrame, parts: int) -> DataFrame:
    exploded = vectors.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    return exploded.withColumn(
        "vector",
        F.filter("vector", lambda _, dimension: dimension % parts == F.col("part")),
    )


def _get_cutoffs(top_k: DataFrame) -> DataFrame:
    """Return the score and id of the lowest-ranked candidate in each query's current top k."""
    last_id = F.max_by("vec_id", F.struct(-F.col("score"), "vec_id"))
    return top_k.groupBy("query_id").agg(
        F.min("score").alias("cutoff"), last_id.alias("last_id")
    )


def _iter_partial_scores(
    queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's partial scores and a mask of eligible candidates. Doubles are used when they are exact."""
    query_vectors = queries.vectors
    candidate_vectors = candidates.vectors
    query_norms = queries.rows["length"].to_numpy()
    candidate_norms = candidates.rows["length"].to_numpy()
    if query_norms.max() * candidate_norms.max() < 2.0**52:
        query_vectors = query_vectors.astype(float)
        candidate_vectors = candidate_vectors.astype(float)
    for start in range(0, len(query_vectors), _QUERIES_PER_PRODUCT):
        products = (
            query_vectors[start : start + _QUERIES_PER_PRODUCT] @ candidate_vectors.T
        ).astype(np.int64)
        for query_index, scores in enumerate(products, start):
            fits_int64 = (
                candidate_norms * query_norms[query_index] <= _MAX_LENGTH_PRODUCT
            )
            yield scores, fits_int64 & (candidates.ids != queries.ids[query_index])


def _top_partial_scores(
    depth: int, queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for scores, is_eligible in _iter_partial_scores(queries, candidates):
        if is_eligible.sum() > depth:
            is_eligible &= scores >= np.partition(scores[is_eligible], -depth)[-depth]
        indices = np.flatnonzero(is_eligible)
        indices = indices[np.argsort(-scores[indices], kind="stable")[:depth]]
        yield indices, scores[indices]


def _entries_from_threshold(
    parts: int, queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cutoffs = queries.rows["cutoff"].to_numpy()
    last_ids = queries.rows["last_id"].to_numpy()
    for cutoff, last_id, (scores, is_eligible) in zip(
        cutoffs, last_ids, _iter_partial_scores(queries, candidates)
    ):
        indices = np.flatnonzero(is_eligible & (scores >= cutoff // parts))
        # A candidate that would lose the tie-break against the last of the current top k must exceed the cutoff.
        required_scores = cutoff + (candidates.ids[indices] > last_id)
        indices = indices[scores[indices] >= -(-required_scores // parts)]
        yield indices, scores[indices]


def _look_up(
    queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query_vector, lookup_ids in zip(
        queries.vectors, queries.rows["wanted"].to_numpy()
    ):
        indices = np.searchsorted(candidates.ids, lookup_ids)
        yield indices, candidates.vectors[indices] @ query_vector
