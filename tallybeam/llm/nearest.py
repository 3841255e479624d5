"""Approximate maximum inner product search with a small random projection index (SRS; Sun et al., 2014).

The vectors in a block are augmented with one extra component so that all have the same norm, which reduces maximum
inner product search to nearest neighbour search. A Gaussian projection to a few dimensions is 2-stable: it scales a
squared distance by a chi-square variable. The projected points are indexed in a kd-tree. Each query retrieves them
nearest first and scores them on the original vectors, until the early termination test shows that any point better
than its k-th best would most likely have been found. Queries traverse the tree in batches, so that distances and
scores are matrix products, but each terminates independently and considers only points within its own radius.

Every row is indexed and no training is needed. Pruning is most effective when neighbours are much closer than other
points; on unstructured vectors the search scores more than half of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.kd_tree import KdTree, IncrementalSearch
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.vectors import (
    VectorBlock,
    BlockPartitioning,
    top_k_per_query,
    prune_duplicate_vectors,
    get_valid_vectors,
)
from tallybeam.storage.scratch import materialize

# Initial squared search radius, as a fraction of the projected points' variance. It doubles on each iteration.
_INITIAL_RADIUS_FACTOR = 0.25
# Tolerance for rounding error in the single-precision projections.
_RADIUS_SLACK = 1e-4
_QUERIES_PER_SEARCH = 32


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    dimensions: int = 12,
    block_rows: int = 32768,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query, or all candidates if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the
    double-precision inner product of the original vectors. Each true neighbour is found with a probability of at
    least ``confidence``. Ties are broken by the smaller id, and a query never matches its own id.

    Rows are excluded if the id is null, the vector is null, empty or zero, or a component is null or non-finite.
    All others are included regardless of length; a score that overflows is infinite or NaN, as in double arithmetic.
    Rows are deduplicated by id, and missing dimensions are zero-padded. Other columns are ignored. The result is
    empty if either input is empty.
    """
    is_nonzero = F.exists("vector", lambda x: x != 0)
    queries = materialize(
        get_valid_vectors(queries)
        .where(is_nonzero)
        .withColumnRenamed("vec_id", "query_id")
    )
    candidates = materialize(
        prune_duplicate_vectors(get_valid_vectors(candidates).where(is_nonzero), k)
    )
    search = partial(_search_block, k, chi_square_quantile(confidence, dimensions))
    build_index = partial(_ProjectedIndex, dimensions, seed)
    partitioning = BlockPartitioning.of(queries, candidates, block_rows)
    return top_k_per_query(
        partitioning.search(queries, candidates, search, "double", index=build_index), k
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection on the incomplete gamma series."""
    low, high = 0.0, 4.0 * dof + 100
    powers = [dof / 2 + term for term in range(int(2 * high))]
    for _ in range(50):
        x = (low + high) / 2
        cdf = sum(
            exp(power * log(x / 2) - x / 2 - lgamma(power + 1)) for power in powers
        )
        low, high = (x, high) if cdf < probability else (low, x)
    return high


class _ProjectedIndex:
    """A kd-tree index over a block of candidates, augmented to unit norm and randomly projected."""

    def __init__(self, dimensions: int, seed: int, candidates: VectorBlock) -> None:
        self.ids = candidates.ids
        self.vectors = candidates.vectors
        scaled = _scale_to_unit_ball(candidates.vectors)
        extra_component = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        self.on_sphere = np.column_stack([extra_component, scaled]).astype(np.float32)
        shape = self.on_sphere.shape[1], dimensions
        self.projection = (
            np.random.default_rng(seed).standard_normal(shape).astype(np.float32)
        )
        projected = self.on_sphere @ self.projection
        self.tree = KdTree(projected)
        self.first_radius = _INITIAL_RADIUS_FACTOR * float(projected.var(axis=0).sum())


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to a maximum norm of 1, dividing by the largest absolute component first to avoid overflow."""
    vectors = vectors / abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=-1).max()


def _search_block(
    k: int, quantile: float, queries: VectorBlock, index: _ProjectedIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(queries.ids), _QUERIES_PER_SEARCH):
        ids, vectors = (
            values[start : start + _QUERIES_PER_SEARCH]
            for values in (queries.ids, queries.vectors)
        )
        for query, point_idx in zip(
            vectors, _find_top_k_candidates(k, quantile, ids, vectors, index)
        ):
            # Sum the components sequentially so that scores are reproducible in other systems.
            with np.errstate(over="ignore", invalid="ignore"):
                scores = np.cumsum(index.vectors[point_idx] * query, axis=1)[:, -1]
            top_k = np.lexsort((point_idx, -scores))[:k]
            yield point_idx[top_k], scores[top_k]


def _find_top_k_candidates(
    k: int,
    quantile: float,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    index: _ProjectedIndex,
) -> list[np.ndarray]:
    """Return the indices of visited points that could be in each query's top ``k``, allowing for float32 rounding."""
    unit_queries = np.array(
        [np.append(0, _scale_to_unit_ball(vector)) for vector in query_vectors],
        np.float32,
    )
    tolerance = 2 * (unit_queries.shape[1] + 2) * np.finfo(np.float32).eps
    search = IncrementalSearch(index.tree, unit_queries @ index.projection)
    visited_batches = []
    radii = np.full(len(query_ids), index.first_radius + _RADIUS_SLACK, np.float32)
    kth_best = np.full(len(query_ids), -np.inf, np.float32)
    while True:
        point_idx, distances = search.advance(radii)
        visited_batches.append(
            (
                point_idx,
                distances,
                unit_queries @ index.on_sphere.take(point_idx, axis=0).T,
            )
        )
        matches = (
            _filter_candidates(*batch, radii, kth_best - tolerance)
            for batch in visited_batches
        )
        query_idx, point_idx, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((-scores, query_idx))
        order = order[index.ids[point_idx[order]] != query_ids[query_idx[order]]]
        ranked = Ragged.of_lengths(
            scores[order], np.bincount(query_idx[order], minlength=len(query_ids))
        )
        has_k_matches = ranked.lengths >= k
        kth_best[has_k_matches] = ranked.values[
            ranked.offsets[:-1][has_k_matches] + k - 1
        ]

        required_radii = (
            np.minimum(quantile * (2 - 2 * kth_best), search.horizons) + _RADIUS_SLACK
        )
        if (radii >= required_radii).all():
            return list(
                ranked.like(point_idx[order]).where(
                    ranked.values >= kth_best[ranked.rows] - tolerance
                )
            )
        radii = np.maximum(radii, np.minimum(2 * radii, required_radii))


def _filter_candidates(
    point_idx: np.ndarray,
    distances: np.ndarray,
    scores: np.ndarray,
    radii: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and scores for points that meet a query's radius and minimum score."""
    flat_idx = np.flatnonzero(
        (distances <= radii[:, None]) & (scores >= min_scores[:, None])
    )
    query_idx, columns = np.divmod(flat_idx, max(len(point_idx), 1))
    return query_idx, point_idx[columns], scores.take(flat_idx)
