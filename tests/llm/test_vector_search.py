from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybeam.llm.kd_tree import KdTree, IncrementalSearch
from tallybeam.llm.nearest import chi_square_quantile, nearest_neighbours
from tallybeam.llm.queries import (
    approximate_neighbours,
    highest_inner_products,
    read_table,
)
from tallybeam.llm.top_k import top_k_search
from tallybeam.llm.vectors import BlockPartitioning
from tests.comparison import assert_same_rows
from tests.frames import create_df, collect_sorted_tuples
from tests.llm.corpus import run_reference_sql

EDGE_CASE_VECTORS = [
    (0, [1, 0]),
    (0, [1, 0]),
    (1, [2]),
    (2, [2, 0, 5]),
    (3, [-1, 1]),
    (4, [0, 0]),
    (5, []),
    (6, None),
    (7, [1, None]),
    (8, [np.nan, 1]),
    (9, [np.inf, 1]),
    (None, [9, 9]),
    (10, [1e300, 0]),
]


def vectors(spark, rows):
    conflicting_columns = {
        name: F.lit("own")
        for name in ("vector", "query_id", "score", "rank", "part", "candidate_block")
    }
    return create_df(spark, "vec_id long, embedding array<double>", rows).withColumns(
        conflicting_columns
    )


def brute_force_search(matrix, step, k):
    for query_id in range(0, len(matrix), step):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


@pytest.mark.parametrize(("parts", "magnitude"), [(2, 1 / 1024), (3, 2e5 + 0.001)])
def test_exact_search_matches_brute_force_with_ties_duplicates_and_negatives(
    spark, parts, magnitude
):
    matrix = np.random.default_rng(0).integers(-2, 3, (400, 7)) * magnitude
    matrix[::3], matrix[10], matrix[20] = matrix[0], 0, -abs(matrix[20])
    df = vectors(spark, enumerate(matrix.tolist()))
    result = top_k_search(
        df.where("vec_id % 10 = 0"), df, k=4, parts=parts, block_rows=90
    )
    assert collect_sorted_tuples(result) == list(
        brute_force_search(np.floor(1024 * matrix).astype(int), 10, 4)
    )


def test_exact_search_on_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        highest_inner_products(spark, sample_dir),
        run_reference_sql(sample_dir, "highest_inner_products"),
    )


def test_search_handles_edge_case_vectors(spark):
    df = vectors(spark, EDGE_CASE_VECTORS)
    queries_df = df.where("vec_id IN (0, 6, 7, 8, 9)")
    assert collect_sorted_tuples(
        top_k_search(queries_df, df, scale=1, block_rows=2), "rank", "vec_id", "score"
    ) == [
        (1, 10, 2**63 - 1),
        (2, 1, 2),
        (3, 2, 2),
        (4, 4, 0),
        (5, 5, 0),
        (6, 3, -1),
    ]
    assert collect_sorted_tuples(nearest_neighbours(queries_df, df, block_rows=2)) == [
        (0, 1, 10, 1e300),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 3, -1),
    ]


def test_large_norm_vector_scores_are_exact_unless_they_overflow(spark):
    df = vectors(spark, enumerate([[2.0**40, 1], [-(2.0**40), 0], [2.0**20, 1]]))
    assert collect_sorted_tuples(
        top_k_search(df.where("vec_id <> 1"), df, scale=1),
        "query_id",
        "vec_id",
        "score",
    ) == [
        (0, 1, -(2**63)),
        (0, 2, 2**60 + 1),
        (2, 0, 2**60 + 1),
        (2, 1, -(2**60)),
    ]


def test_large_norm_pairs_are_scored_exactly_and_ranked_with_other_pairs(spark):
    df = vectors(
        spark, enumerate([[1.6e6, 0], [1.6e6, 0], [1, 1.6e6], [0.5, 0], [0.25, -1e15]])
    )
    assert collect_sorted_tuples(
        top_k_search(df.where("vec_id = 0"), df), "rank", "vec_id", "score"
    ) == [
        (1, 1, 2684354560000000000),
        (2, 2, 1677721600000),
        (3, 3, 838860800000),
        (4, 4, 419430400000),
    ]


def test_finds_neighbours_when_squared_norm_underflows(spark):
    df = vectors(spark, enumerate([[1e-200, 0], [2, 0], [1e200, 1], [0, 1e-300]]))
    assert collect_sorted_tuples(
        nearest_neighbours(df.where("vec_id = 0"), df, k=3)
    ) == [
        (0, 1, 2, 1e-200 * 1e200),
        (0, 2, 1, 2e-200),
        (0, 3, 3, 0),
    ]


def test_block_index_is_reused_across_query_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    candidates_df = spark.range(800).select(
        F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("vector")
    )
    queries_df = spark.range(20_000).select(
        F.col("id").alias("query_id"), F.array(F.lit(1.0)).alias("vector")
    )

    def build_tagged_index(block):
        return replace(block, vectors=np.random.default_rng().random(1))

    def emit_index_tag(query_batch, block):
        return [(np.zeros(1, int), block.vectors)] * len(query_batch.ids)

    partitioning = BlockPartitioning.of(queries_df, candidates_df, 100)
    result = partitioning.search(
        queries_df, candidates_df, emit_index_tag, "double", index=build_tagged_index
    )
    assert (
        partitioning.copies == 1
        and collect_sorted_tuples(result.groupBy("score").count(), "count")
        == [(20_000,)] * 8
    )


@pytest.mark.parametrize("search", [top_k_search, nearest_neighbours])
def test_empty_or_single_row_input_returns_no_neighbours(spark, search):
    for df in (vectors(spark, []), vectors(spark, EDGE_CASE_VECTORS[:1])):
        assert search(df, df).collect() == []


@pytest.mark.parametrize("count", [1, 5, 1000])
def test_incremental_search_returns_points_between_successive_radii(count):
    points = np.random.default_rng(0).normal(size=(count, 3))
    centres = np.array([[1.0, 1, 1], [-2, 0, 0]])
    search = IncrementalSearch(KdTree(points, leaf_size=4), centres)
    distances = ((points - centres[:, None]) ** 2).sum(axis=2)
    # The second centre's squared radius is always half that of the first.
    min_distances = (distances * [[1], [2]]).min(axis=0)
    for inner, outer in ((-1, 0.5), (0.5, 2), (2, 99), (99, np.inf)):
        indices, actual_distances = search.advance(np.array([outer, outer / 2]))
        assert (
            sorted(indices)
            == np.flatnonzero(
                (min_distances > inner) & (min_distances <= outer)
            ).tolist()
        )
        assert actual_distances == pytest.approx(distances[:, indices])
    assert (search.horizons >= distances.max(axis=1)).all()


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, dof) for dof in (1, 6, 12)]
    assert quantiles == pytest.approx([3.841, 12.592, 21.026], abs=1e-3)


def test_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 32)) * rng.uniform(0.2, 3, (3000, 1))
    matrix[::3] = matrix[0]
    df = vectors(spark, enumerate(matrix.tolist()))
    actual = collect_sorted_tuples(
        nearest_neighbours(df.where("vec_id % 20 = 0"), df, block_rows=1200)
    )
    assert recall(actual, brute_force_search(matrix, 20, 20)) >= 0.95
    assert [score for *_, score in actual] == pytest.approx(
        [matrix[query_id] @ matrix[vec_id] for query_id, _, vec_id, _ in actual]
    )
    assert (
        actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
        and len(actual) == 150 * 20
    )


def test_neighbours_are_independent_of_other_queries(spark):
    df = vectors(
        spark, enumerate(np.random.default_rng(1).normal(size=(2000, 32)).tolist())
    )
    small_result, large_result = (
        nearest_neighbours(df.where(f"vec_id < {count}"), df, confidence=0.5)
        for count in (4, 300)
    )
    assert collect_sorted_tuples(small_result) == collect_sorted_tuples(
        large_result.where("query_id < 4")
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    matrix = np.array(
        [
            embedding
            for _, embedding in collect_sorted_tuples(
                read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert (
        recall(
            collect_sorted_tuples(approximate_neighbours(spark, sample_dir)),
            brute_force_search(matrix, 20, 20),
        )
        >= 0.95
    )
