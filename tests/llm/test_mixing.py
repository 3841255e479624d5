import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tallybeam.llm.mixing import (
    assign_schedules,
    plan_curriculum,
    build_training_order,
    word_count,
)
from tallybeam.llm.queries import read_table, source_mix
from tests.frames import executed_plan, create_df, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, assert_extra_columns_preserved


def create_sized_documents_df(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return create_df(
        spark,
        "doc_id long, source string, size long",
        ((doc_id, source, 10) for doc_id, source in enumerate(sources)),
    )


def test_excess_budget_from_capped_sources_is_redistributed_by_weight(spark):
    documents_df = create_sized_documents_df(
        spark, {"B": 10, "a": 400, "é": 190, None: 400}
    )
    curriculum_df = plan_curriculum(
        documents_df, assign_schedules(documents_df, [[3], [1, 1], [1, 3, 1]])
    )
    # With a budget of 15000, B is capped at 200, then é at 3800 and the null source at 8000. Source a gets the rest.
    assert collect_sorted_tuples(
        curriculum_df.groupBy("source", "target").sum("taken")
    ) == [
        ("B", 200, 200),
        ("a", pytest.approx(3000), 3000),
        ("é", 3800, 3800),
        (None, 8000, 8000),
    ]


def test_positions_follow_inverse_cdf_of_each_schedule(spark, configure):
    documents_df = create_sized_documents_df(
        spark, {"rising": 50, "falling": 50, "late": 50, "unlisted": 50}
    )
    schedules = [("rising", [0, 2]), ("falling", [2, 0]), ("late", [None, -1, 4])]
    schedules = create_df(spark, "source string, schedule array<int>", schedules)
    training_order = build_training_order(
        plan_curriculum(documents_df, schedules, budget=0.75)
    ).collect()

    quantiles = [(n + 0.5) / 50 for n in range(50)]
    inverse_cdfs = {
        "rising": sqrt,
        "falling": lambda x: 1 - sqrt(1 - x),
        "late": lambda x: (1 + sqrt(x)) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        assert [
            row.position for row in training_order if row.source == source
        ] == pytest.approx(list(map(inverse_cdf, quantiles)))
    assert len(training_order) == 150 and training_order == sorted(
        training_order, key=lambda row: row.position
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        build_training_order(
            plan_curriculum(documents_df.repartition(5), schedules, budget=0.75)
        ).collect()
        == training_order
    )


def test_curriculum_handles_edge_case_documents(odd_documents):
    documents_df = odd_documents.withColumns(
        {"source": F.when(F.col("doc_id") < 4, "s"), "size": word_count()}
    )
    curriculum_df = plan_curriculum(
        documents_df, assign_schedules(documents_df, [[1]]), budget=5
    )
    assert collect_sorted_tuples(curriculum_df, "doc_id", "size", "taken") == [
        (-(2**63), 250_000, 500_000),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 4, 8),
        (4, 4, 8),
        (5, 5, 10),
        (None, 5, 10),
    ]
    assert_extra_columns_preserved(curriculum_df, "target")
    for subset_df, count in (
        (documents_df.where("size = 0"), 3),
        (documents_df.limit(0), 0),
    ):
        assert (
            collect_sorted_tuples(
                plan_curriculum(subset_df, assign_schedules(subset_df, [[1]])),
                "target",
                "taken",
            )
            == [(0, 0)] * count
        )
    assert curriculum_df.count() == len(EDGE_CASE_ROWS)


def test_sample_corpus_meets_targets_without_python_operators(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", executed_plan(mix_df))
    mix_pdf = mix_df.toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()


def test_sample_corpus_targets_match_exact_reference_allocation(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "source", "text"
    )
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in rows}
    source_sizes = Counter()
    for doc_id, source, _ in rows:
        source_sizes[source] += doc_sizes[doc_id]
    weights = dict(zip(sorted(source_sizes), cycle((3, 1, 2))))
    targets = {}
    while weights:
        budget_per_weight = (
            Fraction(3, 2) * source_sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * source_sizes[source]
            )
    assert collect_sorted_tuples(
        source_mix(spark, sample_dir), "doc_id", "size", "source_size", "target"
    ) == [
        (
            doc_id,
            doc_sizes[doc_id],
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        for doc_id, source, _ in rows
    ]
