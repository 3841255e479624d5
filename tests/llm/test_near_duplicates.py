from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallybeam.llm.minhash import MinHash
from tallybeam.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallybeam.llm.prefix_filter import find_cross_component_pairs
from tallybeam.llm.queries import near_duplicate_groups
from tests.comparison import assert_same_rows
from tests.frames import create_df, nulls_last, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    random_text,
    documents,
    run_reference_sql,
)


def test_shingles_ignore_ascii_case_and_do_not_span_documents():
    texts = ["a b a b", "A\tb \n a", "", "a", "É x", "é x", "a b", "b a"]
    shingle_sets = [
        set(row) for row in MinHash(shingle_words=2).shingle_sets(pa.array(texts))
    ]
    assert [len(shingles) for shingles in shingle_sets] == [2, 2, 0, 1, 1, 1, 1, 1]
    assert (
        shingle_sets[0] == shingle_sets[1]
        and shingle_sets[7] < shingle_sets[0]
        and shingle_sets[4] != shingle_sets[5]
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    shift = size // 9
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(start, start + size))
        for pair_id in range(300)
        for start in (0, shift)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    buckets = np.array(minhash.sketch(pa.array(texts)).field("buckets").to_pylist())
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def brute_force_components(texts):
    shingle_sets, components = [set(pairwise(text.split())) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if components[i] != components[j] and 100 * len(left & right) >= 80 * len(
            left | right
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return components


def test_components_match_brute_force_for_many_duplicates_near_threshold(spark):
    rng = Random(0)
    texts = [random_text(rng, length) for length in (10, 60, 200)]
    for _ in range(500):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, len(words) // 12 + 1)):
            index = rng.randrange(len(words) - 1)
            words[index : index + 1] = rng.choice(
                [["new"], ["old", "new"], [random_text(rng, 1)]]
            )
        texts.append(" ".join(words))
    rng.shuffle(texts)
    texts += ["a b c d e f", "a b c d e", "a b c d"]

    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts), MinHash(shingle_words=2)),
        "doc_id",
        "component_id",
    )
    assert actual == list(enumerate(brute_force_components(texts)))
    assert actual[-3:] == [(503, 503), (504, 503), (505, 505)]


def test_prefix_filter_prunes_independently_edited_copies(spark):
    rng = Random(0)
    original = [rng.getrandbits(63) for _ in range(200)]
    shingle_sets = [
        {*rng.sample(original, 184), *(rng.getrandbits(63) for _ in range(16))}
        for _ in range(300)
    ]
    shingle_sets.append(shingle_sets[0] | {0})
    nodes_df = create_df(
        spark, "node long, shingles array<long>", enumerate(map(list, shingle_sets))
    )
    candidates = collect_sorted_tuples(
        find_cross_component_pairs(nodes_df.withColumn("component", nodes_df.node), 80)
    )
    assert (300, 0) in candidates and len(candidates) < 30


@pytest.mark.parametrize(("size", "count"), [(3000, 150), (4096, 20), (20_000, 30)])
def test_prefix_filter_prunes_long_independently_edited_copies(spark, size, count):
    rng, num_edits = Random(0), size * 8 // 100
    original = [rng.getrandbits(63) for _ in range(size)]
    shingle_sets = [
        {*rng.sample(original, size - num_edits), *rng.sample(range(2**62), num_edits)}
        for _ in range(count)
    ]
    shingle_sets += [
        shingle_sets[0] | {0},
        shingle_sets[1] - {max(shingle_sets[1])} | {1},
    ]
    nodes_df = create_df(
        spark, "node long, shingles array<long>", enumerate(map(list, shingle_sets))
    )
    assert collect_sorted_tuples(
        find_cross_component_pairs(nodes_df.withColumn("component", nodes_df.node), 80)
    ) == [(count, 0), (count + 1, 1)]


def test_edge_case_documents_have_no_near_duplicates(odd_documents):
    shingle_counts = {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, -(2**63): 50_021, None: 1}
    expected = sorted(
        (
            (doc_id, shingle_counts[doc_id], doc_id, True)
            for doc_id, _ in EDGE_CASE_ROWS
        ),
        key=nulls_last,
    )
    assert collect_sorted_tuples(find_near_duplicates(odd_documents)) == expected
    assert find_near_duplicates(odd_documents.limit(0)).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_component(odd_documents):
    duplicate_df = odd_documents.where("doc_id < 0").replace(-(2**63), 9, "doc_id")
    deduplicated_df = drop_near_duplicates(
        odd_documents.union(
            duplicate_df.withColumn("text", duplicate_df.text.substr(99, 440_000))
        )
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sorted(
        set(EDGE_CASE_ROWS), key=nulls_last
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        run_reference_sql(sample_dir, "near_duplicate_groups"),
    )
