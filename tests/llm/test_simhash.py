import re
import tracemalloc
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallybeam.llm.hamming_trie import ErrorBudget, join_nodes, find_spanning_edges
from tallybeam.llm.queries import read_table, simhash_groups
from tallybeam.llm.simhash import SimHash, group_by_simhash
from tallybeam.llm.words import build_translation_table, iter_word_batches
from tests.frames import create_df, nulls_last, collect_sorted_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS


def plain_fingerprint(text, size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    hashes = np.array(
        [xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = np.asarray(fingerprints, np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(fingerprints ^ fingerprint) <= max_distance)
        for fingerprint in fingerprints
    )
    return [(i, j) for i, indices in enumerate(neighbours) for j in indices]


def random_fingerprint_clusters(count, distance, bits=range(64)):
    """Generate clustered fingerprints, each just within or beyond the given Hamming distance of an earlier one."""
    rng = Random(count)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(bits, rng.randint(max(distance - 1, 1), distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [
        "",
        " \t",
        "One",
        "one TWO",
        "a b c",
        "a\vb\fc\rd",
        "x x x x y",
        "É é\x1c\xa0ß \x85 中",
        LONG_TEXT,
    ]
    actual = [SimHash(size).fingerprint(text.encode()) % 2**64 for text in texts]
    assert actual == [plain_fingerprint(text, size) for text in texts]


def test_batches_split_on_word_boundaries():
    batches = list(
        iter_word_batches(
            b"  Ab,c  defGH\ti ", build_translation_table(b","), batch_bytes=2
        )
    )
    assert len(batches) > 2 and sum(batches, []) == [b"ab", b"c", b"defgh", b"i"]


def test_fingerprinting_long_text_has_bounded_memory_overhead():
    text = b"ab " * 1_000_000
    tracemalloc.start()
    SimHash().fingerprint(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text) + 30e6


@pytest.mark.parametrize("errors", [0, 1, 3, 6])
def test_some_rotation_is_allowed_iff_errors_are_within_budget(errors):
    rng, budget = Random(0), ErrorBudget(errors)
    for count in (errors, errors + 1):
        masks = np.array(
            [
                sum(1 << bit for bit in rng.sample(range(64), count))
                for _ in range(3000)
            ],
            np.uint64,
        )
        allowed = [
            budget.allows(masks << shift | masks >> (-shift % 64))
            for shift in (0, *budget.block_ends[:-1])
        ]
        assert set(np.any(allowed, axis=0)) == {count <= errors}


def test_dense_cluster_join_scales_with_node_count_not_edge_count(monkeypatch):
    def count_visits(size):
        visit_counts = []
        original_allows = ErrorBudget.allows
        with monkeypatch.context() as patch:
            patch.setattr(
                ErrorBudget,
                "allows",
                lambda self, bits: visit_counts.append(len(bits))
                or original_allows(self, bits),
            )
            root = np.zeros((2, 1), int), np.full((2, 1), size - 1)
            assert not join_nodes(
                np.arange(size, dtype=np.uint64), *root, ErrorBudget(3)
            ).any()
        return sum(visit_counts)

    assert count_visits(2**16) <= 4 * count_visits(2**14)


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(3, 10_000), (3, 60), (5, 400), (0, 10)]
)
def test_connected_components_match_brute_force_for_any_task_size(
    spark, distance, task_rows
):
    fingerprints = np.union1d(
        random_fingerprint_clusters(1200, distance),
        random_fingerprint_clusters(800, distance, range(24)),
    )
    nodes = fingerprints.view(np.int64).tolist()
    edges = collect_sorted_tuples(
        find_spanning_edges(
            create_df(spark, "value long", zip(nodes)), distance, task_rows
        )
    )
    expected = (
        (nodes[i], nodes[j])
        for i, j in find_near_duplicate_pairs(fingerprints, distance)
    )
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, expected
    )


def test_groups_edge_case_documents(odd_documents):
    actual = collect_sorted_tuples(group_by_simhash(odd_documents))
    groups = {doc_id: 1 if doc_id in (2, 3) else doc_id for doc_id, _ in EDGE_CASE_ROWS}
    expected = [
        (doc_id, plain_fingerprint(text, 5), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual
    ] == sorted(expected, key=nulls_last)
    assert group_by_simhash(odd_documents.limit(0)).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, large_sample_dir):
    ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, large_sample_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_components(
        ids, ((ids[i], ids[j]) for i, j in find_near_duplicate_pairs(fingerprints, 3))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert (
        collect_sorted_tuples(
            simhash_groups(spark, large_sample_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len(set(groups.values())) < len(set(fingerprints))
