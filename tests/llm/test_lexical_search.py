import re
from collections import Counter
from itertools import combinations
from math import floor, log
from random import Random

import numpy as np
import pytest

from tallybeam.llm.lexical_search import Bm25, rank_documents
from tallybeam.llm.queries import ranked_documents
from tallybeam.llm.query_sharing import SharingGraph
from tests.comparison import assert_same_rows
from tests.frames import create_df, nulls_last, collect_sorted_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, random_text, run_reference_sql


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_search(items, document_rows, k):
    doc_term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in document_rows
        if tokenize(text)
    ]
    num_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(terms, counts):
        length_norm = 50 + 50 * counts.total() * num_docs // total_length
        return sum(
            floor(1000 * log((2 * num_docs + 2) / (2 * doc_frequencies[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in terms & counts.keys()
        )

    hits = []
    for item_id in dict(items):
        terms = {
            term
            for row_item_id, text in items
            if row_item_id == item_id
            for term in tokenize(text)
        }
        top_k = sorted(
            (-score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(hits, key=nulls_last)


def create_items_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_sharing_graph_nests_common_term_sets():
    graph = SharingGraph.mine([{0, 1, 2, 3, 4}, {0, 1, 2, 3, 5}, {0, 1, 6}, {7}], 8)
    assert graph.operands == ((0, 1), (2, 3, 8), (4, 9), (5, 9), (6, 8), (7,))


def test_sharing_graph_covers_each_query_term_once_and_factors_out_all_common_pairs():
    rng = Random(0)
    queries = [
        set(rng.choices(range(200), 1 / np.arange(1, 201), k=30)) for _ in range(150)
    ]
    graph = SharingGraph.mine(queries + queries[:5], 200)
    terms_by_node = [[term] for term in range(200)]
    for operands in graph.operands:
        terms_by_node.append(
            sorted(term for operand in operands for term in terms_by_node[operand])
        )
    assert terms_by_node[-graph.queries :] == [
        sorted(query) for query in queries + queries[:5]
    ]
    assert (
        max(
            len({*left} & {*right})
            for left, right in combinations(graph.operands[-graph.queries :], 2)
        )
        == 1
    )
    assert graph.additions < 0.7 * sum(map(len, queries))


@pytest.mark.parametrize("batch_bytes", [1 << 19, 300])
def test_ranking_matches_brute_force_with_ties_and_duplicates_across_batch_sizes(
    spark, configure, batch_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = Random(1)
    texts = [f"the {random_text(rng, rng.randint(0, 40), 'abC')}" for _ in range(300)]
    rows = list(zip(rng.sample(range(-500, 500), 450), texts + texts[:1] * 150))
    items = [
        *enumerate(random_text(rng, 8, "ABc") for _ in range(15)),
        (15, "the"),
        (16, texts[0]),
        (17, "unheard"),
    ]
    documents_df = create_df(spark, "doc_id long, text string", rows)
    ranked_df = rank_documents(
        create_items_df(spark, items), documents_df, k=7, batch_bytes=batch_bytes
    )
    assert collect_sorted_tuples(ranked_df) == brute_force_search(items, rows, 7)


def test_ranking_handles_edge_case_items_and_documents(spark, odd_documents):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "SAME_row"),
        (4, "SAME_row"),
        (4, "word7"),
        (5, "ünïcödé"),
        (6, "Ünïcödé,😀"),
        (7, LONG_TEXT),
        (None, "a row"),
    ]
    items_df = create_items_df(spark, items).selectExpr(
        "*", "'own' AS doc_id", "'own' AS rank"
    )
    actual = collect_sorted_tuples(rank_documents(items_df, odd_documents))
    assert actual == brute_force_search(items, EDGE_CASE_ROWS, 50)
    assert {item_id for item_id, *_ in actual} == {4, 6, 7, None}
    assert rank_documents(items_df.limit(0), odd_documents).collect() == []
    assert rank_documents(items_df, odd_documents.limit(0)).collect() == []


def test_length_norm_avoids_int64_overflow():
    assert Bm25().norms(
        np.array([10**9]), documents=10**11, total_length=10**14
    ).tolist() == [50 + 5 * 10**7]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        ranked_documents(spark, sample_dir),
        run_reference_sql(sample_dir, "ranked_documents"),
    )
